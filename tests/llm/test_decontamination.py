"""Benchmark decontamination tests. All questions and names are synthetic."""

from stafftally.llm.decontamination import (
    drop_contaminated_documents,
    find_contamination,
    flag_contaminated_documents,
)
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    LONG,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    make_text,
    with_conflicting_columns,
)

# Every n-gram contains a placeholder, so a question with substitutions matches only by template.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and buys {3} baskets of plums. On the way home "
    "{5} gives half of the fruit to friend {1}. How many of the {6} baskets does {7} still have?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", "Ivo", 12, 7, "km", "Mara", 7, "Mara"
)


def items(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def test_detects_copies_and_consistent_substitutions(spark):
    variants = {
        1: BENCHMARK_QUESTION,
        2: BENCHMARK_QUESTION.upper().replace(" ", " \n").replace(".", ";"),
        3: QUESTION_TEMPLATE.format(
            "Quinn", "Éa", "3.5", "nine", "miles", "Quinn", "nine", "Quinn"
        ),
        4: QUESTION_TEMPLATE.format("Quinn", "Tam", 3, 9, "m", "Quinn", 9, "Quinn")
        + " "
        + BENCHMARK_QUESTION,
        5: " ".join(BENCHMARK_QUESTION.split()[5:18]),
        # Not contaminated: too short an excerpt, an inconsistent number or name, two names merged.
        6: " ".join(BENCHMARK_QUESTION.split()[5:17]),
        7: QUESTION_TEMPLATE.format("Quinn", "Tam", 3, 9, "miles", "Quinn", 4, "Quinn"),
        8: QUESTION_TEMPLATE.format("Quinn", "Tam", 3, 9, "miles", "Rue", 9, "Quinn"),
        9: QUESTION_TEMPLATE.format(
            "Quinn", "Quinn", 3, 9, "miles", "Quinn", 9, "Quinn"
        ),
    }
    texts = {
        i: f"{make_text(30, i)} {text} {make_text(30, -i)}"
        for i, text in variants.items()
    }
    assert collect_sorted(
        find_contamination(
            make_corpus(spark, texts), items(spark, [(70, BENCHMARK_QUESTION)])
        )
    ) == [
        (1, 70, 36, 36, 0),
        (2, 70, 36, 36, 0),
        (3, 70, 36, 36, 8),
        (4, 70, 36, 36, 0),
        (5, 70, 36, 13, 0),
    ]


def test_lists_of_names_and_numbers_do_not_match_as_templates(spark):
    benchmark_df = items(spark, [(1, " ".join(f"Name{n} {n}" for n in range(10)))])
    documents_df = make_corpus(
        spark, [" ".join(f"Other{n} {n + 1}" for n in range(10))]
    )
    assert find_contamination(documents_df, benchmark_df).isEmpty()


def test_item_shorter_than_ngram_requires_full_match_without_substitutions(spark):
    four_words = "Why do cats purr?"
    five_words = "Who first climbed Mount Orvane?"
    seven_words = "Which river runs past old Tessaly town?"
    variants = {
        1: five_words.lower(),
        2: f"{seven_words} {BENCHMARK_QUESTION}",
        3: five_words.replace("Orvane", "Kell"),
        4: four_words,
    }
    texts = {
        i: f"{make_text(30, i)} {text} {make_text(30, -i)}"
        for i, text in variants.items()
    }
    documents_df = make_corpus(
        spark,
        texts | {5: five_words, 6: seven_words.removesuffix(" town?"), 7: "town?"},
    )
    assert collect_sorted(
        find_contamination(
            documents_df,
            items(
                spark,
                enumerate([five_words, seven_words, four_words, BENCHMARK_QUESTION]),
            ),
        )
    ) == [
        (1, 0, 5, 5, 0),
        (2, 1, 7, 7, 0),
        (2, 3, 36, 36, 0),
        (5, 0, 5, 5, 0),
    ]


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(EDGE_CASE_TEXTS[LONG].split()[-10:])
    rows = [
        (1, suffix),
        (1, suffix),
        (None, suffix),
        (2, None),
        (3, ""),
        (4, "the greater text"),
    ]
    documents_df = make_edge_case_corpus(spark)
    benchmark_df = items(spark, rows)
    expected = {doc_id: (doc_id, False, 0, 0, 0) for doc_id in EDGE_CASE_TEXTS}
    assert collect_by_id(
        flag_contaminated_documents(documents_df, benchmark_df)
    ) == expected | {LONG: (LONG, True, 2, 0, 20)}
    clean_df = drop_contaminated_documents(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns and collect_by_id(
        clean_df
    ).keys() == EDGE_CASE_TEXTS.keys() - {LONG}
