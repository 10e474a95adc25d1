import random
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from stafftally.llm.line_chunks import (
    drop_repeated_chunks,
    split_line_chunks,
    remove_repeated_chunks,
)
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    OTHER_TWIN,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    make_text,
)


def make_spliced_texts(num_texts: int) -> list[str]:
    rng = random.Random(0)
    lines = [*make_text(300, 0, 3).split("\n"), "", " ", "\r", "", "", ""]
    starts_per_text = (
        [rng.randrange(len(lines)) for _ in range(3)] for _ in range(num_texts)
    )
    return [
        "\n".join(line for start in starts for line in lines[start : start + 12])
        for starts in starts_per_text
    ]


def find_repeated_lines(texts: list[str]) -> set[tuple[int, int]]:
    """Return (doc_id, line index) for each line of a multiline block that also occurs earlier.

    Blocks can be of any length but must start and end with a non-blank line.
    """
    first_seen, repeated_lines = {}, set()
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        for first, last in combinations(
            [line_no for line_no, line in enumerate(lines) if line.strip()], 2
        ):
            block = tuple(lines[first : last + 1])
            if first_seen.setdefault(block, (doc_id, last)) < (doc_id, first):
                repeated_lines |= {
                    (doc_id, line_no) for line_no in range(first, last + 1)
                }
    return repeated_lines


def remove_lines(texts: list[str], lines_to_remove: set[tuple[int, int]]) -> dict:
    return {
        i: "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (i, line_no) not in lines_to_remove
        )
        for i, text in enumerate(texts)
    }


def find_duplicate_chunk_lines(documents_df) -> set[tuple[int, int]]:
    seen = set()
    duplicate_lines = set()
    chunks = collect_sorted(split_line_chunks(documents_df, overlapping=True))
    for doc_id, start, num_lines, chunk in sorted(set(chunks)):
        if sum(bool(line.strip()) for line in chunk.split("\n")) >= 2 and chunk in seen:
            duplicate_lines |= {
                (doc_id, line_no) for line_no in range(start, start + num_lines)
            }
        seen.add(chunk)
    return duplicate_lines


def test_chunks_cover_each_text_and_have_at_least_two_lines(spark):
    texts = [*make_spliced_texts(20), "", "one line", "\n"]
    chunks = collect_sorted(split_line_chunks(make_corpus(spark, texts)))
    for doc_id, text in enumerate(texts):
        doc_chunks = [row for row in chunks if row[0] == doc_id]
        assert "\n".join(chunk for *_, chunk in doc_chunks) == text
        assert all(
            num_lines >= min(2, text.count("\n") + 1)
            for _, _, num_lines, _ in doc_chunks
        )


def test_removes_duplicate_block_at_any_offset(spark):
    block = make_text(1000, 0)
    contexts = [
        (make_text(10 * offset, offset), make_text(30, 100 + offset))
        for offset in range(1, 9)
    ]
    texts = [f"{prefix}\n{block}\n{suffix}" for prefix, suffix in contexts]
    cleaned = collect_by_id(remove_repeated_chunks(make_corpus(spark, texts)))
    assert cleaned[0] == (0, texts[0], 0, 0)
    for doc_id, (prefix, suffix) in list(enumerate(contexts))[1:]:
        assert cleaned[doc_id].removed_lines >= 85
        assert cleaned[doc_id].text.startswith(prefix) and cleaned[
            doc_id
        ].text.endswith(suffix)


def test_fully_removes_short_duplicate_blocks_in_any_context(spark):
    blocks = [
        make_text(10 * num_lines, num_lines)
        for num_lines in range(1, 9)
        for _ in range(6)
    ]
    texts = [
        f"{make_text(20, 100 + i)}\n{block}\n{make_text(30, 200 + i)}"
        for i, block in enumerate(blocks)
    ]
    cleaned = collect_by_id(remove_repeated_chunks(make_corpus(spark, texts)))
    expected = remove_lines(texts, find_repeated_lines(texts))
    assert {doc_id: row.text for doc_id, row in cleaned.items()} == expected
    counts = sorted(row[2:] for row in cleaned.values() if row.removed_lines)
    assert counts == [(1, num_lines) for num_lines in range(2, 9) for _ in range(5)]


def test_detects_duplicates_across_blank_lines_and_ignores_self_overlap(spark):
    padded_text = "\n\na\n\n\nb\n\n"
    texts = [padded_text, padded_text, "x\na\n\n\nb\ny", "c\nc\nc", "d\nd\nd\nd\nd"]
    cleaned = collect_by_id(remove_repeated_chunks(make_corpus(spark, texts)), "text")
    assert cleaned == dict(enumerate([padded_text, "", "x\ny", "c\nc\nc", "d\nd"]))


def test_deduplication_is_exact_when_all_chunk_hashes_collide(spark, monkeypatch):
    texts = make_spliced_texts(40)
    documents_df = make_corpus(spark, texts)
    expected = remove_lines(
        texts, find_repeated_lines(texts) | find_duplicate_chunk_lines(documents_df)
    )
    assert collect_by_id(remove_repeated_chunks(documents_df), "text") == expected
    monkeypatch.setattr(F, "xxhash64", lambda column: length(column) * 0)
    assert collect_by_id(remove_repeated_chunks(documents_df), "text") == expected


def test_handles_edge_case_rows(spark):
    documents_df = make_edge_case_corpus(spark)
    assert collect_by_id(
        remove_repeated_chunks(documents_df), "text"
    ) == EDGE_CASE_TEXTS | {OTHER_TWIN: ""}
    deduplicated_df = drop_repeated_chunks(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_by_id(deduplicated_df, "removed") == {
        i: "extra" for i in EDGE_CASE_TEXTS if i != OTHER_TWIN
    }
