"""PII detection and redaction tests. All addresses, numbers and names are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stafftally.llm.identifiers import PII_PREFILTER_PATTERN, find_identifiers
from stafftally.llm.privacy import DisclosureConfig, find_private_spans, redact_spans
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    words,
)


def luhn(match: str) -> bool:
    digits = re.sub(r"\D", "", match)[::-1]
    doubled = "".join(str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits))
    return 14 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(re.sub(r"\D", "", match)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    "a",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "1.2",
    "256",
    "0",
    "4111 1111 ",
    "é",
    "555",
]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert list(find_identifiers(text)) == reference_pii_spans(text)
    assert re.search(PII_PREFILTER_PATTERN, text) or not reference_pii_spans(text)


@pytest.mark.parametrize(
    "text",
    ["a" * 10**6 + "@", "9" * 10**6, "a@" * 10**5, "1.2.3." + "9" * 9999],
    ids=["word", "number", "at signs", "address"],
)
def test_scans_adversarial_input_in_linear_time(text):
    assert not list(find_identifiers(text))


@pytest.mark.parametrize(
    "everywhere, alone", [(False, "Zyxville"), (True, "[REMOVED]")]
)
def test_redacts_terms_according_to_disclosure_risk(spark, everywhere, alone):
    emails = ["ann@mail.example", "Ann@mail.example", "ann@mail.example"]
    texts = [f"𝔘 {email} the harpist of Zyxville" for email in emails]
    texts += [f"the harbour of 𝔘 {word}" for word in words(2000, 0)]
    texts += ["Zyxville alone", "+1 (555) 010-0199 once beside quokka"]
    docs_df = make_corpus(spark, texts)
    spans_df = find_private_spans(docs_df, DisclosureConfig(everywhere=everywhere))
    assert collect_sorted(spans_df.filter("doc_id = 0")) == [
        (0, "email", 2, 18, "[EMAIL]"),
        (0, "revealing", 23, 30, "har*"),
        (0, "revealing", 34, 42, "[REMOVED]"),
    ]
    expected = ["𝔘 [EMAIL] the har* of [REMOVED]"] * 3 + texts[3:-2]
    expected += [f"{alone} alone", "[PHONE] once beside quokka"]
    assert collect_by_id(redact_spans(docs_df, spans_df), "text") == dict(
        enumerate(expected)
    )


def test_detects_quasi_identifiers_in_documents_without_direct_identifiers(spark):
    texts = (
        ["ann@mail.example of Zyxville"] * 3
        + ["far from Zyxville"]
        + ["far from of"] * 2000
    )
    spans_df = find_private_spans(make_corpus(spark, texts))
    assert collect_sorted(spans_df.filter("doc_id >= 3")) == [
        (3, "revealing", 9, 17, "[REMOVED]")
    ]


def test_redacts_terms_regardless_of_distance_from_identifier(spark):
    filler = " ".join(words(40, 1))
    pii_texts = [f"Zyxville {filler} Quorra ann@mail.example"]
    pii_texts += [f"Zyxville Quorra {filler} ann@mail.example"] * 2
    docs_df = make_corpus(spark, pii_texts + [filler] * 200)
    expected = [f"[REMOVED] {filler} [REMOVED] [EMAIL]"]
    expected += [f"[REMOVED] [REMOVED] {filler} [EMAIL]"] * 2 + [filler] * 200
    redacted_df = redact_spans(docs_df, find_private_spans(docs_df))
    assert collect_by_id(redacted_df, "text") == dict(enumerate(expected))


def test_handles_edge_case_rows_and_overlapping_spans(spark):
    pii_suffix = " +4111111111111111@10.0.0.1, 10.0.0.2"
    docs_df = make_edge_case_corpus(spark).replace(
        EDGE_CASE_TEXTS[4], EDGE_CASE_TEXTS[4] + pii_suffix, "text"
    )
    expected = {doc_id: text or "" for doc_id, text in EDGE_CASE_TEXTS.items()}
    expected[4] += " [EMAIL], [IP]"
    spans_df = find_private_spans(docs_df)
    assert collect_sorted(spans_df, "kind") == [("card",), ("email",), ("ip",), ("ip",)]
    assert collect_by_id(redact_spans(docs_df, spans_df), "text") == expected
