import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stafftally.llm.components import find_connected_components
from stafftally.llm.key_filter import KeyFilter
from stafftally.llm.tables import get_document_texts, exclude_doc_ids
from stafftally.llm.tasks import slice_text_batches
from stafftally.llm.words import split_terms, split_words, word_strings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TWIN,
    collect_by_id,
    make_edge_case_corpus,
)

TEXTS = st.lists(st.text("abAé \t\n\x0b\x1c \x00𝔘", max_size=40), max_size=6)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    array = pa.array(["cut off", *texts], pa.string()).slice(1)
    strings, offsets = word_strings(array)
    assert pa.ListArray.from_arrays(offsets, strings).to_pylist() == expected
    lowercased = [word.replace("A", "a") for word in strings.to_pylist()]
    hashes = split_words(array).hashes().tolist()
    assert (
        len(set(zip(lowercased, hashes, strict=True)))
        == len(set(lowercased))
        == len(set(hashes))
    )


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    variants = ["a" * i + "b" + "a" * (39 - i) for i in range(40)] + [
        "a" * 40,
        "a" * 41,
    ]
    assert len(set(split_words(pa.array(variants)).hashes())) == len(variants)


def test_split_terms_uses_code_point_offsets_and_keeps_numbers_intact():
    text = "𝔘x Éa, “3.50” éA 1,200. 7"
    terms, is_capitalized = split_terms(pa.array(["", text]))
    spans = zip(terms.starts - terms.origins[1], terms.ends - terms.origins[1])
    assert [text[start:end] for start, end in spans] == [
        "𝔘x",
        "Éa",
        "3.50",
        "éA",
        "1,200",
        "7",
    ]
    assert np.flatnonzero(is_capitalized).tolist() == [1]
    assert terms.hashes()[1] == terms.hashes()[3]


@given(TEXTS, st.integers(1, 50))
def test_batch_slicing_keeps_texts_intact(texts, size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [
        t
        for part in slice_text_batches([batch], size)
        for t in part["text"].to_pylist()
    ] == texts


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)
    keys_df = spark.createDataFrame(
        [(key,) for key in hashes[:1000].tolist()], "key long"
    )
    matched_indices = KeyFilter.of(keys_df, "key").passes(hashes.view(np.uint64))
    assert (
        matched_indices[:1000].tolist() == list(range(1000))
        and len(matched_indices) < 1005
    )


def test_join_filter_bitmap_uses_at_most_16_bytes_per_key(spark, monkeypatch):
    bitmap_sizes = []
    original_condition = KeyFilter.condition

    def spy_condition(key_filter, *args):
        bitmap_sizes.append(key_filter.bits.nbytes)
        return original_condition(key_filter, *args)

    monkeypatch.setattr(KeyFilter, "condition", spy_condition)
    docs_df = spark.range(60_000).toDF("doc_id")
    remaining_df = exclude_doc_ids(docs_df, docs_df.filter("doc_id % 3 = 0"))
    assert sorted(collect_by_id(remaining_df)) == [
        doc_id for doc_id in range(60_000) if doc_id % 3
    ]
    assert 0 < max(bitmap_sizes) <= 16 * 20_000


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_match_in_single_task_and_distributed_modes(
    spark, links_per_task
):
    nodes = random.Random(0).sample(range(-100, 100), 60)
    chains = nodes[:45], nodes[45:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components_df = find_connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), "least", links_per_task
    )
    assert collect_by_id(components_df, "least") == {
        node: min(chain) for chain in chains for node in chain
    }


def test_each_doc_id_resolves_to_one_document(spark):
    docs_df = make_edge_case_corpus(spark)
    assert collect_by_id(get_document_texts(docs_df), "text") == {
        i: text or "" for i, text in EDGE_CASE_TEXTS.items()
    }
    remaining_df = exclude_doc_ids(
        docs_df, spark.createDataFrame([(TWIN,), (TWIN,)], "doc_id long")
    )
    assert remaining_df.columns == docs_df.columns
    assert collect_by_id(remaining_df, "text") == {
        i: text for i, text in EDGE_CASE_TEXTS.items() if i != TWIN
    }
