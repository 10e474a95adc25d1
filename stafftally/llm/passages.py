"""Finds and removes passages that are exact or near duplicates of text in an earlier document.

Every short word n-gram is a seed. The seeds that two documents share are chained, and each chain
is aligned at the word level.

Common phrases and duplicates produce far more document pairs than there are words. Each document
is therefore first aligned with the earliest documents containing its seeds, and then only with
those that could still be the earliest source of one of its words. The result is equivalent to
aligning all pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    collect_set,
    concat,
    count,
    length,
    lit,
    sort_array,
    struct,
)

from stafftally.llm.chaining import forget_extensions
from stafftally.llm.passage_search import Repeats, decoded_words, shared_passages
from stafftally.llm.seed_pairs import SourceSearch, earliest_holders
from stafftally.llm.seed_runs import shared_regions
from stafftally.llm.tables import (
    default_settings,
    build_key_prefilter,
    split_and_join,
    stage,
    stage_with_metrics,
    get_document_texts,
)
from stafftally.llm.tasks import (
    map_rows,
    map_texts,
    to_binary_array,
    repartition_for_compute,
)
from stafftally.llm.words import split_words
from stafftally.operators.relational import lookup_join

_PASSAGE_SCHEMA = "doc_id long, source_id long, start int, end int, source_start int, source_end int, edits int"
# Off-heap buffers double in size until a batch fits, and no step benefits from larger batches.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}


def _encode_words(texts: DataFrame, min_words: int) -> DataFrame:
    """Encode words as the low and high halves of 32-bit hashes, dropping texts below `min_words`."""

    def encode_batch(batch: pa.RecordBatch):
        words = split_words(batch["text"])
        hashes = words.hashes()
        hash_halves = (
            to_binary_array(half.astype(np.uint16), words.bounds)
            for half in (hashes, hashes >> 16)
        )
        return batch["doc_id"], *hash_halves

    encoded = map_texts(texts, encode_batch, "doc_id long, lows binary, highs binary")
    return encoded.filter(length("lows") >= 2 * min_words)


def _align_document_pairs(
    pairs: DataFrame, encoded: DataFrame, config: Repeats
) -> DataFrame:
    """Find the shared passages of each (`doc_id`, `source_id`) pair, omitting some redundant ones."""
    # The join emits a document's pairs consecutively. Track each word's earliest source so far.
    current_doc_id, earliest_sources = None, None

    def align_pair(doc_id: int, source_id: int, *texts: bytes):
        nonlocal current_doc_id, earliest_sources
        words, source_words = map(decoded_words, texts)
        if doc_id != current_doc_id:
            current_doc_id, earliest_sources = doc_id, np.full(len(words), doc_id)
            forget_extensions()
        for passage in shared_passages(
            words, source_words, config, wanted=earliest_sources > source_id
        ):
            passage_sources = earliest_sources[passage.start : passage.end]
            if passage_sources.max() > source_id:
                np.minimum(passage_sources, source_id, out=passage_sources)
                yield doc_id, source_id, *passage

    sources = encoded.toDF("source_id", "source").filter(
        build_key_prefilter(pairs, "source_id")
    )
    texts = encoded.filter(build_key_prefilter(pairs, "doc_id"))
    joined = lookup_join(pairs, sources.hint("merge"), ["source_id"], "inner")
    joined = repartition_for_compute(joined, "doc_id").join(
        texts.hint("merge"), "doc_id"
    )
    joined = joined.select("doc_id", "source_id", "coded", "source")
    return stage(map_rows(joined, align_pair, _PASSAGE_SCHEMA), "alignments")


def _keep_earliest_passages(passages: DataFrame) -> DataFrame:
    """Keep passages with a word not covered by a passage from an earlier source or position."""

    def select_passages(doc_id: int, doc_passages: list[dict]):
        is_uncovered = np.ones(max(passage["end"] for passage in doc_passages), bool)
        for passage in doc_passages:
            if is_uncovered[passage["start"] : passage["end"]].any():
                is_uncovered[passage["start"] : passage["end"]] = False
                yield doc_id, *passage.values()

    sorted_passages = sort_array(collect_list(struct(*passages.columns[1:])))
    return map_rows(
        passages.groupBy("doc_id").agg(sorted_passages.alias("found")),
        select_passages,
        _PASSAGE_SCHEMA,
    )


def find_repeated_passages(
    documents: DataFrame, config: Repeats = Repeats()
) -> DataFrame:
    """Return one row per passage that also appears in a document with a smaller id.

    Words `start:end` of `doc_id` match `source_start:source_end` of `source_id` with `edits` edits.
    Words are split on ASCII whitespace, indexed from 0 and compared with A-Z lowercased.
    Passages may overlap, but each covers at least one word that those with a smaller `source_id`
    do not. Repeats within one document are not reported.

    Null, empty and short texts have no passages. Rows without an id are dropped, ids are
    deduplicated and other columns are ignored.
    """
    with default_settings(documents.sparkSession, _SMALL_BATCH_CONF):
        return _compute_repeated_passages(
            _encode_words(get_document_texts(documents), config.min_words), config
        )


def _compute_repeated_passages(hash_halves: DataFrame, config: Repeats) -> DataFrame:
    hash_halves, word_metrics = stage_with_metrics(
        hash_halves, "coded-words", words=F.sum(length("lows") / 2)
    )
    encoded = hash_halves.select("doc_id", concat("lows", "highs").alias("coded"))
    regions = shared_regions(encoded, word_metrics["words"] or 0, config)
    seen_pairs = stage(earliest_holders(regions, config), "pairs")
    passages = _align_document_pairs(seen_pairs, encoded, config)
    # Collisions in the 16-bit hashes may add false positives, but never drop a candidate.
    search = SourceSearch(
        hash_halves.selectExpr("doc_id", "lows AS coded"), regions, passages, config
    )
    for search_round in search.turns:
        pairs = search.candidates(search_round, passages).join(
            seen_pairs.hint("merge"), seen_pairs.columns, "left_anti"
        )
        pairs, pair_metrics = stage_with_metrics(pairs, "pairs", pairs=count("*"))
        if pair_metrics["pairs"]:
            seen_pairs = seen_pairs.union(pairs)
            passages = passages.union(_align_document_pairs(pairs, encoded, config))
    return stage(_keep_earliest_passages(passages), "passages")


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove passages, returning each document's `doc_id`, `text`, `removed_words`, `source_ids`.

    Each word is removed along with its trailing whitespace; all other text is unchanged. Null
    texts become empty strings.
    """

    def remove_spans(batch: pa.RecordBatch):
        texts = batch["text"].to_pylist()
        removed_counts = np.zeros(len(batch), np.int64)
        rows_with_spans = np.flatnonzero(batch["spans"].is_valid())
        words = split_words(batch["text"].take(rows_with_spans), lower_case=False)
        for i, row in enumerate(rows_with_spans.tolist()):
            starts = words.starts[words.bounds[i] : words.bounds[i + 1]]
            # The first entry covers any leading whitespace.
            keep_words = np.ones(len(starts) + 1, bool)
            for start, end in batch["spans"][row].as_py():
                keep_words[start + 1 : end + 1] = False
            text_start = words.origins[i]
            text_end = words.origins[i + 1] - 1
            keep_bytes = np.repeat(
                keep_words, np.diff(starts, prepend=text_start, append=text_end)
            )
            texts[row] = words.units[text_start:text_end][keep_bytes].tobytes().decode()
            removed_counts[row] = np.count_nonzero(~keep_words)
        return batch["doc_id"], texts, removed_counts, batch["source_ids"]

    spans_by_doc = passages.groupBy("doc_id").agg(
        collect_set(array("start", "end")).alias("spans"),
        sort_array(collect_set("source_id")).alias("source_ids"),
    )
    joined, unmatched = split_and_join(
        get_document_texts(documents), spans_by_doc, "doc_id", "left"
    )
    joined = joined.withColumn("source_ids", coalesce("source_ids", array()))
    schema = "doc_id long, text string, removed_words long, source_ids array<long>"
    unmatched = unmatched.withColumns({"removed_words": lit(0), "source_ids": array()})
    return map_texts(joined, remove_spans, schema).unionByName(unmatched)
