"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, 2016).

The protected entities are the identifiers in the corpus. Masking them is not enough, since a
term that mostly co-occurs with an entity can re-identify it. A term's disclosure risk is its
pointwise mutual information (PMI) with the entity, estimated from corpus-wide document frequencies.
A term that discloses nearly all of the entity's information content is generalised to a prefix,
or is removed if the prefix is also revealing.
"""

from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    log2,
    sort_array,
    struct,
    xxhash64,
)

from stafftally.llm.arrays import lengths_to_offsets, changes, distinct, hash_spans
from stafftally.llm.identifiers import (
    IDENTIFIER_KINDS,
    PII_PREFILTER_PATTERN,
    normalize_identifier,
    find_identifiers,
)
from stafftally.llm.key_filter import KeyFilter
from stafftally.llm.tables import prefiltered_join, stage, get_document_texts
from stafftally.llm.tasks import (
    to_list_array,
    map_partitions,
    map_rows,
    map_texts,
    slice_text_batches,
)
from stafftally.llm.words import Tokens, split_terms
from stafftally.operators.relational import lookup_join

REVEALING_KIND = "revealing"

# A task flushes its partial counts once it holds more than this many distinct terms.
_TERMS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class DisclosureConfig:
    """Settings for detecting and generalising terms that reveal an entity."""

    threshold: float = (
        0.95  # minimum PMI, as a fraction of the entity's information content
    )
    min_documents: int = 2  # co-occurrence in fewer documents is treated as chance
    general_length: int = 3  # prefix length of a generalised term, in characters
    everywhere: bool = (
        True  # if false, documents without any identifier keep revealing terms
    )


def _hash_terms(texts: pa.Array, config: DisclosureConfig) -> tuple[Tokens, np.ndarray]:
    """Return the terms and a matrix with one (term hash, prefix hash) row per term."""
    terms, _ = split_terms(texts)
    prefix_ends = np.minimum(terms.ends, terms.starts + config.general_length)
    return terms, np.stack(
        [terms.hashes(), ~hash_spans(terms.units, terms.starts, prefix_ends)], 1
    )


def _find_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return the span and hashed `entity` of each identifier."""

    def iter_mentions(batch: pa.RecordBatch):
        for doc_id, text in zip(*batch.to_pydict().values()):
            for kind, start, end in find_identifiers(text):
                yield doc_id, kind, start, end, normalize_identifier(
                    kind, text[start:end]
                )

    def scan_partition(batches):
        for batch in slice_text_batches(batches):
            batch = batch.filter(
                pc.match_substring_regex(batch["text"], PII_PREFILTER_PATTERN)
            )
            if mentions := list(iter_mentions(batch)):
                yield list(zip(*mentions))

    schema = "doc_id long, kind string, start long, end long, entity string"
    return map_partitions(texts, scan_partition, schema).withColumn(
        "entity", xxhash64("kind", "entity")
    )


def _extract_document_terms(texts: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Return each document's distinct term and prefix hashes as `term`, along with its `limit`."""

    def extract_terms(batch: pa.RecordBatch):
        terms, hashes = _hash_terms(batch["text"], config)
        doc_hashes = [
            distinct(hashes[start:end].ravel()) for start, end in pairwise(terms.bounds)
        ]
        term_lists = to_list_array(
            np.concatenate(doc_hashes).view(np.int64),
            lengths_to_offsets([len(h) for h in doc_hashes]),
        )
        return batch["doc_id"], batch["limit"], term_lists

    doc_terms = map_texts(
        texts, extract_terms, "doc_id long, limit long, terms array<long>"
    )
    return stage(doc_terms, "document-terms").select(
        "doc_id", "limit", explode("terms").alias("term")
    )


def _compute_document_frequencies(
    texts: DataFrame, term_filter: KeyFilter, config: DisclosureConfig
) -> DataFrame:
    """Compute the corpus-wide document frequency of each `term` that passes `term_filter`."""

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        terms, hashes = _hash_terms(batch["text"], config)
        indices = term_filter.passes(hashes.ravel())
        encoded = pa.array(hashes.ravel()[indices].view(np.int64)).dictionary_encode()
        term_doc_pairs = (
            encoded.indices.to_numpy() * np.int64(len(batch))
            + terms.owners()[indices // 2]
        )
        doc_counts = np.bincount(distinct(term_doc_pairs) // len(batch))
        return pa.table({"term": encoded.dictionary, "n": doc_counts})

    def count_partition(batches):
        buffer = []
        for batch_counts in batched(map(count_batch, slice_text_batches(batches)), 32):
            grouped = pa.concat_tables([*buffer, *batch_counts]).group_by(
                "term", use_threads=False
            )
            buffer = [grouped.aggregate([("n", "sum")]).rename_columns(["term", "n"])]
            if len(buffer[0]) > _TERMS_PER_TASK:
                yield buffer.pop().columns
        yield from (table.columns for table in buffer)

    partial_counts = map_partitions(texts, count_partition, "term long, documents long")
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))


def _find_revealing_terms(
    texts: DataFrame, mentions: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Find the term and prefix hashes whose PMI with any entity meets the disclosure threshold.

    Co-occurrence is bounded by the entity's document count, so a term in more than `limit`
    documents cannot reach the threshold. Such terms are dropped before pairs are counted.
    """
    info_content = log2(lit(texts.count()) / col("with_entity"))
    max_doc_freq = ceil(
        col("with_entity") * F.pow(2.0, (1 - config.threshold) * info_content)
    )
    entity_docs = mentions.select("entity", "doc_id").distinct()
    entities = entity_docs.groupBy("entity").agg(count("*").alias("with_entity"))
    entities = entities.filter(col("with_entity") >= config.min_documents)
    entity_docs = lookup_join(
        entity_docs, entities.withColumn("limit", max_doc_freq), ["entity"], "inner"
    )
    entity_docs = stage(entity_docs, "entity-documents")
    limits = entity_docs.groupBy("doc_id").agg(F.max("limit").alias("limit"))
    terms = _extract_document_terms(
        prefiltered_join(texts, limits, "doc_id", "inner"), config
    )
    doc_freqs = _compute_document_frequencies(
        texts, KeyFilter.of(terms, "term"), config
    )
    is_candidate = col("with_term").between(config.min_documents, col("limit"))
    terms = (
        lookup_join(terms, doc_freqs, ["term"], "inner")
        .filter(is_candidate)
        .drop("limit")
    )
    cooccurrences = (
        lookup_join(terms, entity_docs, ["doc_id"], "inner")
        .filter(is_candidate)
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(count("*").alias("with_both"))
        .filter(col("with_both") >= config.min_documents)
    )
    pmi = info_content + log2(col("with_both") / col("with_term"))
    is_revealing = (pmi > 0) & (pmi >= config.threshold * info_content)
    return cooccurrences.filter(is_revealing).select("term").distinct()


def _filter_unmasked_terms(
    texts: pa.Array, terms: Tokens, indices: np.ndarray
) -> np.ndarray:
    """Filter `indices` to the terms that are not fully covered by an identifier span."""
    mask_ends = np.zeros(len(terms.units), np.int64)
    for row in distinct(np.searchsorted(terms.bounds, indices, "right") - 1):
        for _, start, end in find_identifiers(texts[row].as_py()):
            offset = terms.origins[row] + start
            mask_ends[offset] = max(mask_ends[offset], terms.origins[row] + end)
    return indices[
        np.maximum.accumulate(mask_ends)[terms.starts[indices]] < terms.ends[indices]
    ]


def _find_term_spans(
    texts: DataFrame, revealing_terms: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Find every occurrence of a revealing term that is not part of an identifier."""
    term_filter = KeyFilter.of(revealing_terms, "term")

    def find_candidate_spans(batch: pa.RecordBatch):
        terms, hashes = _hash_terms(batch["text"], config)
        indices = _filter_unmasked_terms(
            batch["text"], terms, term_filter.passes(hashes[:, 0])
        )
        rows = np.searchsorted(terms.bounds, indices, "right") - 1
        starts, ends = (
            offsets[indices] - terms.origins[rows]
            for offsets in (terms.starts, terms.ends)
        )
        text_by_row = {row: batch["text"][row].as_py() for row in rows[changes(rows)]}
        prefixes = [
            text_by_row[row][start : start + config.general_length]
            for row, start in zip(rows, starts)
        ]
        return (
            batch["doc_id"].take(rows),
            starts,
            ends,
            *hashes[indices].view(np.int64).T,
            prefixes,
        )

    schema = "doc_id long, start long, end long, term long, general long, kept string"
    spans = lookup_join(
        map_texts(texts, find_candidate_spans, schema),
        revealing_terms,
        ["term"],
        "left_semi",
    )
    spans = lookup_join(
        spans,
        revealing_terms.selectExpr("term AS general", "true AS tells"),
        ["general"],
    )
    is_safe_prefix = "tells IS NULL AND length(kept) < end - start"
    replacement = f"if({is_safe_prefix}, kept || '*', '[REMOVED]') AS replacement"
    return spans.selectExpr(
        "doc_id", f"'{REVEALING_KIND}' AS kind", "start", "end", replacement
    )


def find_private_spans(
    documents: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return one row per span to redact: `doc_id`, `kind`, `start`, `end` and `replacement`.

    Offsets are in code points, and `end` is exclusive. `kind` is the identifier kind, or
    'revealing' for a term. Spans of different kinds may overlap. Disclosure is estimated on all
    documents, and by default all are searched for revealing terms, even those with no identifier.

    Null and empty texts have no spans. Rows without an id are dropped, ids are deduplicated
    and other columns are ignored.
    """
    texts = get_document_texts(documents)
    mentions = stage(_find_entity_mentions(texts), "mentions")
    revealing_terms = stage(
        _find_revealing_terms(texts, mentions, config), "revealing-terms"
    )
    placeholder = "concat('[', upper(kind), ']') AS replacement"
    identifier_spans = mentions.selectExpr(
        "doc_id", "kind", "start", "end", placeholder
    )
    if not config.everywhere:
        texts = prefiltered_join(
            texts, mentions.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    return identifier_spans.union(_find_term_spans(texts, revealing_terms, config))


def collect_sorted_spans() -> Column:
    """Return an aggregate that collects spans by start, then by kind in `IDENTIFIER_KINDS` order."""
    precedence = array_position(
        lit([*IDENTIFIER_KINDS, REVEALING_KIND]), col("kind")
    ).alias("precedence")
    return sort_array(
        collect_list(struct("start", precedence, "end", "kind", "replacement"))
    )


def redact_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return `doc_id` and redacted `text`. Overlapping spans merge, using the first replacement."""

    def redact_text(doc_id: int, text: str, doc_spans: list[dict] | None):
        parts, cursor = [], 0
        for span in doc_spans or []:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], span["replacement"]]
            cursor = max(cursor, span["end"])
        yield doc_id, "".join([*parts, text[cursor:]])

    spans_by_doc = spans.groupBy("doc_id").agg(collect_sorted_spans().alias("spans"))
    joined = prefiltered_join(
        get_document_texts(documents), spans_by_doc, "doc_id", "left"
    )
    return map_rows(joined, redact_text, "doc_id long, text string")
