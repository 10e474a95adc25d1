"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Documents and items are split into n-grams, both verbatim and as templates in which typed
placeholders replace numbers, names and units. The n-grams are joined on their hashes. A template
match only counts if its slots are substituted consistently, as in a reparameterised question.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    length,
    lit,
    sort_array,
    xxhash64,
)

from stafftally.llm.arrays import lengths_to_offsets
from stafftally.llm.key_filter import KeyFilter
from stafftally.llm.tables import (
    stage,
    stage_with_metrics,
    get_document_texts,
    exclude_doc_ids,
)
from stafftally.llm.tasks import (
    map_partitions,
    map_rows,
    to_binary_array,
    slice_text_batches,
)
from stafftally.llm.words import Tokens, split_terms
from stafftally.operators.relational import lookup_join

LITERAL, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen"""
# Units of length, mass, volume, time, currency, etc. Each also matches with a plural "s".
UNIT_WORDS = """mm cm km millimeter centimeter meter kilometer millimetre centimetre metre
    kilometre inch inches foot feet ft yard mile mph mg kg gram kilogram ton tonne ounce oz pound
    lb ml liter litre pint quart gallon cup second minute hour day week month year cent dollar
    euro yen rupee usd eur gbp percent degree watt volt joule calorie byte kb mb gb"""
# Symbols treated as units only when they immediately follow a number.
UNIT_SYMBOLS = "m g l s h min"
# Common sentence-initial words, which are not treated as names when capitalised.
SENTENCE_OPENERS = """a after all an and as at before but by calculate compute each every find for
    from given he her his how i if in is it its let of on she so suppose that the their then there
    these they this to we what when where which while who why with you"""


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item."""

    window_terms: int = 8
    min_literals: int = 4  # template n-grams with fewer literal terms are too generic
    min_terms: int = (
        13  # matched terms needed to flag a document; shorter items must match in full
    )
    min_item_terms: int = 5  # shorter items would match by chance


def _hash_terms(words: list[str]) -> np.ndarray:
    return split_terms(pa.array([" ".join(words)]))[0].hashes()


_NUMBER_HASHES = _hash_terms(NUMBER_WORDS.split())
_UNIT_HASHES = _hash_terms(
    [unit + suffix for unit in UNIT_WORDS.split() for suffix in ("", "s")]
)
_UNIT_SYMBOL_HASHES = _hash_terms(UNIT_SYMBOLS.split())
_SENTENCE_OPENER_HASHES = _hash_terms(SENTENCE_OPENERS.split())
# Lookup table on the low 16 bits of the number and unit hashes, to rule out most terms quickly.
_NUMBER_OR_UNIT_PREFILTER = np.isin(
    np.arange(1 << 16), np.concatenate([_NUMBER_HASHES, _UNIT_HASHES]).astype(np.uint16)
)


def classify_slots(
    terms: Tokens, hashes: np.ndarray, is_capitalised: np.ndarray
) -> np.ndarray:
    """Classify each term as a LITERAL or as a NUMBER, NAME or UNIT slot."""
    kinds = np.full(len(hashes), LITERAL, np.uint8)

    def filter_by_vocab(positions: np.ndarray, vocab_hashes: np.ndarray) -> np.ndarray:
        return positions[np.isin(hashes[positions], vocab_hashes)]

    kinds[is_capitalised] = NAME
    kinds[filter_by_vocab(np.flatnonzero(is_capitalised), _SENTENCE_OPENER_HASHES)] = (
        LITERAL
    )
    candidates = np.flatnonzero(
        _NUMBER_OR_UNIT_PREFILTER.take(hashes.astype(np.uint16))
    )
    kinds[filter_by_vocab(candidates, _UNIT_HASHES)] = UNIT
    kinds[filter_by_vocab(candidates, _NUMBER_HASHES)] = NUMBER
    first_chars = terms.units[terms.starts]
    kinds[(first_chars >= ord("0")) & (first_chars <= ord("9"))] = NUMBER
    after_number = np.setdiff1d(np.flatnonzero(kinds == NUMBER) + 1, terms.bounds)
    kinds[filter_by_vocab(after_number, _UNIT_SYMBOL_HASHES)] = UNIT
    return kinds


def _build_ngram_windows(
    texts_df: DataFrame,
    widths: Sequence[int],
    config: MatchConfig,
    key_filter: KeyFilter | None = None,
) -> DataFrame:
    """Return each n-gram's hash (`key`), position (`place`), terms, kinds and text `size` in terms.

    Literal n-grams are generated for all `widths`. Templates are generated only at the full width,
    because shorter ones are too generic.
    """

    def extract_ngrams(batch: pa.RecordBatch):
        terms, is_capitalised = split_terms(batch["text"])
        hashes = terms.hashes()
        term_counts = np.diff(terms.bounds)
        kinds = classify_slots(terms, hashes, is_capitalised)
        for width in widths:
            starts, keys = terms.grams(hashes, width)
            if width == config.window_terms:
                _, template_keys = terms.grams(
                    np.where(kinds == LITERAL, hashes, kinds), width
                )
                literal_prefix_sums = lengths_to_offsets(kinds == LITERAL)
                literal_counts = (
                    literal_prefix_sums[starts + width] - literal_prefix_sums[starts]
                )
                is_template = (literal_counts >= config.min_literals) & (
                    literal_counts < width
                )
                starts = np.concatenate([starts, starts[is_template]])
                keys = np.concatenate([keys, template_keys[is_template]])
            if key_filter:
                is_candidate = key_filter.passes(keys)
                starts = starts[is_candidate]
                keys = keys[is_candidate]
            row_idx = np.searchsorted(terms.bounds, starts, "right") - 1
            term_idx = (starts[:, None] + np.arange(width)).ravel()
            ngram_idx = np.arange(len(keys) + 1)
            binary_cols = to_binary_array(
                hashes[term_idx], ngram_idx * width
            ), to_binary_array(kinds[term_idx], ngram_idx * width)
            positions = starts - terms.bounds[row_idx]
            yield batch[0].take(row_idx), term_counts[row_idx], keys.view(
                np.int64
            ), positions, *binary_cols

    def extract_partition_ngrams(batches):
        for batch in slice_text_batches(batches):
            yield from extract_ngrams(batch)

    schema = "id long, size int, key long, place int, terms binary, kinds binary"
    return map_partitions(texts_df, extract_partition_ngrams, schema)


def _build_item_windows(
    items_df: DataFrame, config: MatchConfig
) -> tuple[DataFrame, list[int]]:
    """Return item n-grams and the widths present. Items shorter than a window yield one n-gram."""
    full_width = config.window_terms
    widths = range(min(config.min_item_terms, full_width), full_width + 1)
    ngrams_df = _build_ngram_windows(items_df, widths, config).filter(
        f"length(kinds) = least(size, {full_width})"
    )
    ngrams_df, width_counts = stage_with_metrics(
        ngrams_df.toDF("item", "size", "key", "item_place", "asked", "kinds"),
        "item-windows",
        **{str(width): count_if(length("kinds") == width) for width in widths},
    )
    return ngrams_df, [width for width in widths if width_counts[str(width)]]


def _split_occurrences(hits: list[dict], min_gap: int) -> Iterator[list[dict]]:
    """Split an item's hits, sorted by `shift`, into occurrences at gaps of at least `min_gap`."""
    start = 0
    for end in range(1, len(hits) + 1):
        if end == len(hits) or hits[end]["shift"] - hits[end - 1]["shift"] >= min_gap:
            yield hits[start:end]
            start = end


def _align_terms(hits: list[dict]) -> dict[int, tuple[int, int, int]]:
    """Map item positions to (kind, item term, document term), preferring the most common shift."""
    hits_by_shift = defaultdict(list)
    for hit in hits:
        hits_by_shift[hit["shift"]].append(hit)
    alignment = {}
    for shift_hits in sorted(hits_by_shift.values(), key=len):
        for hit in shift_hits:
            item_hashes = memoryview(hit["asked"]).cast("Q")
            doc_hashes = memoryview(hit["found"]).cast("Q")
            alignment.update(
                enumerate(zip(hit["kinds"], item_hashes, doc_hashes), hit["item_place"])
            )
    return alignment


def _has_consistent_substitutions(aligned_terms: set[tuple[int, int, int]]) -> bool:
    """Check that each value always has the same replacement and distinct names stay distinct."""
    doc_names = [doc_term for kind, _, doc_term in aligned_terms if kind == NAME]
    item_values = {(kind, item_term) for kind, item_term, _ in aligned_terms}
    return len(item_values) == len(aligned_terms) and len(set(doc_names)) == len(
        doc_names
    )


def _match_benchmark_items(
    texts_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    def verify_match(doc_id: int, item_hash: int, n_item_terms: int, hits: list[dict]):
        scores = []
        for occurrence in _split_occurrences(hits, config.window_terms):
            exact_hits = [hit for hit in occurrence if hit["asked"] == hit["found"]]
            for alignment in _align_terms(occurrence), _align_terms(exact_hits):
                if _has_consistent_substitutions(set(alignment.values())):
                    n_changed = sum(
                        item_term != doc_term
                        for _, item_term, doc_term in alignment.values()
                    )
                    scores.append((len(alignment), n_changed))
        n_matched, n_changed = max(scores, key=lambda score: (score[0], -score[1]))
        if n_matched >= min(config.min_terms, n_item_terms):
            yield doc_id, item_hash, n_item_terms, n_matched, n_changed

    items_df = (
        benchmark_df.filter("text IS NOT NULL").select("item_id", "text").distinct()
    )
    items_df = items_df.withColumn("item", xxhash64("text"))
    item_ngrams_df, widths = _build_item_windows(
        items_df.select("item", "text").distinct(), config
    )
    doc_ngrams_df = _build_ngram_windows(
        texts_df, widths, config, KeyFilter.of(item_ngrams_df, "key")
    )
    doc_ngrams_df = doc_ngrams_df.selectExpr(
        "id AS doc_id", "key", "place", "terms AS found"
    )
    hit_struct = expr(
        "struct(place - item_place AS shift, item_place, kinds, asked, found)"
    )
    hits_df = (
        lookup_join(
            stage(doc_ngrams_df, "document-windows"), item_ngrams_df, ["key"], "inner"
        )
        .groupBy("doc_id", "item", "size")
        .agg(sort_array(collect_list(hit_struct)))
    )
    schema = (
        "doc_id long, item long, item_terms int, matched_terms int, changed_slots int"
    )
    matches_df = lookup_join(
        map_rows(hits_df, verify_match, schema),
        items_df.drop("text"),
        ["item"],
        "inner",
    )
    return matches_df.select(
        "doc_id", "item_id", "item_terms", "matched_terms", "changed_slots"
    )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair, for its most complete match.

    The columns are `doc_id`, `item_id`, `item_terms`, `matched_terms` and `changed_slots`, which
    is 0 for a verbatim copy. Matching ignores case, whitespace and punctuation.

    Items shorter than a window must appear in full and unchanged. Null texts, null items and items
    with fewer than `min_item_terms` terms never match. Items are deduplicated, and those with a
    null ID can still match. Documents with a null ID are dropped, the rest are deduplicated by ID,
    and other columns are ignored.
    """
    return _match_benchmark_items(
        get_document_texts(documents_df), benchmark_df, config
    )


def flag_contaminated_documents(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Aggregate `find_contamination` results to one row per document, including clean documents."""
    texts_df = get_document_texts(documents_df)
    matches_df = texts_df.select("doc_id").join(
        _match_benchmark_items(texts_df, benchmark_df, config), "doc_id", "left"
    )
    return matches_df.groupBy("doc_id").agg(
        (count("matched_terms") > 0).alias("contaminated"),
        count("matched_terms").alias("n_items"),
        count_if(col("changed_slots") > 0).alias("n_reparameterised"),
        coalesce(F.sum("matched_terms"), lit(0)).alias("matched_terms"),
    )


def drop_contaminated_documents(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop documents matched by `find_contamination`, preserving all columns."""
    return exclude_doc_ids(
        documents_df, find_contamination(documents_df, benchmark_df, config)
    )
