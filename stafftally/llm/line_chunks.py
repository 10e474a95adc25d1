"""Deduplicates runs of lines using content-defined chunking. Everything runs in the JVM.

A rolling hash over the last few line hashes determines chunk boundaries. Boundaries therefore
depend only on nearby lines, and a block of lines is split the same way wherever it appears.

Short blocks and the edges of long ones fall between those boundaries, so overlapping chunks are
also matched: every run of `min_lines` non-blank lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    size,
    split,
    struct,
    xxhash64,
)

from stafftally.llm.tables import (
    id_and_text_columns,
    deduplicate_by_key,
    prefiltered_join,
    stage,
)
from stafftally.operators.relational import lookup_join

# Base and prime modulus of the polynomial rolling hash.
_HASH_BASE = 1_000_003
_HASH_MODULUS = 2_147_483_647


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunk boundaries and the minimum removable chunk size."""

    window_lines: int = 2  # rolling hash window size
    cut_every: int = 2  # average number of lines between candidate boundaries
    min_lines: int = 2  # chunks with fewer non-blank lines are never removed


def _chunk_boundary_columns(config: ChunkingConfig) -> dict[str, Column]:
    """Build the columns that derive `ends`, each chunk's exclusive end offset, from `lines`.

    A candidate boundary is accepted if it is at least `min_lines` after the previous candidate.
    """
    rolling_hash = "0L"
    for lag in reversed(range(config.window_lines)):
        rolling_hash = f"({rolling_hash} * {_HASH_BASE} + coalesce(get(hashes, i - {lag}), 0)) % {_HASH_MODULUS}"
    is_candidate = f"{rolling_hash} % {config.cut_every} = 0"
    has_min_gap = f"cut - coalesce(get(proposed, i - 1), 0) >= {config.min_lines}"
    steps = {
        "hashes": f"transform(lines, line -> pmod(xxhash64(line), {_HASH_MODULUS}))",
        "proposed": f"array_compact(transform(hashes, (hash, i) -> if({is_candidate}, i + 1, NULL)))",
        "cuts": f"filter(proposed, (cut, i) -> {has_min_gap})",
        "ends": f"filter(cuts, cut -> cut <= size(lines) - {config.min_lines})"
        " || array(size(lines))",
    }
    return {name: expr(step) for name, step in steps.items()}


def _overlapping_span_columns(config: ChunkingConfig) -> dict[str, Column]:
    """Build the columns that append every run of `min_lines` non-blank lines to `spans`.

    Each run is added on its own, with its leading blank lines, and with its trailing blank lines.
    """
    first = "filled[i]"
    stop = f"filled[i + {config.min_lines - 1}] + 1"
    padded_first = "coalesce(get(filled, i - 1) + 1, 0)"
    padded_stop = f"coalesce(get(filled, i + {config.min_lines}), size(lines))"
    bounds = (first, stop), (padded_first, stop), (first, padded_stop)
    runs = ", ".join(
        f"struct({start} AS first, {end} AS stop)" for start, end in bounds
    )
    starts = f"slice(filled, 1, greatest(size(filled) - {config.min_lines - 1}, 0))"
    steps = {
        "filled": r"array_compact(transform(lines, (line, i) -> if(line RLIKE r'\S', i, NULL)))",
        "spans": f"spans || flatten(transform({starts}, (at, i) -> array_distinct(array({runs}))))",
    }
    return {name: expr(step) for name, step in steps.items()}


def split_line_chunks(
    texts: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    overlapping: bool = False,
) -> DataFrame:
    """Return one row per chunk: `doc_id`, zero-based `first_line`, `n_lines` and `chunk`.

    Chunks are contiguous and disjoint unless `overlapping` is set, which may also emit duplicates.
    """
    starts = "slice(array(0) || ends, 1, size(ends))"
    spans = f"zip_with({starts}, ends, (first, stop) -> struct(first, stop))"
    if overlapping:
        # Shorter chunks are already covered by the overlapping runs, or too short to be removed.
        spans = f"filter({spans}, span -> span.stop - span.first > {config.min_lines})"
    steps = [*_chunk_boundary_columns(config).items(), ("spans", expr(spans))]
    steps += _overlapping_span_columns(config).items() if overlapping else []
    df = texts.select("doc_id", split("text", "\n").alias("lines"))
    for name, step in steps:
        # Explode a one-element array so Catalyst doesn't inline a step into the next step's lambda.
        df = df.withColumn(name, explode(array(step)))
    chunk = """struct(
        span.first AS first_line,
        span.stop - span.first AS n_lines,
        array_join(slice(lines, span.first + 1, span.stop - span.first), '\n') AS chunk)"""
    return df.selectExpr("doc_id", f"inline(transform(spans, span -> {chunk}))")


def _find_duplicate_chunks(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Find exact duplicates of earlier, non-overlapping chunks. Hashes only select candidates."""
    chunks = split_line_chunks(texts, config, overlapping=True).withColumn(
        "hash", xxhash64("chunk")
    )
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = prefiltered_join(chunks, duplicate_hashes, "hash", "left_semi")
    n_non_blank = size(F.filter(split("chunk", "\n"), lambda line: line.rlike(r"\S")))
    candidates = stage(candidates, "suspect-chunks").filter(
        n_non_blank >= config.min_lines
    )
    position = struct("doc_id", "first_line")
    originals = candidates.groupBy("hash", "chunk").agg(
        F.min(position).alias("original")
    )
    joined = lookup_join(candidates, originals, ["chunk", "hash"], "inner")
    is_after_original = (
        "doc_id > original.doc_id OR first_line >= original.first_line + n_lines"
    )
    return joined.filter(is_after_original).select("doc_id", "first_line", "n_lines")


def _deduplicate_chunks(documents: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return each cleaned document as a `row` struct, with counts of removed chunks and lines."""
    documents = deduplicate_by_key(documents)
    line_indices = expr("sequence(first_line, first_line + n_lines - 1)")
    n_blocks = expr(
        "bigint(size(array_except(removed, transform(removed, line -> line + 1))))"
    )
    removals = (
        _find_duplicate_chunks(documents.select(*id_and_text_columns()), config)
        .groupBy("doc_id")
        .agg(array_distinct(flatten(collect_list(line_indices))).alias("removed"))
        .withColumn("chunks", n_blocks)
    )
    df = documents.select("doc_id", struct("*").alias("row"))
    df = prefiltered_join(df, removals, "doc_id", "left")
    df = df.withColumn("lines", expr("explode(array(split(row.text, '\n')))"))
    remaining_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    text = expr(f"if(removed IS NULL, row.text, array_join({remaining_lines}, '\n'))")
    return df.select(
        col("row").withField("text", text).alias("row"),
        expr("coalesce(chunks, 0) AS removed_chunks"),
        expr("bigint(coalesce(array_size(removed), 0)) AS removed_lines"),
    )


def remove_repeated_chunks(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row per document: `doc_id`, cleaned `text`, `removed_chunks` and `removed_lines`.

    A run of at least `min_lines` non-blank lines is removed if the same bytes occur earlier,
    ordered by `doc_id` and line. Adjacent removed lines count once towards `removed_chunks`.
    Lines are split on line feeds, and the remaining lines are unchanged.

    Null, empty and single-line texts are unchanged, and a full duplicate becomes empty. Rows
    without an id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    cleaned = _deduplicate_chunks(documents.select("doc_id", "text"), config)
    return cleaned.select("row.*", "removed_chunks", "removed_lines")


def drop_repeated_chunks(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks, keeping all columns and dropping documents that become blank."""
    cleaned = _deduplicate_chunks(documents, config)
    should_keep = (col("removed_lines") == 0) | col("row.text").rlike(r"\S")
    return cleaned.filter(should_keep).select("row.*")
