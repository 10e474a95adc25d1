"""Exact edit-distance similarity join that uses signatures as blocking keys.

Signatures are computed from the `rest` column, which initially holds the full string. When many
strings share a segment, such as an email domain, the segment is removed and blocking is repeated
on the remainders within that block, identified by `context`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, levenshtein, lit, struct

from stafftally.operators.relational import lookup_join, union_all
from stafftally.parallel import repartition_by_keys
from stafftally.workspace import materialize

MAX_EDIT_DISTANCE = 2

# The number of deletion signatures is quadratic in string length, so longer strings use segment
# signatures. After the first segment is removed, the lower threshold applies to the remainder.
_LONG_TEXT_THRESHOLD = 48
_LONG_REMAINDER_THRESHOLD = 16

# Segments shared by more targets than this are too common to generate candidates directly.
_BLOCK_SIZE_THRESHOLD = 16
_TEXTS_PER_TASK = 20_000


def _deletion_signatures(df: DataFrame, text_col: str) -> DataFrame:
    """Generate a signature for each variant of `rest` with up to two characters deleted.

    Strings within two edits always share a variant, and only similar strings do. Deleting just
    past the end is a no-op, which produces the variants with one or zero deletions.
    """
    return (
        repartition_by_keys(df, text_col, tasks=df.count() / _TEXTS_PER_TASK)
        .selectExpr("*", "explode(sequence(1, length(rest) + 1)) AS i")
        .selectExpr(text_col, "context", "i", "overlay(rest, '', i, 1) AS rest")
        .selectExpr("*", "explode(sequence(i, length(rest) + 1)) AS j")
        .selectExpr(text_col, "xxhash64(context, overlay(rest, '', j, 1)) AS signature")
    )


def _segment_signatures(df: DataFrame, text_col: str, slack: int) -> DataFrame:
    """Generate a signature for each of three segments of `rest`, removing that segment from `rest`.

    Two edits leave at least one segment intact but may shift it. `slack` is the maximum length
    difference and position offset for which segments are generated.
    """
    return (
        df.selectExpr("*", f"explode(sequence(-{slack}, {slack})) AS growth")
        .selectExpr("*", f"explode(sequence(-{slack}, {slack})) AS shift")
        .filter(f"abs(shift) + abs(growth + shift) <= {slack}")
        .selectExpr(
            "*", "length(rest) + growth AS size", "explode(array(0, 1, 2)) AS part"
        )
        .selectExpr(
            "*", "int(size / 3) AS width", "part * int(size / 3) + shift + 1 AS start"
        )
        .filter("start >= 1")
        .selectExpr(
            text_col,
            "xxhash64(context, size, part, substring(rest, start, width)) AS signature",
            "overlay(rest, '', start, width) AS rest",
        )
    )


def generate_candidate_pairs(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return a superset of (probe, target) pairs within `MAX_EDIT_DISTANCE`, with duplicates."""
    probes = probes.selectExpr("probe", "0L AS context", "probe AS rest")
    targets = targets.selectExpr("target", "0L AS context", "target AS rest")
    length = F.length("rest")
    threshold = _LONG_TEXT_THRESHOLD
    probe_signatures = []
    target_signatures = []
    while True:
        probe_signatures.append(
            _deletion_signatures(
                probes.filter(length < threshold + MAX_EDIT_DISTANCE), "probe"
            )
        )
        target_signatures.append(
            _deletion_signatures(targets.filter(length < threshold), "target")
        )
        if targets.filter(length >= threshold).isEmpty():
            break
        probes = _segment_signatures(
            probes.filter(length >= threshold - MAX_EDIT_DISTANCE),
            "probe",
            MAX_EDIT_DISTANCE,
        )
        targets = _segment_signatures(
            targets.filter(length >= threshold), "target", slack=0
        )
        large_blocks = (
            targets.groupBy("signature")
            .count()
            .filter(col("count") > _BLOCK_SIZE_THRESHOLD)
        )
        large_blocks = materialize(large_blocks, "crowded-segments")
        probe_signatures.append(probes.drop("rest"))
        target_signatures.append(
            lookup_join(targets, large_blocks, ["signature"], "left_anti").drop("rest")
        )
        probes, targets = (
            materialize(
                lookup_join(df, large_blocks, ["signature"], "left_semi").distinct(),
                "rests",
            ).withColumnRenamed("signature", "context")
            for df in (probes, targets)
        )
        threshold = _LONG_REMAINDER_THRESHOLD
    # Force a sort-merge join: size estimates ignore the signature fan-out, so a broadcast is unsafe.
    return (
        union_all(probe_signatures)
        .hint("merge")
        .join(union_all(target_signatures), "signature")
        .drop("signature")
    )


def find_fuzzy_matches(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all (probe, target, edit_distance) within `MAX_EDIT_DISTANCE`; may contain duplicates.

    `probes` and `targets` must hold distinct strings in the columns `probe` and `target`.
    """
    distance = levenshtein("probe", "target", MAX_EDIT_DISTANCE)
    pairs = generate_candidate_pairs(probes, targets).withColumn(
        "edit_distance", distance
    )
    return pairs.filter("edit_distance >= 0")


def with_nearest_match(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replace `probe` with the nearest `suggestion` and its edit_distance, or nulls if unmatched.

    `candidates` maps each `target` to a suggestion; ties resolve to the suggestion that sorts first.
    Exact matches are resolved first, which avoids generating most of the signatures.
    """
    candidates = candidates.groupBy("target").agg(
        F.min("suggestion").alias("suggestion")
    )
    df = materialize(df, "probes")
    candidates = materialize(candidates, "targets")
    targets = candidates.select("target")
    probes = df.select("probe").distinct().join(targets, expr("probe = target"), "left")
    exact_matches = probes.filter("target IS NOT NULL").withColumn(
        "edit_distance", lit(0)
    )
    fuzzy_matches = find_fuzzy_matches(
        probes.filter("target IS NULL").select("probe"), targets
    )
    best_matches = (
        exact_matches.unionByName(fuzzy_matches)
        .join(candidates, "target")
        .groupBy("probe")
        .agg(F.min(struct("edit_distance", "suggestion")).alias("best"))
    )
    passthrough_cols = df.drop("probe").columns
    return lookup_join(df, best_matches, ["probe"]).select(
        *passthrough_cols, "best.suggestion", "best.edit_distance"
    )
