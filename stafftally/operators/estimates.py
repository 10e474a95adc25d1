"""Fast summary statistics over a full export, for cases where approximate results suffice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from stafftally.functions.counting import sum_aggregates
from stafftally.functions.dates import month_start, whole_seconds_between
from stafftally.operators.credits import (
    Exports,
    aggregate_credits_by,
    filter_with_record_id,
)
from stafftally.workspace import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_DISTINCT_PRECISION = 14

# Quantile rank error is at most 1 / 5000 from the sketch and 1 / 2000 from the point spacing.
_QUANTILE_ACCURACY = 5000
_POINTS_PER_BUCKET = 1000
_NUM_BUCKETS = 256


def estimate_active_people(exports: Exports) -> DataFrame:
    """Compute exact credits and approximate distinct people, cubed by module and month."""
    dimensions = {"module": col("module_no"), "month_start": month_start("created")}
    monthly_credits = aggregate_credits_by(exports, dimensions).filter(
        "month_start IS NOT NULL"
    )
    # Hash the emails first because the sketch ignores empty strings.
    people_sketch = hll_sketch_agg(xxhash64("email"), _DISTINCT_PRECISION).alias(
        "people"
    )
    grouped = monthly_credits.groupBy(col("module").alias("module_no"), "month_start")
    return (
        grouped.agg(*sum_aggregates(["credits"]), people_sketch)
        .cube("module_no", "month_start")
        .agg(
            *sum_aggregates(["credits"]),
            hll_sketch_estimate(hll_union_agg("people")).alias("active_people"),
        )
    )


def edit_lag_quantiles(records: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from record creation to last edit, per module and overall.

    Each scan task sketches its own rows. The sketches are merged into buckets, each bucket is
    reduced to evenly spaced quantiles, and those are weighted by the bucket's row count.
    """
    percentiles = (50, 90, 99)
    lag = whole_seconds_between(col("created"), col("modified"))
    probabilities_sql = ", ".join(
        f"{(i + 0.5) / _POINTS_PER_BUCKET}D" for i in range(_POINTS_PER_BUCKET)
    )
    bucket_quantiles = percentile_approx(
        lag, expr(f"array({probabilities_sql})"), _QUANTILE_ACCURACY
    )
    buckets = (
        filter_with_record_id(records)
        .filter("modified > created")
        .withColumn("bundle", spark_partition_id() % _NUM_BUCKETS)
        .groupBy("module_no", "bundle")
        .agg(count("*").alias("rows"), bucket_quantiles.alias("points"))
    )
    quantiles = percentile("lag", [p / 100 for p in percentiles], col("rows"))
    return (
        buckets.selectExpr("module_no", "rows", "posexplode(points) AS (place, lag)")
        .rollup("module_no")
        .agg(
            expr("sum(rows) FILTER (WHERE place = 0) AS edited_rows"),
            *(
                floor(quantiles[i]).alias(f"lag_p{p}")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_collaborators(
    collaborators: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find names on at least 1 / `share_denominator` of a module's named collaborator rows.

    Counts are exact: partial aggregation before the shuffle makes them about as cheap as a
    sketch here, and avoids merging a whole module in a single task.
    """
    named = collaborators.filter("user_name IS NOT NULL")
    name_counts = named.groupBy("module_no", "user_name").agg(
        count("*").alias("estimated_rows")
    )
    module_totals = named.groupBy("module_no").agg(count("*").alias("module_rows"))
    # Materialize the totals so Spark knows they are small and avoids shuffling the names by module.
    return (
        name_counts.join(materialize(module_totals, "module-rows"), "module_no")
        .filter(col("estimated_rows") * share_denominator >= col("module_rows"))
        .select("module_no", "user_name", "module_rows", "estimated_rows")
    )
