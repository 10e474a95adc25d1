"""Activity comparisons across units, modules and job classes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    row_number,
    when,
)

from stafftally.functions.counting import sum_aggregates
from stafftally.operators.counts import (
    partial_activity_counts,
    staff_totals,
    window_credits,
)
from stafftally.operators.credits import Exports
from stafftally.operators.relational import lookup_join
from stafftally.operators.scorecards import fill_missing_attributes
from stafftally.period import ReportingPeriod
from stafftally.specs import POSITION, TOTAL_COLUMNS
from stafftally.workspace import materialize


def unit_rollup(
    positions: DataFrame, exports: Exports, period: ReportingPeriod
) -> DataFrame:
    """Roll up a cleaned position roster by job class (depth_no 3), unit, agency and overall (0)."""
    levels = ("agency_id", "unit", "job_class")
    totals = staff_totals(
        fill_missing_attributes(positions, POSITION),
        partial_activity_counts(exports, period),
    )
    return (
        totals.rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth_no"),
            count("*").alias("staff_rows"),
            count_if("zero_entries").alias("flagged_rows"),
            *sum_aggregates(TOTAL_COLUMNS),
        )
        .select("depth_no", *levels, "staff_rows", "flagged_rows", *TOTAL_COLUMNS)
    )


def top_contributors(
    staff: DataFrame, exports: Exports, period: ReportingPeriod, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` most active distinct (agency_id, email) in `staff` per agency and module.

    Spark applies the limit within each task before the shuffle, so large agencies cause no skew.
    """
    rank_window = Window.partitionBy("agency_id", "module_no")
    rank_window = rank_window.orderBy(desc("window_credits"), "email")
    return (
        lookup_join(
            staff, window_credits(exports, period, "module_no"), ["email"], "inner"
        )
        .withColumn("place_no", row_number().over(rank_window))
        .filter(col("place_no") <= top_n)
        .select("agency_id", "module_no", "place_no", "email", "window_credits")
    )


def job_class_standing(
    positions: DataFrame, exports: Exports, period: ReportingPeriod
) -> DataFrame:
    """Return each person's window credits with their job class's exact median and their rank in it.

    One class may contain most people, so the statistics come from a histogram of credit counts.
    """
    job_classes = fill_missing_attributes(positions, POSITION).select(
        "job_class", "agency_id", "email"
    )
    joined = lookup_join(
        job_classes.distinct(), window_credits(exports, period), ["email"]
    )
    staff_credits = materialize(
        joined.fillna({"window_credits": 0}), "job-class-credits"
    )

    class_window = Window.partitionBy("job_class")
    histogram = (
        staff_credits.groupBy("job_class", "window_credits")
        .count()
        .withColumn("peer_count", F.sum("count").over(class_window))
        .withColumn(
            "at_or_below", F.sum("count").over(class_window.orderBy("window_credits"))
        )
    )
    lower_median, upper_median = (
        F.min(when(expr(condition), col("window_credits"))).over(class_window)
        for condition in (
            "2 * at_or_below >= peer_count",
            "2 * at_or_below > peer_count",
        )
    )
    class_stats = histogram.select(
        "job_class",
        "window_credits",
        "peer_count",
        ((lower_median + upper_median) / 2).alias("peer_median"),
        ((col("at_or_below") - col("count")) / col("peer_count")).alias("share_below"),
    )
    return lookup_join(staff_credits, class_stats, ["job_class", "window_credits"])
