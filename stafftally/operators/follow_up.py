"""Follow-up reports on staff with zero entries, and record-level detail for credit counts.

`staff` is always a table of distinct (agency_id, email).
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    to_date,
    when,
)

from stafftally.functions.dates import in_window, created_or_modified_in_window
from stafftally.operators.backfill import staff_totals_by_month
from stafftally.operators.credits import (
    Exports,
    get_active_names,
    aggregate_credits_by,
    filter_with_record_id,
    filter_owned_records,
)
from stafftally.operators.relational import lookup_join, salted_lookup_join
from stafftally.period import ReportingPeriod
from stafftally.specs import COLLAB, OWN, RECORD_KEY

_EVENTS = ("created", "modified")


def zero_entry_staff(
    staff: DataFrame, exports: Exports, period: ReportingPeriod, run_date: date
) -> DataFrame:
    """Return staff with no credits in the window, along with their last active date before it."""
    active_in_window = created_or_modified_in_window(period)
    prior_dates = [
        when(to_date(event) < period.start, to_date(event)) for event in _EVENTS
    ]
    dimensions = {
        "touched": active_in_window,
        "last_day": when(~active_in_window, greatest(*prior_dates)),
    }
    activity = (
        aggregate_credits_by(exports, dimensions)
        .groupBy("email")
        .agg(
            F.sum("credits").alias("all_credits"),
            F.max("last_day").alias("last_active"),
            bool_or("touched").alias("touched"),
        )
    )
    return (
        lookup_join(staff, activity, ["email"])
        .filter("touched IS NOT TRUE")
        .drop("touched")
        .fillna({"all_credits": 0})
        .withColumn("idle_days", datediff(lit(run_date), "last_active"))
    )


def zero_entry_streaks(
    staff: DataFrame,
    exports: Exports,
    periods: Sequence[ReportingPeriod],
    min_months: int = 3,
) -> DataFrame:
    """Find each person's maximal streaks of at least `min_months` consecutive zero-entry periods."""
    cumulative_window = Window.partitionBy("agency_id", "email").orderBy("report_month")
    return (
        staff_totals_by_month(staff, exports, periods)
        .withColumn(
            "active_months", count_if(~col("zero_entries")).over(cumulative_window)
        )
        .filter("zero_entries")
        .groupBy("agency_id", "email", "active_months")
        .agg(
            F.min("report_month").alias("first_month"),
            F.max("report_month").alias("last_month"),
            count("*").cast("int").alias("month_count"),
        )
        .filter(col("month_count") >= min_months)
        .withColumn("ongoing", col("last_month") == periods[-1].key)
        .drop("active_months")
    )


def grace_day_sensitivity(
    staff: DataFrame,
    exports: Exports,
    period: ReportingPeriod,
    max_grace_days: int = 14,
) -> DataFrame:
    """Count each agency's window credits and flagged staff for 0 to `max_grace_days` grace days."""
    extended_period = replace(period, grace_days=max_grace_days)
    days_late = [
        when(
            in_window(event, extended_period),
            greatest(datediff(to_date(event), lit(period.month_end)), lit(0)),
        )
        for event in _EVENTS
    ]
    on_time_sums = [
        f"sum(if(days_late <= {days}, credits, 0))"
        for days in range(max_grace_days + 1)
    ]
    per_person = (
        aggregate_credits_by(exports, {"days_late": least(*days_late)})
        .filter("days_late IS NOT NULL")
        .groupBy("email")
        .agg(expr(f"array({', '.join(on_time_sums)}) AS by_deadline"))
    )
    credits_by_deadline = coalesce(
        "by_deadline", array_repeat(expr("0L"), len(on_time_sums))
    )
    return (
        lookup_join(staff, per_person, ["email"])
        .select(
            "agency_id", posexplode(credits_by_deadline).alias("grace_days", "credits")
        )
        .groupBy("agency_id", "grace_days")
        .agg(
            count("*").alias("staff_count"),
            F.sum("credits").alias("window_credits"),
            count_if(col("credits") == 0).alias("flagged_count"),
        )
    )


def window_credit_detail(
    staff: DataFrame, exports: Exports, period: ReportingPeriod
) -> DataFrame:
    """Return one row per in-window credit and agency that lists its email.

    The records must have a title column.
    """
    flags = {f"{event}_in_window": in_window(event, period) for event in _EVENTS}
    window_records = (
        filter_with_record_id(exports.records)
        .filter(created_or_modified_in_window(period))
        .withColumns(flags)
    )
    detail_cols = [*RECORD_KEY, "title", *flags]
    owners = filter_owned_records(window_records).select("email", *detail_cols)
    own = salted_lookup_join(owners, staff, ["email"], "inner")

    staff_names = lookup_join(
        get_active_names(exports.accounts), staff, ["email"], "inner"
    )
    collaborators = filter_with_record_id(exports.collaborators).select(
        *RECORD_KEY, "user_name"
    )
    with_details = salted_lookup_join(
        collaborators, window_records.select(*detail_cols), RECORD_KEY, "inner"
    )
    collab = salted_lookup_join(
        with_details, staff_names, ["user_name"], "inner", sample_from=collaborators
    )

    own, collab = (
        df.select("agency_id", "email", lit(role).alias("credit_role"), *detail_cols)
        for role, df in ((OWN, own), (COLLAB, collab))
    )
    return own.unionByName(collab)
