"""Record volume over time: run calendars, running totals, cohorts and forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    greatest,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_date,
    when,
    year,
)

from stafftally.functions import dates
from stafftally.functions.counting import row_sum
from stafftally.operators.credits import (
    get_home_agencies,
    filter_with_record_id,
    filter_owned_records,
)
from stafftally.operators.relational import full_outer_join_all
from stafftally.period import GRACE_DAYS, ReportingPeriod
from stafftally.specs import ModuleSpec
from stafftally.workspace import materialize


def build_run_calendar(records: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Map each record creation date to the reporting period that a run on that date would cover."""
    daily_counts = (
        records.filter("created IS NOT NULL")
        .groupBy(to_date("created").alias("run_date"))
        .agg(count("record_id").alias("records"))
    )
    # Explode each date into the months whose windows contain it, plus the month its run reports on.
    month = col("month")
    window_months = dates.report_months("run_date", grace_days)
    report_month = dates.month_index("run_date") - 1
    in_window_count = when(
        array_contains(window_months, month), col("records")
    ).otherwise(0)
    runs = (
        daily_counts.withColumn(
            "month", explode(array_union(window_months, array(report_month)))
        )
        .withColumn(
            "window_records", F.sum(in_window_count).over(Window.partitionBy(month))
        )
        .filter(month == report_month)
    )
    window_end = date_add(dates.month_start("run_date"), grace_days - 1)
    return runs.select(
        "run_date",
        dates.month_start_from_index(month).alias("report_month"),
        dates.month_key(month).alias("month_key"),
        dates.month_label(month).alias("month_label"),
        dates.month_start_from_index(month).alias("window_start"),
        window_end.alias("window_end"),
        (col("run_date") > window_end).alias("window_closed"),
        "window_records",
    )


def _monthly_volumes(records: DataFrame) -> DataFrame:
    """Count the `records` created per email and calendar `month`."""
    dated_records = filter_owned_records(records).filter("created IS NOT NULL")
    grouped = dated_records.groupBy(
        "email", dates.month_index("created").alias("month")
    )
    return grouped.agg(count("*").alias("records"))


def running_year_to_date(
    records: DataFrame, first_period: ReportingPeriod, last_period: ReportingPeriod
) -> DataFrame:
    """Compute records created, month-over-month change and YTD total per owner and calendar month."""
    start_index = min(
        first_period.index - 1, ReportingPeriod(first_period.year, 1).index
    )
    month = col("month")
    created_count = col("created_records")
    owner_window = Window.partitionBy("email").orderBy(month)
    ytd_window = Window.partitionBy("email", year("month_start")).orderBy(month)
    return (
        _monthly_volumes(records)
        .groupBy("email")
        .agg(
            map_from_entries(collect_list(struct("month", "records"))).alias("volumes")
        )
        .withColumn(
            "month", explode(sequence(lit(start_index), lit(last_period.index)))
        )
        .withColumn("month_start", dates.month_start_from_index(month))
        .withColumn("created_records", coalesce(col("volumes")[month], lit(0)))
        .withColumn(
            "month_change", created_count - lag(created_count).over(owner_window)
        )
        .withColumn("year_to_date", F.sum(created_count).over(ytd_window))
        .filter(month >= first_period.index)
        .drop("volumes", "month")
    )


def cohort_retention(
    accounts: DataFrame,
    records: DataFrame,
    first_period: ReportingPeriod,
    last_period: ReportingPeriod,
) -> DataFrame:
    """Count the people who created records each month, in cohorts by month of first account."""
    cohort = col("cohort")
    cohort_members = (
        accounts.filter("email IS NOT NULL")
        .groupBy("email")
        .agg(dates.month_index(F.min("created")).alias("cohort"))
        .filter(cohort.between(first_period.index, last_period.index))
    )
    cohort_spine = (
        cohort_members.groupBy("cohort")
        .agg(count("*").alias("cohort_size"))
        .withColumn("month", explode(dates.month_range(cohort, lit(last_period.index))))
    )
    active_counts = (
        cohort_members.join(_monthly_volumes(records), "email")
        .groupBy("cohort", "month")
        .count()
    )
    active_people = coalesce("count", lit(0))
    return cohort_spine.join(active_counts, ["cohort", "month"], "left").select(
        dates.month_start_from_index(cohort).alias("cohort_month"),
        (col("month") - cohort).alias("months_since"),
        "cohort_size",
        active_people.alias("active_people"),
        (active_people / col("cohort_size")).alias("active_share"),
    )


def forecast_volume(
    records: DataFrame,
    accounts: DataFrame,
    period: ReportingPeriod,
    history_months: int = 11,
) -> DataFrame:
    """Forecast each agency's volume for `period` from a linear least-squares fit of prior months.

    Empty months contribute nothing to either regression sum, so they are not zero-filled.
    """
    if history_months < 2:
        raise ValueError("a trend needs at least two months of history")
    mean_x = (history_months - 1) / 2
    sum_squares_x = sum((x - mean_x) ** 2 for x in range(history_months))
    x = col("month") - period.shifted(-history_months).index
    history_volume = when(x < history_months, col("records"))
    volumes = _monthly_volumes(records).filter(x.between(0, history_months))
    fitted = (
        volumes.join(get_home_agencies(accounts), "email")
        .groupBy("agency_id")
        .agg(
            F.sum(history_volume).alias("history_records"),
            (F.sum((x - mean_x) * history_volume) / sum_squares_x).alias("slope"),
            (F.sum("records") - F.sum(history_volume)).alias("actual_records"),
        )
        .filter("history_records > 0")
    )
    slope = col("slope")
    intercept = col("history_records") / history_months - slope * mean_x
    return fitted.select(
        "agency_id",
        "history_records",
        "slope",
        intercept.alias("intercept"),
        greatest(intercept + slope * history_months, lit(0.0)).alias("forecast"),
        "actual_records",
    )


def build_module_count_tables(
    records: DataFrame, modules: Sequence[ModuleSpec]
) -> list[DataFrame]:
    """Build one materialized table per module, with `<prefix>_records` by email and created_month."""
    email = col("reported_by_email").alias("email")
    month = dates.month_start("created").alias("created_month")
    counts = filter_with_record_id(records).groupBy("module_no", email, month).count()
    materialized = materialize(counts, "module-counts", partition_by=["module_no"])
    return [
        materialized.filter(col("module_no") == module.module_no).select(
            "email", "created_month", col("count").alias(f"{module.prefix}_records")
        )
        for module in modules
    ]


def combine_count_tables(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join count tables on `keys` and add total_records. Missing counts stay null."""
    joined = full_outer_join_all(tables, keys)
    return joined.withColumn("total_records", row_sum(joined.columns[len(keys) :]))
