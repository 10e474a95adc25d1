"""Analytics jobs for supervisors: staff follow-up, peer comparisons and volume trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stafftally.operators import (
    comparisons,
    estimates,
    follow_up,
    profiles,
    risk,
    trends,
)
from stafftally.period import ReportingPeriod
from stafftally.plans.defaults import RUN_DATE, recent_periods
from stafftally.sources.tables import InputTables
from stafftally.specs import POSITION, STANDARD_MODULES


def zero_entry_staff(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return staff with no entries in the report window, with their last prior activity date."""
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    return follow_up.zero_entry_staff(
        tables.staff_emails(), tables.exports(), period, run_date
    )


def zero_entry_streaks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find staff with no entries for three or more consecutive report months in the last twelve."""
    tables = InputTables(spark, data_dir)
    periods = recent_periods(run_date)
    return follow_up.zero_entry_streaks(
        tables.staff_emails(), tables.exports(), periods
    )


def zero_entry_risk(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict each person's risk of creating no records in the report month, as of its start."""
    exports = InputTables(spark, data_dir).exports()
    return risk.zero_entry_risk(exports, ReportingPeriod.for_run(run_date))


def grace_day_sensitivity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure how the grace period affects each agency's credit and flagged staff counts."""
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    return follow_up.grace_day_sensitivity(
        tables.staff_emails(), tables.exports(), period
    )


def window_credit_detail(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the source records for each monthly count so an agency can audit its scorecard."""
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    exports = tables.exports(records=["title"])
    return follow_up.window_credit_detail(tables.staff_emails(), exports, period)


def unit_rollup(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Roll up position scorecards to job class, unit, agency and a grand total."""
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    return comparisons.unit_rollup(tables.roster(POSITION), tables.exports(), period)


def top_contributors(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the three most active people per agency and module in the report window."""
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    return comparisons.top_contributors(tables.staff_emails(), tables.exports(), period)


def job_class_standing(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each person's monthly activity with peers in the same job class, across agencies."""
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    return comparisons.job_class_standing(
        tables.roster(POSITION), tables.exports(), period
    )


def staff_work_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster record owners into six work profiles based on their module usage."""
    records = InputTables(spark, data_dir).read("module_records")
    return profiles.work_profiles(records, STANDARD_MODULES)


def running_year_to_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count new records per owner for the last twelve months, with deltas and calendar YTD."""
    first_period, *_, last_period = recent_periods(run_date)
    records = InputTables(spark, data_dir).read("module_records")
    return trends.running_year_to_date(records, first_period, last_period)


def starter_cohort_retention(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute monthly retention, based on record entry, for the last year's new account cohorts."""
    first_period, *_, last_period = recent_periods(run_date)
    read = InputTables(spark, data_dir).read
    accounts = read("user_accounts", "created")
    records = read("module_records")
    return trends.cohort_retention(accounts, records, first_period, last_period)


def agency_volume_forecast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each agency's record volume in the report month with a forecast from prior months."""
    read = InputTables(spark, data_dir).read
    period = ReportingPeriod.for_run(run_date)
    records = read("module_records")
    accounts = read("user_accounts", "agency_id")
    return trends.forecast_volume(records, accounts, period)


def active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active people per module and month, with totals."""
    return estimates.estimate_active_people(InputTables(spark, data_dir).exports())


def edit_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag from record creation to last edit, to size the grace period."""
    return estimates.edit_lag_quantiles(
        InputTables(spark, data_dir).read("module_records")
    )


def heavy_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely shared or default accounts: names on >= 0.1% of a module's collaborator rows."""
    return estimates.find_heavy_hitter_collaborators(
        InputTables(spark, data_dir).read("record_collaborators")
    )
