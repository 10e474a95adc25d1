"""Jobs that build the monthly scorecards and their intermediate datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stafftally.operators import counts, credits, labels, rosters, scorecards, trends
from stafftally.operators.relational import union_all
from stafftally.period import ReportingPeriod
from stafftally.plans.defaults import RUN_DATE
from stafftally.sources.tables import InputTables
from stafftally.specs import LAYOUTS, PERSON, POSITION, STANDARD_MODULES, RosterLayout


def clean_position_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position rosters with whitespace trimmed, dropping vacancies and rows with no email."""
    return InputTables(spark, data_dir).roster(POSITION)


def clean_person_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return person rosters with full names, dropping rows with no email."""
    return InputTables(spark, data_dir).roster(PERSON)


def resolve_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each collaborator row with its active account's email and its record's dates."""
    return credits.resolve_collaborators(InputTables(spark, data_dir).exports())


def activity_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the six measures per email and module, on which every scorecard is built."""
    exports = InputTables(spark, data_dir).exports()
    return counts.activity_counts(exports, ReportingPeriod.for_run(run_date))


def _build_layout_scorecard(
    tables: InputTables, layout: RosterLayout, run_date: date
) -> DataFrame:
    period = ReportingPeriod.for_run(run_date)
    exports = tables.exports()
    person_counts = scorecards.aggregate_counts_per_person(
        exports, STANDARD_MODULES, period, total_all=True
    )
    roster = scorecards.with_row_numbers(tables.roster(layout), layout)
    return scorecards.build_scorecard(roster, person_counts, layout, STANDARD_MODULES)


def position_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the 47-column scorecard for every agency that lists its staff by position."""
    return _build_layout_scorecard(InputTables(spark, data_dir), POSITION, run_date)


def person_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the 45-column scorecard for every agency that lists its staff by first and last name."""
    return _build_layout_scorecard(InputTables(spark, data_dir), PERSON, run_date)


def directory_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute totals and flags for active accounts, for use when no staff roster is maintained."""
    exports = InputTables(spark, data_dir).exports(accounts=["agency_id"])
    activity = counts.partial_activity_counts(
        exports, ReportingPeriod.for_run(run_date)
    )
    return counts.staff_totals(rosters.directory_roster(exports.accounts), activity)


def roster_coverage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return zero-filled, labelled counts per person in long format, for any number of modules."""
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    modules = tables.modules()
    person_counts = scorecards.aggregate_counts_per_person(
        tables.exports(), modules, period, total_all=True
    )
    return labels.labelled_coverage(
        tables.staff_emails(), person_counts, modules, period
    )


def column_widths(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the display header and required width of each column in every agency's scorecards."""
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    modules = tables.modules()
    scorecards_by_layout = scorecards.build_scorecards(
        tables.rosters(), tables.exports(), modules, period
    )
    return union_all(
        scorecards.compute_column_widths(
            scorecards_by_layout[layout].withColumn("layout", lit(layout.name)),
            scorecards.display_headers(layout, modules, period),
            group=["agency_id", "layout"],
        )
        for layout in LAYOUTS
    )


def reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a run calendar with the report month, labels, window and record count per run date."""
    return trends.build_run_calendar(
        InputTables(spark, data_dir).read("module_records")
    )


def module_tables_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by owner and month with one column per module, keeping keys from all modules."""
    records = InputTables(spark, data_dir).read("module_records")
    count_tables = trends.build_module_count_tables(records, STANDARD_MODULES)
    return trends.combine_count_tables(count_tables, keys=["email", "created_month"])
