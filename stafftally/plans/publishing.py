"""Jobs that write scorecards to tables, CSV or workbooks, and queue the report emails."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from stafftally.functions.counting import row_sum
from stafftally.operators import delivery
from stafftally.operators.backfill import staff_totals_by_month
from stafftally.operators.rosters import union_rosters
from stafftally.operators.scorecards import with_row_numbers, build_scorecards
from stafftally.parallel import run_concurrently
from stafftally.period import ReportingPeriod
from stafftally.plans.defaults import RUN_DATE, resolve_output_dir, recent_periods
from stafftally.plans.reports import position_scorecard
from stafftally.sinks.csv_reports import read_csv_reports, write_csv_reports
from stafftally.sinks.monthly import MonthlyTable
from stafftally.sinks.outbox import Outbox
from stafftally.sinks.publication import MonthlyPublisher
from stafftally.sinks.scorecard_workbooks import (
    write_scorecard_workbooks,
    write_year_workbooks,
)
from stafftally.sinks.workbooks import CONTROL_TOTAL_COLUMNS, summarize_workbooks
from stafftally.sources.tables import InputTables
from stafftally.specs import LAYOUTS, POSITION, TOTAL_COLUMNS, RosterLayout
from stafftally.workspace import materialize

_OUTBOX_TABLE = "report_outbox"

ScorecardsByLayout = Mapping[RosterLayout, DataFrame]


def _materialize_scorecards(
    tables: InputTables, period: ReportingPeriod
) -> ScorecardsByLayout:
    scorecards = build_scorecards(
        tables.rosters(), tables.exports(), tables.modules(), period
    )
    return run_concurrently(
        tables.spark,
        lambda layout: materialize(scorecards[layout], "scorecard"),
        scorecards,
    )


def _write_workbooks(
    scorecards: ScorecardsByLayout,
    tables: InputTables,
    period: ReportingPeriod,
    out_dir: str,
) -> DataFrame:
    reports = delivery.routed_reports(
        union_rosters(scorecards), tables.read("report_routes")
    )
    path = f"{out_dir}/workbooks"
    return write_scorecard_workbooks(
        scorecards, reports, tables.modules(), period, path
    )


def _enqueue_emails(
    outbox: Outbox, tables: InputTables, workbook_index: DataFrame
) -> DataFrame:
    """Queue one row per indexed workbook and recipient, excluding agencies with a delivery gap."""
    routes = tables.read("report_routes")
    deliverable_routes = routes.join(
        delivery.find_delivery_gaps(workbook_index, routes), "agency_id", "left_anti"
    )
    manifest = delivery.build_manifest(deliverable_routes, outbox.period)
    attachment_path = outbox.relative("path").alias("attachment_path")
    messages = workbook_index.join(manifest, "agency_id")
    return outbox.queue(
        messages.select("agency_id", "layout", *manifest.columns[1:], attachment_path)
    )


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    workbooks: bool = False,
) -> DataFrame:
    """Publish every agency's scorecard in both layouts, then queue the emails.

    Overwrites the report month in position_scorecards and person_scorecards, which are sorted by
    agency to allow data skipping on single-agency reads. With `workbooks`, also writes and queues
    workbooks as in `agency_report_outbox`. The month's delivery_manifest and report_outbox stay
    empty until the reports are written. Returns the persisted totals for every staff row.
    """
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    out_dir = resolve_output_dir(spark, out_dir)
    routes = tables.read("report_routes")
    modules = tables.modules()
    exports = tables.exports()
    rosters = run_concurrently(
        spark, lambda layout: with_row_numbers(tables.roster(layout), layout), LAYOUTS
    )
    scorecards = build_scorecards(rosters, exports, modules, period)

    def publish_scorecard(layout: RosterLayout) -> DataFrame:
        table = MonthlyTable(spark, f"{out_dir}/{layout.name}_scorecards")
        return table.replace(period, scorecards[layout].orderBy("agency_id", "row_no"))

    manifest_table = MonthlyTable(spark, f"{out_dir}/delivery_manifest")
    outbox = Outbox(spark, out_dir, _OUTBOX_TABLE, period)
    manifest_table.clear(period)
    outbox.withdraw()
    published_scorecards = run_concurrently(spark, publish_scorecard, scorecards)
    if workbooks:
        _enqueue_emails(
            outbox,
            tables,
            _write_workbooks(published_scorecards, tables, period, out_dir),
        )
    manifest_table.replace(period, delivery.build_manifest(routes, period))
    totals = union_rosters(published_scorecards, keep=[*TOTAL_COLUMNS, "zero_entries"])
    return totals.select(lit(period.key).alias("report_month"), "*")


def delivery_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the recipients and email content of each agency's report for a downstream mailer."""
    period = ReportingPeriod.for_run(run_date)
    manifest = delivery.build_manifest(
        InputTables(spark, data_dir).read("report_routes"), period
    )
    table = MonthlyTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/delivery_manifest"
    )
    return table.replace(period, manifest)


def scorecard_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Backfill staff totals for a range of report months in a single pass over one export.

    Months use the format '2022-05'. Defaults to the twelve months ending with the report month.
    """
    last_period = (
        ReportingPeriod.of(last_month)
        if last_month
        else ReportingPeriod.for_run(run_date)
    )
    first_period = (
        ReportingPeriod.of(first_month) if first_month else last_period.shifted(-11)
    )
    tables = InputTables(spark, data_dir)
    periods = first_period.through(last_period)
    staff = tables.staff().select("agency_id", "email")
    table = MonthlyTable(spark, f"{resolve_output_dir(spark, out_dir)}/staff_totals")
    return table.replace_all(
        periods, staff_totals_by_month(staff, tables.exports(), periods)
    )


def publish_recent_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    months: int = 3,
    steps_per_attempt: int | None = None,
) -> DataFrame:
    """Write each recent month's totals and queue its emails once, resuming any earlier run.

    Each month has two steps. With `steps_per_attempt`, the job stops after that many steps,
    possibly between a month's totals and its emails, and resumes from its checkpoint. Otherwise
    it aggregates the export only once. Returns control totals per month and agency.
    """
    publisher = MonthlyPublisher(
        InputTables(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    periods = recent_periods(run_date, months)
    while publisher.run(periods, steps_per_attempt):
        pass
    return publisher.summary()


def scorecard_csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the position scorecards as sorted CSV per agency, and return the rows read back."""
    period = ReportingPeriod.for_run(run_date)
    path = f"{resolve_output_dir(spark, out_dir)}/csv"
    scorecard = position_scorecard(spark, data_dir, run_date)
    write_csv_reports(scorecard, path, period)
    csv_rows = read_csv_reports(spark, path, period, scorecard.drop("row_no").schema)
    count_sum = row_sum(
        scorecard.drop("agency_id", "row_no", *POSITION.headers).columns
    )
    return csv_rows.select(
        "agency_id", "line_no", *POSITION.headers, count_sum.alias("count_sum")
    )


def scorecard_workbook_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write each routed agency's formatted scorecard workbooks and read them back to verify."""
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    out_dir = resolve_output_dir(spark, out_dir)
    Outbox(spark, out_dir, _OUTBOX_TABLE, period).withdraw()
    workbook_index = _write_workbooks(
        _materialize_scorecards(tables, period), tables, period, out_dir
    )
    name_positions = (
        f"'{layout.name}', {list(layout.headers).index('staff_name')}"
        for layout in LAYOUTS
    )
    return summarize_workbooks(
        workbook_index, expr(f"decode(layout, {', '.join(name_positions)})")
    ).select(
        "agency_id",
        "layout",
        "file_name",
        "column_count",
        "frozen_columns",
        "filter_range",
        "data_rows",
        "flagged_rows",
        "count_sum",
        "top_name",
        "bottom_name",
    )


def agency_report_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write every routed agency's workbooks, then queue an email referencing each file.

    Overwrites the month in report_outbox, which has one row per email and recipient. Returns those
    rows with control totals read from each attachment at its stored path.
    """
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    outbox = Outbox(spark, resolve_output_dir(spark, out_dir), _OUTBOX_TABLE, period)
    outbox.withdraw()
    workbook_index = _write_workbooks(
        _materialize_scorecards(tables, period), tables, period, outbox.out_dir
    )
    queued_messages = _enqueue_emails(outbox, tables, workbook_index)
    attachments = queued_messages.select(
        "attachment_path", outbox.resolved("attachment_path").alias("path")
    )
    files = attachments.distinct().join(
        workbook_index.select("path", "file_name", "cells"), "path", "left"
    )
    messages_with_totals = queued_messages.join(
        summarize_workbooks(files), "attachment_path"
    )
    return messages_with_totals.select(
        *queued_messages.columns, "column_count", *CONTROL_TOTAL_COLUMNS
    )


def multi_month_workbook_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write each agency's last twelve report months as one workbook and read it back to verify."""
    tables = InputTables(spark, data_dir)
    periods = recent_periods(run_date)
    staff = tables.staff().select("agency_id", "email")
    totals = staff_totals_by_month(staff, tables.exports(), periods)
    workbook_index = write_year_workbooks(
        totals, periods, f"{resolve_output_dir(spark, out_dir)}/year_workbooks"
    )
    return summarize_workbooks(workbook_index).select(
        "agency_id",
        "sheet_no",
        "sheet_name",
        "data_rows",
        "flagged_rows",
        "count_sum",
        col("bottom_name").alias("bottom_email"),
    )
