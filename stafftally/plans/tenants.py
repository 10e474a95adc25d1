"""End-to-end multi-tenant monthly pipeline, from raw workbooks to formatted scorecards."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    create_map,
    explode,
    expr,
    lit,
    sort_array,
    when,
)

from stafftally.functions.counting import sum_aggregates
from stafftally.operators import delivery
from stafftally.operators.credits import Exports
from stafftally.operators.relational import union_all
from stafftally.operators.rosters import clean_roster, union_rosters
from stafftally.operators.scorecards import build_scorecards
from stafftally.parallel import run_concurrently
from stafftally.period import ReportingPeriod
from stafftally.plans.defaults import RUN_DATE, resolve_output_dir
from stafftally.sinks.monthly import MonthlyTable
from stafftally.sinks.outbox import Outbox
from stafftally.sinks.scorecard_workbooks import write_scorecard_workbooks
from stafftally.sinks.workbooks import CONTROL_TOTAL_COLUMNS, summarize_workbooks
from stafftally.sources import sheets, workbooks
from stafftally.sources.tables import InputTables
from stafftally.specs import (
    PERSON,
    POSITION,
    STANDARD_MODULES,
    TOTAL_COLUMNS,
    ModuleSpec,
    RosterLayout,
)
from stafftally.workspace import materialize

# Default names of a tenant's two reports, used in sheet and file names. A route can override them.
REPORT_NAMES = {POSITION: "Position Staff Entries", PERSON: "Person Staff Entries"}
_OUTBOX_TABLE = "tenant_outbox"


@dataclass(frozen=True)
class _TenantRunResult:
    cards: Mapping[RosterLayout, DataFrame]
    failures: DataFrame
    index: DataFrame  # Written workbooks, keyed by tenant_id and layout


def _list_tenant_reports(
    files: DataFrame, names: Mapping[RosterLayout, str]
) -> DataFrame:
    """Return one row per tenant and layout, with its report_name."""
    name_map = create_map(
        *(lit(text) for layout, name in names.items() for text in (layout.name, name))
    )
    tenants = files.select("tenant_id").distinct()
    return tenants.select("tenant_id", explode(name_map).alias("layout", "report_name"))


def _generate_tenant_reports(
    files: DataFrame,
    reports: DataFrame,
    roster_sheets: Sequence[sheets.SheetTable],
    modules: Sequence[ModuleSpec],
    period: ReportingPeriod,
    out_dir: str,
) -> _TenantRunResult:
    spark = files.sparkSession
    required_sheets = [*roster_sheets, *sheets.export_sheets(modules)]
    Outbox(spark, out_dir, _OUTBOX_TABLE, period).withdraw()
    superseded = materialize(workbooks.superseded_files(files), "superseded-files")
    ingested = workbooks.ingest(files, required_sheets, ignored=superseded)
    failures = union_all(
        [ingested.rejections, workbooks.missing_files(files, required_sheets)]
    )
    failures = MonthlyTable(spark, f"{out_dir}/failed_tenants").replace(
        period, failures
    )

    def exclude_failed_tenants(df: DataFrame) -> DataFrame:
        return df.join(failures, "tenant_id", "left_anti")

    valid_tables = {
        name: exclude_failed_tenants(table) for name, table in ingested.tables.items()
    }
    exports = Exports(
        valid_tables["records"],
        valid_tables["collaborators"],
        valid_tables["accounts"],
        ("tenant_id",),
    )
    rosters = {
        layout: clean_roster(valid_tables[layout.name], layout, "tenant_id")
        for layout in REPORT_NAMES
    }
    lazy_scorecards = build_scorecards(rosters, exports, modules, period)
    scorecards = run_concurrently(
        spark,
        lambda layout: materialize(lazy_scorecards[layout], "scorecard"),
        lazy_scorecards,
    )
    path = f"{out_dir}/tenant_workbooks"
    workbook_index = write_scorecard_workbooks(
        scorecards, exclude_failed_tenants(reports), modules, period, path
    )
    return _TenantRunResult(scorecards, failures, workbook_index)


def monthly_run_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Generate each tenant's two formatted scorecard workbooks from its eight raw workbooks.

    Only a tenant's latest file of each name is used, and joins never cross tenants. A tenant with
    a missing or rejected file is recorded in failed_tenants without blocking the others. Returns
    the totals for every staff row of the successful tenants.
    """
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    files = tables.read("export_workbooks")
    out_dir = resolve_output_dir(spark, out_dir)
    reports = _list_tenant_reports(files, REPORT_NAMES)
    roster_sheets = sheets.roster_sheets()
    run_result = _generate_tenant_reports(
        files, reports, roster_sheets, tables.modules(), period, out_dir
    )
    return union_rosters(
        run_result.cards, "tenant_id", keep=[*TOTAL_COLUMNS, "zero_entries"]
    )


def tenant_report_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Like `monthly_run_from_workbooks`, but name reports from tenant_routes and queue emails.

    The month's tenant_outbox partition stays empty until all workbooks are written. Returns one
    row per tenant and layout, with a `status` giving the reason if its email was not queued, and
    control totals read back from its workbook.
    """
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    files = tables.read("export_workbooks")
    out_dir = resolve_output_dir(spark, out_dir)
    join_keys = ["tenant_id", "layout"]
    outbox = Outbox(spark, out_dir, _OUTBOX_TABLE, period)
    routes = delivery.get_latest_routes(tables.read("tenant_routes"), join_keys)
    report_routes = materialize(
        _list_tenant_reports(files, REPORT_NAMES).join(routes, join_keys, "left"),
        "routes",
    )
    report_name = coalesce(delivery.report_name("agency_name"), "report_name").alias(
        "report_name"
    )

    reports = report_routes.select(*join_keys, report_name)
    roster_sheets = sheets.roster_sheets()
    run_result = _generate_tenant_reports(
        files, reports, roster_sheets, tables.modules(), period, out_dir
    )
    workbook_summaries = summarize_workbooks(
        run_result.index.withColumn("workbook_path", outbox.relative("path"))
    )
    messages = delivery.build_mail_messages(report_routes, period, keys=join_keys)
    outcomes = messages.join(workbook_summaries, join_keys, "left").withColumn(
        "status", delivery.mail_status()
    )
    outcomes = materialize(outcomes, "delivery-outcomes")
    attachment_path = col("workbook_path").alias("attachment_path")
    outbox.queue(
        outcomes.filter("status = 'queued'").select(*messages.columns, attachment_path)
    )
    return outcomes.select(
        *join_keys,
        "status",
        "send_from",
        concat("send_to", "cc").alias("recipients"),
        "subject",
        "attachment_name",
        "workbook_path",
        *CONTROL_TOTAL_COLUMNS,
    )


def _ledger(files: DataFrame, run_result: _TenantRunResult) -> DataFrame:
    def collect_file_names(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("file_name"))))

    def sum_data_rows(layout: RosterLayout) -> Column:
        return expr(
            f"sum(data_rows) FILTER (WHERE layout = '{layout.name}') {layout.name}_rows"
        )

    ledger_inputs = [
        files.select("tenant_id", "size"),
        run_result.failures,
        summarize_workbooks(run_result.index),
    ]
    is_missing = col("problem") == workbooks.MISSING_FILE
    return (
        union_all(ledger_inputs)
        .groupBy("tenant_id")
        .agg(
            F.sum("size").alias("input_bytes"),
            collect_file_names(is_missing).alias("missing_files"),
            collect_file_names(~is_missing).alias("rejected_files"),
            (count("problem") == 0).alias("served"),
            *map(sum_data_rows, REPORT_NAMES),
            *sum_aggregates(["flagged_rows", "count_sum"]),
        )
    )


def monthly_run_from_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    catalog_dir: str | None = None,
    header_row: int = 1,
    staff_workbook: str = sheets.STAFF_WORKBOOK,
    position_sheet: str = sheets.POSITION_SHEET,
    person_sheet: str = sheets.PERSON_SHEET,
    position_report: str = REPORT_NAMES[POSITION],
    person_report: str = REPORT_NAMES[PERSON],
) -> DataFrame:
    """Like `monthly_run_from_workbooks`, but read a folder of xlsx files and audit every tenant.

    `data_dir` holds one organisation's files, or one `tenant_id=<n>` subfolder per tenant.
    Modules come from the module_catalog in `catalog_dir`, defaulting to the standard modules. The
    remaining options describe the staff workbook, the only manually maintained one, and name the
    two reports. Writes and returns tenant_ledger: each tenant's input size, its missing and
    rejected files, and, if it succeeded, control totals read back from its workbooks.
    """
    modules = (
        InputTables(spark, catalog_dir).modules() if catalog_dir else STANDARD_MODULES
    )
    roster_sheets = sheets.roster_sheets(staff_workbook, position_sheet, person_sheet)
    required_file_names = sheets.file_names(
        [*roster_sheets, *sheets.export_sheets(modules)]
    )
    files = workbooks.read_workbook_folder(
        spark, data_dir, {staff_workbook: header_row}
    )
    files = files.filter(col("file_name").isin(required_file_names))
    period = ReportingPeriod.for_run(run_date)
    out_dir = resolve_output_dir(spark, out_dir)
    reports = _list_tenant_reports(
        files, {POSITION: position_report, PERSON: person_report}
    )
    run_result = _generate_tenant_reports(
        files, reports, roster_sheets, modules, period, out_dir
    )
    return MonthlyTable(spark, f"{out_dir}/tenant_ledger").replace(
        period, _ledger(files, run_result)
    )
