"""Writes agency workbooks: monthly scorecards and annual reports with one sheet per month."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from stafftally.operators.delivery import report_file_name
from stafftally.operators.relational import union_all
from stafftally.operators.scorecards import display_headers, report_sort_keys
from stafftally.parallel import run_concurrently
from stafftally.period import ReportingPeriod
from stafftally.sinks.monthly import month_folder
from stafftally.sinks.sheet_xml import SheetFormat
from stafftally.sinks.workbooks import write_workbooks
from stafftally.specs import TOTAL_COLUMNS, ModuleSpec, RosterLayout
from stafftally.workspace import materialize

YEAR_SHEET_FORMAT = SheetFormat(
    headers={name: name for name in ("email", "zero_entries", *TOTAL_COLUMNS)},
    frozen_columns=2,
    highlight=("email", "zero_entries"),
)


def scorecard_format(
    layout: RosterLayout, modules: Sequence[ModuleSpec], period: ReportingPeriod
) -> SheetFormat:
    """Return a format that freezes the identity columns and highlights staff with no entries."""
    headers = display_headers(layout, modules, period)
    return SheetFormat(
        headers, len(layout.headers), highlight=("staff_name", "zero_entries")
    )


def write_scorecard_workbooks(
    scorecards: Mapping[RosterLayout, DataFrame],
    reports_df: DataFrame,
    modules: Sequence[ModuleSpec],
    period: ReportingPeriod,
    path: str,
) -> DataFrame:
    """Write a monthly workbook per row of `reports_df` and return the file index with `layout`.

    `reports_df` contains the report's key columns, layout and report_name. The scorecards are
    scanned twice, so they should be materialized.
    """
    keys = reports_df.drop("layout", "report_name").columns

    def write_layout(layout: RosterLayout) -> DataFrame:
        sheets_df = reports_df.filter(col("layout") == layout.name).select(
            *keys,
            report_file_name(col("report_name"), period).alias("file_name"),
            lit(1).alias("sheet_no"),
            col("report_name").alias("sheet_name"),
        )
        index_df = write_workbooks(
            scorecards[layout].withColumn("sheet_no", lit(1)),
            sheets_df,
            keys,
            report_sort_keys(layout),
            scorecard_format(layout, modules, period),
            f"{month_folder(path, period)}/layout={layout.name}",
        )
        return index_df.withColumn("layout", lit(layout.name))

    return union_all(
        run_concurrently(reports_df.sparkSession, write_layout, scorecards).values()
    )


def write_year_workbooks(
    totals_df: DataFrame, periods: Sequence[ReportingPeriod], folder: str
) -> DataFrame:
    """Write one workbook per agency from `staff_totals_by_month` and return the file index."""
    sheet_no = array_position(
        lit([period.key for period in periods]), col("report_month")
    )
    rows_df = materialize(totals_df.withColumn("sheet_no", sheet_no), "year-rows")
    file_name = lit(f"Staff Entries {periods[0].key} to {periods[-1].key}.xlsx")
    sheets_df = rows_df.select(
        "agency_id",
        file_name.alias("file_name"),
        "sheet_no",
        col("report_month").alias("sheet_name"),
    )
    return write_workbooks(
        rows_df,
        sheets_df.distinct(),
        ["agency_id"],
        ["email"],
        YEAR_SHEET_FORMAT,
        folder,
    )
