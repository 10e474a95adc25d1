"""Jobs that validate raw workbooks or untyped text and load them into typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stafftally.operators.relational import union_all
from stafftally.plans.defaults import resolve_output_dir
from stafftally.sources import sheets, untyped, workbooks
from stafftally.sources.tables import InputTables
from stafftally.workspace import materialize, write_table


def workbook_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all unreadable workbooks, missing sheets and missing columns before a run."""
    tables = InputTables(spark, data_dir)
    required_tables = sheets.required_sheet_tables(tables.modules())
    return workbooks.find_layout_problems(
        tables.read("export_workbooks"), required_tables
    )


def workbook_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize schema drift: frequency, location and first occurrence of each sheet and header."""
    return workbooks.summarize_header_drift(
        InputTables(spark, data_dir).read("export_workbooks")
    )


def _ingest_tables(
    tables: InputTables, wanted: Sequence[sheets.SheetTable], path: str
) -> Sequence[DataFrame]:
    """Return one DataFrame per table in `wanted`, listing rejected files in `{path}_quarantine`."""
    result = workbooks.ingest(
        tables.read("export_workbooks"), wanted, f"{path}_quarantine"
    )
    return list(result.tables.values())


def workbook_records_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the data sheets of all module workbooks into one typed table, partitioned by module."""
    tables = InputTables(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/records"
    (records,) = _ingest_tables(tables, [sheets.record_sheets(tables.modules())], path)
    records = records.withColumnsRenamed(
        {"created": "created_date", "modified": "modified_date"}
    )
    return write_table(records, path, partition_by=["module_no"])


def workbook_collaborators_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all module workbooks' collaborator sheets into one table, partitioned by module."""
    tables = InputTables(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/collaborators"
    (collaborators,) = _ingest_tables(
        tables, [sheets.collaborator_sheets(tables.modules())], path
    )
    return write_table(collaborators, path, partition_by=["module_no"])


def workbook_accounts_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the user exports of all tenants into one typed account table."""
    path = f"{resolve_output_dir(spark, out_dir)}/accounts"
    (accounts,) = _ingest_tables(
        InputTables(spark, data_dir), [sheets.ACCOUNT_SHEETS], path
    )
    return write_table(accounts, path)


def workbook_rosters_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load both staff sheets of all tenants into one raw roster table."""
    path = f"{resolve_output_dir(spark, out_dir)}/rosters"
    sheet_tables = sheets.roster_sheets()
    roster_dfs = _ingest_tables(InputTables(spark, data_dir), sheet_tables, path)
    rosters = union_all(
        df.withColumn("layout", lit(table.name))
        for table, df in zip(sheet_tables, roster_dfs, strict=True)
    )
    lineage_columns = ("file_id", "layout", "sheet_row", "tenant_id")
    staff_columns = (
        "unit",
        "job_class",
        "staff_name",
        "last_name",
        "first_name",
        "email",
    )
    return write_table(rosters.select(*lineage_columns, *staff_columns), path)


def untyped_records_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse text rows, write the valid ones and quarantine the rest with a rejection reason.

    With `strict`, an invalid date fails the job before either table is written. Returns all rows.
    """
    path = f"{resolve_output_dir(spark, out_dir)}/typed_records"
    raw_records = InputTables(spark, data_dir).read("untyped_records")
    parsed_records = materialize(
        untyped.parse_records(raw_records, strict=strict), "typed-lines"
    )
    write_table(untyped.accepted_rows(parsed_records), path)
    write_table(untyped.quarantined_rows(parsed_records), f"{path}_quarantine")
    return parsed_records.drop("original")
