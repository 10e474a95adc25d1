"""Reports which tenants have sent a valid copy of every workbook required by the monthly run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, count, lit, size, struct, when
from pyspark.sql.streaming import DataStreamWriter

from stafftally.operators.relational import union_all
from stafftally.sinks.versioned import KeyedTable
from stafftally.sources.sheets import file_names, required_sheet_tables
from stafftally.sources.workbooks import FILE_COLUMNS, inspect_files
from stafftally.streaming.job import StreamJob, build_idempotent_writer


@dataclass(frozen=True)
class WorkbookReadiness(StreamJob):
    """Validates each file's sheets and headers on arrival and keeps one status row per tenant.

    Streaming state holds only the latest file's validation result per tenant and file name,
    never the file contents.
    """

    @property
    def _table(self) -> KeyedTable:
        return self.keyed_table(
            "tenant_readiness",
            "tenant_id bigint, received_files bigint, missing_files array<string>, "
            "faulty_files array<string>, ready boolean, ready_at timestamp_ntz",
            key=("tenant_id",),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        sheet_tables = required_sheet_tables(self.tables.modules())
        required_files = file_names(sheet_tables)
        files_df = self.arrivals("export_workbooks")
        extra_files_df = files_df.filter(~col("file_name").isin(required_files)).select(
            *FILE_COLUMNS
        )
        validation_result = struct(
            "file_id", "received_at", (size("problems") == 0).alias("sound")
        )
        latest_results = [
            struct(
                lit(name).alias("name"),
                F.max(when(col("file_name") == name, validation_result)).alias("file"),
            )
            for name in required_files
        ]
        readiness_df = (
            union_all([inspect_files(files_df, sheet_tables), extra_files_df])
            .groupBy("tenant_id")
            .agg(
                count("*").alias("received_files"), array(*latest_results).alias("owed")
            )
            .selectExpr(
                "*",
                "filter(owed, o -> o.file IS NULL).name AS missing_files",
                "filter(owed, o -> NOT o.file.sound).name AS faulty_files",
            )
            .withColumn("ready", size("missing_files") + size("faulty_files") == 0)
            .withColumn(
                "ready_at", when(col("ready"), array_max("owed.file.received_at"))
            )
            .drop("owed")
        )
        return {"tenant_readiness": build_idempotent_writer(readiness_df, self._table)}

    def result(self) -> DataFrame:
        return self._table.read()
