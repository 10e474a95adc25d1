"""Tables partitioned by report month, where a rerun overwrites only its own partition."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stafftally.period import ReportingPeriod
from stafftally.workspace import list_paths, write_table


def month_folder(path: str, period: ReportingPeriod) -> str:
    """Return the partition directory for a report month under `path`."""
    return f"{path}/report_month={period.key}"


@dataclass(frozen=True)
class MonthlyTable:
    """A Parquet table partitioned by report_month, which any Spark job can read."""

    spark: SparkSession
    path: str

    def replace(self, period: ReportingPeriod, df: DataFrame) -> DataFrame:
        """Overwrite one month's partition with `df` and return the persisted rows.

        Writes directly to the partition directory, because dynamic partition overwrite would keep
        the old data when `df` is empty.
        """
        return write_table(df.drop("report_month"), month_folder(self.path, period))

    def replace_all(
        self, periods: Sequence[ReportingPeriod], df: DataFrame
    ) -> DataFrame:
        """Like `replace` for several months in one job; `df` must have a report_month column."""
        previous_files = {period: self.files(period) for period in periods}
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("report_month").parquet(self.path)
        for period, files in previous_files.items():
            if files & self.files(period):
                self.replace(period, df.limit(0))
        stored_df = (
            self.spark.read.schema(df.schema).parquet(self.path).select(*df.columns)
        )
        return stored_df.filter(
            col("report_month").isin([period.key for period in periods])
        )

    def clear(self, period: ReportingPeriod) -> None:
        """Truncate the month's partition if it exists."""
        if self.files(period):
            self.replace(
                period, self.spark.createDataFrame([], self.read_month(period).schema)
            )

    def read(self) -> DataFrame:
        """Read all partitions, with report_month as the first column."""
        stored_df = self.spark.read.parquet(self.path)
        data_columns = [name for name in stored_df.columns if name != "report_month"]
        return stored_df.select(col("report_month").cast("string"), *data_columns)

    def read_month(self, period: ReportingPeriod) -> DataFrame:
        """Read one month's partition."""
        return self.spark.read.parquet(month_folder(self.path, period))

    def files(self, period: ReportingPeriod) -> set[str]:
        """Return the month's Parquet file paths, or an empty set if it was never written."""
        return set(
            list_paths(self.spark, f"{month_folder(self.path, period)}/*.parquet")
        )
