"""Scorecards as sorted CSV, partitioned by report month and agency. There is no row limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stafftally.operators.relational import with_presorted_row_number
from stafftally.period import ReportingPeriod
from stafftally.sinks.monthly import month_folder
from stafftally.sources.csv_folders import CSV_DIALECT, csv_reader


def write_csv_reports(scorecard: DataFrame, path: str, period: ReportingPeriod) -> None:
    """Overwrite the month's partitions with a scorecard that has a row_no column.

    A large agency is written by several tasks; sorting its files by name gives the report order.
    """
    sorted_df = scorecard.orderBy("agency_id", "row_no").drop("row_no")
    writer = sorted_df.write.mode("overwrite").options(
        **CSV_DIALECT, partitionOverwriteMode="static"
    )
    writer.partitionBy("agency_id").csv(month_folder(path, period))


def read_csv_reports(
    spark: SparkSession, path: str, period: ReportingPeriod, schema: StructType
) -> DataFrame:
    """Read the month's records and add line_no, the row number within each agency.

    `schema` contains the agency_id partition column and the columns in the files.
    """
    records = csv_reader(spark).schema(schema).load(month_folder(path, period))
    return with_presorted_row_number(
        records, ["agency_id"], col("_metadata.file_name"), "line_no"
    )
