"""Reads CSV, preserving whitespace, line breaks and the distinction between null and ''."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit

from stafftally.functions.counting import quoted
from stafftally.operators.relational import union_all
from stafftally.sources.tables import require_columns
from stafftally.specs import ModuleSpec

# RFC 4180 with a header. An unquoted empty field is null; a quoted one is an empty string.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Columns required in every module export, in addition to its ID column.
EXPORT_COLUMNS = {
    "reported_by_email": "string",
    "created": "timestamp_ntz",
    "modified": "timestamp_ntz",
    "title": "string",
}


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a CSV reader that fails on malformed records or a header/schema mismatch."""
    # The default nullValue is '', which would also convert quoted empty strings to null.
    null_sentinel = uuid.uuid4().hex
    return spark.read.format("csv").options(
        **CSV_DIALECT,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )


def module_folder(root: str, module: ModuleSpec) -> str:
    """Return the path of a module's CSV export folder, which is named after its workbook."""
    return f"{root}/{module.workbook_name.removesuffix('.xlsx')}"


def _read_module(spark: SparkSession, root: str, module: ModuleSpec) -> DataFrame:
    folder = module_folder(root, module)
    column_types = {module.id_column: "bigint", **EXPORT_COLUMNS}
    headers = csv_reader(spark).load(folder).columns or list(column_types)
    require_columns(headers, column_types, folder)
    schema = ", ".join(
        f"{quoted(header)} {column_types.get(header, 'string')}" for header in headers
    )
    df = csv_reader(spark).schema(schema).load(folder)
    return df.select(
        lit(module.module_no).cast("bigint").alias("module_no"),
        lit(module.label).alias("module_label"),
        col(quoted(module.id_column)).alias("record_id"),
        *EXPORT_COLUMNS,
    )


def read_module_folders(
    spark: SparkSession, root: str, modules: Sequence[ModuleSpec]
) -> DataFrame:
    """Read and union the modules' CSV exports. Input columns may be in any order."""
    return union_all(_read_module(spark, root, module) for module in modules)
