"""Writes one formatted workbook per group of rows, all groups in parallel.

Spark computes column widths, sorts the rows and renders them as sheet XML; Python only zips the
result. Each file is written by a single task, whose size is bounded by the xlsx row limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    get,
    isnull,
    lit,
    max_by,
    min_by,
    octet_length,
    posexplode_outer,
    raise_error,
    replace,
    row_number,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from stafftally.operators.scorecards import column_widths_agg
from stafftally.parallel import repartition_by_keys
from stafftally.sinks.sheet_xml import (
    SheetFormat,
    sheet_footer_xml,
    sheet_header_xml,
    row_xml,
)
from stafftally.sinks.xlsx import write_xlsx_files
from stafftally.sources.xlsx import BOOLEAN, NUMBER, decode_workbooks
from stafftally.workspace import (
    list_paths,
    materialize_with_metrics,
    qualified_path,
    write_table,
)

# Maximum number of rows in an xlsx sheet, including the header.
MAX_SHEET_ROWS = 1_048_576

# Per-sheet control totals computed by `summarize_workbooks`.
CONTROL_TOTAL_COLUMNS = ("data_rows", "flagged_rows", "count_sum")

# Characters that some file systems reject in file names, and the maximum portable name length.
_UNSAFE_FILE_NAME_CHARS = r'[\x00-\x1f/\\:*?"<>|]'
_MAX_FILE_NAME_BYTES = 255
_FALLBACK_FILE_NAME = "workbook.xlsx"

# Sized so that each task runs for about 30 seconds.
_CELLS_PER_TASK = 5_000_000


def _encode_file_name(name: Column) -> Column:
    """Percent-encode unsafe characters, using the fallback name if the result is too long."""

    def encode_char(char: Column) -> Column:
        is_unsafe = char.rlike(_UNSAFE_FILE_NAME_CHARS) | (char == "%")
        return when(is_unsafe, concat(lit("%"), F.hex(char))).otherwise(char)

    encoded = array_join(transform(split(name, ""), encode_char), "")
    return when(octet_length(encoded) <= _MAX_FILE_NAME_BYTES, encoded).otherwise(
        _FALLBACK_FILE_NAME
    )


def _decode_file_name() -> Column:
    """Invert `_encode_file_name` for an index row, using `file_name` for the lossy fallback."""
    encoded = substring_index("path", "/", -1)
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded == _FALLBACK_FILE_NAME, col("file_name")).otherwise(decoded)


def _new_run_folder(spark: SparkSession, folder: str) -> str:
    previous_runs = (
        int(path.rpartition("=")[2]) for path in list_paths(spark, f"{folder}/run=*")
    )
    return qualified_path(spark, f"{folder}/run={max(previous_runs, default=0) + 1}")


def _file_path(folder: str, keys: Sequence[str]) -> Column:
    """Build the output path, partitioned by `keys` to avoid file name collisions."""
    partition_dirs = [
        concat(lit(f"{key}="), url_encode(col(key).cast("string"))) for key in keys
    ]
    return concat_ws(
        "/", lit(folder), *partition_dirs, _encode_file_name(col("file_name"))
    )


def _plan_sheets(
    rows_df: DataFrame,
    sheets_df: DataFrame,
    keys: Sequence[str],
    sheet_format: SheetFormat,
    folder: str,
) -> tuple[DataFrame, int]:
    """Return each sheet's path, widths and sheet_rows, along with the total row count.

    Fails if any sheet exceeds `MAX_SHEET_ROWS`.
    """
    sizes_df = rows_df.groupBy(*keys, "sheet_no").agg(
        count("*").alias("data_rows"),
        column_widths_agg(sheet_format.headers).alias("widths"),
    )
    header_widths = lit([len(header) + 1 for header in sheet_format.headers.values()])
    row_count = coalesce("data_rows", lit(0)) + 1
    error_message = format_string(
        f"'%s' needs %d rows but a sheet holds {MAX_SHEET_ROWS}; export it as CSV instead",
        "file_name",
        row_count,
    )
    plan_df = sheets_df.join(sizes_df, [*keys, "sheet_no"], "left").select(
        *keys,
        "file_name",
        "sheet_no",
        "sheet_name",
        _file_path(folder, keys).alias("path"),
        coalesce("widths", header_widths).alias("widths"),
        when(row_count > MAX_SHEET_ROWS, raise_error(error_message))
        .otherwise(row_count)
        .alias("sheet_rows"),
    )
    plan_df, metrics = materialize_with_metrics(
        plan_df, "sheet-plan", total=F.sum("sheet_rows")
    )
    return plan_df, metrics["total"] or 0


def write_workbooks(
    rows_df: DataFrame,
    sheets_df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[Column | str],
    sheet_format: SheetFormat,
    folder: str,
) -> DataFrame:
    """Write the workbooks to a new `<folder>/run=<n>`, then their index to `<folder>/index`.

    All sheet row counts are validated before any file is written. A rerun replaces the whole set:
    the index is overwritten once the new run completes and never references stale files.

    Args:
        rows_df: `keys`, sheet_no and the columns of `sheet_format`. Scanned twice, so it should
            be materialized. Rows with no matching sheet in `sheets_df` are dropped.
        sheets_df: One row per sheet, including empty ones: `keys`, file_name, sheet_no, sheet_name.
        keys: Non-null columns that identify a file.
        sort_keys: Sort order of the rows within each sheet.

    Returns:
        The persisted index: `keys`, file_name, path and the cell count in `cells`.
    """
    run_folder = _new_run_folder(rows_df.sparkSession, folder)
    num_columns = len(sheet_format.headers)
    plan_df, total_rows = _plan_sheets(
        rows_df, sheets_df, keys, sheet_format, run_folder
    )
    # Upper bound: under 100 bytes of markup per cell, and at most 7 bytes per escaped character.
    max_row_bytes = aggregate(
        "widths", lit(100.0), lambda acc, width: acc + 100 + 7 * width
    )
    sheet_metadata = struct(
        "path",
        col("sheet_no").alias("number"),
        col("sheet_name").alias("name"),
        lit(sheet_format.header_range).alias("filtered"),
        sheet_footer_xml(sheet_format).alias("closing_xml"),
        (max_row_bytes * col("sheet_rows") >= 2**31).alias("huge"),
    )
    headers_df = plan_df.select(
        "path",
        "sheet_no",
        sheet_metadata.alias("sheet"),
        sheet_header_xml(sheet_format).alias("xml"),
    )
    data_df = rows_df.join(
        plan_df.select(*keys, "sheet_no", "path"), [*keys, "sheet_no"]
    )
    sheet_window = Window.partitionBy("path", "sheet_no").orderBy(
        isnull("sheet"), *sort_keys
    )
    num_tasks = total_rows * num_columns / _CELLS_PER_TASK
    fragments_df = (
        repartition_by_keys(
            data_df.unionByName(headers_df, allowMissingColumns=True),
            "path",
            tasks=num_tasks,
        )
        .withColumn("sheet_row", row_number().over(sheet_window))
        .sortWithinPartitions("path", "sheet_no", "sheet_row")
        .withColumn("sheet_row", col("sheet_row").cast("string"))
        .select(
            "sheet", coalesce("xml", row_xml(sheet_format, rows_df.schema)).alias("xml")
        )
    )
    write_xlsx_files(fragments_df)
    cell_count = (F.sum("sheet_rows") * num_columns).alias("cells")
    return write_table(
        plan_df.groupBy(*keys, "file_name", "path").agg(cell_count), f"{folder}/index"
    )


def summarize_workbooks(
    index_df: DataFrame, name_position: Column | int = 0
) -> DataFrame:
    """Read the indexed workbooks back and compute control totals for each sheet.

    Returns each file's keys and name with sheet_no, sheet_name, column_count, frozen_columns,
    filter_range, data_rows, flagged_rows (rows with a true cell), count_sum (sum of all numeric
    cells), and top_name and bottom_name (the first and last row's values at the zero-based
    `name_position`).
    """
    num_tasks = (index_df.agg(F.sum("cells")).first()[0] or 0) / _CELLS_PER_TASK
    index_df = index_df.drop("cells").withColumn("file_name", _decode_file_name())
    file_columns = index_df.drop("path").columns
    files_df = repartition_by_keys(index_df, "path", tasks=num_tasks).withColumnRenamed(
        "path", "file_path"
    )
    decoded_df = decode_workbooks(files_df.withColumn("header_row", lit(1)))

    def filter_cells(cell_type: str) -> Column:
        return F.filter("cells", lambda _, i: substring("kinds", i + 1, 1) == cell_type)

    row_sum = aggregate(
        filter_cells(NUMBER), expr("0L"), lambda acc, x: acc + x.cast("bigint")
    )
    name_cell = get("cells", name_position)
    read_error = raise_error(
        format_string("cannot read %s back: %s", "file_name", "error")
    )
    sheet_metadata = when(col("error").isNotNull(), read_error).otherwise(col("sheets"))
    return (
        decoded_df.select("*", posexplode_outer(sheet_metadata).alias("place", "sheet"))
        .groupBy(
            *file_columns, coalesce("sheet_name", "sheet.name").alias("sheet_name")
        )
        .agg(
            (F.max("place") + 1).alias("sheet_no"),
            F.max(array_size("sheet.headers")).alias("column_count"),
            F.max("sheet.frozen_columns").alias("frozen_columns"),
            F.max("sheet.filter_range").alias("filter_range"),
            count("sheet_row").alias("data_rows"),
            count_if(array_contains(filter_cells(BOOLEAN), "True")).alias(
                "flagged_rows"
            ),
            coalesce(F.sum(row_sum), lit(0)).alias("count_sum"),
            min_by(name_cell, "sheet_row").alias("top_name"),
            max_by(name_cell, "sheet_row").alias("bottom_name"),
        )
    )
