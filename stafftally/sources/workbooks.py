"""Bulk validation and ingestion of Excel workbooks.

Throughout this module, `files` is a DataFrame of raw files: file_id, tenant_id, file_name,
header_row, received_at and either file_bytes or file_path. Invalid files are reported and
quarantined without failing the rest of the batch.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    format_string,
    from_json,
    get,
    inline,
    isnull,
    lit,
    map_entries,
    min_by,
    posexplode,
    regexp_extract,
    struct,
    substring,
    substring_index,
    timestamp_millis,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stafftally.files import list_directory, read_file
from stafftally.functions import cells
from stafftally.operators.relational import lookup_join, union_all
from stafftally.parallel import core_count, repartition_by_keys, estimate_input_bytes
from stafftally.sources import xlsx
from stafftally.sources.sheets import CellType, SheetTable, file_names
from stafftally.workspace import (
    materialize,
    materialize_with_metrics,
    new_folder,
    qualified_path,
    write_table,
)

FILE_COLUMNS = ("file_id", "tenant_id", "file_name")
HEADER_ROWS_FILE = "header_rows.jsonl"
MISSING_FILE = "missing_file"

# Target input size per task: about one minute of workbook decoding.
_BYTES_PER_TASK = 32 << 20
_FOLDERS_PER_TASK = 1000

# Day 0 in workbooks that use the 1904 date system.
_EPOCH_1904 = date(1904, 1, 1)


def _lookup_by_file_name(values: Mapping[str, object], value_type: str) -> Column:
    """Look up each row's file_name in a small Python mapping."""
    return from_json(lit(json.dumps(values)), f"map<string, {value_type}>")[
        col("file_name")
    ]


def _join_header_rows(files: DataFrame, folder: str) -> DataFrame:
    """Join header row overrides by path. Only paths are shuffled; tasks read the files later."""
    overrides = files.sparkSession.read.schema("file_name string, header_row int").json(
        folder,
        pathGlobFilter=HEADER_ROWS_FILE,
        recursiveFileLookup=True,
        mode="FAILFAST",
    )
    path_tenant_id = regexp_extract(
        "_metadata.file_path", "/tenant_id=(-?[0-9]+)/[^/]+$", 1
    )
    tenant_id = coalesce(path_tenant_id.try_cast("bigint"), lit(0)).alias("tenant_id")
    overrides = overrides.groupBy(tenant_id, "file_name").agg(
        F.max("header_row").alias("listed_row")
    )
    joined = files.drop("file_bytes").join(
        overrides, ["tenant_id", "file_name"], "left"
    )
    joined = joined.withColumn("header_row", coalesce("listed_row", "header_row"))
    joined, metrics = materialize_with_metrics(
        joined.drop("listed_row"), "files", size=F.sum("size")
    )
    return repartition_by_keys(
        joined, "file_id", tasks=(metrics["size"] or 0) / _BYTES_PER_TASK
    )


def _list_tenant_folders(root: str) -> list[str]:
    """List tenant partition folder names, or return an empty list if only Spark can read the path."""
    try:
        names = [entry.base_name for entry in list_directory(root) if not entry.is_file]
    except (OSError, pa.ArrowException):
        return []
    return [name for name in names if name.startswith("tenant_id=")]


def _list_workbooks_distributed(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> DataFrame:
    """List the workbooks in the tenant folders, with any header row override in `listed_row`.

    Listing runs on the executors because Spark's file sources would collect every file status on
    the driver. As with those sources, hidden and empty files are skipped.
    """
    schema = "folder string, file_name string, modified long, size long, listed_rows array<int>"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_workbooks(folder: str) -> Iterator[tuple]:
        files_by_name = {
            file.base_name: file
            for file in list_directory(f"{root}/{folder}")
            if file.is_file
        }
        overrides = {}
        if HEADER_ROWS_FILE in files_by_name:
            lines = read_file(f"{root}/{folder}/{HEADER_ROWS_FILE}").splitlines()
            for entry in map(json.loads, filter(bytes.strip, lines)):
                overrides.setdefault(entry.get("file_name"), []).append(
                    entry.get("header_row")
                )
        for name, file in files_by_name.items():
            if name.endswith(".xlsx") and not name.startswith((".", "_")) and file.size:
                yield folder, name, file.mtime_ns // 10**6, file.size, overrides.get(
                    name
                )

    def list_partition_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if rows := [
                row
                for name in batch["folder"].to_pylist()
                for row in iter_workbooks(name)
            ]:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    folders_df = spark.createDataFrame(pa.table({"folder": folders}))
    folders_df = repartition_by_keys(
        folders_df, "folder", tasks=len(folders) / _FOLDERS_PER_TASK
    )
    path = concat_ws("/", lit(root), "folder", "file_name")
    files = folders_df.mapInArrow(list_partition_files, schema).select(
        xxhash64(path).alias("file_id"),
        substring_index("folder", "=", -1).cast("bigint").alias("tenant_id"),
        "file_name",
        timestamp_millis("modified").cast("timestamp_ntz").alias("received_at"),
        "size",
        path.alias("file_path"),
        array_max("listed_rows").alias("listed_row"),
    )
    files, metrics = materialize_with_metrics(files, "files", size=F.sum("size"))
    return repartition_by_keys(
        files, "file_id", tasks=(metrics["size"] or 0) / _BYTES_PER_TASK
    )


def read_workbook_folder(
    spark: SparkSession, folder: str, header_rows: Mapping[str, int] | None = None
) -> DataFrame:
    """Read `<folder>/tenant_id=<n>/<name>.xlsx` into a DataFrame of raw files with their `size`.

    Files directly under the folder are assigned to tenant 0. The header row defaults to 1 and can
    be set per file name with `header_rows`. A `HEADER_ROWS_FILE` sidecar takes precedence over
    both; each of its JSON lines gives a file_name and its header_row.
    """
    header_row = coalesce(_lookup_by_file_name(header_rows or {}, "int"), lit(1))
    root = qualified_path(spark, folder)
    if tenant_folders := _list_tenant_folders(root):
        files = _list_workbooks_distributed(spark, root, tenant_folders)
        files = files.withColumn("header_row", coalesce("listed_row", header_row))
        return files.drop("listed_row")
    reader = spark.read.format("binaryFile")
    binary_files = reader.load(folder, pathGlobFilter="*.xlsx")
    tenant_id = col("tenant_id") if "tenant_id" in binary_files.columns else lit(0)
    files = binary_files.select(
        xxhash64("path").alias("file_id"),
        tenant_id.cast("bigint").alias("tenant_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        col("length").alias("size"),
        col("path").alias("file_path"),
        col("content").alias("file_bytes"),
    )
    files = files.withColumn("header_row", header_row)
    if reader.load(folder, pathGlobFilter=HEADER_ROWS_FILE).isEmpty():
        return files.drop("file_path")
    return _join_header_rows(files, folder)


def superseded_files(files: DataFrame) -> DataFrame:
    """Return every file_id except the latest (highest) for each tenant and file name."""
    latest = files.groupBy("tenant_id", "file_name").agg(
        F.max("file_id").alias("file_id")
    )
    return files.select("file_id").join(latest, "file_id", "left_anti")


def missing_files(files: DataFrame, tables: Sequence[SheetTable]) -> DataFrame:
    """Return the tenant_id and file_name of each missing required file, for tenants in `files`."""
    required = file_names(tables)
    received = collect_set(when(col("file_name").isin(required), col("file_name")))
    missing = files.groupBy("tenant_id").agg(
        array_except(lit(required), received).alias("unsent")
    )
    return missing.select(
        "tenant_id",
        explode("unsent").alias("file_name"),
        lit(MISSING_FILE).alias("problem"),
    )


def _repartition_if_small(files: DataFrame) -> DataFrame:
    """Repartition file contents if the input is streaming or too small to use all cores.

    Large batch inputs are decoded in their source partitions to avoid a shuffle.
    """
    if "file_bytes" not in files.columns:
        return files
    should_repartition = (
        files.isStreaming
        or estimate_input_bytes(files) < core_count(files) * _BYTES_PER_TASK
    )
    return repartition_by_keys(files, "file_id") if should_repartition else files


def _required_headers_expr(tables: Sequence[SheetTable]) -> Column:
    """Build a map column from each file's required sheet names to their required headers."""
    layouts = {name: {} for name in file_names(tables)}
    for table in tables:
        for sheet in table.sheets:
            layouts[sheet.file_name][sheet.name] = sheet.headers
    return _lookup_by_file_name(layouts, "map<string, array<string>>")


def _decode(
    files: DataFrame, tables: Sequence[SheetTable], with_rows: bool
) -> DataFrame:
    matching_files = _repartition_if_small(
        files.where(col("file_name").isin(file_names(tables)))
    )
    return xlsx.decode_workbooks(
        matching_files.withColumn("wanted", _required_headers_expr(tables)), with_rows
    )


def _layout_problems_expr(tables: Sequence[SheetTable]) -> Column:
    """Build an array column of a file's layout problems from its decoded summary row."""
    null_string = lit(None).cast("string")

    def build_problem(
        kind: str, sheet: Column = null_string, header: Column = null_string
    ) -> Column:
        return struct(
            lit(kind).alias("problem"),
            sheet.alias("sheet_name"),
            header.alias("column_name"),
        )

    def find_sheet_problems(required: Column) -> Column:
        matched_sheet = get(
            F.filter("sheets", lambda sheet: sheet["name"] == required["key"]), 0
        )
        missing_headers = array_except(required["value"], matched_sheet["headers"])
        return when(
            matched_sheet.isNull(),
            array(build_problem("missing_sheet", required["key"])),
        ).otherwise(
            transform(
                missing_headers,
                lambda header: build_problem("missing_column", required["key"], header),
            )
        )

    return when(col("error").isNotNull(), array(build_problem("unreadable"))).otherwise(
        flatten(
            transform(map_entries(_required_headers_expr(tables)), find_sheet_problems)
        )
    )


def inspect_files(files: DataFrame, tables: Sequence[SheetTable]) -> DataFrame:
    """Return one row per source file of `tables`, with an array of its layout `problems`."""
    summaries = _decode(files, tables, with_rows=False)
    return summaries.select(
        *FILE_COLUMNS, "received_at", _layout_problems_expr(tables).alias("problems")
    )


def find_layout_problems(files: DataFrame, tables: Sequence[SheetTable]) -> DataFrame:
    """Return one row per unreadable file, missing sheet or missing column. Reads only headers."""
    inspected = inspect_files(files, tables)
    return inspected.select("file_id", inline("problems"), "tenant_id", "file_name")


def summarize_header_drift(files: DataFrame) -> DataFrame:
    """Return the file count, position range and first/last seen per file name, sheet and header."""
    summaries = xlsx.decode_workbooks(_repartition_if_small(files), with_rows=False)
    outlines = summaries.select("file_name", "received_at", inline("sheets"))
    sheets = materialize(
        outlines.withColumnRenamed("name", "sheet_name"), "sheet-headers"
    )
    position = col("pos") + 1
    is_first_occurrence = array_position("headers", col("header_text")) == position
    header_stats = (
        sheets.select("*", posexplode("headers").alias("pos", "header_text"))
        .where("header_text != ''")
        .groupBy("file_name", "sheet_name", "header_text")
        .agg(
            count_if(is_first_occurrence).alias("file_count"),
            F.min(position).alias("min_position"),
            F.max(position).alias("max_position"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    sheet_counts = sheets.groupBy("file_name", "sheet_name").agg(
        count("*").alias("sheet_file_count")
    )
    return lookup_join(header_stats, sheet_counts, ["file_name", "sheet_name"]).select(
        *header_stats.columns[:4], "sheet_file_count", *header_stats.columns[4:]
    )


def _cast_cell(text: Column, kind: Column, cell_type: CellType) -> Column:
    is_number = kind.isin(xlsx.NUMBER, xlsx.NUMBER_1904)
    if cell_type is CellType.ID:
        return when(is_number | ~text.startswith("-"), cells.parse_id(text, "-?[0-9]+"))
    if cell_type is CellType.DAY:
        epoch = when(kind == xlsx.NUMBER_1904, _EPOCH_1904).otherwise(
            cells.SERIAL_EPOCH
        )
        from_serial = cells.parse_serial_day(text, epoch)
        return when(is_number, from_serial).otherwise(cells.parse_day(text))
    if cell_type is CellType.FLAG:
        return (text == when(kind == xlsx.BOOLEAN, "True").otherwise("1")).cast("int")
    return text


@dataclass(frozen=True)
class IngestResult:
    """The result of ingesting workbooks.

    Attributes:
        tables: Rows from accepted files, keyed by table name: file_id, sheet_row, tenant_id,
            module_no (for module sheets only) and the table's columns.
        rejections: The reasons files were rejected: file_id, tenant_id, file_name, problem,
            sheet_name, column_name and detail.
    """

    tables: Mapping[str, DataFrame]
    rejections: DataFrame


def _origin(tables: Sequence[SheetTable]) -> Column:
    """Build a struct column with each sheet row's target `table` and its sheet's module_no."""
    origins = {name: {} for name in file_names(tables)}
    for table in tables:
        for sheet in table.sheets:
            origin = {"table": table.name, "module_no": sheet.module_no}
            origins[sheet.file_name][sheet.name] = origin
    origins_by_sheet = _lookup_by_file_name(
        origins, "map<string, struct<table string, module_no bigint>>"
    )
    return origins_by_sheet[col("sheet_name")]


def _staging_column_map(table: SheetTable) -> dict[str, str]:
    """Map the table's columns to staging columns. Text columns are shared across tables."""
    return {
        name: (
            f"text_{position}" if cell_type is CellType.TEXT else f"{table.name}_{name}"
        )
        for position, (name, cell_type) in enumerate(table.columns.items())
    }


def _stage_workbooks(
    files: DataFrame, tables: Sequence[SheetTable], null_tokens: Sequence[str]
) -> DataFrame:
    """Decode each file once, cast its cells and materialize the result.

    The partition column `part` holds a row's table name, or 'files' for a summary row with layout
    `problems`. `invalid` is the position of the row's first cell that fails to cast, and
    invalid_text is that cell's raw text.
    """
    text_columns = {
        f"text_{position}": cells.null_if_token(get("cells", position), null_tokens)
        for position in range(max(len(table.columns) for table in tables))
    }
    typed_columns, invalid_positions = {}, []
    for table in tables:
        for position, (name, cell_type) in enumerate(table.columns.items()):
            if cell_type is not CellType.TEXT:
                text = col(f"text_{position}")
                kind = substring("kinds", position + 1, 1)
                should_cast = (col("part") == table.name) & text.isNotNull()
                column = _staging_column_map(table)[name]
                typed_columns[column] = when(
                    should_cast, _cast_cell(text, kind, cell_type)
                )
                invalid_positions.append(when(should_cast & isnull(column), position))
    source_column = "file_bytes" if "file_bytes" in files.columns else "file_path"
    staged = (
        _decode(
            files.select(*FILE_COLUMNS, "header_row", source_column),
            tables,
            with_rows=True,
        )
        .withColumn(
            "problems", when(isnull("sheet_row"), _layout_problems_expr(tables))
        )
        .withColumns(
            {"part": coalesce(_origin(tables)["table"], lit("files")), **text_columns}
        )
        .withColumns(typed_columns)
        .withColumn("invalid", coalesce(*invalid_positions, lit(None).cast("int")))
        .withColumn("invalid_text", get("cells", "invalid"))
        .drop("cells", "kinds", "sheets")
    )
    return materialize(staged, "sheet-rows", partition_by=["part"])


def _get_rejections(staged: DataFrame, tables: Sequence[SheetTable]) -> DataFrame:
    layout_problems = staged.where("part = 'files'").select(
        *FILE_COLUMNS, inline("problems"), col("error").alias("detail")
    )
    header = get(_required_headers_expr(tables)[col("sheet_name")], "invalid")
    first_error = min_by(
        format_string("row %d: %s", "sheet_row", "invalid_text"), "sheet_row"
    )
    invalid_values = (
        staged.where("invalid IS NOT NULL")
        .groupBy(*FILE_COLUMNS, "sheet_name", header.alias("column_name"))
        .agg(first_error.alias("detail"))
    )
    return union_all(
        [layout_problems, invalid_values.withColumn("problem", lit("invalid_value"))]
    )


def _extract_table_rows(staged: DataFrame, table: SheetTable) -> DataFrame:
    output_columns = [
        col(column).alias(name) for name, column in _staging_column_map(table).items()
    ]
    if any(sheet.module_no is not None for sheet in table.sheets):
        output_columns.insert(0, _origin([table])["module_no"].alias("module_no"))
    return (
        staged.where(col("part") == table.name)
        .select("file_id", "sheet_row", "tenant_id", *output_columns)
        .dropna(how="all", subset=list(table.columns))
    )


def ingest(
    files: DataFrame,
    tables: Sequence[SheetTable],
    quarantine: str | None = None,
    null_tokens: Sequence[str] = cells.NULL_TOKENS,
    ignored: DataFrame | None = None,
) -> IngestResult:
    """Load each table's sheets from all files with a matching file name.

    A file is rejected entirely if it is unreadable, lacks a required sheet or header, or has an
    invalid id or date in a required column. Rejection reasons are written to the `quarantine`
    path. Rows whose required columns are all null are dropped.

    Files whose file_id is in `ignored` produce neither rows nor rejections. They are filtered out
    after decoding, because filtering first would shuffle the file contents.
    """
    staged = _stage_workbooks(files, tables, null_tokens)
    ignored = files.select("file_id").limit(0) if ignored is None else ignored
    quarantine = quarantine or new_folder(files.sparkSession, "rejections")
    rejections = _get_rejections(staged, tables).join(ignored, "file_id", "left_anti")
    rejections = write_table(rejections, quarantine)
    accepted = staged.join(
        rejections.select("file_id").union(ignored), "file_id", "left_anti"
    )
    return IngestResult(
        {table.name: _extract_table_rows(accepted, table) for table in tables},
        rejections,
    )
