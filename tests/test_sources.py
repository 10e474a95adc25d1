"""Tests for reading tables, CSV exports and untyped text. The malformed input is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from stafftally import STANDARD_MODULES
from stafftally.plans import ingest, publishing
from stafftally.sources.csv_folders import (
    CSV_DIALECT,
    module_folder,
    read_module_folders,
)
from stafftally.sources.tables import InputTables, MissingColumnsError
from tests.comparing import collect_sorted
from tests.tables import EMOJI, parse_timestamp, make_df, write_tables

PROGRAMS, INDIRECT, *_ = STANDARD_MODULES


def drop_columns(path, *columns):
    pq.write_table(pq.read_table(path).drop_columns(list(columns)), path)


def test_missing_columns_are_reported_before_any_write(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    drop_columns(tmp_path / "report_routes.parquet", "send_to", "cc")
    with pytest.raises(
        MissingColumnsError, match="report_routes lacks .*: send_to, cc"
    ):
        publishing.monthly_run(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_optional_columns_are_required_only_when_requested(spark, tmp_path):
    tables = InputTables(spark, write_tables(tmp_path))
    drop_columns(tmp_path / "user_accounts.parquet", "agency_id")
    assert tables.read("user_accounts").columns == ["full_name", "email", "is_active"]
    with pytest.raises(MissingColumnsError, match="agency_id"):
        tables.read("user_accounts", "agency_id")


def test_csv_export_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        'a,"b"',
        "\\",
        '\\"',
        "a\r\nb",
        "\r",
        "#x",
        "null",
        EMOJI,
    ]
    timestamps = [
        None,
        parse_timestamp("2022-03-13 02:30:00.000001"),
        parse_timestamp("0001-01-01"),
    ]
    rows = [(text, 2**40, ts, ts, text) for text in texts for ts in timestamps]
    schema = (
        "title string, program_id bigint, modified timestamp_ntz, created timestamp_ntz, "
        "reported_by_email string"
    )
    export_df = make_df(spark, schema, [*rows, (None,) * 5, (None,) * 5])
    export_df.write.options(**CSV_DIALECT).csv(module_folder(str(tmp_path), PROGRAMS))
    actual_df = read_module_folders(spark, str(tmp_path), [PROGRAMS])
    assert collect_sorted(
        actual_df, "title", "record_id", *export_df.columns[2:]
    ) == collect_sorted(export_df)


def write_export(tmp_path, name, text):
    (tmp_path / name).mkdir()
    (tmp_path / name / "rows.csv").write_bytes(text.encode())


def test_csv_reader_accepts_crlf_extra_columns_and_empty_modules(spark, tmp_path):
    header = "program_id,user,reported_by_email,created,modified,title"
    record = "7,x,a,2022-05-03 14:07:09,,t"
    write_export(tmp_path, "Program_Activities_Export", f"{header}\r\n{record}\r\n")
    write_export(tmp_path, "Indirect_Activity_Export", "")
    assert collect_sorted(
        read_module_folders(spark, str(tmp_path), [PROGRAMS, INDIRECT])
    ) == [
        (
            0,
            "Program Activities",
            7,
            "a",
            parse_timestamp("2022-05-03 14:07:09"),
            None,
            "t",
        )
    ]


def test_csv_reader_rejects_export_without_id_column(spark, tmp_path):
    header = "id,reported_by_email,created,modified,title"
    write_export(tmp_path, "Program_Activities_Export", header)
    with pytest.raises(MissingColumnsError, match="program_id"):
        read_module_folders(spark, str(tmp_path), [PROGRAMS])


CSV_ROWS = [
    (1, 0, "7.0", "a", " 5/3/2022", "NA"),
    (2, 0, "#7", "nan", "2022-05-03", " soon "),
]


def test_untyped_records_are_parsed_or_quarantined_unchanged(spark, tmp_path):
    ingest.untyped_records_load(
        spark, write_tables(tmp_path, untyped_records=CSV_ROWS), str(tmp_path)
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "typed_records"))) == [
        (1, 0, 7, "a", parse_timestamp("2022-05-03").date(), None)
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "typed_records_quarantine"))
    assert collect_sorted(quarantine_df) == [(*CSV_ROWS[1], "record_id")]


def test_strict_mode_fails_on_invalid_date(spark, tmp_path):
    input_dir = write_tables(tmp_path, untyped_records=CSV_ROWS)
    with pytest.raises(
        PySparkException, match="line 2: invalid modified date ' soon '"
    ):
        ingest.untyped_records_load(
            spark, input_dir, str(tmp_path / "out"), strict=True
        )
    assert not (tmp_path / "out").exists()
