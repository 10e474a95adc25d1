"""Crash recovery tests for each streaming job. All names and files are synthetic."""

import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from stafftally import STANDARD_MODULES, ReportingPeriod, streaming
from stafftally.sinks.versioned import KeyedTable
from stafftally.sources import sheets
from stafftally.sources.tables import InputTables
from stafftally.streaming.job import build_idempotent_writer
from tests.comparing import collect_sorted
from tests.tables import parse_timestamp, write_rows, write_tables
from tests.workbook_files import build_workbook_set

MAY_DAY = parse_timestamp("2022-05-20")
JUNE_DAY = parse_timestamp("2022-06-20")
OLD_DAY = parse_timestamp("2021-01-20")


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on two batches, replaying the first to simulate a crash."""

    def run_with_replay(
        job_cls, first_batch, second_batch, static_tables=None, **job_kwargs
    ):
        tables = InputTables(
            spark, write_tables(tmp_path / "rest", **(static_tables or {}))
        )
        inbox_dir = tmp_path / "inbox"
        output_dir = tmp_path / "out"
        for batch_index, batch in enumerate((first_batch, second_batch)):
            for commit_file in output_dir.glob("checkpoints/*/commits/*"):
                commit_file.unlink()
            for table_name, rows in batch.items():
                write_rows(
                    inbox_dir / table_name / f"{batch_index}.parquet", table_name, rows
                )
            result_df = job_cls(
                tables, str(inbox_dir), str(output_dir), **job_kwargs
            ).catch_up()
        return collect_sorted(result_df)

    return run_with_replay


def test_grace_period_records_count_in_two_report_months(run):
    row = (
        0,
        1,
        "a",
        parse_timestamp("2022-01-10 23:59:59"),
        parse_timestamp("2022-01-11"),
    )
    ignored_rows = [
        (0, None, "a", MAY_DAY, MAY_DAY),
        (0, 2, None, MAY_DAY, None),
        (0, 3, "b"),
    ]
    assert run(
        streaming.OwnerMonthCounts,
        {"module_records": [row, *ignored_rows]},
        {"module_records": [row, (1, 1, "a", None, MAY_DAY)]},
    ) == [
        ("a", 0, "2021-12", 2, 0),
        ("a", 0, "2022-01", 2, 2),
        ("a", 1, "2022-05", 0, 1),
    ]


def test_collaborator_counts_accumulate_across_batches(run):
    static_tables = {
        "user_accounts": [("Ana", "a", 1), (None, "n", 1), ("Bo", "b", 0)],
        "module_records": [
            (0, 1, "o", MAY_DAY, JUNE_DAY),
            (0, 1, "o", MAY_DAY, MAY_DAY),
        ],
    }
    assert run(
        streaming.CollaboratorCounts,
        {"record_collaborators": [(0, 1, "Ana"), (0, 1, "Bo"), (0, None, "Ana")]},
        {"record_collaborators": [(0, 9, "Ana"), (1, 1, None)]},
        static_tables,
        period=ReportingPeriod(2022, 5),
    ) == [("a", 0, 2, 1, 3), ("n", 1, 0, 0, 1)]


def test_collaborator_join_matches_regardless_of_arrival_order(run):
    assert run(
        streaming.CollaboratorPairing,
        {
            "module_records": [(0, 1, "a"), (0, None, "x"), (1, 2, "other module")],
            "record_collaborators": [(0, 1, None), (0, 2, "Bo"), (0, None, "X")],
        },
        {
            "module_records": [(0, 2, "b"), (0, 2, "b")],
            "record_collaborators": [(0, 1, "Ana")],
        },
    ) == [
        (0, 1, None, "a", None, None),
        (0, 1, "Ana", "a", None, None),
        (0, 2, "Bo", "b", None, None),
        (0, 2, "Bo", "b", None, None),
    ]


def make_nightly_row(
    arrival_id, record_id, owner, exported_day, received_day, record_ts=None
):
    exported_at = parse_timestamp(f"2022-06-{exported_day}")
    received_at = parse_timestamp(f"2022-06-{received_day}")
    return (
        0,
        record_id,
        owner,
        record_ts,
        record_ts,
        exported_at,
        arrival_id,
        received_at,
    )


def test_late_arriving_older_export_does_not_overwrite_latest_record(run):
    assert run(
        streaming.LatestRecords,
        {
            "nightly_records": [
                make_nightly_row(1, 7, "tie", 20, 20),
                make_nightly_row(2, 7, None, 20, 20),
            ]
        },
        {
            "nightly_records": [
                make_nightly_row(3, 7, "old", 18, 25),
                make_nightly_row(4, None, "x", 25, 25),
            ]
        },
    ) == [(0, 7, 2, parse_timestamp("2022-06-20"), None, None, None, 3)]


def test_nightly_intake_deduplicates_redelivered_records(run):
    late_row = make_nightly_row(3, None, "a", 20, "21 00:00:00.000001")
    assert run(
        streaming.NightlyIntake,
        {
            "nightly_records": [
                make_nightly_row(1, None, "a", 20, 21),
                make_nightly_row(2, None, "A", 20, 20),
            ]
        },
        {"nightly_records": [late_row]},
    ) == [(date(2022, 6, 20), 0, 3, 2, 1, 1, late_row[-1])]


def test_zero_entry_watch_keeps_earliest_cleared_timestamp(run):
    static_tables = {
        "person_roster": [
            (1, "L", "F", email) for email in ("busy", "idle", "own", "own", "with")
        ],
        "user_accounts": [("Helper", "with", 1)],
        "module_records": [
            (0, 1, "busy", parse_timestamp("2022-06-01"), None),
            (0, 2, "idle", MAY_DAY, None),
        ],
        "record_collaborators": [(0, 5, "Helper")],
    }
    first_batch = [
        make_nightly_row(1, 5, "own", 25, 25, JUNE_DAY),
        make_nightly_row(2, 2, "idle", 25, 25, OLD_DAY),
    ]
    second_batch = [
        make_nightly_row(3, 6, "own", 21, 21, JUNE_DAY),
        make_nightly_row(4, 5, None, 28, 28, JUNE_DAY),
    ]
    assert run(
        streaming.ZeroEntryWatch,
        {"nightly_records": first_batch},
        {"nightly_records": second_batch},
        static_tables,
        period=ReportingPeriod(2022, 6),
    ) == [
        (1, "idle", None),
        (1, "own", parse_timestamp("2022-06-21")),
        (1, "with", parse_timestamp("2022-06-25")),
    ]


def test_late_arriving_row_merges_two_sessions(run):
    times = ["01:30", "02:00", "02:30", "03:00:00.000001"]
    start, midpoint, end, next_start = (
        parse_timestamp(f"2022-03-13 {time}") for time in times
    )
    assert run(
        streaming.EntrySittings,
        {
            "module_records": [
                (0, 1, "a", start),
                (0, 1, "a", end),
                (0, 1, "a", next_start),
            ]
        },
        {
            "module_records": [
                (1, 1, "a", midpoint),
                (0, 1, "a", end),
                (0, 1, "a", None),
            ]
        },
    ) == [("a", start, end, 4, 2), ("a", next_start, next_start, 1, 1)]


def test_tenant_is_ready_when_latest_files_are_valid(run):
    valid_files = [
        (10 + n, 1, name, 1, MAY_DAY, workbook)
        for n, (name, workbook) in enumerate(build_workbook_set())
    ]
    superseded_file = (1, 1, sheets.USER_WORKBOOK, 1, JUNE_DAY, b"cut off")
    other_tenant_files = [
        (2, 2, sheets.USER_WORKBOOK, 1, MAY_DAY, b"cut off"),
        (3, 3, "x", 1, MAY_DAY, b""),
    ]
    required_names = sheets.file_names(sheets.required_sheet_tables(STANDARD_MODULES))
    assert run(
        streaming.WorkbookReadiness,
        {"export_workbooks": [*valid_files[:5], *other_tenant_files]},
        {"export_workbooks": [*valid_files[5:], superseded_file]},
    ) == [
        (1, 9, [], [], True, MAY_DAY),
        (2, 1, required_names[:-1], [sheets.USER_WORKBOOK], False, None),
        (3, 1, required_names, [], False, None),
    ]


def test_stream_fails_when_table_version_is_ahead_of_checkpoint(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), "id bigint", key=["id"])
    table.upsert(spark.range(1), version=5)
    spark.range(3).write.parquet(str(tmp_path / "inbox"))
    stream_df = spark.readStream.schema(table.schema).parquet(str(tmp_path / "inbox"))
    writer = build_idempotent_writer(stream_df, table).trigger(availableNow=True)
    with pytest.raises(
        StreamingQueryException, match="already has version 1 or a later one"
    ):
        writer.start(checkpointLocation=str(tmp_path / "new")).awaitTermination()


def test_running_job_ingests_new_files(spark, empty_dir, tmp_path):
    job = streaming.LatestRecords(
        InputTables(spark, empty_dir), str(tmp_path), f"{tmp_path}/out"
    )
    (tmp_path / "nightly_records").mkdir()
    (query,) = job.start(interval="100 milliseconds")
    try:
        for day in (20, 21):
            write_rows(
                tmp_path / "draft",
                "nightly_records",
                [make_nightly_row(day, 7, "a", day, day)],
            )
            (tmp_path / "draft").rename(tmp_path / "nightly_records" / f"{day}.parquet")
            deadline = time.monotonic() + 60
            while collect_sorted(job.result(), "arrival_id") != [(day,)]:
                assert query.isActive and time.monotonic() < deadline
    finally:
        query.stop()
