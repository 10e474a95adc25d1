"""Tests for rerun, failure and recovery behavior of the sinks."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, rand

from stafftally import ReportingPeriod
from stafftally.operators.versions import arrival_batch_filters
from stafftally.plans import audits, nightly, nightly_sql, publishing, publishing_sql
from stafftally.sinks import publication
from stafftally.sinks.csv_reports import read_csv_reports, write_csv_reports
from stafftally.sinks.monthly import MonthlyTable
from stafftally.sinks.nightly_store import CountStore, RecordStore
from stafftally.sinks.publication import OUTBOX_STEP, MonthlyPublisher, publish_totals
from stafftally.sinks.versioned import KeyedTable
from stafftally.sources.tables import InputTables
from stafftally.specs import TOTAL_COLUMNS
from tests.comparing import assert_matches_sql, collect_sorted
from tests.tables import parse_timestamp, make_df, write_tables

MARCH, APRIL, MAY, JUNE = ReportingPeriod(2022, 3).through(ReportingPeriod(2022, 6))


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_rerun_overwrites_only_target_month_partition(spark, configure, tmp_path, mode):
    configure({"spark.sql.sources.partitionOverwriteMode": mode})
    table = MonthlyTable(spark, str(tmp_path))
    table.replace(APRIL, spark.range(1))
    april_mtimes = get_parquet_mtimes(tmp_path)
    table.replace(MAY, spark.range(5))
    table.replace(MAY, spark.range(7, 8))
    assert collect_sorted(table.read()) == [("2022-04", 0), ("2022-05", 7)]
    table.replace(MAY, spark.range(0))
    assert collect_sorted(table.read()) == [("2022-04", 0)]
    assert april_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_replace_all_clears_target_partitions_without_new_rows(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    schema = "report_month string, n int"
    table.replace_all(
        [MARCH, APRIL], make_df(spark, schema, [("2022-03", 1), ("2022-04", 1)])
    )
    table.replace_all([APRIL, MAY], make_df(spark, schema, [("2022-05", 2)]))
    assert collect_sorted(table.read()) == [("2022-03", 1), ("2022-05", 2)]


def test_published_month_matches_backfill(spark, awkward_dir, tmp_path):
    tables = InputTables(spark, awkward_dir)
    table = MonthlyTable(spark, str(tmp_path))
    publish_totals(table, tables.staff(), tables.exports(), APRIL)
    month_range = {"first_month": APRIL.key, "last_month": APRIL.key}
    backfill_df = publishing.scorecard_backfill(spark, awkward_dir, **month_range)
    assert collect_sorted(table.read()) == collect_sorted(backfill_df)


def test_failed_scorecard_write_leaves_delivery_manifest_empty(
    spark, awkward_dir, tmp_path
):
    publishing.delivery_manifest(spark, awkward_dir, str(tmp_path))
    (tmp_path / "person_scorecards").write_text(
        "a file where the table's folder should be"
    )
    with pytest.raises(Exception, match="person_scorecards"):
        publishing.monthly_run(spark, awkward_dir, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "delivery_manifest")).isEmpty()


def test_monthly_run_writes_full_scorecards_to_month_partition(
    spark, awkward_dir, tmp_path
):
    run_date = date(2022, 5, 15)
    totals_df = publishing.monthly_run(
        spark, awkward_dir, str(tmp_path), run_date, workbooks=True
    )
    assert len(list(tmp_path.rglob("Twin Staff Entries 2022-04.xlsx"))) == 4
    table_names = ("position_scorecards", "person_scorecards", "delivery_manifest")
    position_df, person_df, manifest_df = (
        MonthlyTable(spark, str(tmp_path / name)).read_month(APRIL)
        for name in table_names
    )
    assert (len(position_df.columns), len(person_df.columns)) == (2 + 47, 2 + 45)
    assert position_df.count() + person_df.count() == totals_df.count()
    assert ("Twin Staff Entries 2022-04.xlsx",) in collect_sorted(
        manifest_df, "attachment_name"
    )


def test_dropped_positions_are_stored_with_their_reason(spark, tmp_path):
    roster = [
        (1, "7", "A", " OPEN", None),
        (1, "7", "A", "Ames", None),
        (1, "7", "A", "Bell", " "),
    ]
    audits.roster_vacancies(
        spark, write_tables(tmp_path, position_roster=roster), str(tmp_path)
    )
    dropped_df = spark.read.parquet(str(tmp_path / "dropped_positions"))
    assert collect_sorted(dropped_df) == [
        (*roster[0], "vacant"),
        (*roster[1], "no_email"),
    ]


def test_large_agency_is_split_into_ordered_csv_files(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scorecard_df = (
        spark.range(1, 2001)
        .selectExpr("7L agency_id", "id row_no", "id n")
        .orderBy(rand(1))
    )
    write_csv_reports(scorecard_df.withColumn("agency_id", lit(8)), str(tmp_path), MAY)
    write_csv_reports(scorecard_df, str(tmp_path), MAY)
    files = sorted(tmp_path.rglob("*.csv"))
    assert len(files) > 1 and {file.parent.name for file in files} == {"agency_id=7"}
    records = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [int(row["n"]) for row in records] == list(range(1, 2001))
    lines_df = read_csv_reports(
        spark, str(tmp_path), MAY, scorecard_df.drop("row_no").schema
    )
    assert collect_sorted(lines_df, "line_no", "n") == [(n, n) for n in range(1, 2001)]


@pytest.fixture
def keyed(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k int, n bigint", key=["k"])
    table.load(make_df(spark, table.schema, [(1, 1), (1, 2), (2, 2), (None, 3)]))
    return table


def test_upsert_replaces_all_rows_with_matching_keys(spark, keyed):
    keyed.upsert(make_df(spark, keyed.schema, [(1, 10), (5, 50)]))
    keyed.add(make_df(spark, keyed.schema, [(1, 1), (1, 1), (2, -2), (6, 60)]))
    assert collect_sorted(keyed.read()) == [(None, 3), (1, 12), (5, 50), (6, 60)]
    assert collect_sorted(keyed.read(version=1)) == [
        (None, 3),
        (1, 10),
        (2, 2),
        (5, 50),
    ]
    with pytest.raises(ValueError, match="already has version 2"):
        keyed.upsert(keyed.read(), version=2)


def test_interrupted_upsert_preserves_last_committed_version(spark, keyed, tmp_path):
    initial_rows = collect_sorted(keyed.read())
    update_df = make_df(spark, keyed.schema, [(2, 20)])
    with pytest.raises(PySparkException, match="stopped"):
        keyed.upsert(
            spark.range(1).selectExpr("1 k", "bigint(raise_error('stopped')) n")
        )
    keyed.upsert(make_df(spark, keyed.schema, [(9, 9)]))
    (tmp_path / "changes" / "version=1" / "_SUCCESS").unlink()
    assert (keyed.version(), collect_sorted(keyed.read())) == (0, initial_rows)
    keyed.upsert(update_df)
    assert collect_sorted(keyed.read()) == [*initial_rows[:-1], (2, 20)]


def test_compaction_preserves_rows_and_limits_reads_to_snapshot(spark, keyed):
    table = replace(keyed, compact_after=2)
    for n in (7, 8):
        table.upsert(make_df(spark, table.schema, [(2, n)]))
    assert collect_sorted(table.read()) == [(None, 3), (1, 1), (1, 2), (2, 8)]
    assert all("snapshots/version=2" in file for file in table.read().inputFiles())


def test_merge_and_incremental_refresh_handle_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    tables = InputTables(spark, awkward_dir)
    exports = tables.exports()
    record_store = RecordStore(spark, str(tmp_path / "records"))
    count_store = CountStore(record_store, str(tmp_path / "counts"), JUNE)
    record_store.start_from(exports.records)
    count_store.refresh(exports.collaborators, exports.accounts)
    nightly_df = tables.read("nightly_records")
    early_df, late_df = map(nightly_df.where, arrival_batch_filters(nightly_df, 2))
    for batch_df in (late_df, early_df, late_df):
        record_store.merge(batch_df)
    assert record_store.table.changes(3).isEmpty()
    record_store.start_from(exports.records)
    count_store.refresh(exports.collaborators, exports.accounts)
    assert_matches_sql(
        record_store.table.read(), nightly_sql.RECORDS_UPSERT, awkward_dir
    )
    assert_matches_sql(
        count_store.table.read(), nightly_sql.COUNTS_INCREMENTAL_REFRESH, awkward_dir
    )


def test_incremental_upsert_merges_only_records_received_since_cutoff(spark, tmp_path):
    rows = [
        (
            0,
            n,
            "a",
            None,
            None,
            parse_timestamp("2022-06-16"),
            n,
            parse_timestamp(f"2022-06-{n}"),
        )
        for n in (17, 18)
    ]
    input_dir = write_tables(tmp_path, nightly_records=rows)
    output_dir = str(tmp_path)
    merged_df = nightly.records_upsert(
        spark, input_dir, output_dir, batches=1, since=date(2022, 6, 18)
    )
    assert collect_sorted(merged_df, "record_id") == [(18,)]
    merged_df = nightly.records_upsert(spark, input_dir, output_dir, batches=1)
    assert collect_sorted(merged_df, "record_id") == [(17,), (18,)]


def test_publisher_resumes_without_repeating_completed_steps(
    spark, awkward_dir, tmp_path
):
    def make_publisher():
        return MonthlyPublisher(InputTables(spark, awkward_dir), str(tmp_path))

    assert make_publisher().run([MARCH, APRIL, MAY], max_steps=3) == 3
    first_run_mtimes = get_parquet_mtimes(tmp_path)

    # Simulate a crash after April's outbox is written but before it is recorded in the ledger.
    outbox = MonthlyTable(spark, str(tmp_path / OUTBOX_STEP))
    outbox.replace(APRIL, outbox.read_month(MARCH))
    assert set(collect_sorted(make_publisher().read(OUTBOX_STEP), "report_month")) == {
        ("2022-03",)
    }

    assert make_publisher().run([MARCH, APRIL, MAY]) == 3
    final_mtimes = get_parquet_mtimes(tmp_path)
    assert first_run_mtimes.items() <= final_mtimes.items()
    assert make_publisher().run([MARCH, APRIL, MAY]) == 0
    assert get_parquet_mtimes(tmp_path) == final_mtimes
    assert_matches_sql(
        make_publisher().summary(), publishing_sql.PUBLISH_RECENT_MONTHS, awkward_dir
    )


def test_uninterrupted_publish_aggregates_export_once(spark, awkward_dir, monkeypatch):
    totals_spy = Mock(wraps=publication.staff_totals_by_month)
    monkeypatch.setattr(publication, "staff_totals_by_month", totals_spy)
    summary_df = publishing.publish_recent_months(spark, awkward_dir)
    assert totals_spy.call_count == 1
    assert_matches_sql(summary_df, publishing_sql.PUBLISH_RECENT_MONTHS, awkward_dir)


def test_totals_include_module_missing_from_catalog(spark, tmp_path):
    records = [
        (0, 1, "a", parse_timestamp("2021-05-05")),
        (77, 1, "a", parse_timestamp("2022-05-20")),
    ]
    input_dir = write_tables(
        tmp_path, module_records=records, person_roster=[(1, "L", "F", "a")]
    )
    monthly_df = publishing.monthly_run(spark, input_dir)
    backfill_df = publishing.scorecard_backfill(spark, input_dir, first_month=MAY.key)
    for totals_df in (monthly_df, backfill_df):
        assert collect_sorted(totals_df, *TOTAL_COLUMNS, "zero_entries") == [
            (1, 0, 2, 0, 0, 0, False)
        ]
