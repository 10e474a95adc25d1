"""Check that the rows read and shuffled by a small batch do not scale with unrelated history."""

import uuid

import pytest

from stafftally import ReportingPeriod, streaming
from stafftally.operators import batch_keys
from stafftally.sinks.nightly_store import CountStore, RecordStore
from stafftally.sources.tables import InputTables
from tests.comparing import collect_sorted
from tests.tables import parse_timestamp, make_df, write_rows, write_tables

MAY = ReportingPeriod(2022, 5)
DAY = parse_timestamp("2022-05-20")
HISTORICAL_RECORD_IDS = range(1000, 31_000)
UNRELATED_ROWS = {
    "module_records": [(0, n, f"p{n}", DAY, DAY) for n in HISTORICAL_RECORD_IDS],
    "record_collaborators": [(0, n, f"P{n}") for n in HISTORICAL_RECORD_IDS],
    "user_accounts": [
        ("Ana", "a", 1),
        *((f"P{n}", f"p{n}", 1) for n in HISTORICAL_RECORD_IDS),
    ],
}


@pytest.fixture(autouse=True)
def as_for_large_tables(spark, configure):
    """Simulate large tables by disabling automatic broadcasts and using small Parquet pages."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.conf.set("parquet.page.row.count.limit", "100")
    yield
    spark.conf.unset("parquet.page.row.count.limit")


def count_rows_read(spark, job_group: str) -> int:
    """Return the total input and shuffle records read by a Spark job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        context.statusStore().lastStageAttempt,
        {n for job in jobs for n in job.stageIds},
    )
    return sum(stage.inputRecords() + stage.shuffleReadRecords() for stage in stages)


@pytest.mark.parametrize(
    ("job", "settings", "total"),
    [
        (streaming.CollaboratorPairing, {}, len(HISTORICAL_RECORD_IDS) + 2),
        (streaming.CollaboratorCounts, {"period": MAY}, len(HISTORICAL_RECORD_IDS) + 1),
    ],
)
def test_micro_batch_prunes_reads_by_batch_keys(spark, tmp_path, job, settings, total):
    tables = InputTables(spark, write_tables(tmp_path, **UNRELATED_ROWS))
    inbox = tmp_path / "inbox"
    small_batch = {
        "module_records": [(0, 1, "a", DAY, DAY)],
        "record_collaborators": [(0, 1, "Ana"), (0, 20_000, "Ana")],
    }
    stream = job(tables, str(inbox), str(tmp_path / "out"), **settings)
    for batch_index, batch in enumerate((UNRELATED_ROWS, small_batch)):
        for table in small_batch:
            write_rows(inbox / table / f"{batch_index}.parquet", table, batch[table])
        (query,) = stream.start()
        query.awaitTermination()
    assert 0 < count_rows_read(spark, query.runId) < len(HISTORICAL_RECORD_IDS) / 20
    assert stream.result().count() == total


def test_nightly_batch_prunes_reads_by_batch_keys(spark, tmp_path):
    batch = [(0, 20_000, "a", DAY, None, DAY, 1, DAY)]
    tables = InputTables(
        spark, write_tables(tmp_path, nightly_records=batch, **UNRELATED_ROWS)
    )
    exports = tables.exports()
    record_store = RecordStore(spark, str(tmp_path / "records"))
    count_store = CountStore(record_store, str(tmp_path / "counts"), MAY)
    job_group = uuid.uuid4().hex
    record_store.start_from(exports.records)
    count_store.refresh(exports.collaborators, exports.accounts)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        for _ in range(2):
            record_store.merge(tables.read("nightly_records"))
            count_store.refresh(exports.collaborators, exports.accounts)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < count_rows_read(spark, job_group) < len(HISTORICAL_RECORD_IDS) / 20
    assert count_store.table.version() == 1
    assert collect_sorted(count_store.table.changes(1).drop("deleted")) == [
        ("a", 0, 1, 0, 1, 0, 0, 0),
        ("p20000", 0, 0, 0, 0, 1, 0, 1),
    ]


@pytest.mark.parametrize("limit", [1, 1000])
def test_batch_key_filter_keeps_all_matching_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(batch_keys, "MAX_BROADCAST_KEYS", limit)
    expected = [(None, 0), *((n, n % 2) for n in range(10, 300, 7))]
    df = make_df(
        spark, "k int, m int", [(k, m) for k in (None, *range(400)) for m in (0, 1)]
    )
    keys = batch_keys.BatchKeys.of(
        make_df(spark, "k int, m int", expected * 2), "k", "m"
    )
    actual = collect_sorted(keys.narrow(df))
    assert (
        actual == expected
        if limit > 1
        else set(expected) < set(actual) < set(collect_sorted(df))
    )
