"""Jobs that process the nightly incremental loads following a full export.

`export_date` is the date of the full export. The previous month has already been reported; the
month containing `export_date` is the open period, which most nightly records belong to.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stafftally.functions.dates import timestamp_ntz_literal
from stafftally.operators import versions
from stafftally.period import ReportingPeriod
from stafftally.plans.defaults import RUN_DATE, resolve_output_dir
from stafftally.sinks.nightly_store import CountStore, RecordStore
from stafftally.sources.tables import InputTables
from stafftally.workspace import write_table


def _open_period(export_date: date) -> ReportingPeriod:
    return ReportingPeriod(export_date.year, export_date.month)


def _deliveries(
    tables: InputTables, batches: int, since: date | None, replay_last: bool
) -> list[DataFrame]:
    """Split the nightly records into batches, ordered by arrival time."""
    nightly = tables.read("nightly_records")
    nightly = (
        nightly.filter(col("received_at") >= timestamp_ntz_literal(since))
        if since
        else nightly
    )
    batch_dfs = [
        nightly.filter(predicate)
        for predicate in versions.arrival_batch_filters(nightly, batches)
    ]
    return batch_dfs + batch_dfs[-1:] if replay_last else batch_dfs


def records_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 3,
    since: date | None = None,
    replay_last: bool = False,
) -> DataFrame:
    """Upsert the nightly records into the stored record table, one batch at a time.

    The first run initializes the table from the full export. Later runs can pass `since` to process
    only rows received on or after that date. The merge is idempotent, so overlap with earlier runs
    is safe; `replay_last` exercises this by merging the last batch twice. Returns the table.
    """
    tables = InputTables(spark, data_dir)
    record_store = RecordStore(
        spark, f"{resolve_output_dir(spark, out_dir)}/current_records"
    )
    record_store.start_from(tables.read("module_records"))
    for batch in _deliveries(tables, batches, since, replay_last):
        record_store.merge(batch)
    return record_store.table.read()


def counts_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_date: date = RUN_DATE,
    batches: int = 3,
    since: date | None = None,
    replay_last: bool = False,
) -> DataFrame:
    """Upsert as in `records_upsert`, refreshing the open month's stored counts after each batch."""
    tables = InputTables(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    exports = tables.exports()
    record_store = RecordStore(spark, f"{out_dir}/current_records")
    count_store = CountStore(
        record_store, f"{out_dir}/current_counts", _open_period(export_date)
    )
    record_store.start_from(exports.records)
    count_store.refresh(exports.collaborators, exports.accounts)
    for batch in _deliveries(tables, batches, since, replay_last):
        record_store.merge(batch)
        count_store.refresh(exports.collaborators, exports.accounts)
    return count_store.table.read()


def record_version_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_date: date = RUN_DATE,
) -> DataFrame:
    """Write the SCD Type 2 history of each record's owner and dates."""
    records, nightly = map(
        InputTables(spark, data_dir).read, ("module_records", "nightly_records")
    )
    history = versions.build_version_history(records, nightly, export_date)
    return write_table(history, f"{resolve_output_dir(spark, out_dir)}/record_history")


def counts_as_issued(
    spark: SparkSession, data_dir: str, export_date: date = RUN_DATE
) -> DataFrame:
    """Return the open month's owner counts as of the 1st, 8th and 15th of the following month."""
    read = InputTables(spark, data_dir).read
    period = _open_period(export_date)
    as_of_dates = [period.shifted(1).start + timedelta(weeks=week) for week in range(3)]
    return versions.compute_counts_as_of(
        read("module_records"), read("nightly_records"), period, as_of_dates
    )


def report_restatement(
    spark: SparkSession, data_dir: str, export_date: date = RUN_DATE
) -> DataFrame:
    """Find staff whose scorecard issued on `export_date` changes after merging nightly records."""
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(export_date)
    nightly = tables.read("nightly_records")
    return versions.compute_restatement(
        tables.staff_emails(), tables.exports(), nightly, period
    )
