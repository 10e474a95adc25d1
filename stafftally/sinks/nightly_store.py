"""Record and count tables updated incrementally from nightly batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from stafftally.operators.batch_keys import BatchKeys
from stafftally.operators.counts import activity_counts
from stafftally.operators.credits import (
    Exports,
    filter_with_record_id,
    build_name_lookup,
)
from stafftally.operators.versions import (
    PRECEDENCE_COLUMNS,
    STATE_COLUMNS,
    compute_count_deltas,
    get_latest_versions,
)
from stafftally.period import ReportingPeriod
from stafftally.sinks.monthly import month_folder
from stafftally.sinks.versioned import KeyedTable
from stafftally.sources.tables import declared_schema
from stafftally.specs import MEASURE_NAMES, RECORD_KEY, RECORD_SORT_KEYS
from stafftally.workspace import materialize

_RECORDS_SCHEMA = (
    f"{declared_schema('module_records')}, exported_at timestamp_ntz, arrival_id bigint"
)
_COUNTS_SCHEMA = ", ".join(
    ["email string", "module_no bigint", *(f"{name} bigint" for name in MEASURE_NAMES)]
)


@dataclass(frozen=True)
class RecordStore:
    """The full export with nightly rows merged in, independent of arrival order and batching."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> KeyedTable:
        """The records table; exported_at and arrival_id are set only for nightly rows."""
        return KeyedTable(self.spark, self.path, _RECORDS_SCHEMA, RECORD_SORT_KEYS)

    def start_from(self, full_export: DataFrame) -> None:
        """Initialise the table from the full export, unless it already exists."""
        if self.table.version() is None:
            null_version_exprs = (
                "CAST(NULL AS timestamp_ntz) exported_at",
                "bigint(NULL) arrival_id",
            )
            self.table.load(
                full_export.selectExpr(*RECORD_KEY, *STATE_COLUMNS, *null_version_exprs)
            )

    def merge(self, nightly_batch: DataFrame) -> None:
        """Upsert batch rows that are newer than the stored rows. Replaying a batch is idempotent."""
        incoming_df = materialize(
            get_latest_versions(nightly_batch), "offered-versions"
        )
        existing_df = self.table.read(
            among=BatchKeys.of(incoming_df, *RECORD_SORT_KEYS)
        )
        versioned_df = existing_df.filter("arrival_id IS NOT NULL")
        stored_versions = versioned_df.select(
            *RECORD_KEY, struct(*PRECEDENCE_COLUMNS).alias("stored")
        )
        incoming_df = incoming_df.join(stored_versions, list(RECORD_KEY), "left")
        upserts = incoming_df.filter(
            isnull("stored") | (struct(*PRECEDENCE_COLUMNS) > col("stored"))
        )
        self.table.upsert(upserts.drop("stored"))


@dataclass(frozen=True)
class CountStore:
    """One period's activity counts, versioned in sync with `RecordStore`.

    Version n of the counts always corresponds to version n of the records, so an interrupted
    refresh resumes from the first unprocessed version.
    """

    records: RecordStore
    path: str
    period: ReportingPeriod

    @property
    def table(self) -> KeyedTable:
        """The counts table, with the six measures per email and module."""
        partition_path = month_folder(self.path, self.period)
        return KeyedTable(
            self.records.spark, partition_path, _COUNTS_SCHEMA, ("email", "module_no")
        )

    def _sorted_copy(self, name: str, df: DataFrame, *key_columns: str) -> DataFrame:
        """Return a key-sorted copy of `df`, written once so later batches can skip other keys."""
        schema = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        sorted_table = KeyedTable(
            self.records.spark, f"{self.path}/{name}", schema, key_columns
        )
        if sorted_table.version() is None:
            sorted_table.load(df)
        return sorted_table.read()

    def refresh(self, collaborators: DataFrame, accounts: DataFrame) -> None:
        """Compute full counts on the first refresh; afterwards apply only each merge's deltas.

        Collaborators and accounts come from the full export and must be the same in every call.
        """
        records_table = self.records.table
        sorted_collaborators = self._sorted_copy(
            "collaborators", filter_with_record_id(collaborators), *RECORD_SORT_KEYS
        )
        name_lookup = self._sorted_copy(
            "name_holders", build_name_lookup(accounts), "user_name"
        )
        records_version = records_table.version()
        counts_version = self.table.version()
        if counts_version is None:
            exports = Exports(
                records_table.read(records_version), collaborators, accounts
            )
            self.table.load(activity_counts(exports, self.period), records_version)
            return
        for version in range(counts_version + 1, records_version + 1):
            changes = records_table.changes(version)
            if changes.isEmpty():
                continue
            keys = BatchKeys.of(changes, *RECORD_SORT_KEYS)
            previous_records = records_table.read(version - 1, among=keys)
            deltas = compute_count_deltas(
                previous_records,
                keys.narrow(sorted_collaborators),
                name_lookup,
                changes,
                self.period,
            )
            self.table.add(deltas, version)
