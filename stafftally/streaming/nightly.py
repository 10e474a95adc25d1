"""Streaming jobs over nightly record versions."""

from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from stafftally.functions.dates import (
    timestamp_ntz_literal,
    created_or_modified_in_window,
)
from stafftally.operators import credits
from stafftally.operators.batch_keys import BatchKeys
from stafftally.operators.counts import window_credits
from stafftally.operators.relational import lookup_join, salted_lookup_join, union_all
from stafftally.operators.versions import latest_version_agg
from stafftally.period import ReportingPeriod
from stafftally.sinks.versioned import AppendTable, KeyedTable
from stafftally.sources.tables import declared_schema
from stafftally.specs import RECORD_KEY, RECORD_SORT_KEYS
from stafftally.streaming.job import StreamJob, build_idempotent_writer
from stafftally.workspace import materialize


@dataclass(frozen=True)
class LatestRecords(StreamJob):
    """Tracks the latest version and delivered row count of each changed record."""

    @property
    def _table(self) -> KeyedTable:
        return self.keyed_table(
            "latest_records",
            "module_no bigint, record_id bigint, arrival_id bigint, exported_at timestamp_ntz, "
            "reported_by_email string, created timestamp_ntz, modified timestamp_ntz, "
            "delivery_count bigint",
            key=RECORD_KEY,
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        latest_df = (
            credits.filter_with_record_id(self.arrivals("nightly_records"))
            .groupBy(*RECORD_KEY)
            .agg(
                latest_version_agg().alias("winner"), count("*").alias("delivery_count")
            )
            .select(*RECORD_KEY, "winner.*", "delivery_count")
        )
        return {"latest_records": build_idempotent_writer(latest_df, self._table)}

    def result(self) -> DataFrame:
        return self._table.read()


def _group_by_export_date(df: DataFrame) -> GroupedData:
    return df.groupBy(to_date("exported_at").alias("export_date"), "module_no")


@dataclass(frozen=True)
class NightlyIntake(StreamJob):
    """Ingests deduplicated rows and counts duplicate and late rows per export date and module."""

    late_after_hours: int = 24

    @property
    def _deliveries(self) -> KeyedTable:
        return self.keyed_table(
            "deliveries",
            "export_date date, module_no bigint, delivered_rows bigint, late_rows bigint, "
            "last_received timestamp_ntz",
            key=("export_date", "module_no"),
        )

    @property
    def landing(self) -> AppendTable:
        """Landing table of deduplicated export rows, without delivery metadata."""
        schema = f"{declared_schema('module_records')}, exported_at timestamp_ntz"
        return self.append_table("landed", schema)

    def _land(self, batch_df: DataFrame, version: int) -> None:
        """Append the batch's distinct rows that are not already in the landing table.

        Exports older than the batch's earliest cannot contain duplicates, so they are skipped.
        """
        min_exported_at = batch_df.agg(F.min("exported_at")).first()[0] or date.max
        existing_df = self.landing.read().filter(
            col("exported_at") >= timestamp_ntz_literal(min_exported_at)
        )
        self.landing.append(
            lookup_join(
                batch_df.distinct(), existing_df, batch_df.columns, "left_anti"
            ),
            version,
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        records_df = self.arrivals("nightly_records")
        delay = col("received_at") - col("exported_at")
        deliveries_df = _group_by_export_date(records_df).agg(
            count("*").alias("delivered_rows"),
            count_if(delay > timedelta(hours=self.late_after_hours)).alias("late_rows"),
            F.max("received_at").alias("last_received"),
        )
        exported_df = records_df.drop("arrival_id", "received_at")
        return {
            "landed": build_idempotent_writer(exported_df, self.landing, self._land),
            "deliveries": build_idempotent_writer(deliveries_df, self._deliveries),
        }

    def result(self) -> DataFrame:
        join_keys = list(self._deliveries.key)
        landed_counts_df = _group_by_export_date(self.landing.read()).agg(
            count("*").alias("landed_rows")
        )
        return (
            self._deliveries.read()
            .join(landed_counts_df, join_keys)
            .selectExpr(
                *join_keys,
                "delivered_rows",
                "landed_rows",
                "delivered_rows - landed_rows AS repeated_rows",
                "late_rows",
                "last_received",
            )
        )


@dataclass(frozen=True)
class ZeroEntryWatch(StreamJob):
    """Tracks staff with no entry for `period` in the full export, and when their first arrives.

    `cleared_at` is the earliest `received_at` of a nightly row that credits the person within
    the reporting window. Staff whose `cleared_at` is still null need a reminder.
    """

    period: ReportingPeriod = field(
        default_factory=lambda: ReportingPeriod.for_run().shifted(1)
    )

    @property
    def _table(self) -> KeyedTable:
        return self.keyed_table(
            f"watch_list/report_month={self.period.key}",
            "agency_id bigint, email string, cleared_at timestamp_ntz",
            key=("agency_id", "email"),
        )

    def _open_list(self, exports: credits.Exports) -> None:
        credited_df = window_credits(exports, self.period).select("email")
        zero_entry_df = lookup_join(
            self.tables.staff_emails(), credited_df, ["email"], "left_anti"
        )
        self._table.load(
            zero_entry_df.withColumn("cleared_at", lit(None).cast("timestamp_ntz"))
        )

    def _watched_listings(self, exports: credits.Exports) -> DataFrame:
        """Materialize the record keys and emails of collaborators on the watch list.

        This is the only collaborator data that a micro-batch needs.
        """
        names_df = credits.get_active_names(exports.accounts)
        names_df = names_df.join(self._table.read(0), "email", "left_semi").distinct()
        collaborators_df = credits.filter_with_record_id(exports.collaborators)
        watched_df = salted_lookup_join(
            collaborators_df, names_df, ["user_name"], "inner"
        )
        sorted_df = watched_df.select(*RECORD_KEY, "email").orderBy(*RECORD_SORT_KEYS)
        return materialize(sorted_df, "watched-listings")

    def writers(self) -> dict[str, DataStreamWriter]:
        exports = self.tables.exports()
        if self._table.version() is None:
            self._open_list(exports)
        watched_df = self._watched_listings(exports)
        min_received_at = F.min("received_at").alias("received_at")

        def upsert_batch(batch_df: DataFrame, version: int) -> None:
            candidates_df = BatchKeys.of(batch_df, *RECORD_SORT_KEYS).narrow(watched_df)
            collaborators_df = lookup_join(
                candidates_df,
                batch_df.groupBy(*RECORD_KEY).agg(min_received_at),
                RECORD_KEY,
                "inner",
            )
            first_entries_df = (
                union_all([credits.filter_owned_records(batch_df), collaborators_df])
                .groupBy("email")
                .agg(min_received_at)
            )
            cleared_df = (
                lookup_join(self._table.read(), first_entries_df, ["email"], "inner")
                .filter("cleared_at IS NULL OR received_at < cleared_at")
                .selectExpr("agency_id", "email", "received_at AS cleared_at")
            )
            self._table.upsert(cleared_df, version)

        records_df = credits.filter_with_record_id(self.arrivals("nightly_records"))
        in_window_df = records_df.filter(created_or_modified_in_window(self.period))
        return {
            f"watch_list-{self.period.key}": build_idempotent_writer(
                in_window_df, self._table, upsert_batch
            )
        }

    def result(self) -> DataFrame:
        return self._table.read()
