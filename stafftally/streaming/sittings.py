"""Sessionizes each owner's records by creation time, splitting on inactivity gaps."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    floor,
    lag,
    lit,
    size,
)
from pyspark.sql.streaming import DataStreamWriter

from stafftally.functions.dates import timestamp_ntz_literal, whole_seconds_between
from stafftally.operators.credits import filter_owned_records
from stafftally.sinks.versioned import KeyedTable
from stafftally.streaming.job import StreamJob, build_idempotent_writer


@dataclass(frozen=True)
class EntrySittings(StreamJob):
    """Groups each owner's records into sessions, split by gaps longer than `pause_minutes`.

    The stream aggregates rows into time buckets of `pause_minutes`, so a bucket never spans two
    sessions, and `result` merges the buckets into sessions. Unlike session windows, this handles
    out-of-order rows without a watermark and spreads a high-volume shared account over all tasks.
    """

    pause_minutes: int = 30

    @property
    def _slots(self) -> KeyedTable:
        return self.keyed_table(
            "entry_slots",
            "email string, slot bigint, first_created timestamp_ntz, last_created timestamp_ntz, "
            "record_rows bigint, modules array<bigint>",
            key=("email", "slot"),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        created_seconds = whole_seconds_between(
            timestamp_ntz_literal(date.min), col("created")
        )
        buckets_df = (
            filter_owned_records(self.arrivals("module_records"))
            .filter("created IS NOT NULL")
            .groupBy(
                "email",
                floor(created_seconds / (60 * self.pause_minutes)).alias("slot"),
            )
            .agg(
                F.min("created").alias("first_created"),
                F.max("created").alias("last_created"),
                count("*").alias("record_rows"),
                collect_set("module_no").alias("modules"),
            )
        )
        return {"entry_slots": build_idempotent_writer(buckets_df, self._slots)}

    def result(self) -> DataFrame:
        owner_window = Window.partitionBy("email").orderBy("slot")
        gap = col("first_created") - lag("last_created").over(owner_window)
        return (
            self._slots.read()
            .withColumn("after_pause", gap > lit(timedelta(minutes=self.pause_minutes)))
            .withColumn("sitting", count_if("after_pause").over(owner_window))
            .groupBy("email", "sitting")
            .agg(
                F.min("first_created").alias("first_created"),
                F.max("last_created").alias("last_created"),
                F.sum("record_rows").alias("record_rows"),
                array_distinct(flatten(collect_set("modules"))).alias("modules"),
            )
            .withColumn("module_count", size("modules").cast("bigint"))
            .drop("sitting", "modules")
        )
