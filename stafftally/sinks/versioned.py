"""Crash-safe, versioned Parquet tables for incremental batch writes.

Each batch is written to a numbered folder. It is committed once Spark writes the _SUCCESS marker
and is immutable afterwards, so an interrupted write leaves the previous version readable.
Concurrent writes to the same table are not supported.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, row_number, struct
from pyspark.sql.types import StructType

from stafftally.functions.counting import sum_aggregates
from stafftally.operators.batch_keys import BatchKeys
from stafftally.workspace import list_paths, materialize


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with numbered versions. `schema` is a DDL string."""

    spark: SparkSession
    path: str
    schema: str

    def _newest_first(self, first: float, last: float) -> Iterator[int]:
        """Yield committed versions newest first, listing once and checking markers lazily."""
        folders = list_paths(self.spark, f"{self.path}/version=*")
        for version in sorted(
            (int(path.rpartition("=")[2]) for path in folders), reverse=True
        ):
            success_marker = f"{self.path}/version={version}/_SUCCESS"
            if first <= version <= last and list_paths(self.spark, success_marker):
                yield version

    def versions(self, first: int = 0, last: float = math.inf) -> list[int]:
        """Return the committed versions from `first` to `last` inclusive, in ascending order."""
        return sorted(self._newest_first(first, last))

    def version(self, last: float = math.inf) -> int | None:
        """Return the latest committed version up to `last`, or None if there is none."""
        return next(self._newest_first(0, last), None)

    def append(self, df: DataFrame, version: int) -> None:
        """Write `df` as `version`, overwriting any partial write of that version."""
        if self.versions(first=version):
            raise ValueError(
                f"{self.path} already has version {version} or a later one"
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(f"{self.path}/version={version}")

    def read(self, first: int = 0, last: float = math.inf) -> DataFrame:
        """Read versions `first` to `last` inclusive, with a `version` column."""
        folders = [
            f"{self.path}/version={version}" for version in self.versions(first, last)
        ]
        reader = self.spark.read.schema(f"{self.schema}, version bigint")
        return (reader.option("basePath", self.path) if folders else reader).parquet(
            *folders
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with upserts, stored as a snapshot plus subsequent change sets.

    An upsert writes only the changed rows, so its cost scales with batch size, not table size.
    Rows are sorted by key; put the most selective column first so key lookups can skip data.

    Attributes:
        schema: The table schema as a DDL string.
        key: The key columns. A changed row replaces all earlier rows with the same key, and its
            key columns must be non-null. A snapshot may contain duplicate and null keys.
        compact_after: Number of change sets that triggers compaction into a new snapshot.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    compact_after: int = 30

    @property
    def _snapshots(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/snapshots", self.schema)

    @property
    def _changes(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/changes", f"{self.schema}, deleted boolean"
        )

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed."""
        return max(
            {self._snapshots.version(), self._changes.version()} - {None}, default=None
        )

    def load(self, df: DataFrame, version: int = 0) -> None:
        """Write the initial snapshot."""
        if self.version() is not None:
            raise ValueError(f"{self.path} has been loaded already")
        self._snapshots.append(df.orderBy(*self.key), version)

    def upsert(
        self, df: DataFrame, version: int | None = None, delete: Column | None = None
    ) -> None:
        """Upsert `df` (one row per key) as `version`, which defaults to the next version.

        Rows matching the `delete` condition are written as tombstones that delete their key.
        """
        version = version or (self.version() or 0) + 1
        is_deleted = lit(False) if delete is None else delete
        sorted_df = df.withColumn("deleted", is_deleted).sortWithinPartitions(*self.key)
        self._changes.append(sorted_df, version)
        if version - (self._snapshots.version() or 0) >= self.compact_after:
            self._snapshots.append(self.read(version).orderBy(*self.key), version)

    def add(self, deltas_df: DataFrame, version: int | None = None) -> None:
        """Add `deltas_df` to a table of counts, deleting rows whose counts all become zero."""
        count_cols = [
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in self.key
        ]
        summed_df = deltas_df.groupBy(*self.key).agg(
            struct(*sum_aggregates(count_cols)).alias("added")
        )
        summed_df = materialize(summed_df, "added-counts")
        existing_df = self.read(among=BatchKeys.of(summed_df, *self.key))
        totals_df = summed_df.join(existing_df, list(self.key), "left").selectExpr(
            *self.key,
            *(f"coalesce({name}, 0) + added.{name} AS {name}" for name in count_cols),
        )
        self.upsert(
            totals_df,
            version,
            delete=expr(" AND ".join(f"{c} = 0" for c in count_cols)),
        )

    def changes(self, version: int) -> DataFrame:
        """Return the change set for `version`, including the `deleted` flag."""
        return self._changes.read(version, version).drop("version")

    def read(
        self, version: float = math.inf, among: BatchKeys | None = None
    ) -> DataFrame:
        """Read the table as of `version` (latest by default), optionally filtered by `among`."""
        snapshot_version = self._snapshots.version(version)
        snapshot_version = -1 if snapshot_version is None else snapshot_version
        filter_by_keys = among.narrow if among else lambda df: df
        snapshot_df = filter_by_keys(
            self._snapshots.read(snapshot_version, snapshot_version).drop("version")
        )
        if not self._changes.versions(snapshot_version + 1, version):
            return snapshot_df
        changes_df = filter_by_keys(self._changes.read(snapshot_version + 1, version))
        version_window = Window.partitionBy(*self.key).orderBy(desc("version"))
        ranked_df = changes_df.withColumn("age", row_number().over(version_window))
        latest_df = ranked_df.filter("age = 1 AND NOT deleted").select(
            *snapshot_df.columns
        )
        if snapshot_version < 0:
            return latest_df
        return latest_df.unionByName(
            snapshot_df.join(changes_df, list(self.key), "left_anti")
        )
