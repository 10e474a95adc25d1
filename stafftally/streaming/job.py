"""Shared streaming job infrastructure: file sources, checkpoints and exactly-once table updates.

No job uses a watermark. Exports can contain corrections to records that are years old, and reports
must include this late-arriving data regardless of the delay.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stafftally.sinks.versioned import AppendTable, KeyedTable
from stafftally.sources.tables import InputTables, declared_schema


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs. Reusing an `out_dir` resumes from its checkpoints.

    Attributes:
        tables: The static input tables.
        inbox: The landing directory, with one folder of Parquet files per streamed table.
        out_dir: The directory for the job's output tables and checkpoints.
        files_per_batch: The maximum number of files read from each folder per micro-batch.
    """

    tables: InputTables
    inbox: str
    out_dir: str
    files_per_batch: int = 1000

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the stored result for all data processed so far."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a trigger `interval` such as '5 minutes', or availableNow if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.out_dir}/checkpoints/{name}"
            )
            for name, writer in self.writers().items()
        ]

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the queries and return the result."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    @property
    def spark(self) -> SparkSession:
        """The job's SparkSession."""
        return self.tables.spark

    def arrivals(self, table: str) -> DataFrame:
        """Read an input table from the landing directory as a streaming DataFrame."""
        reader = self.spark.readStream.schema(declared_schema(table))
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        return reader.parquet(f"{self.inbox}/{table}")

    def keyed_table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        """Return a table under `out_dir` that supports upserts by key."""
        return KeyedTable(self.spark, f"{self.out_dir}/{name}", schema, key)

    def append_table(self, name: str, schema: str) -> AppendTable:
        """Return an append-only table under `out_dir`."""
        return AppendTable(self.spark, f"{self.out_dir}/{name}", schema)


def build_idempotent_writer(
    stream: DataFrame,
    table: KeyedTable | AppendTable,
    write_batch: Callable[[DataFrame, int], None] | None = None,
) -> DataStreamWriter:
    """Build a writer that commits each micro-batch to `table` exactly once, upserting by default.

    Batch n becomes version n + 1, reserving version 0 for the initial load. On restart, Spark may
    replay the last batch; the write is skipped if that version is already committed. A table at a
    later version belongs to a different checkpoint and rejects the batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.version() != batch_id + 1:
            (write_batch or table.upsert)(batch, batch_id + 1)
        else:
            # A stateful query commits its state only when the batch is fully evaluated.
            batch.write.format("noop").mode("append").save()

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)
