"""Run NumPy and Python functions inside Spark tasks, on bounded slices of Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sized so that the arrays derived from one text slice fit in a CPU core's cache.
SLICE_BYTES = 1 << 19
_SLICE_ROWS = 256


def _make_batch_builder(schema: str) -> Callable[[Sequence], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_array(values, dtype: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def build_batch(columns: Sequence) -> pa.RecordBatch:
        arrays = [
            to_array(values, field.type)
            for values, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def _release_unused_memory() -> None:
    """Release allocator memory so a reused worker does not retain the peak of earlier tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_partitions(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `func` to each partition's Arrow batches; it yields sequences of output columns."""
    build_batch = _make_batch_builder(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        return map(build_batch, func(batches))

    return df.mapInArrow(process_partition, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` of `text` each."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // target_bytes
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `func` to each slice from `slice_text_batches`; it returns the output columns."""
    return map_partitions(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def map_rows(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `func` to each row's values; it yields zero or more output rows as tuples."""

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                columns = [
                    column.to_pylist()
                    for column in batch.slice(start, _SLICE_ROWS).columns
                ]
                if output_rows := [
                    row for values in zip(*columns) for row in func(*values)
                ]:
                    yield list(zip(*output_rows))

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Apply `func` to each group's Arrow table; it returns columns. Groups must fit in memory."""
    build_batch = _make_batch_builder(schema)
    grouped = df.groupBy(*keys)
    return grouped.applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(func(group))]), schema
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition compute-heavy rows to an explicit partition count that AQE will not coalesce."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose row `i` holds the bytes of `values[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sum_vectors(entries: DataFrame, size: int) -> np.ndarray:
    """Sum sparse (`place`, `value`) entries into a dense vector, collecting at most `size` rows."""
    sums = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
