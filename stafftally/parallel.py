"""Partitioning and concurrency helpers for cases where Spark's defaults underuse the cluster."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def core_count(df: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return df.sparkSession.sparkContext.defaultParallelism


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size in bytes of a plain file scan from its plan statistics."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_by_keys(df: DataFrame, *keys: str, tasks: float = 0) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions, with a minimum of one partition per core.

    Adaptive query execution sizes tasks by input bytes. Use this for stages whose cost is
    dominated by Python execution or row fan-out instead.
    """
    return df.repartition(max(math.ceil(tasks), core_count(df)), *keys)


def run_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Submit each item's independent Spark jobs concurrently and wait for all of them to finish."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = {item: pool.submit(inherit_job_group(func), item) for item in items}
    return {item: future.result() for item, future in futures.items()}
