"""Intermediate tables on the cluster's shared storage, so that jobs survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or set through `setCheckpointDir`.

    Only a single-machine session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stafftally-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/stafftally/{app_id}/{prefix}-{uuid.uuid4().hex}"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire Parquet table at `path` with `df` and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to an intermediate table to compute it once and truncate its lineage."""
    return write_table(df, new_folder(df.sparkSession, prefix), partition_by)


def materialize_with_metrics(
    df: DataFrame, prefix: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and also return the named aggregates, computed in the same pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        materialize(df.observe(observation, *metric_columns), prefix),
        observation.get,
    )


def _hadoop_path(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return `path` qualified with the scheme and authority that Spark would use to read it."""
    file_system, jvm_path = _hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any file system that the session can read."""
    file_system, glob = _hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    ]
