"""SparkSession setup with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    # Iterative and multi-step jobs repeatedly generate the same code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Defaults that the cluster or the caller can override.
DEFAULT_SETTINGS = {
    # Joins on names, emails and record keys rely on AQE splitting skewed partitions at runtime.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets identical generated code hit the codegen cache across stages.
    "spark.sql.codegen.useIdInClassName": "false",
    # Streams have no watermarks, so keep their unbounded state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply any `DEFAULT_SETTINGS` that are not already set on the session."""
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. `settings` take precedence over all other configuration."""
    builder = SparkSession.builder.appName("stafftally")
    return apply_defaults(
        builder.config(map=STARTUP_SETTINGS | dict(settings or {})).getOrCreate()
    )
