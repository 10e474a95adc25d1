"""Input, staging and join helpers for the corpus operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from stafftally.llm.key_filter import KeyFilter
from stafftally.operators.relational import lookup_join
from stafftally.workspace import materialize, materialize_with_metrics

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several off-heap copies of each text batch exist while it is transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
# Keep the join prefilter's bitmap small, since it is copied into every stage that evaluates it.
_JOIN_BITS_PER_KEY = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop null keys and keep the row with the greatest `order_col` for each `key`.

    If there are no duplicates, only the keys are shuffled.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").count() == 0:
        return df
    max_row = max_by(struct("*"), struct(order_col, to_json(struct("*"))))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def id_and_text_columns() -> list[Column]:
    """Return `doc_id` cast to long, and `text` with nulls replaced by empty strings."""
    return [col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")]


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and a non-null `text`, deduplicated by `doc_id`."""
    return deduplicate_by_key(documents.select(*id_and_text_columns()))


def in_first_fold(num_folds: int) -> Column:
    """Match one in `num_folds` documents, using a CRC32 of `doc_id` that any tool can reproduce."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any `settings` that are not already configured, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` in the shared workspace and let Spark clean up upstream shuffle files."""
    with default_settings(df.sparkSession, _STAGING_CONF):
        return materialize(df, name)


def stage_with_metrics(
    df: DataFrame, name: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like `stage`, but also return the named aggregates."""
    with default_settings(df.sparkSession, _STAGING_CONF):
        return materialize_with_metrics(df, name, **aggregates)


def build_key_prefilter(df: DataFrame, key: str) -> Column:
    """Build a predicate that matches every `key` in `df`, with few false positives."""
    key_hash = xxhash64(col(key).cast("string"))
    key_filter = KeyFilter.of(
        df.select(key_hash.alias("key")), "key", _JOIN_BITS_PER_KEY
    )
    return key_filter.condition(df.sparkSession, key_hash)


def split_and_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> tuple[DataFrame, DataFrame]:
    """Return the `lookup_join` of rows that pass the key prefilter, and the rest unchanged."""
    lookup_df = stage(lookup_df, "partners")
    may_match = build_key_prefilter(lookup_df, key)
    return lookup_join(
        df.filter(may_match), lookup_df.hint("merge"), [key], how
    ), df.filter(~may_match)


def prefiltered_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a `lookup_join` on wide rows with few matches, without shuffling most unmatched rows.

    `lookup_df` grows with the corpus, so only its `KeyFilter` is broadcast. An outer or anti join
    scans `df` twice.
    """
    joined, unmatched = split_and_join(df, lookup_df, key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def exclude_doc_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate documents and drop those whose `doc_id` is in `ids`, keeping all columns."""
    deduplicated = deduplicate_by_key(documents).select(
        "doc_id", struct("*").alias("row")
    )
    return prefiltered_join(
        deduplicated, ids.select("doc_id"), "doc_id", "left_anti"
    ).select("row.*")
