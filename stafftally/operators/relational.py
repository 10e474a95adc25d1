"""General-purpose join and row-numbering helpers that handle data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from stafftally.workspace import materialize

# Approximate row count at which a key is considered hot.
_HOT_KEY_ROW_THRESHOLD = 25_000
_SAMPLE_FRACTION = 0.002
_NUM_SALTS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup_df` to `df`, where `df` may be heavily skewed on the join keys.

    Null keys match each other. The null-safe comparison also forces a separate shuffle on each
    side, even when `lookup_df` was just grouped by the same keys. Adaptive query execution (AQE)
    needs those shuffles to split a skewed partition across tasks.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    # Keys are given from low to high cardinality, but a sort-merge join is fastest in reverse order.
    condition = " AND ".join(f"{key} <=> {aliases[key]}" for key in reversed(keys))
    joined = df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in a sample of `df`, or None if there are none.

    The most frequent keys are selected, up to four per shuffle partition. This bounds the list,
    and any remaining key holds less than a quarter of an average partition. Misclassifying a key
    does not affect correctness.
    """
    key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys)})"
    key_counts = (
        df.sample(_SAMPLE_FRACTION, seed=0).groupBy(expr(key_hash).alias("key")).count()
    )
    hot_keys = key_counts.filter(
        col("count") >= _HOT_KEY_ROW_THRESHOLD * _SAMPLE_FRACTION
    ).orderBy(desc("count"))
    max_hot_keys = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_literals = ", ".join(f"{row.key}L" for row in hot_keys.take(max_hot_keys))
    return expr(f"{key_hash} IN ({hash_literals})") if hash_literals else None


def with_salt(df: DataFrame, is_hot: Column) -> DataFrame:
    """Add a `_salt` column that spreads hot-key rows across buckets and is 0 for other rows."""
    salt = pmod(F.hash(*df.columns, spark_partition_id()), _NUM_SALTS)
    return df.withColumn("_salt", when(is_hot, salt).otherwise(0))


def replicate_for_salts(df: DataFrame, is_hot: Column) -> DataFrame:
    """Replicate each row once for every `_salt` value that `with_salt` can assign to its key."""
    salts = sequence(lit(0), when(is_hot, _NUM_SALTS - 1).otherwise(0))
    return df.withColumn("_salt", explode(salts))


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup_join` that salts hot keys in `df` and replicates their rows in `lookup_df`.

    Use this for keys known to be skewed, such as the name of a shared account, and for joins with
    high fan-out, since AQE considers only a partition's input size. If `df` is expensive to
    compute, pass a cheaper DataFrame with the same keys as `sample_from` for hot-key detection.
    """
    is_hot = detect_hot_keys(df if sample_from is None else sample_from, keys)
    if is_hot is None:
        return lookup_join(df, lookup_df, keys, how)
    salted = with_salt(df, is_hot)
    replicated = replicate_for_salts(lookup_df, is_hot)
    return lookup_join(salted, replicated, ["_salt", *keys], how).drop("_salt")


def full_outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the null-safe full outer join of DataFrames that are each unique on `keys`.

    A union followed by an aggregation needs only one shuffle, regardless of the number of inputs.
    """
    value_cols = [name for df in dfs for name in df.columns if name not in keys]
    if len(set(value_cols)) < len(value_cols):
        raise ValueError(
            f"tables laid side by side may share only their keys, got {value_cols}"
        )
    agg_exprs = [first(name, ignorenulls=True).alias(name) for name in value_cols]
    return union_all(dfs).groupBy(*keys).agg(*agg_exprs)


def with_presorted_row_number(
    df: DataFrame, group_cols: Sequence[str], run_key: Column, output_col: str
) -> DataFrame:
    """Add a row number within each group as `output_col`. `df` must already be sorted.

    A run is a contiguous sequence of a group's rows within one partition, and `run_key` orders the
    runs. Rows are numbered within their partition, then offset by the sizes of the preceding runs.
    """
    helper_cols = {"_stretch": run_key, "_id": monotonically_increasing_id()}
    indexed = materialize(df.withColumns(helper_cols), "ordered-rows")
    run_stats = indexed.groupBy(*group_cols, "_stretch").agg(
        count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy(*group_cols).orderBy("_stretch")
    )
    offsets = run_stats.select(
        *group_cols, "_stretch", (cumulative_rows - col("last_id")).alias("_offset")
    )
    return (
        lookup_join(indexed, offsets, [*group_cols, "_stretch"])
        .withColumn(output_col, col("_id") + col("_offset"))
        .drop(*helper_cols, "_offset")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by `order_cols`, as `output_col`.

    A window function would send a whole group to one task. Range partitioning lets a large group
    span many partitions. The source partition id breaks ties, to spread rows with equal sort keys.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*group_cols, *order_cols, "_origin")
        .sortWithinPartitions(*group_cols, *order_cols)
        .drop("_origin")
    )
    return with_presorted_row_number(
        sorted_df, group_cols, spark_partition_id(), output_col
    )
