"""Work profiles: record owners clustered by the distribution of their records across modules."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    from_json,
    lit,
    struct,
)

from stafftally.operators.credits import filter_owned_records
from stafftally.specs import ModuleSpec
from stafftally.workspace import materialize

# Stop iterating when the fraction of owners that would change cluster falls below this value.
_CONVERGENCE_THRESHOLD = 0.01

Centroids = Mapping[int, Sequence[float]]


def compute_module_shares(
    records: DataFrame, modules: Sequence[ModuleSpec], min_rows: int
) -> DataFrame:
    """Compute `record_rows` and `module_shares` per owner with at least `min_rows` in `modules`."""
    module_numbers = [module.module_no for module in modules]
    shares_sql = ", ".join(
        f"count_if(module_no = {module_no}) / count(*)" for module_no in module_numbers
    )
    return (
        filter_owned_records(records)
        .filter(col("module_no").isin(module_numbers))
        .groupBy("email")
        .agg(
            count("*").alias("record_rows"),
            expr(f"array({shares_sql}) AS module_shares"),
        )
        .filter(col("record_rows") >= min_rows)
    )


def _with_nearest_centroid(
    features: DataFrame, centroids: Centroids, output_col: str
) -> DataFrame:
    """Add the nearest centroid's id as `output_col`, and the squared `distance` to it.

    The centroids are passed as a single literal, so every iteration reuses the same generated code.
    """
    centroid_map = from_json(lit(json.dumps(centroids)), "map<string, array<double>>")
    candidates = []
    for cluster_id, centroid in sorted(centroids.items()):
        diffs = (
            f"module_shares[{i}] - centres['{cluster_id}'][{i}]"
            for i in range(len(centroid))
        )
        distance_sql = " + ".join(f"pow({diff}, 2)" for diff in diffs)
        candidates.append(
            f"struct({distance_sql} AS distance, {cluster_id} AS {output_col})"
        )
    nearest = expr(f"array_min(array({', '.join(candidates)})) AS nearest")
    input_cols = features.drop("distance").columns
    return (
        features.withColumn("centres", centroid_map)
        .select(*input_cols, nearest)
        .select(*input_cols, "nearest.*")
    )


def _reseed_empty_cluster(
    features: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed one empty cluster with the point farthest from its nearest centroid.

    The centroids are unchanged if no cluster is empty or every point coincides with a centroid.
    """
    empty_clusters = set(range(num_clusters)) - set(centroids)
    if not empty_clusters:
        return centroids
    farthest_point = F.max(struct("distance", "module_shares"))
    distance, shares = (
        _with_nearest_centroid(features, centroids, "profile_no")
        .agg(farthest_point)
        .first()[0]
    )
    return {**centroids, min(empty_clusters): shares} if distance > 1e-12 else centroids


def work_profiles(
    records: DataFrame,
    modules: Sequence[ModuleSpec],
    min_rows: int = 10,
    max_passes: int = 100,
) -> DataFrame:
    """Return `compute_module_shares` with a `profile_no` assigned by k-means (k = len(modules)).

    Each owner starts in the cluster of their largest module, an initialisation that MLlib's k-means
    does not support. This makes runs deterministic, and the result fits at least as well as the
    initial assignment. Each iteration is one aggregation that returns a row per cluster.

    Raises RuntimeError if the clusters do not converge within `max_passes` iterations.
    """
    features = materialize(
        compute_module_shares(records, modules, min_rows), "module-mixes"
    )
    mean_shares = array(*(avg(col("module_shares")[i]) for i in range(len(modules))))
    argmax_sql = (
        "CAST(array_position(module_shares, array_max(module_shares)) - 1 AS int)"
    )
    assignments = features.withColumn("profile_no", expr(argmax_sql))
    centroids = dict(assignments.groupBy("profile_no").agg(mean_shares).collect())
    if not centroids:
        return assignments
    for _ in range(max_passes):
        centroids = _reseed_empty_cluster(features, centroids, len(modules))
        clusters = (
            _with_nearest_centroid(assignments, centroids, "better")
            .groupBy("better")
            .agg(
                mean_shares.alias("centre"),
                count("*").alias("members"),
                count_if(col("better") != col("profile_no")).alias("newcomers"),
            )
            .collect()
        )
        reassigned_fraction = sum(row.newcomers for row in clusters) / sum(
            row.members for row in clusters
        )
        if reassigned_fraction < _CONVERGENCE_THRESHOLD and all(
            row.newcomers < row.members for row in clusters
        ):
            return assignments.drop("distance")
        assignments = _with_nearest_centroid(features, centroids, "profile_no")
        centroids = {row.better: row.centre for row in clusters}
    raise RuntimeError(f"the work profiles did not settle in {max_passes} passes")
