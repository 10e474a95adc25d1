"""Graph algorithms on DataFrames.

Nodes are in the column `node`, and an edge points from `node` to `neighbour`. Each iteration is
materialized to shared storage, which truncates lineage and limits recomputation after an executor
failure to one iteration. Neighbours are always aggregated, never collected into lists, and joins
salt high-degree nodes.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from stafftally.operators.relational import (
    detect_hot_keys,
    lookup_join,
    with_row_number,
    salted_lookup_join,
    union_all,
    replicate_for_salts,
    with_salt,
)
from stafftally.parallel import repartition_by_keys
from stafftally.workspace import materialize, materialize_with_metrics

_EDGES_PER_TASK = 5_000_000
# Active nodes are those that prefer a different label. Below this fraction of them, finding their
# neighbours is cheaper than recounting all votes.
_ACTIVE_NODE_FRACTION_THRESHOLD = 0.05


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop self-loops and return each remaining edge in both directions."""
    both_directions = (
        "inline(array((node, neighbour), (neighbour AS node, node AS neighbour)))"
    )
    return edges.filter("node != neighbour").selectExpr(both_directions, *extra_cols)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's `leader`: the node with the lowest hash among it and its neighbours."""

    def hash_rank(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("id")
        )

    min_rank = F.min(least(hash_rank("node"), hash_rank("neighbour")))
    return edges.groupBy("node").agg(min_rank["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Keep one direction of each edge and replace both endpoints with their leaders."""
    contracted = edges.filter("node < neighbour")
    for _ in range(2):
        contracted = salted_lookup_join(
            contracted, leaders, ["node"], "inner", sample_from=edges
        )
        contracted = contracted.selectExpr("neighbour AS node", "leader AS neighbour")
    return contracted


def _label_groups(nodes: DataFrame, leaders: DataFrame) -> DataFrame:
    """Add `group` (the smallest node with the same leader) and `group_size` to `nodes`."""
    nodes_with_leader = lookup_join(nodes, leaders, ["node"])
    groups = leaders.groupBy("leader").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return lookup_join(nodes_with_leader, groups, ["leader"]).select(
        *nodes.columns,
        coalesce("least", "node").alias("group"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `group` (the smallest node in the connected component) and `group_size` to `nodes`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2018). Each iteration merges nodes into
    their leaders and shrinks the graph by a constant factor on average, so even a long chain
    takes only a logarithmic number of iterations.
    """
    leader_mappings = []
    while True:
        edges = symmetrize_edges(edges).distinct()
        edges, metrics = materialize_with_metrics(edges, "contracted", edges=count("*"))
        leader_mappings.append(_select_leaders(edges, seed=len(leader_mappings)))
        if not metrics["edges"]:
            break
        edges = _contract_edges(edges, leader_mappings[-1])

    leaders = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        resolved = lookup_join(mapping, leaders.toDF("leader", "final"), ["leader"])
        leaders = resolved.select("node", coalesce("final", "leader").alias("leader"))
    return _label_groups(nodes, materialize(leaders, "components"))


def _assign_node_ids(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with a unique integer `id`, and the edges as `id`, `to` and `weight`.

    Spark compares and aggregates integer ids much faster than the original node values. Ids are
    assigned in node order, so results do not depend on the input partitioning.
    """
    ids = materialize(
        with_row_number(nodes.select("node"), [], ["node"], "id"), "node-ids"
    )
    id_lookup = ids.hint("merge")
    arcs = salted_lookup_join(edges, id_lookup, ["node"], "inner")
    arcs = salted_lookup_join(
        arcs, id_lookup.toDF("neighbour", "to"), ["neighbour"], "inner", edges
    )
    return ids, arcs.select("id", "to", "weight")


@contextmanager
def pinned(arcs: DataFrame) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that joins node state (one row per `id`) to `arcs` without reshuffling them.

    The arcs are partitioned once, with hot keys salted, and cached. A lost partition is recomputed
    from the materialized table.
    """
    arcs, metrics = materialize_with_metrics(arcs, "arcs", arcs=count("*"))
    is_hot = detect_hot_keys(arcs, ["id"])
    join_keys = ["id"] if is_hot is None else ["id", "_salt"]
    arcs = arcs if is_hot is None else with_salt(arcs, is_hot)
    arcs = repartition_by_keys(
        arcs, *join_keys, tasks=metrics["arcs"] / _EDGES_PER_TASK
    ).sortWithinPartitions(*join_keys)

    def join_edges(node_state: DataFrame, how: str = "left") -> DataFrame:
        node_state = (
            node_state if is_hot is None else replicate_for_salts(node_state, is_hot)
        )
        return arcs.join(node_state, join_keys, how)

    try:
        arcs.persist().count()
        yield join_edges
    finally:
        arcs.unpersist()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's PageRank `score`, starting from a uniform distribution. Scores sum to 1.

    A node distributes its score in proportion to the `weight` of its outgoing edges, or uniformly
    to all nodes if it has none. `edges` is read several times, so it should be materialized.
    """
    ids, arcs = _assign_node_ids(nodes, edges)
    node_count = max(ids.count(), 1)
    arcs = materialize(arcs, "numbered-edges")
    out_weights = arcs.groupBy("id").agg(F.sum("weight").alias("total"))
    transitions = salted_lookup_join(arcs, out_weights, ["id"]).selectExpr(
        "id", "to", "weight / total AS share"
    )

    # A score is the inflow along edges plus a uniform share of the teleport and dangling-node mass.
    scores = ids.selectExpr("id", "0.0D AS inflow")
    base_score = 1 / node_count
    # Zero-weight self-loops keep nodes with no incoming edges in every iteration's result.
    with pinned(transitions.union(ids.selectExpr("id", "id", "0.0D"))) as join_edges:
        for _ in range(iterations):
            inflow = damping * (
                expr("sum(inflow * share)") + base_score * F.sum("share")
            )
            next_scores = (
                join_edges(scores).groupBy("to").agg(inflow).toDF("id", "inflow")
            )
            scores, metrics = materialize_with_metrics(
                next_scores, "scores", passed=F.sum("inflow")
            )
            base_score = (1 - (metrics["passed"] or 0)) / node_count
    return ids.join(scores, "id").select(
        "node", (col("inflow") + base_score).alias("score")
    )


def _favourites(votes: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return each node's `current` label and its preferred label (`favourite`) by weighted vote.

    Ties are resolved in favour of the current label.
    """
    current_labels = leaders.withColumn("current", col("leader"))
    return (
        union_all([votes.selectExpr("to AS id", "leader", "weight"), current_labels])
        .groupBy("id", "leader")
        .agg(
            F.round(F.sum("weight"), 9).alias("votes"),
            F.max("current").alias("current"),
        )
        .groupBy("id")
        .agg(
            max_by("leader", struct("votes", "current", "leader")).alias("favourite"),
            F.max("current").alias("current"),
        )
    )


def _update_preferred_labels(
    join_edges: Callable[..., DataFrame], labels: DataFrame
) -> DataFrame:
    """Incrementally compute the next `_favourites` result.

    Votes are recounted only for nodes that deferred an update or have a neighbour whose label
    changed. Every other node already has its preferred label and receives the same votes as before.
    """
    # Making the joins' implied not-null filter explicit lets all three reuse one shuffle.
    leaders = labels.filter("id IS NOT NULL").select("id", "leader").hint("merge")
    changed = labels.filter("leader != current").select("id").hint("merge")
    deferred = labels.filter("leader != favourite").select("id")
    affected = join_edges(changed, "left_semi").selectExpr("to AS id").union(deferred)
    affected = affected.distinct().hint("merge")
    in_edges = join_edges(affected, "left_semi").selectExpr(
        "to AS id", "id AS to", "weight"
    )
    updates = _favourites(
        in_edges.join(leaders, "id"), leaders.join(affected, "id", "left_semi")
    )
    return leaders.join(updates, "id", "left").selectExpr(
        "id", "coalesce(favourite, leader) AS favourite", "leader AS current"
    )


def communities(nodes: DataFrame, edges: DataFrame, max_passes: int = 500) -> DataFrame:
    """Add `group` (the smallest node in the community) and `group_size` to `nodes`.

    Uses label propagation on edges with a `weight`, each given in one direction. Labels are
    initialised from each node's most strongly connected neighbour. Nodes then repeatedly adopt the
    label with the highest total edge weight until no label would change. In each iteration a
    different quarter of the nodes defers its update, to prevent neighbours from oscillating. Once
    few nodes are active, votes are recounted only in their neighbourhoods.

    Raises RuntimeError if the labels do not converge within `max_passes` iterations.
    """
    ids, arcs = _assign_node_ids(
        nodes, materialize(edges.select("node", "neighbour", "weight"), "ties")
    )
    arcs = symmetrize_edges(arcs.toDF("node", "neighbour", "weight"), "weight").toDF(
        *arcs.columns
    )
    initial_leader = least("id", min_by("to", struct(-col("weight"), "to"))).alias(
        "leader"
    )
    metric_exprs = {
        "restless": count_if(col("favourite") != col("current")),
        "all": count("*"),
    }
    with pinned(arcs) as join_edges:
        arcs = join_edges(ids.select("id").hint("merge"), "left_semi")
        leaders = materialize(arcs.groupBy("id").agg(initial_leader), "leaders")
        labels, use_incremental = None, False
        for seed in range(max_passes):
            if use_incremental:
                labels = _update_preferred_labels(join_edges, labels)
            else:
                labels = _favourites(join_edges(leaders.hint("merge")), leaders)
            labels, metrics = materialize_with_metrics(
                labels, "communities", **metric_exprs
            )
            # A string seed is not inlined by codegen, so all iterations reuse the generated code.
            is_deferred = f"pmod(xxhash64('{seed}', id), 4) = 0"
            labels = labels.selectExpr(
                "*", f"if({is_deferred}, current, favourite) AS leader"
            )
            leaders = labels.select("id", "leader")
            if not metrics["restless"]:
                return _label_groups(nodes, ids.join(leaders, "id").drop("id"))
            use_incremental = (
                metrics["restless"] < _ACTIVE_NODE_FRACTION_THRESHOLD * metrics["all"]
            )
    raise RuntimeError(f"the communities did not settle in {max_passes} passes")
