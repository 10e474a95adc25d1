"""Approximate nearest neighbour search by inner product, using one pruned graph per shard.

Vectors are hash-partitioned into shards by id, so dense clusters cannot cause task skew.
Every query block searches every shard, and the top results are merged.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from stafftally.llm.arrays import lengths_to_offsets, concat_ranges
from stafftally.llm.pruned_graph import (
    GraphConfig,
    rescale_to_float32,
    beam_search,
    build_graph,
    normalize_vectors,
)
from stafftally.llm.tables import deduplicate_by_key, stage
from stafftally.llm.tasks import map_groups, map_partitions

_QUERIES_PER_BLOCK = 4096
_SEARCHES_PER_TASK = 2


def _build_vector_blocks(
    embeddings: DataFrame, block_size: int, stage_name: str
) -> tuple[DataFrame, int]:
    """Pack valid vectors into blocks of about `block_size`, returning the blocks and their count.

    Each row has a `block`, a `dimension`, and sorted `ids` with their `vectors`, both as bytes.
    """

    def serialize_block(group: pa.Table):
        group = group.sort_by("vec_id")
        ids = group["vec_id"]
        vectors = group["embedding"].combine_chunks().flatten()
        serialized = [ids.to_numpy().tobytes()], [vectors.to_numpy().tobytes()]
        return group["block"][:1], group["dimension"][:1], *serialized

    cast_exprs = (
        "bigint(vec_id) AS vec_id",
        "cast(embedding AS array<double>) AS embedding",
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    vectors = deduplicate_by_key(
        embeddings.selectExpr(*cast_exprs), "vec_id", "embedding"
    )
    num_blocks = max(-(-vectors.count() // block_size), 1)
    valid_vectors = vectors.filter(
        f"{is_finite} AND exists(embedding, x -> x != 0)"
    ).selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id), {num_blocks})) AS block",
        "size(embedding) AS dimension",
    )
    schema = "block int, dimension int, ids binary, vectors binary"
    partitioned = valid_vectors.repartitionById(num_blocks, "block")
    return (
        stage(
            map_groups(partitioned, ["block", "dimension"], serialize_block, schema),
            stage_name,
        ),
        num_blocks,
    )


def _decode_matrix(buffer: bytes, dimension: int) -> np.ndarray:
    return np.frombuffer(buffer, np.float64).reshape(-1, dimension)


def _iter_rows(batches):
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def build_index(
    embeddings: DataFrame,
    config: GraphConfig = GraphConfig(),
    shard_vectors: int = 4096,
) -> DataFrame:
    """Build and stage an index with one row per shard, holding its vectors and their graph.

    Each vector belongs to one shard. Vectors that are null or zero, or have a null or non-finite
    component, are excluded. Identical vectors share a node. Rows without a `vec_id` are dropped,
    ids are deduplicated and columns other than `embedding` are ignored.
    """

    def build_shard_graphs(batches):
        for shard in _iter_rows(batches):
            vectors = _decode_matrix(shard["vectors"], shard["dimension"])
            nodes, vector_to_node = np.unique(vectors, axis=0, return_inverse=True)
            graph, entry_points = build_graph(rescale_to_float32(nodes), config)
            buffers = (
                arr.tobytes()
                for arr in (nodes, vector_to_node.astype(np.int32), graph, entry_points)
            )
            yield [
                [value]
                for value in (
                    shard["block"],
                    shard["dimension"],
                    shard["ids"],
                    *buffers,
                )
            ]

    shards, num_shards = _build_vector_blocks(
        embeddings, shard_vectors, "vector-shards"
    )
    schema = """shard int, dimension int,
        ids binary, nodes binary, node_of binary, graph binary, entries binary"""
    return stage(
        map_partitions(
            shards.repartitionById(num_shards, "block"), build_shard_graphs, schema
        ),
        "index",
    )


def _select_top_k(
    pair: dict,
    query_indices: np.ndarray,
    candidates: np.ndarray,
    scores: np.ndarray,
    k: int,
):
    """Select the top `k` vectors for each query from its candidate nodes and their scores."""
    query_ids, vec_ids = (
        np.frombuffer(pair[name], np.int64) for name in ("query_ids", "ids")
    )
    vector_to_node = np.frombuffer(pair["node_of"], np.int32)
    sizes = np.bincount(vector_to_node)
    # Ties go to smaller ids, so take a node's first k vectors, plus one in case of a self-match.
    counts = np.minimum(sizes[candidates], k + 1)
    match_ids = vec_ids[np.argsort(vector_to_node, kind="stable")][
        concat_ranges(lengths_to_offsets(sizes)[candidates], counts)
    ]
    query_indices = np.repeat(query_indices, counts)
    scores = np.repeat(scores, counts)
    order = np.lexsort((match_ids, -scores, query_indices))
    order = order[match_ids[order] != query_ids[query_indices[order]]]
    order = order[concat_ranges(0, np.bincount(query_indices[order])) < k]
    return query_ids[query_indices[order]], match_ids[order], scores[order]


def _find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int, find_candidates: Callable
) -> DataFrame:
    def search_partition(batches):
        for pair in _iter_rows(batches):
            nodes, query_vectors = (
                _decode_matrix(pair[name], pair["dimension"])
                for name in ("nodes", "queries")
            )
            candidates = [
                row[row < len(nodes)]
                for row in find_candidates(pair, nodes, query_vectors)
            ]
            # Sum row by row so that identical vectors get identical scores regardless of position.
            scores = [
                (nodes[row] * query).sum(axis=1)
                for row, query in zip(candidates, query_vectors)
            ]
            query_indices = np.repeat(
                np.arange(len(query_vectors)), [len(row) for row in candidates]
            )
            yield _select_top_k(
                pair,
                query_indices,
                np.concatenate(candidates),
                np.concatenate(scores),
                k,
            )

    query_blocks, num_blocks = _build_vector_blocks(
        queries, _QUERIES_PER_BLOCK, "query-blocks"
    )
    query_blocks = query_blocks.withColumnsRenamed(
        {"ids": "query_ids", "vectors": "queries"}
    )
    num_shards = index.selectExpr("coalesce(max(shard), 0) + 1").first()[0]
    # Each (shard, block) pair has its own join key, so no task runs more than a few searches.
    join_keys = ["shard", "block", "dimension"]
    num_partitions = num_shards * num_blocks // _SEARCHES_PER_TASK + 1
    replicated_index, replicated_queries = (
        df.selectExpr("*", f"explode(sequence(0, {n - 1})) AS {name}").repartition(
            num_partitions, *join_keys
        )
        for df, name, n in (
            (index, "block", num_blocks),
            (query_blocks, "shard", num_shards),
        )
    )
    pairs = replicated_index.hint("merge").join(replicated_queries, join_keys)
    results = map_partitions(
        pairs, search_partition, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: GraphConfig = GraphConfig(),
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the inner product of the original
    vectors in double precision. Ties go to the smaller id. A query never matches its own id or a
    vector of another dimension. Queries have the same schema as the input to `build_index`, and
    those that would be excluded from the index return no results.
    """

    def search_graph(
        pair: dict, nodes: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        graph = np.frombuffer(pair["graph"], np.int32).reshape(len(nodes), -1)
        entry_points = np.frombuffer(pair["entries"], np.int32)
        beam_width = max(config.search_beam, 2 * k)
        return beam_search(
            rescale_to_float32(nodes),
            graph,
            entry_points,
            normalize_vectors(query_vectors),
            beam_width,
        )

    return _find_nearest_neighbours(index, queries, k, search_graph)


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: GraphConfig = GraphConfig(),
) -> float:
    """Compute the recall@k of `search_index` against a brute-force search."""

    def search_brute_force(
        pair: dict, nodes: np.ndarray, query_vectors: np.ndarray
    ) -> list[np.ndarray]:
        inner_products = (nodes @ query for query in query_vectors)
        return [
            np.flatnonzero(row >= np.sort(row)[-k - 1 :][0]) for row in inner_products
        ]

    results = search_index(index, queries, k, config).selectExpr(
        "query_id", "vec_id", "1 AS hit"
    )
    ground_truth = _find_nearest_neighbours(index, queries, k, search_brute_force).join(
        results, ["query_id", "vec_id"], "left"
    )
    return ground_truth.selectExpr("coalesce(avg(coalesce(hit, 0)), 1.0D)").first()[0]
