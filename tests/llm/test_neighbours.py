import numpy as np
import pytest

from stafftally.llm.neighbours import build_index, measure_recall, search_index
from stafftally.llm.pruned_graph import (
    GraphConfig,
    rescale_to_float32,
    build_graph,
    robust_prune,
)
from tests.comparing import collect_sorted
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def scattered(random):
    return random.normal(size=(3000, 32))


def of_mixed_lengths(random):
    return scattered(random) * random.lognormal(0, 0.7, (3000, 1))


def crowded(random):
    vectors = scattered(random)
    vectors[:1000] = vectors[0] + random.normal(0, 1e-3, (1000, 32))
    vectors[1000:1300] = vectors[1000]
    return random.permutation(vectors)


def in_far_clusters(random):
    return random.normal(size=(30, 32))[
        random.integers(30, size=3000)
    ] + 0.05 * scattered(random)


@pytest.mark.parametrize(
    "draw", [scattered, of_mixed_lengths, crowded, in_far_clusters]
)
def test_recall_against_brute_force(spark, draw):
    vectors = draw(np.random.default_rng(0))
    embeddings_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(embeddings_df, shard_vectors=1500)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    results = collect_sorted(search_index(index, queries_df))
    ground_truth = set()
    for query_id in range(0, 3000, 20):
        nearest = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        ground_truth |= {
            (query_id, neighbour_id)
            for neighbour_id in nearest[nearest != query_id][:20]
        }
    recall = len(
        ground_truth
        & {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in results}
    ) / len(ground_truth)
    assert recall >= 0.95 and measure_recall(index, queries_df) == pytest.approx(recall)
    assert [rank for _, rank, _, _ in results] == list(range(1, 21)) * 150
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(vectors[a] @ vectors[b], 1e-12)
        for a, _, b, score in results
    )


def test_pruning_keeps_diverse_edges_and_relaxation_retains_more():
    angles = np.array([0, 0.1, 0.12, -0.3, 1.0])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)

    def prune_edges(relaxation):
        config = GraphConfig(degree=4, relaxation=relaxation)
        return robust_prune(
            points, np.array([0]), np.array([[0, 1, 1, 2, 3, 4, 5]]), config
        )[0]

    assert prune_edges(1.0).tolist() == [1, 3, 5, 5]
    assert prune_edges(1.2).tolist() == [1, 3, 4, 5]


def test_graph_has_no_self_loops_or_duplicate_edges():
    graph, _ = build_graph(
        rescale_to_float32(scattered(np.random.default_rng(0))[:300]), GraphConfig()
    )
    for node, row in enumerate(graph):
        edges = row[row < 300].tolist()
        assert edges and node not in edges and len(set(edges)) == len(edges)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (None, [9.0, 9.0]), (9, [1.0, 1.0, 1.0])]
    rows += [
        (3, [2.0, 5.0]),
        (-2, [2.0, 1.0]),
        (4, [-1e300, 0.0]),
        *enumerate(invalid_vectors, 20),
    ]
    embeddings_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    results_df = search_index(
        build_index(embeddings_df), embeddings_df.filter("vec_id IN (0, 9, 20, 22)")
    )
    assert collect_sorted(results_df) == [
        (0, 1, -2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1e300),
    ]
