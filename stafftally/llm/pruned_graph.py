"""A robust-pruned directed graph over one shard of vectors (Subramanya et al., 2019).

Searches run in batches so that NumPy can vectorise them. A graph is a matrix with one row of
neighbour indices per point. The number of points is used as the sentinel for "no neighbour".
"""

from dataclasses import dataclass

import numpy as np

from stafftally.llm.arrays import distinct, concat_ranges

_SEARCH_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphConfig:
    """Settings for graph construction and search."""

    degree: int = 32
    relaxation: float = (
        1.2  # prune an edge if a kept neighbour is this many times closer to its target
    )
    build_beam: int = 48
    search_beam: int = 96
    entries: int = (
        16  # number of largest-norm entry points; as many random ones are added
    )


def beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the `beam_width` visited points with the largest inner product for each query.

    Each search repeatedly expands the best unexpanded point in its beam.
    """
    if len(queries) > _SEARCH_BATCH_SIZE:
        batches = np.array_split(queries, -(-len(queries) // _SEARCH_BATCH_SIZE))
        return np.concatenate(
            [
                beam_search(points, graph, entry_points, batch, beam_width)
                for batch in batches
            ]
        )
    sentinel = len(points)
    results = np.full((len(queries), beam_width), sentinel, np.int32)
    visited = np.zeros((len(queries), sentinel + 1), bool)
    visited[:, sentinel] = True
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    beam = results.copy()
    scores = np.full(results.shape, -np.inf, np.float32)
    unexpanded = np.zeros(results.shape, bool)
    while len(active):
        unvisited = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        inner_products = (
            points.take(candidates, axis=0, mode="clip") @ queries[active, :, None]
        )[..., 0]
        scores = np.hstack([scores, np.where(unvisited, inner_products, -np.inf)])
        rows = np.arange(len(active))
        top_indices = (
            np.argpartition(-scores, beam_width - 1)[:, :beam_width]
            + rows[:, None] * scores.shape[1]
        )
        scores = scores.take(top_indices)
        beam = np.hstack([beam, candidates]).take(top_indices)
        unexpanded = np.hstack([unexpanded, unvisited]).take(top_indices)
        to_expand = np.where(unexpanded, scores, -np.inf).argmax(axis=1)
        is_active = unexpanded.any(axis=1)
        unexpanded[rows, to_expand] = False
        results[active[~is_active]] = beam[~is_active]
        candidates = graph[beam[rows, to_expand][is_active]]
        active = active[is_active]
        beam = beam[is_active]
        scores = scores[is_active]
        unexpanded = unexpanded[is_active]
    return results


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors to unit length and cast them to float32."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def rescale_to_float32(vectors: np.ndarray) -> np.ndarray:
    """Cast the vectors to float32, rescaling them jointly to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / max_abs * np.maximum(max_abs / max_abs.max(), 1e-15)).astype(
        np.float32
    )


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's nearest candidates as edges, pruning those occluded by a kept neighbour.

    Candidates are selected by descending inner product, so large-norm vectors get the many edges
    that searches need. Pruning uses cosine distance, which is half the squared Euclidean distance
    between unit vectors.
    """
    sentinel = len(points)
    rows = np.arange(len(nodes))
    vectors = points.take(candidates, axis=0, mode="clip")
    norms = np.linalg.norm(vectors, axis=2)
    scores = (vectors @ normalize_vectors(points[nodes])[..., None])[..., 0]
    distances = 1 - scores / norms
    vectors /= norms[..., None]
    scores[(candidates == sentinel) | (candidates == nodes[:, None])] = -np.inf
    edges = np.full((len(nodes), config.degree), sentinel, np.int32)
    for slot in range(config.degree):
        nearest = scores.argmax(axis=1)
        selected = np.where(
            np.isfinite(scores[rows, nearest]), candidates[rows, nearest], sentinel
        )
        edges[:, slot] = selected
        neighbour_distances = 1 - (vectors @ vectors[rows, nearest, :, None])[..., 0]
        is_occluded = config.relaxation**2 * neighbour_distances <= distances
        scores[is_occluded | (candidates == selected[:, None])] = -np.inf
    return edges


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, config: GraphConfig
) -> None:
    """Add each point's in-neighbours as candidates, `degree` at a time, and re-prune in place."""
    sources, columns = np.nonzero(graph < len(points))
    order = np.argsort(targets := graph[sources, columns], kind="stable")
    sources, targets = sources[order], targets[order]
    rounds, columns = np.divmod(concat_ranges(0, np.bincount(targets)), config.degree)
    batch_ids = rounds * len(points) + targets // _SEARCH_BATCH_SIZE
    for batch_id in distinct(batch_ids):
        in_batch = batch_ids == batch_id
        nodes, rows = np.unique(targets[in_batch], return_inverse=True)
        incoming = np.full((len(nodes), config.degree), len(points), np.int32)
        incoming[rows, columns[in_batch]] = sources[in_batch]
        graph[nodes] = robust_prune(
            points, nodes, np.hstack([graph[nodes], incoming]), config
        )


def build_graph(
    points: np.ndarray, config: GraphConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Build the graph by refining a random one, and return it with its entry points."""
    num_points = len(points)
    rng = np.random.default_rng(0)
    norm_order = np.argsort(-np.linalg.norm(points, axis=1), kind="stable")
    top_by_norm, remaining = np.split(norm_order, [config.entries])
    entry_points = np.concatenate(
        [top_by_norm, rng.permutation(remaining)[: config.entries]]
    )
    graph = np.full((num_points, config.degree), num_points, np.int32)
    offsets = 1 + rng.permutation(num_points - 1)[: config.degree]
    graph[:, : len(offsets)] = (np.arange(num_points)[:, None] + offsets) % num_points
    # The first pass uses a narrow beam to make the graph navigable for the second pass.
    for beam_width in config.build_beam // 2, config.build_beam:
        for nodes in np.array_split(
            rng.permutation(num_points), -(-num_points // _SEARCH_BATCH_SIZE)
        ):
            candidates = beam_search(
                points, graph, entry_points, points[nodes], beam_width
            )
            graph[nodes] = robust_prune(
                points, nodes, np.hstack([candidates, graph[nodes]]), config
            )
        _add_reverse_edges(points, graph, config)
    return graph, entry_points.astype(np.int32)
