"""Connected components of a document graph given as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from stafftally.llm.tables import stage, stage_with_metrics
from stafftally.llm.tasks import map_partitions
from stafftally.operators.graphs import symmetrize_edges, connected_components

# This many edges use about 50 MB of memory in a single task.
EDGES_PER_TASK = 500_000


def _find_local_components(batches):
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    yield nodes, nodes[parents]


def find_connected_components(
    edges_df: DataFrame, output_col: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node in a two-column edge list with the lowest ID in its connected component.

    Returns the columns `doc_id` and `output_col`. Edges are counted first, and graphs with more
    than `edges_per_task` use distributed contraction. Smaller graphs are processed in a single
    task, which gives the same result without the overhead of distributed iterations.
    """
    staged_df, metrics = stage_with_metrics(
        edges_df.toDF("node", "neighbour"), "links", links=count("*")
    )
    if metrics["links"] <= edges_per_task:
        components_df = map_partitions(
            staged_df.coalesce(1), _find_local_components, "node long, group long"
        )
    else:
        components_df = connected_components(
            symmetrize_edges(staged_df).select("node").distinct(), staged_df
        )
    return stage(
        components_df.select("node", "group").toDF("doc_id", output_col), "components"
    )
