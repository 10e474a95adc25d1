"""Bin-packs document pieces into training sequences without splitting them further.

Pieces are hash-partitioned into shards of bounded size, each with a representative sample of
lengths. An island-model genetic algorithm packs each shard, with islands running in separate tasks.
Between epochs, a shuffle migrates each island's best packing to the next island in the ring.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from stafftally.llm.grouping_ga import Island
from stafftally.llm.tables import stage, stage_with_metrics
from stafftally.llm.tasks import map_groups

_ISLANDS_PER_TASK = 8


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each shard may leave one sequence partially filled."""

    shard_pieces: int = 16_384
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children: int = 25  # per island and epoch
    seed: int = 0


def _run_epoch(
    islands: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    """Evolve each island and return its packings with their 0-based `rank` and number of `bins`."""

    def evolve_island(group: pa.Table):
        shard_id = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([config.seed, shard_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        existing_packings = sorted(group["packing"].drop_null().to_pylist())
        parents = [np.array(packing, np.int32) for packing in existing_packings]
        parents = parents or island.founders(config.population)
        packings = island.evolve(parents, config.population, config.children)
        bin_counts = [int(packing.max()) + 1 for packing in packings]
        count = len(packings)
        return (
            [shard_id] * count,
            [island_id] * count,
            range(count),
            bin_counts,
            packings,
        )

    schema = "shard long, island int, rank int, bins int, packing array<int>"
    return map_groups(islands, ["shard", "island"], evolve_island, schema)


def _find_best_packings(
    shards: DataFrame, num_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the `packing` with the fewest bins found for each (`shard`, `lengths`) row."""
    island_expr = f"explode(sequence(0, {config.islands - 1})) AS island"
    initial_islands = islands = shards.selectExpr(
        "shard", island_expr, "lengths", "NULL::array<int> AS packing"
    )
    num_partitions = -(-num_shards * config.islands // _ISLANDS_PER_TASK)
    for epoch in range(config.epochs):
        islands = islands.repartition(num_partitions, "shard", "island")
        packings = stage(_run_epoch(islands, capacity, config, epoch), "packings")
        next_island = (col("island") + 1) % config.islands
        migrants = packings.filter("rank = 0").withColumn("island", next_island)
        islands = initial_islands.unionByName(
            packings.union(migrants), allowMissingColumns=True
        )
    best_packing = min_by("packing", struct("bins", "island")).alias("packing")
    return packings.filter("rank = 0").groupBy("shard").agg(best_packing)


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    Pieces are keyed by `doc_id` and `piece`, as produced by `tokenize_into_pieces`. Raises
    `ValueError` if any `length` is null or outside [1, `capacity`]. The result depends only on the
    rows and the seed, not on partitioning, and ties are broken by key. Other columns are preserved,
    except that existing `sequence_id` and `offset` columns are overwritten.
    """
    is_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    pieces, metrics = stage_with_metrics(
        pieces.drop("sequence_id", "offset"),
        "pieces",
        all=F.count("*"),
        unfit=count_if(~is_valid_length),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces have no length from 1 to {capacity}"
        )
    num_shards = max(-(-metrics["all"] // config.shard_pieces), 1)
    shard = pmod(xxhash64("doc_id", "piece"), lit(num_shards)).alias("shard")
    sharded_pieces = pieces.select(
        struct("*").alias("row"), "doc_id", "piece", "length", shard
    )
    shard_window = Window.partitionBy("shard").orderBy("length", "doc_id", "piece")
    shards = sharded_pieces.groupBy("shard").agg(
        sort_array(collect_list("length")).alias("lengths")
    )
    packings = _find_best_packings(
        stage(shards, "piece-lengths"), num_shards, capacity, config
    )
    bin_assignments = packings.selectExpr("shard", "posexplode(packing) AS (item, bin)")
    sequence_window = Window.partitionBy("shard", "bin").orderBy(desc("item"))
    return (
        sharded_pieces.withColumn("item", row_number().over(shard_window) - 1)
        .join(bin_assignments, ["shard", "item"])
        .select(
            "row.*",
            (col("bin").cast("long") * num_shards + col("shard")).alias("sequence_id"),
            (F.sum("length").over(sequence_window) - col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated binary `ids`, `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> joined || ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
