"""Near-duplicate detection with MinHash LSH and tensored banding, verified on full shingle sets.

Identical shingle sets are deduplicated first. The remaining documents are hashed into buckets, one
per pair of half keys. Buckets are never expanded into all pairs: each document is first compared
with its top candidate, which connects most of a duplicate group in linear time. Documents that
share a bucket but are still unconnected are then compared in block pairs of bounded size, so no
candidate is dropped.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stafftally.llm.arrays import lengths_to_offsets
from stafftally.llm.components import find_connected_components
from stafftally.llm.minhash import (
    LSHConfig,
    compute_half_keys,
    build_shingle_sets,
    find_spanning_edges,
)
from stafftally.llm.tables import (
    prefiltered_join,
    stage,
    get_document_texts,
    exclude_doc_ids,
)
from stafftally.llm.tasks import to_list_array, map_groups, map_rows, map_texts
from stafftally.operators.relational import lookup_join

# Documents with more shingles than this count as multiple documents when sizing blocks.
_SHINGLES_PER_SLOT = 2048


def _compute_signatures(texts: DataFrame, config: LSHConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set `fingerprint` and half keys."""

    def compute_batch_signatures(batch: pa.RecordBatch):
        shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        keys = compute_half_keys(
            [shingles for shingles in shingle_sets if len(shingles)], config
        )
        half_keys = to_list_array(
            keys.ravel(), lengths_to_offsets((sizes > 0) * keys.shape[1])
        )
        return (
            batch["doc_id"],
            sizes,
            [xxhash.xxh3_128_digest(s) for s in shingle_sets],
            half_keys,
        )

    schema = "doc_id long, n_shingles long, fingerprint binary, halves array<long>"
    return map_texts(texts, compute_batch_signatures, schema)


def _assign_lsh_buckets(signatures: DataFrame) -> DataFrame:
    """Return `doc_id` and `bucket` (the LSH table key), skipping half keys that occur only once."""
    half_keys = signatures.select("doc_id", explode("halves").alias("half"))
    shared_keys = half_keys.groupBy("half").count().filter("count > 1").select("half")
    keys_by_doc = lookup_join(half_keys, shared_keys, ["half"], "left_semi").groupBy(
        "doc_id"
    )
    keys_by_doc = keys_by_doc.agg(sort_array(collect_list("half")).alias("halves"))
    return (
        stage(keys_by_doc.filter("size(halves) > 1"), "shared-halves")
        .selectExpr("doc_id", "halves", "posexplode(halves) AS (place, half)")
        .selectExpr("doc_id", "half", "explode(slice(halves, 1, place)) AS other")
        .selectExpr("doc_id", "xxhash64(half, other) AS bucket")
    )


def _build_star_edges(buckets: DataFrame) -> DataFrame:
    """Link documents to each bucket's `head` (minimum id), counting shared buckets in `tables`."""
    heads = buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("head"), count("*").alias("size")
    )
    edges = lookup_join(buckets, heads.filter("size > 1"), ["bucket"], "inner")
    return edges.groupBy("doc_id", "head").agg(count("*").alias("tables"))


def _build_candidate_shingle_sets(
    texts: DataFrame, star_edges: DataFrame, config: LSHConfig
) -> DataFrame:
    """Return the shingles, half keys and most frequent `head` of each document in `star_edges`."""

    def shingle_batch(batch: pa.RecordBatch):
        sets = build_shingle_sets(batch["text"], config.shingle_words)
        serialized = (
            [row.tobytes() for row in rows]
            for rows in (sets, compute_half_keys(sets, config))
        )
        return batch["doc_id"], batch["head"], batch["is_head"], *serialized

    is_head = col("doc_id") == col("head")
    top_head = min_by("head", struct(is_head, -col("tables"), "head")).alias("head")
    candidates = star_edges.groupBy("doc_id").agg(
        top_head, bool_or(is_head).alias("is_head")
    )
    schema = "doc_id long, head long, is_head boolean, shingles binary, halves binary"
    return map_texts(
        prefiltered_join(texts, candidates, "doc_id", "inner"), shingle_batch, schema
    )


def _verify_top_candidates(shingle_sets: DataFrame, config: LSHConfig) -> DataFrame:
    """Return the edges from documents to their top heads that pass an exact Jaccard check."""

    def verify_pair(doc_id: int, head: int, doc_set: bytes, head_set: bytes):
        doc_set = np.frombuffer(doc_set, np.uint64)
        head_set = np.frombuffer(head_set, np.uint64)
        intersection_size = len(np.intersect1d(doc_set, head_set, assume_unique=True))
        if config.similar(
            intersection_size, len(doc_set) + len(head_set) - intersection_size
        ):
            yield doc_id, head

    candidates = shingle_sets.filter("doc_id != head").select(
        "doc_id", "head", "shingles"
    )
    heads = shingle_sets.filter("is_head").selectExpr(
        "doc_id AS head", "shingles AS other"
    )
    return map_rows(
        lookup_join(candidates, heads, ["head"], "inner"),
        verify_pair,
        "doc_id long, head long",
    )


def _assign_blocks(
    members: DataFrame, shingle_counts: DataFrame, block_size: int
) -> DataFrame:
    """Partition the documents of unresolved stars into blocks, co-locating potential matches.

    A component (`part`) large enough to fill a block gets its own `pool`, whose blocks need not be
    compared with each other. The smaller components in a cluster of overlapping stars share one
    `mixed` pool.
    """
    clusters = find_connected_components(members.select("doc_id", "head"), "cluster")
    documents = members.select("doc_id", "part").distinct().join(clusters, "doc_id")
    slots = greatest(col("n_shingles") / _SHINGLES_PER_SLOT, lit(1.0)).alias("slots")
    documents = stage(
        documents.join(shingle_counts.select("doc_id", slots), "doc_id"),
        "open-documents",
    )
    components = (
        documents.groupBy("cluster", "part")
        .agg(F.sum("slots").alias("slots"))
        .withColumn("mixed", col("slots") < block_size)
        .withColumn("pool", xxhash64("cluster", when(~col("mixed"), col("part"))))
    )
    pools = components.groupBy("pool").agg(
        ceil(F.sum("slots") / block_size).alias("blocks")
    )
    components = lookup_join(components.drop("slots"), pools, ["pool"])
    block = xxhash64("pool", pmod(xxhash64("doc_id"), col("blocks"))).alias("block")
    assignments = lookup_join(documents, components, ["cluster", "part"])
    return assignments.select("doc_id", "part", "pool", "mixed", block)


def _assign_block_pairs(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each document once per block of its candidates, keyed by (`low`, `high`)."""
    assignments = members.select("doc_id", "head").join(blocks, "doc_id")
    star_pools = assignments.groupBy("head", "pool", "mixed").agg(
        collect_set("block").alias("partners")
    )
    other_pools = star_pools.select("head", col("pool").alias("other"), "partners")
    pool_pairs = (
        star_pools.drop("partners")
        .join(other_pools, "head")
        .filter("mixed OR pool != other")
    )
    return (
        lookup_join(
            assignments,
            pool_pairs.select("head", "pool", "partners"),
            ["head", "pool"],
            "inner",
        )
        .groupBy("doc_id", "part", "block")
        .agg(array_distinct(flatten(collect_set("partners"))).alias("partners"))
        .withColumn("partner", explode("partners"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("doc_id", "part", "block", "low", "high")
    )


def _find_remaining_edges(
    star_edges: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    shingle_counts: DataFrame,
    config: LSHConfig,
    block_size: int,
) -> DataFrame:
    """Find verified edges between components that share a bucket but are not yet connected."""

    def compare_block_pair(group: pa.Table):
        block_ids = group["block"].to_numpy()
        row_indices = np.arange(len(group))
        side = row_indices if group["low"][0] == group["high"][0] else block_ids
        shingles = [
            np.frombuffer(buf, np.uint64) for buf in group["shingles"].to_pylist()
        ]
        half_keys = np.stack(
            [np.frombuffer(buf, np.int64) for buf in group["halves"].to_pylist()]
        )
        labels = group["part"].to_numpy()
        edges = find_spanning_edges(
            shingles, half_keys, labels, side[:, None] < side, config
        )
        return [src for src, _ in edges], [dst for _, dst in edges]

    members = star_edges.join(components, "doc_id", "left")
    members = members.select("doc_id", "head", coalesce("part", "doc_id").alias("part"))
    heads = members.groupBy("head").agg((F.min("part") < F.max("part")).alias("open"))
    members = stage(
        lookup_join(members, heads.filter("open"), ["head"], "left_semi"), "open-stars"
    )
    blocks = stage(_assign_blocks(members, shingle_counts, block_size), "blocks")
    block_pairs = (
        _assign_block_pairs(members, blocks).join(shingle_sets, "doc_id").drop("doc_id")
    )
    # Partition by range to avoid skew: hashing would give some tasks several full block pairs.
    block_pairs = block_pairs.repartitionByRange("low", "high")
    return map_groups(
        block_pairs, ["low", "high"], compare_block_pair, "part long, other long"
    )


def near_duplicate_groups(
    documents: DataFrame, config: LSHConfig = LSHConfig(), block_size: int = 256
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    The result has one row per document. Words are split on ASCII whitespace, with A-Z lowercased.
    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    `component_id` is the minimum id in the connected component, and only that document is `kept`.

    A text shorter than one shingle uses all its words as a single shingle. Null and blank texts
    have no shingles and match nothing. Rows without an id are dropped, ids are deduplicated and
    other columns are ignored. `block_size` is the target number of documents per comparison block
    and does not affect the result.
    """
    texts = get_document_texts(documents)
    signatures = stage(_compute_signatures(texts, config), "signatures")
    aggs = F.min("doc_id").alias("doc_id"), first("halves").alias("halves")
    deduplicated = (
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(*aggs)
    )
    deduplicated = stage(deduplicated, "distinct-sets")

    star_edges = stage(_build_star_edges(_assign_lsh_buckets(deduplicated)), "stars")
    shingle_sets = stage(
        _build_candidate_shingle_sets(texts, star_edges, config), "shingle-sets"
    )
    components = find_connected_components(
        _verify_top_candidates(shingle_sets, config), "part"
    )
    remaining_edges = _find_remaining_edges(
        star_edges, components, shingle_sets, deduplicated, config, block_size
    )
    merged_components = find_connected_components(
        components.union(remaining_edges), "least"
    )

    labels = deduplicated.join(merged_components, "doc_id", "left")
    labels = labels.select("fingerprint", coalesce("least", "doc_id").alias("least"))
    return (
        lookup_join(signatures, labels, ["fingerprint"])
        .select(
            "doc_id", "n_shingles", coalesce("least", "doc_id").alias("component_id")
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, config: LSHConfig = LSHConfig()
) -> DataFrame:
    """Return the documents that `near_duplicate_groups` keeps, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(documents, config).filter("NOT kept").select("doc_id")
    )
    return exclude_doc_ids(documents, duplicate_ids)
