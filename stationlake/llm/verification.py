"""Verify hash bucket candidates against their full shingle sets without enumerating the pairs.

The inputs are ``members`` (bucket, node, size), which holds bucket membership, and ``sets``
(node, shingles). The output is a sparse edge list (node, other) that connects all similar nodes.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.components import find_connected_components, union_find
from stationlake.llm.frames import sparse_join
from stationlake.operators.joins import skew_join, explode_range
from stationlake.session import materialize

# Approximate number of shingles per block. Each set counts as at least ``_MIN_LOAD`` shingles.
MAX_BLOCK_LOAD = 1 << 19
_MIN_LOAD = 1 << 10
_COLUMNS_PER_PRODUCT = 4096

_EDGE_SCHEMA = "node long, other long"


def find_verified_edges(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    max_bucket_size: int,
    block_load: int,
) -> DataFrame:
    """Return edges connecting all same-bucket nodes whose Jaccard similarity reaches ``threshold``.

    Hot buckets, with more than ``max_bucket_size`` members, first go through two lossless pruning
    steps. Sets that only share boilerplate are removed, and sets that match the bucket's hub are
    linked to it and not compared with each other. The remaining sets are compared block by block.
    """
    hot_buckets = (
        members.groupBy("bucket")
        .count()
        .filter(F.col("count") > max_bucket_size)
        .select("bucket")
    )
    hot_buckets = materialize(hot_buckets, "crowded-buckets")
    if hot_buckets.isEmpty():
        return _find_block_edges(
            members.withColumn("group", F.col("node")), sets, threshold, block_load
        )
    flagged = skew_join(
        members,
        hot_buckets.withColumn("crowded", F.lit(True)),
        "bucket",
        ["node"],
        "left",
    )
    hot_members = flagged.filter("crowded").drop("crowded")
    hot_nodes = materialize(hot_members.select("node").distinct(), "crowd-members")
    hot_sets = materialize(
        sparse_join(sets, hot_nodes, ["node"], "inner"), "crowd-sets"
    )
    by_rare_shingle, retained = _split_by_rare_shingles(
        hot_members, hot_sets, threshold, max_bucket_size
    )
    hub_edges = materialize(
        _find_hub_edges(retained, hot_sets, threshold, block_load), "hub-links"
    )
    candidates = flagged.filter("crowded IS NULL").drop("crowded")
    candidates = candidates.unionByName(by_rare_shingle).unionByName(retained)
    grouped = candidates.join(find_connected_components(hub_edges), "node", "left")
    grouped = grouped.select(
        "bucket", "node", "size", F.coalesce("root", "node").alias("group")
    )
    return hub_edges.union(
        _find_block_edges(materialize(grouped, "members"), sets, threshold, block_load)
    )


def _split_by_rare_shingles(
    members: DataFrame, sets: DataFrame, threshold: Fraction, max_bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return small buckets keyed by rare shingle, and the members that can match without one.

    Prefix filtering: the rarest shingle shared by two similar sets is within the rarest
    ``1 - threshold`` of each. If they share no rare shingle, the frequent shingles alone must be
    enough to reach the threshold against the smallest set in the bucket.
    """
    numerator, denominator = threshold.as_integer_ratio()
    shingles = sets.select("node", F.explode("shingles").alias("bucket"))
    counts = (
        shingles.groupBy("bucket").count().filter(F.col("count") <= max_bucket_size)
    )
    rare_shingles = skew_join(
        shingles, materialize(counts, "rare-shingles"), "bucket", ["node"]
    )
    shared_shingle = F.when(F.col("count") > 1, F.struct("count", "bucket"))
    rare_shingles = rare_shingles.groupBy("node").agg(
        F.count("*").alias("rare"),
        F.sort_array(F.collect_list(shared_shingle))["bucket"].alias("shared"),
    )
    nodes = members.groupBy("node").agg(
        F.max("size").alias("size"), F.collect_list("bucket").alias("buckets")
    )
    prefix_length = F.expr(
        f"size * {denominator - numerator} div {denominator} + 1 - (rare - size(shared))"
    )
    nodes = nodes.join(rare_shingles, "node", "left").select(
        "node",
        "size",
        "buckets",
        (F.col("size") - F.coalesce("rare", F.lit(0))).alias("frequent"),
        F.slice("shared", 1, F.greatest(prefix_length, F.lit(0)).cast("int")).alias(
            "prefix"
        ),
    )
    nodes = materialize(nodes, "rarities")
    eligible = nodes.filter(
        F.col("frequent") * denominator >= F.col("size") * numerator
    )
    eligible = eligible.select(
        F.explode("buckets").alias("bucket"), "node", "size", "frequent"
    )
    min_sizes = materialize(
        eligible.groupBy("bucket").agg(F.min("size").alias("least")), "least-sizes"
    )
    retained = skew_join(eligible, min_sizes, "bucket", ["node"]).filter(
        F.col("frequent") * (numerator + denominator)
        >= (F.col("size") + F.col("least")) * numerator
    )
    return (
        nodes.select(F.explode("prefix").alias("bucket"), "node", "size"),
        materialize(retained.select("bucket", "node", "size"), "crowds"),
    )


def _find_hub_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction, block_load: int
) -> DataFrame:
    """Compare each bucket's members with its hub, the member that is in the most hot buckets."""
    ranked = members.groupBy("node").agg(F.collect_list("bucket").alias("buckets"))
    rank = F.struct(F.size("buckets"), "node").alias("rank")
    ranked = ranked.select(F.explode("buckets").alias("bucket"), rank)
    hubs = materialize(
        ranked.groupBy("bucket").agg(F.max("rank")["node"].alias("block")), "hubs"
    )
    probes = skew_join(members, hubs, "bucket", ["node"]).filter("node <> block")
    block_members = hubs.select("block", F.col("block").alias("node")).distinct()
    return _compare_blocks(block_members, probes, sets, threshold, block_load)


def _find_block_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction, block_load: int
) -> DataFrame:
    """Compare all nodes that share a bucket but are not yet in the same ``group``.

    Each set is assigned to one block, keyed by the minimum node id across its buckets, and probes
    every earlier block that holds one of its candidates. Most sets are therefore shuffled only
    once, however many bands they share.
    """
    mixed_buckets = members.groupBy("bucket").agg(
        F.min("node").alias("anchor"),
        (F.min("group") < F.max("group")).alias("is_mixed"),
    )
    mixed_buckets = materialize(
        mixed_buckets.filter("is_mixed").drop("is_mixed"), "unsettled-buckets"
    )
    nodes = skew_join(members, mixed_buckets, "bucket", ["node"]).groupBy(
        "node", "size", "group"
    )
    nodes = nodes.agg(
        F.min("anchor").alias("anchor"), F.collect_list("bucket").alias("buckets")
    )
    nodes, _ = _assign_shards(materialize(nodes, "anchors"), "anchor", block_load)
    assignments = nodes.withColumn(
        "home", F.format_string("%016x/%x", "anchor", "share")
    )
    bucket_nodes = assignments.select(
        F.explode("buckets").alias("bucket"), "node", "size", "group", "home"
    )
    bucket_blocks = bucket_nodes.groupBy("bucket", F.col("home").alias("block")).agg(
        F.when(F.min("group") == F.max("group"), F.min("group")).alias("only_group")
    )
    probes = skew_join(
        bucket_nodes, materialize(bucket_blocks, "blocks"), "bucket", ["node"]
    )
    probes = probes.filter("block < home AND NOT only_group <=> group")
    block_members = assignments.select(F.col("home").alias("block"), "node")
    return _compare_blocks(block_members, probes, sets, threshold, block_load)


def _assign_shards(
    nodes: DataFrame, key: str, block_load: int
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each key's nodes into shards of bounded load.

    Return the nodes with their shard id (``share``), and each split key's shard count (``shares``).
    """
    load = F.sum(F.greatest("size", F.lit(_MIN_LOAD)))
    shard_counts = (
        nodes.groupBy(key)
        .agg(F.ceil(load / block_load).alias("shares"))
        .filter("shares > 1")
    )
    shard_counts = materialize(shard_counts, "shares")
    shard_id = F.pmod(F.xxhash64(key, "node"), F.coalesce("shares", F.lit(1)))
    sharded = skew_join(nodes, shard_counts, key, ["node"], "left").withColumn(
        "share", shard_id
    )
    return sharded.drop("shares"), shard_counts


def _compare_blocks(
    block_members: DataFrame,
    probes: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_load: int,
) -> DataFrame:
    """Compare each block's members with one another and with each shard of its probe nodes."""
    probes = materialize(probes.select("block", "node", "size").distinct(), "visits")
    sharded_probes, shard_counts = _assign_shards(probes, "block", block_load)
    shard_ids = explode_range(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)
    replicated = block_members.join(shard_counts, "block", "left").withColumn(
        "share", shard_ids
    )
    tile_nodes = replicated.select(
        "block", "share", "node", F.lit(True).alias("is_resident")
    ).union(sharded_probes.select("block", "share", "node", F.lit(False)))

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, threshold)

    return (
        tile_nodes.join(sets, "node")
        .groupBy("block", "share")
        .applyInArrow(find_edges, _EDGE_SCHEMA)
    )


def _find_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return at most one edge per set in a tile, intersecting sets by incidence matrix products."""
    nodes = tile["node"].to_numpy()
    sets = tile["shingles"].combine_chunks()
    member_rows = np.flatnonzero(tile["is_resident"].to_numpy())
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(nodes)), sizes)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    intersection = np.zeros((len(member_rows), len(nodes)), np.int64)
    width = int(is_shared.sum())
    for start in range(0, width, _COLUMNS_PER_PRODUCT):
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
        incidence = np.zeros(
            (len(nodes), min(_COLUMNS_PER_PRODUCT, width - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection += (incidence[member_rows] @ incidence.T).astype(np.int64)
    union = sizes[member_rows, None] + sizes - intersection
    left, right = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    roots = nodes[union_find(len(nodes), member_rows[left], right)]
    return pa.table({"node": nodes[roots != nodes], "other": roots[roots != nodes]})
