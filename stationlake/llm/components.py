"""Connected components using union-find, with bounded memory per task."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.tokens import mix64
from stationlake.operators.joins import skew_join
from stationlake.session import materialize

EDGES_PER_TASK = 500_000


def union_find(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges ``(src, dst)``."""
    parent = np.arange(num_nodes)
    while (roots_differ := parent[src] != parent[dst]).any():
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` (long) in the edge list to its component's representative, ``root``.

    Each task runs union-find on its own ``(node, other)`` edges. A node seen by several tasks adds
    edges between their roots, and the process repeats on this much smaller graph until no edges
    remain. A task emits a node once regardless of its degree, so high-degree nodes cause no skew.
    """
    levels = []
    for level in itertools.count():
        local_roots_df = _find_local_roots(edges_df, level, links_per_task)
        node_roots_df = local_roots_df.groupBy("node").agg(
            F.sort_array(F.collect_set("root")).alias("roots")
        )
        node_roots_df = materialize(node_roots_df, "roots")
        levels.append(node_roots_df.select("node", F.col("roots")[0].alias("root")))
        root_edges_df = node_roots_df.select(
            F.col("roots")[0].alias("node"), F.explode("roots").alias("other")
        )
        root_edges_df = root_edges_df.filter("node <> other")
        if not (num_edges := root_edges_df.count()):
            break
        edges_df = root_edges_df.repartition(-(-num_edges // links_per_task))

    resolved_df = levels.pop()
    for level_df in reversed(levels):
        joined_df = skew_join(
            level_df, resolved_df.toDF("root", "top"), "root", ["node"], "left"
        )
        propagated_df = joined_df.select(
            "node", F.coalesce("top", "root").alias("root")
        )
        resolved_df = materialize(propagated_df, "roots")
    return resolved_df


def _find_local_roots(
    edges_df: DataFrame, level: int, links_per_task: int
) -> DataFrame:
    def compute_roots(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        ]
        nodes = np.concatenate(endpoints)
        # Pick roots by a per-level hash, so even an id-ordered chain shrinks geometrically.
        hashes = mix64(nodes.view(np.uint64) + mix64(np.array([level + 1], np.uint64)))
        _, unique_idx, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        parents = union_find(len(unique_idx), *local_ids.reshape(2, -1))
        return pa.record_batch(
            {"node": nodes[unique_idx], "root": nodes[unique_idx][parents]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > links_per_task:
                yield compute_roots(buffer)
                buffer = []
        if buffer:
            yield compute_roots(buffer)

    return edges_df.select("node", "other").mapInArrow(
        process_partition, "node long, root long"
    )
