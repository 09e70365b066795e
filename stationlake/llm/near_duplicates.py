"""Near-duplicate detection: SuperMinHash signatures, LSH banding, verification and union-find."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.components import find_connected_components
from stationlake.llm.frames import (
    split_batches,
    quoted_col,
    sparse_join,
    text_or_empty,
    exclude_ids,
)
from stationlake.llm.superminhash import (
    compute_band_keys,
    choose_band_width,
    build_shingle_sets,
    compute_signatures,
)
from stationlake.llm.tokens import lengths_to_offsets
from stationlake.llm.verification import MAX_BLOCK_LOAD, find_verified_edges
from stationlake.operators.joins import skew_join
from stationlake.session import materialize


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    false_negative_rate: float = 1e-6,
    crowd: int = 256,
    block_load: int = MAX_BLOCK_LOAD,
) -> DataFrame:
    """Group near-duplicate documents into connected components of the similarity graph.

    Two documents share an edge if the exact Jaccard similarity of their shingle sets is at least
    ``threshold``. Each output row has the document id, ``n_shingles``, ``component_id`` (the
    minimum id in its group) and ``kept`` (whether it has that id). Other columns are not read.

    A null or blank text has no shingles and matches nothing, a text with fewer than
    ``shingle_words`` words is a single shingle, and long texts are not truncated. Duplicate rows
    get identical results, and rows that share only an id are evaluated independently. A row with a
    null id matches nothing and is kept.

    :param false_negative_rate: The accepted probability that a pair exactly at the threshold
        shares no band.
    :param crowd: The size above which a bucket is pruned. Affects only the execution plan.
    :param block_load: The number of shingles compared at a time. Affects only the execution plan.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("Shingles need a word, and the threshold must be in (0, 1].")
    texts_df = docs.select(
        quoted_col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    signatures_df = _compute_lsh_buckets(
        texts_df, shingle_words, choose_band_width(threshold, false_negative_rate)
    )
    signatures_df = materialize(signatures_df, "signatures")
    is_matchable = (F.col("size") > 0) & F.col("id").isNotNull()

    # Deduplicate identical shingle sets into one node, so exact duplicates add no downstream work.
    nodes_df = signatures_df.filter(is_matchable).groupBy("digest", "size")
    nodes_df = nodes_df.agg(
        F.min("id").alias("id"), F.first("buckets").alias("buckets")
    )
    nodes_df = materialize(
        nodes_df.withColumn("node", F.monotonically_increasing_id()), "distinct-sets"
    )
    buckets_df = nodes_df.select(F.explode("buckets").alias("bucket"), "node", "size")
    shared_buckets_df = (
        buckets_df.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members_df = sparse_join(
        buckets_df,
        materialize(shared_buckets_df, "shared-buckets"),
        ["bucket"],
        "inner",
    )
    members_df = materialize(members_df, "members")

    candidates_df = nodes_df.select("node", "id", "digest").join(
        members_df.select("node").distinct(), "node"
    )
    shingles_df = _build_node_shingles(
        texts_df, materialize(candidates_df, "candidates"), shingle_words
    )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    edges_df = materialize(
        find_verified_edges(
            members_df, shingles_df, exact_threshold, crowd, block_load
        ),
        "links",
    )
    roots_df = find_connected_components(edges_df)

    grouped_df = skew_join(
        signatures_df.filter(is_matchable),
        _assign_component_ids(nodes_df, roots_df),
        "digest",
        ["id"],
    )
    unmatchable_df = signatures_df.filter(~is_matchable).withColumn(
        "component_id", F.col("id")
    )
    return grouped_df.unionByName(unmatchable_df).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows that :func:`find_near_duplicate_groups` marks as kept, unchanged.

    Rows are dropped by id, so rows that share an id are either all kept or all dropped.
    """
    groups_df = find_near_duplicate_groups(
        docs, shingle_words, threshold, id_column, text_column
    )
    duplicate_ids_df = (
        groups_df.toDF("id", "size", "component_id", "kept")
        .filter("NOT kept")
        .select("id")
    )
    return exclude_ids(docs, id_column, materialize(duplicate_ids_df, "duplicates"))


def _compute_lsh_buckets(
    texts_df: DataFrame, shingle_words: int, slots_per_band: int
) -> DataFrame:
    """Return each id with its shingle set's ``size``, ``digest`` and LSH ``buckets``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            columns = {
                "id": batch["id"],
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "buckets": _to_list_array(
                    list(
                        compute_band_keys(
                            compute_signatures(shingle_sets), slots_per_band
                        )
                    )
                ),
            }
            yield pa.record_batch(columns)

    id_type = texts_df.schema["id"].dataType.simpleString()
    return texts_df.mapInArrow(
        hash_batches, f"id {id_type}, size long, digest binary, buckets array<long>"
    )


def _build_node_shingles(
    texts_df: DataFrame, nodes_df: DataFrame, shingle_words: int
) -> DataFrame:
    """Return one row of ``shingles`` per node, using the digest to disambiguate duplicate ids."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            digests = zip(
                map(xxhash.xxh3_128_digest, shingle_sets), batch["digest"].to_pylist()
            )
            digest_matches = pa.array(
                [actual == expected for actual, expected in digests], pa.bool_()
            )
            yield pa.record_batch(
                {"node": batch["node"], "shingles": _to_list_array(shingle_sets)}
            ).filter(digest_matches)

    candidates_df = sparse_join(texts_df, nodes_df, ["id"], "inner")
    shingles_df = materialize(
        candidates_df.mapInArrow(shingle_batches, "node long, shingles array<long>"),
        "sets",
    )
    has_duplicates = shingles_df.count() > nodes_df.count()
    return shingles_df.dropDuplicates(["node"]) if has_duplicates else shingles_df


def _assign_component_ids(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Map each ``digest`` to its ``component_id``, the minimum document id in its component."""
    node_roots_df = nodes_df.select("node", "digest", "id").join(
        roots_df, "node", "left"
    )
    min_ids_df = (
        node_roots_df.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("id").alias("least"))
    )
    joined_df = skew_join(
        node_roots_df, materialize(min_ids_df, "least-ids"), "root", ["node"], "left"
    )
    return joined_df.select("digest", F.coalesce("least", "id").alias("component_id"))


def _to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate(
        [np.empty(0, np.int64), *(row.view(np.int64) for row in rows)]
    )
    offsets = lengths_to_offsets(np.array([len(row) for row in rows], np.int64))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
