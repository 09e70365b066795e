"""Approximate nearest-neighbour search over the temperature profiles of daily stations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.measures import is_plausible
from stationlake.operators.skew import get_shuffle_partitions
from stationlake.session import materialize

_DIMENSIONS = 24
_BITS_PER_DIMENSION = 16
_PAIRS_SCHEMA = "ghcn_id string, similar_id string, profile_distance double"

# Conservative bound on the absolute value of a rotated profile coordinate, in degrees.
_EXTENT = 1024.0


def build_temperature_profiles(daily_df: DataFrame) -> DataFrame:
    """Build a vector of mean tmin and tmax by calendar month for stations with all 12 months."""
    monthly_df = (
        daily_df.where(is_plausible("tmin", "tmax"))
        .groupBy("ghcn_id", F.month("obs_date").alias("month"))
        .agg(F.array(F.avg("tmin"), F.avg("tmax")).alias("means"))
    )
    profile = F.flatten(
        F.sort_array(F.collect_list(F.struct("month", "means")))["means"]
    )
    profiles = monthly_df.groupBy("ghcn_id").agg(profile.alias("profile"))
    return profiles.where(F.size("profile") == _DIMENSIONS)


def find_similar_stations(
    profiles: DataFrame, k: int = 5, num_curves: int = 12, block: int = 512
) -> DataFrame:
    """Find each station's approximate ``k`` nearest neighbours, with exact profile distances.

    Stations are sorted along several randomly rotated and shifted Z-order curves, which tend to
    preserve locality, and are compared only within overlapping windows of up to ``2 * block`` rows.
    The cost is linear in the number of stations regardless of how their profiles cluster.
    Increasing ``num_curves`` or ``block`` improves recall.
    """

    @F.pandas_udf("binary")
    def z_order_key_udf(curve: pd.Series, profile: pd.Series) -> pd.Series:
        keys = pd.Series(b"", index=curve.index, dtype=object)
        for curve_id, group in profile.groupby(curve):
            keys[group.index] = _compute_z_order_keys(np.stack(group), curve_id)
        return keys

    def generate_candidate_pairs(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for stations in _iter_overlapping_blocks(batches, block):
            yield _find_nearest_in_block(stations.drop_duplicates("ghcn_id"), k)

    profiles = materialize(profiles, "profiles")
    # Give each partition several full blocks so that every station has enough candidates.
    num_blocks = profiles.count() * num_curves // block
    num_partitions = min(
        1 + num_blocks // 4, get_shuffle_partitions(profiles.sparkSession)
    )
    sort_cols = ("curve", "position", "ghcn_id")
    candidates = (
        profiles.withColumn("curve", F.explode(F.sequence(F.lit(1), F.lit(num_curves))))
        .withColumn("position", z_order_key_udf("curve", "profile"))
        .repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("ghcn_id", "profile")
        .mapInPandas(generate_candidate_pairs, _PAIRS_SCHEMA)
    )
    rank_window = Window.partitionBy("ghcn_id").orderBy(
        "profile_distance", "similar_id"
    )
    return (
        candidates.withColumn("place", F.dense_rank().over(rank_window))
        .where(F.col("place") <= k)
        .select("ghcn_id", "place", "similar_id", "profile_distance")
        .distinct()
    )


def _compute_z_order_keys(points: np.ndarray, seed: int) -> list[bytes]:
    """Randomly rotate and shift the points, then interleave their coordinate bits into sort keys."""
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(_DIMENSIONS, _DIMENSIONS)))
    normalized = (points @ rotation / _EXTENT + rng.uniform(0.5, 1.5, _DIMENSIONS)) / 2
    quantized = (normalized * 2**_BITS_PER_DIMENSION).astype(">u2")
    bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(
        len(points), _DIMENSIONS, _BITS_PER_DIMENSION
    )
    return list(
        map(bytes, np.packbits(bits.swapaxes(1, 2).reshape(len(points), -1), axis=1))
    )


def _iter_overlapping_blocks(
    batches: Iterator[pd.DataFrame], block: int
) -> Iterator[pd.DataFrame]:
    """Yield sliding windows of up to ``2 * block`` rows with a stride of ``block`` rows."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pd.concat([buffer, batch])
        while len(buffer) > 2 * block:
            yield buffer[: 2 * block]
            buffer = buffer[block:]
    if buffer is not None:
        yield buffer


def _find_nearest_in_block(stations: pd.DataFrame, k: int) -> pd.DataFrame:
    ids = stations["ghcn_id"].to_numpy()
    points = np.stack(stations["profile"])
    k = min(k, len(ids) - 1)
    centred = points - points.mean(axis=0)
    distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, np.inf)
    query_idx = np.repeat(np.arange(len(ids)), k)
    neighbour_idx = np.argpartition(distance_scores, k, axis=1)[:, :k].ravel()
    distance = np.sqrt(((points[query_idx] - points[neighbour_idx]) ** 2).sum(axis=1))
    return pd.DataFrame(
        {
            "ghcn_id": ids[query_idx],
            "similar_id": ids[neighbour_idx],
            "profile_distance": distance,
        }
    )
