"""The manually maintained crosswalk that maps sub-daily station ids to daily ids for the same site.

Ids are matched exactly. A station is *linked* if its non-null pairs map it to exactly one daily id.
Several stations may be linked to the same daily id.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.geo import elevation_difference_m, great_circle_km
from stationlake.operators.joins import skew_join, lookup_join
from stationlake.operators.nearest import find_nearest
from stationlake.schemas import TABLE_SCHEMAS

PAIR_KEY = ("station_id", "ghcn_id")

CrosswalkLike = DataFrame | Iterable[tuple[str | None, str | None]]


def as_crosswalk(spark: SparkSession, pairs: CrosswalkLike) -> DataFrame:
    """Build a crosswalk from ``(station_id, ghcn_id)`` tuples or a DataFrame with both columns."""
    if isinstance(pairs, DataFrame):
        return pairs.select(
            *(F.col(name).cast("string").alias(name) for name in PAIR_KEY)
        )
    return spark.createDataFrame(list(pairs), TABLE_SCHEMAS["crosswalk"])


def filter_complete_pairs(crosswalk: DataFrame) -> DataFrame:
    """Return the pairs in which both ids are non-null."""
    return crosswalk.filter("station_id IS NOT NULL AND ghcn_id IS NOT NULL").select(
        *PAIR_KEY
    )


def links(crosswalk: DataFrame) -> DataFrame:
    """Return one row per linked station, with its ``ghcn_id``."""
    return (
        filter_complete_pairs(crosswalk)
        .groupBy("station_id")
        .agg(F.min("ghcn_id").alias("ghcn_id"), F.max("ghcn_id").alias("rival_id"))
        .filter("ghcn_id = rival_id")
        .select(*PAIR_KEY)
    )


def get_daily_ids(crosswalk: DataFrame) -> DataFrame:
    """Return the distinct non-null daily ids in the crosswalk."""
    return crosswalk.filter("ghcn_id IS NOT NULL").select("ghcn_id").distinct()


def filter_days_by_crosswalk(daily_df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Keep the daily records whose ``ghcn_id`` is in the crosswalk. Duplicate pairs add no rows."""
    return lookup_join(
        daily_df, get_daily_ids(crosswalk), ["ghcn_id"], ["obs_date"], "left_semi"
    )


def with_daily_ids(stations: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Left join ``ghcn_id`` onto sub-daily stations: one row per matching pair, null if unmatched."""
    return skew_join(
        stations, crosswalk.select(*PAIR_KEY), ["station_id"], stations.columns, "left"
    )


def classify_pairs(crosswalk: DataFrame) -> DataFrame:
    """Return distinct pairs with a ``copies`` count and a ``status`` of ok, null_key or conflict."""
    pair_counts = crosswalk.groupBy(*PAIR_KEY).agg(F.count("*").alias("copies"))
    linked_stations = links(crosswalk).withColumnRenamed("ghcn_id", "linked_id")
    status = (
        F.when(F.col("station_id").isNull() | F.col("ghcn_id").isNull(), "null_key")
        .when(F.col("linked_id").isNull(), "conflict")
        .otherwise("ok")
    )
    return skew_join(
        pair_counts, linked_stations, ["station_id"], PAIR_KEY, "left"
    ).select(*PAIR_KEY, "copies", status.alias("status"))


def validate(
    crosswalk: DataFrame, synoptic_df: DataFrame, ghcnd_df: DataFrame
) -> DataFrame:
    """Extend :func:`classify_pairs` with referential integrity checks.

    ``in_synoptic`` and ``in_ghcnd`` flag whether each id exists in its feed, and ``shared_by``
    counts the stations mapped to the daily id.
    """
    synoptic_ids = (
        synoptic_df.select("station_id")
        .distinct()
        .withColumn("in_synoptic", F.lit(True))
    )
    ghcnd_ids = (
        ghcnd_df.select("ghcn_id").distinct().withColumn("in_ghcnd", F.lit(True))
    )
    station_counts = crosswalk.groupBy("ghcn_id").agg(
        F.count_distinct("station_id").alias("shared_by")
    )
    pairs = skew_join(
        classify_pairs(crosswalk), synoptic_ids, ["station_id"], PAIR_KEY, "left"
    )
    pairs = skew_join(pairs, ghcnd_ids, ["ghcn_id"], PAIR_KEY, "left")
    pairs = skew_join(pairs, station_counts, ["ghcn_id"], PAIR_KEY, "left")
    fill_values = {"in_synoptic": False, "in_ghcnd": False, "shared_by": 0}
    return pairs.fillna(fill_values).select(*PAIR_KEY, "copies", "status", *fill_values)


def audit_pair_distances(
    crosswalk: DataFrame, synoptic_df: DataFrame, ghcnd_df: DataFrame
) -> DataFrame:
    """Compute the distance and elevation difference between each pair's current station records.

    ``mixes_feeds`` flags pairs whose minimum latitude and minimum longitude, which the unified
    station table uses, come from different feeds.
    """
    daily_stations = ghcnd_df.select(
        "ghcn_id",
        "elevation",
        F.col("latitude").alias("latitude_ghcnd"),
        F.col("longitude").alias("longitude_ghcnd"),
    )
    pairs = skew_join(
        filter_complete_pairs(crosswalk).distinct(),
        synoptic_df,
        ["station_id"],
        PAIR_KEY,
    )
    lat_diff_sign = F.signum(F.col("latitude") - F.col("latitude_ghcnd"))
    lon_diff_sign = F.signum(F.col("longitude") - F.col("longitude_ghcnd"))
    distance = great_circle_km(
        "latitude", "longitude", "latitude_ghcnd", "longitude_ghcnd"
    )
    return skew_join(pairs, daily_stations, ["ghcn_id"], PAIR_KEY).select(
        *PAIR_KEY,
        distance.alias("distance_km"),
        elevation_difference_m().alias("elevation_diff_m"),
        (lat_diff_sign * lon_diff_sign < 0).alias("mixes_feeds"),
    )


def suggest_pairs(
    crosswalk: DataFrame,
    synoptic_df: DataFrame,
    ghcnd_df: DataFrame,
    max_candidates: int = 3,
    radius_km: float = 25,
) -> DataFrame:
    """Find the nearest current daily stations for each unpaired sub-daily station."""
    paired_ids = filter_complete_pairs(crosswalk).select("station_id").distinct()
    unpaired_df = synoptic_df.join(paired_ids, "station_id", "left_anti")
    origins = unpaired_df.selectExpr(
        "station_id AS origin", "latitude", "longitude", "elevation_ft"
    )
    targets = ghcnd_df.selectExpr(
        "ghcn_id AS target", "latitude", "longitude", "elevation"
    )
    return find_nearest(origins, targets, max_candidates, radius_km).select(
        F.col("origin").alias("station_id"),
        F.col("place").alias("choice"),
        F.col("target").alias("ghcn_id"),
        "distance_km",
        elevation_difference_m().alias("elevation_diff_m"),
    )
