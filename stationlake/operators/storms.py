"""Storm detection by spatiotemporal clustering of a network's heavy-rain days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.geo import has_coordinates
from stationlake.operators.sites import cluster_by_proximity
from stationlake.schemas import DAY_KEY


def find_regional_storms(
    days: DataFrame, stations: DataFrame, heavy_mm: float = 25, within_km: float = 25
) -> DataFrame:
    """Return one row per storm, with its extent and peak precipitation.

    Heavy-rain days on the same or consecutive dates at stations within ``within_km`` are grouped
    transitively into one storm. Stations without coordinates are excluded.
    """
    locations = stations.filter(has_coordinates()).select(
        "ghcn_id", "latitude", "longitude"
    )
    heavy_rain_days = (
        days.filter(F.col("precip") >= heavy_mm)
        .select(*DAY_KEY, "precip")
        .join(locations, "ghcn_id")
    )
    # Key each row by its date and the next, so consecutive days share a blocking key.
    blocking_keys = F.array(F.unix_date("obs_date"), F.unix_date("obs_date") + 1)
    nodes = heavy_rain_days.withColumn("node", F.concat_ws(" ", "obs_date", "ghcn_id"))
    first_record = F.min(F.struct("obs_date", "ghcn_id"))
    peak_record = F.min(F.struct(-F.col("precip"), "obs_date", "ghcn_id"))
    storms = cluster_by_proximity(nodes, within_km, blocking_keys).groupBy("component")
    return storms.agg(
        first_record["obs_date"].alias("start_date"),
        first_record["ghcn_id"].alias("first_ghcn_id"),
        F.max("obs_date").alias("end_date"),
        F.count_distinct("ghcn_id").alias("station_count"),
        F.count("*").alias("station_days"),
        F.avg("precip").alias("mean_precip"),
        F.max("precip").alias("peak_precip"),
        peak_record["obs_date"].alias("peak_date"),
        peak_record["ghcn_id"].alias("peak_ghcn_id"),
    ).drop("component")
