"""Station metadata: time zone lookups and the unified station table built from both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.geo import reconcile_coordinate
from stationlake.functions.times import is_zone
from stationlake.operators.joins import skew_join
from stationlake.operators.nearest import find_nearest
from stationlake.schemas import GHCND_ATTRIBUTES, LINK_ATTRIBUTES, SYNOPTIC_ATTRIBUTES

_COORDINATES = ("latitude", "longitude")


def get_station_zones(stations: DataFrame) -> DataFrame:
    """Return the ``local_timezone`` of each current sub-daily station that has a valid one."""
    return stations.filter(is_zone(F.col("local_timezone"))).select(
        "station_id", "local_timezone"
    )


def get_common_zones(df: DataFrame, zone_col: str, limit: int = 16) -> list[str]:
    """Return the most frequent valid zones, to speed up ``to_local_timestamp`` and ``local_date``."""
    zone_counts = (
        df.groupBy(zone_col).count().select(zone_col, "count", is_zone(F.col(zone_col)))
    )
    return [
        zone
        for zone, _, is_valid in zone_counts.orderBy(F.desc("count"), zone_col).take(
            limit
        )
        if is_valid
    ]


def find_stations_without_zone(
    readings: DataFrame, stations: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return stations that have readings but no valid time zone, with the reason and row count.

    :param counts: Precomputed ``row_count`` of readings per station, if available.
    """
    if counts is None:
        counts = readings.groupBy("station_id").agg(F.count("*").alias("row_count"))
    known_stations = stations.select(
        "station_id", "local_timezone", F.lit(True).alias("listed")
    )
    zone = F.col("local_timezone")
    reason = (
        F.when(F.col("listed").isNull(), "no_station_row")
        .when(zone.isNull(), "no_zone")
        .when(~is_zone(zone), "unknown_zone")
    )
    return (
        counts.join(known_stations, "station_id", "left")
        .select("station_id", zone, reason.alias("reason"), "row_count")
        .filter("reason IS NOT NULL")
    )


def suggest_zones(stations: DataFrame, radius_km: float = 200) -> DataFrame:
    """For each current station without a valid zone, suggest that of the nearest station with one."""
    has_zone = is_zone(F.col("local_timezone"))
    origins = stations.filter(~has_zone).selectExpr(
        "station_id AS origin", *_COORDINATES
    )
    targets = stations.filter(has_zone).selectExpr(
        "station_id AS target", *_COORDINATES, "local_timezone AS suggested_zone"
    )
    return find_nearest(origins, targets, 1, radius_km).selectExpr(
        "origin AS station_id", "suggested_zone", "target AS neighbor_id", "distance_km"
    )


def link_ghcnd(links: DataFrame, ghcnd: DataFrame) -> DataFrame:
    """Left join daily station attributes onto the links, keeping unmatched links."""
    attributes = ghcnd.select("ghcn_id", *GHCND_ATTRIBUTES)
    return skew_join(links, attributes, ["ghcn_id"], ["station_id"], "left")


def link_feeds(synoptic: DataFrame, linked_ghcnd: DataFrame) -> DataFrame:
    """Full outer join both feeds' stations, suffixing coordinate columns with the feed name."""
    subdaily = synoptic.select("station_id", *SYNOPTIC_ATTRIBUTES)
    subdaily = subdaily.withColumnsRenamed(
        {name: f"{name}_synoptic" for name in _COORDINATES}
    )
    daily = linked_ghcnd.withColumnsRenamed(
        {name: f"{name}_ghcnd" for name in _COORDINATES}
    )
    return subdaily.join(daily, "station_id", "full")


def reconcile_coordinates(
    joined_feeds: DataFrame, keep_inputs: bool = False
) -> DataFrame:
    """Reconcile :func:`link_feeds` coordinates by taking the smaller latitude and smaller longitude."""
    input_cols = {name: (f"{name}_synoptic", f"{name}_ghcnd") for name in _COORDINATES}
    reconciled = joined_feeds.withColumns(
        {
            name: reconcile_coordinate(*map(F.col, pair))
            for name, pair in input_cols.items()
        }
    )
    if keep_inputs:
        return reconciled
    return reconciled.drop(*(name for pair in input_cols.values() for name in pair))


def unified_stations(
    synoptic: DataFrame, ghcnd: DataFrame, links: DataFrame
) -> DataFrame:
    """Return one row per station in the current sub-daily table or in ``links``."""
    stations = reconcile_coordinates(link_feeds(synoptic, link_ghcnd(links, ghcnd)))
    return stations.select("station_id", *SYNOPTIC_ATTRIBUTES, *LINK_ATTRIBUTES)
