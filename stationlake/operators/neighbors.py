"""Outlier detection and imputation for daily highs using neighbouring stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.geo import has_coordinates
from stationlake.functions.measures import round_for_comparison
from stationlake.functions.times import month_start
from stationlake.operators.columns import with_columns_evaluated_once
from stationlake.operators.joins import fan_out_join
from stationlake.operators.nearest import find_station_neighbors
from stationlake.operators.nesting import pack_by_month
from stationlake.schemas import DAY_KEY
from stationlake.session import materialize

NEIGHBOR_COUNT = 5
RADIUS_KM = 50

# Clamp distances to this minimum so that a co-located neighbour has a finite weight.
_MIN_DISTANCE_KM = 0.1

_STATION_MONTH_KEY = ["ghcn_id", "month_start"]


def find_outlier_highs(
    days: DataFrame, stations: DataFrame, tolerance: float = 10, min_neighbors: int = 3
) -> DataFrame:
    """Find daily highs that differ from the neighbour median by more than ``tolerance`` degrees.

    Only days with values from at least ``min_neighbors`` neighbours are checked.
    """
    months = _pack_monthly_highs(days)
    neighbor_highs = (
        F.get(F.get("around", i)["tmax"], "day") for i in range(NEIGHBOR_COUNT)
    )
    # Sort descending so that nulls come last.
    sorted_highs = F.sort_array(F.array(*neighbor_highs), asc=False)
    neighbor_count = sum(
        F.col("nearby")[i].isNotNull().cast("int") for i in range(NEIGHBOR_COUNT)
    )
    daily_highs = (
        months.join(_collect_neighbor_highs(months, stations), _STATION_MONTH_KEY)
        .select(
            *_STATION_MONTH_KEY, "around", F.posexplode("tmax").alias("day", "tmax")
        )
        .filter("tmax IS NOT NULL")
    )
    median = F.expr(
        "(nearby[(neighbor_count - 1) DIV 2] + nearby[neighbor_count DIV 2]) / 2"
    )
    difference = F.col("tmax") - F.col("neighbor_median")
    return (
        with_columns_evaluated_once(daily_highs, nearby=sorted_highs)
        .withColumns(
            {
                "obs_date": F.date_add("month_start", "day"),
                "neighbor_count": neighbor_count,
            }
        )
        .select(*DAY_KEY, "tmax", "neighbor_count", median.alias("neighbor_median"))
        .filter(
            (F.col("neighbor_count") >= min_neighbors) & (F.abs(difference) > tolerance)
        )
        .withColumn("departure", round_for_comparison(difference))
        .filter(F.abs("departure") > tolerance)
    )


def estimate_missing_highs(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Impute missing highs within each station's record by inverse squared distance weighting."""
    months = _pack_monthly_highs(days)
    geolocated_months = months.join(
        stations.filter(has_coordinates()), "ghcn_id", "left_semi"
    )
    neighbor_tmax = F.get("neighbor.tmax", F.day("obs_date") - 1)
    weight = 1 / F.greatest("neighbor.distance_km", F.lit(_MIN_DISTANCE_KM)) ** 2
    weighted_mean = F.sum(weight * neighbor_tmax) / F.sum(
        F.when(neighbor_tmax.isNotNull(), weight)
    )
    return (
        _find_missing_dates(geolocated_months)
        .join(_collect_neighbor_highs(months, stations), _STATION_MONTH_KEY, "left")
        .withColumn("neighbor", F.explode_outer("around"))
        .withColumn("obs_date", F.explode("missing"))
        .groupBy(*_STATION_MONTH_KEY, "obs_date")
        .agg(
            F.count(neighbor_tmax).cast("int").alias("neighbor_count"),
            F.greatest(
                F.min(neighbor_tmax), F.least(F.max(neighbor_tmax), weighted_mean)
            ).alias("estimated_tmax"),
        )
        .drop("month_start")
    )


def _pack_monthly_highs(days: DataFrame) -> DataFrame:
    months = pack_by_month(days.filter("tmax IS NOT NULL"), "ghcn_id", "tmax")
    return materialize(months.drop("day_count"), "highs")


def _collect_neighbor_highs(months: DataFrame, stations: DataFrame) -> DataFrame:
    """Collect neighbours' highs and distances per station and month.

    Neighbours are selected once per station and reused for every month.
    """
    reporting_stations = stations.join(
        months.select("ghcn_id").distinct(), "ghcn_id", "left_semi"
    )
    neighbor_pairs = find_station_neighbors(
        reporting_stations, "ghcn_id", NEIGHBOR_COUNT, RADIUS_KM
    )
    neighbor_months = months.withColumnRenamed("ghcn_id", "neighbor_id")
    return (
        fan_out_join(
            neighbor_months,
            materialize(neighbor_pairs, "neighbors"),
            "neighbor_id",
            "month_start",
        )
        .groupBy(*_STATION_MONTH_KEY)
        .agg(F.collect_list(F.struct("tmax", "distance_km")).alias("around"))
        .hint("merge")
    )


def _find_missing_dates(months: DataFrame) -> DataFrame:
    """List each month's dates without a high, between a station's first and last recorded high."""
    month_dates = F.sequence("month_start", F.last_day("month_start"))
    observed_dates = F.filter(
        month_dates, lambda _, day_index: F.col("tmax")[day_index].isNotNull()
    )
    months = months.select(*_STATION_MONTH_KEY, observed_dates.alias("measured"))
    date_bounds = months.groupBy("ghcn_id").agg(
        F.min(F.array_min("measured")).alias("first"),
        F.max(F.array_max("measured")).alias("last"),
    )
    month_starts = F.sequence(
        month_start("first"), month_start("last"), F.expr("INTERVAL 1 MONTH")
    )
    expected_dates = F.sequence(
        F.greatest("month_start", "first"), F.least(F.last_day("month_start"), "last")
    )
    return (
        date_bounds.withColumn("month_start", F.explode(month_starts))
        .join(months, _STATION_MONTH_KEY, "left")
        .select(
            *_STATION_MONTH_KEY,
            F.coalesce(
                F.array_except(expected_dates, "measured"), expected_dates
            ).alias("missing"),
        )
    )
