"""Summary reports built from the unified daily records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.measures import (
    WET_DAY_MM,
    mean_temperature,
    round_for_comparison,
    rounded_sum,
)
from stationlake.functions.times import month_start
from stationlake.operators.columns import unpivot_cases
from stationlake.operators.skew import repartition_for_row_count
from stationlake.schemas import CORE_ELEMENTS, STATION_DAY_KEY
from stationlake.session import materialize


def compute_monthly_summary(
    unified: DataFrame, base_temperature: float = 18
) -> DataFrame:
    """Compute means, extremes, precipitation and degree days per station and calendar month."""
    degrees_above_base = mean_temperature() - base_temperature
    return unified.groupBy(
        "station_id", month_start("obs_date").alias("month_start")
    ).agg(
        F.count("*").cast("int").alias("day_count"),
        F.avg("tmin").alias("mean_tmin"),
        F.avg("tmax").alias("mean_tmax"),
        F.min("tmin").alias("lowest_tmin"),
        F.max("tmax").alias("highest_tmax"),
        rounded_sum("precip").alias("total_precip"),
        F.count_if(round_for_comparison("precip") >= WET_DAY_MM)
        .cast("int")
        .alias("wet_days"),
        rounded_sum(_positive_part(-degrees_above_base)).alias("heating_degree_days"),
        rounded_sum(_positive_part(degrees_above_base)).alias("cooling_degree_days"),
    )


def _positive_part(value: Column) -> Column:
    return F.when(value < 0, 0.0).otherwise(value)


def compute_daily_departures(unified: DataFrame, min_peers: int = 20) -> DataFrame:
    """Compute each ``tmax``'s percentile and departure from the mean by station and calendar month."""
    rank_window = Window.partitionBy("station_id", "calendar_month").orderBy("tmax")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_below = F.rank().over(rank_window) - 1
    count_at_or_below = F.count("*").over(rank_window)
    peer_count = F.count("*").over(full_window)
    return (
        unified.filter("tmax IS NOT NULL")
        .withColumn("calendar_month", F.month("obs_date"))
        .select(
            *STATION_DAY_KEY,
            "tmax",
            peer_count.alias("peer_count"),
            (F.col("tmax") - F.avg("tmax").over(full_window)).alias("departure"),
            (50 * (count_below + count_at_or_below) / peer_count).alias("percentile"),
        )
        .filter(F.col("peer_count") >= min_peers)
    )


def compute_water_year_precip(unified: DataFrame) -> DataFrame:
    """Compute cumulative precipitation and missing days since 1 October for each station-day."""
    water_year = F.year("obs_date") + (F.month("obs_date") >= 10).cast("int")
    year_start = F.make_date(F.col("water_year") - 1, F.lit(10), F.lit(1))
    cumulative_window = Window.partitionBy("station_id", "water_year").orderBy(
        "obs_date"
    )
    missing_days = (
        F.datediff("obs_date", year_start)
        + 1
        - F.count("precip").over(cumulative_window)
    )
    return unified.withColumn("water_year", water_year).select(
        *STATION_DAY_KEY,
        "water_year",
        "precip",
        F.sum("precip").over(cumulative_window).alias("precip_to_date"),
        missing_days.cast("int").alias("missing_days"),
    )


def rank_state_extremes(
    unified: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` hottest, coldest and wettest stations per state and day.

    The daily rows are materialized and counted to size the shuffle for ranking. Partitioning by
    state and date spreads states with many stations across tasks.
    """
    states = stations.filter("state_code IS NOT NULL").select(
        "station_id", "state_code"
    )
    categories = {
        "hottest": {"measure_value": round_for_comparison("tmax")},
        "coldest": {"measure_value": round_for_comparison("tmin")},
        "wettest": {
            "measure_value": F.when(
                round_for_comparison("precip") > 0, round_for_comparison("precip")
            )
        },
    }
    value = F.col("measure_value")
    sort_key = F.when(F.col("category") == "coldest", value).otherwise(-value)
    partition_cols = ("state_code", "obs_date", "category")
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(sort_key, "station_id")
    )
    days = unified.join(states, "station_id").select(
        "state_code", *STATION_DAY_KEY, *CORE_ELEMENTS
    )
    days = materialize(days, "state-days")
    return (
        repartition_for_row_count(
            days, ["state_code", "obs_date"], len(categories) * days.count()
        )
        .select("state_code", *STATION_DAY_KEY, unpivot_cases("category", categories))
        .filter(value.isNotNull())
        .select(*partition_cols, rank.alias("place"), "station_id", value)
        .filter(F.col("place") <= top_n)
    )
