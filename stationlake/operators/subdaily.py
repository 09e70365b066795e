"""Resample and aggregate current sub-daily readings for comparison across reporting frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.measures import rounded_sum
from stationlake.functions.times import (
    MICROS_PER_HOUR,
    elapsed_micros,
    month_start,
    time_bucket,
    time_bucket_start,
    utc_date,
)
from stationlake.operators.joins import explode_range


def hourly_summary(readings: DataFrame) -> DataFrame:
    """Compute means and total precipitation per station and UTC hour, averaging wind as a vector.

    Averaging directions would turn 350 and 10 degrees into a south wind. A calm reading has no
    direction but counts as the zero vector.
    """
    speed = F.col("wind_speed")
    direction_rad = F.radians("wind_direction")
    wind_east, wind_north = (
        F.when(speed == 0, 0.0).otherwise(-speed * trig_fn(direction_rad))
        for trig_fn in (F.sin, F.cos)
    )
    hour_start = time_bucket_start(
        time_bucket("date_time", MICROS_PER_HOUR), MICROS_PER_HOUR
    )
    return readings.groupBy("station_id", hour_start.alias("hour_start")).agg(
        F.count("*").alias("reading_count"),
        F.avg("air_temp").alias("mean_temp"),
        rounded_sum("precip_increment").alias("precip"),
        F.avg("relative_humidity").alias("mean_humidity"),
        F.avg(speed).alias("mean_wind_speed"),
        F.avg(wind_east).alias("wind_east"),
        F.avg(wind_north).alias("wind_north"),
    )


def hourly_temperatures(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each station's temperature to an hourly UTC grid between its first and last reading.

    ``origin`` indicates whether a value was observed, interpolated across at most
    ``max_gap_hours``, or left null in a gap. Only the first and last reading of an hour can be
    adjacent to a grid point, so readings are pre-aggregated to those before sorting.
    """
    hourly = (
        readings.filter("air_temp IS NOT NULL")
        .groupBy("station_id", time_bucket("date_time", MICROS_PER_HOUR).alias("hour"))
        .agg(
            F.min("date_time").alias("first_time"),
            F.min_by("air_temp", "date_time").alias("first_temp"),
            F.max("date_time").alias("last_time"),
            F.max_by("air_temp", "date_time").alias("last_temp"),
        )
    )
    station_window = Window.partitionBy("station_id").orderBy("hour")
    hour = F.col("hour")
    hourly = hourly.withColumns(
        {
            "next_time": F.lead("first_time").over(station_window),
            "next_temp": F.lead("first_temp").over(station_window),
        }
    )
    # Each hour emits its own start, if observed, and all later grid points before the next reading.
    first_point = F.when(
        F.col("first_time") == time_bucket_start(hour, MICROS_PER_HOUR), hour
    ).otherwise(hour + 1)
    last_point = time_bucket(
        F.timestamp_micros(F.unix_micros("next_time") - 1), MICROS_PER_HOUR
    )
    grid = hourly.withColumn(
        "point", explode_range(first_point, F.coalesce(last_point, hour))
    )

    grid_time = time_bucket_start(F.col("point"), MICROS_PER_HOUR)
    gap_micros = elapsed_micros("last_time", "next_time")
    temp_delta = F.col("next_temp") - F.col("last_temp")
    interpolated = F.col("last_temp") + temp_delta * (
        elapsed_micros("last_time", grid_time) / gap_micros
    )
    is_observed = F.col("point") == hour
    can_interpolate = gap_micros <= max_gap_hours * MICROS_PER_HOUR
    return grid.select(
        "station_id",
        grid_time.alias("grid_time"),
        F.when(is_observed, F.col("first_temp"))
        .when(can_interpolate, interpolated)
        .alias("air_temp"),
        F.when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("gap")
        .alias("origin"),
    )


def monthly_temperature_quantiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the 5th, 50th and 95th temperature percentiles per station and UTC month.

    Uses a mergeable sketch. Each result is an observed value within ``rank_error`` of its target rank.
    """
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    approx_quantiles = F.percentile_approx(
        "air_temp", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        readings.filter("air_temp IS NOT NULL")
        .groupBy("station_id", month_start(utc_date("date_time")).alias("month_start"))
        .agg(F.count("*").alias("value_count"), approx_quantiles.alias("found"))
        .withColumns(
            {name: F.col("found")[index] for index, name in enumerate(quantiles)}
        )
        .drop("found")
    )
