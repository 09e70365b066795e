"""Rainfall analysis of sub-daily readings: peak intensities, events and heavy-rain windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.measures import round_for_comparison, rounded_sum
from stationlake.functions.times import (
    MICROS_PER_HOUR,
    elapsed_micros,
    time_bucket,
    time_bucket_start,
)
from stationlake.operators.columns import unpivot_cases
from stationlake.operators.joins import explode_range
from stationlake.operators.timeline import TimeBoundaries, with_running_totals
from stationlake.operators.versions import transform_timelines


def compute_peak_intensity(
    reading_versions: DataFrame, window_hours: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Return the peak rolling rainfall and its earliest end time per station and window length.

    The rolling sum is a running total in which each increment is added at its timestamp and
    subtracted one window length later. Decimal arithmetic ensures the two cancel exactly.
    """
    group_key = ("station_id", "window_hours")
    amount = F.col("precip_increment").cast("decimal(28, 12)")
    exit_time = F.timestamp_micros(
        F.unix_micros("date_time") + F.col("window_hours") * MICROS_PER_HOUR
    )
    delta_cases = {
        True: {"peak_end": F.col("date_time"), "change": amount},
        False: {"peak_end": exit_time, "change": -amount},
    }
    window_total = round_for_comparison("in_window").cast("double")
    earliest_peak = F.min_by("peak_end", F.struct(-window_total, "peak_end"))

    def compute_peaks(readings: DataFrame, cuts: TimeBoundaries) -> DataFrame:
        deltas = (
            _filter_peak_candidates(readings)
            .withColumn("window_hours", F.explode(F.lit(list(window_hours))))
            .select(*group_key, unpivot_cases("enters", delta_cases))
        )
        totals = {"in_window": F.col("change")}
        return (
            with_running_totals(deltas, group_key, "peak_end", totals, cuts)
            .filter("enters")
            .groupBy(*group_key)
            .agg(
                F.max(window_total).alias("peak_precip"),
                earliest_peak.alias("peak_end"),
            )
        )

    return transform_timelines(reading_versions, compute_peaks)


def _filter_peak_candidates(readings: DataFrame) -> DataFrame:
    """Keep each station's wet readings and its first dry reading.

    A rolling total first peaks at a wet reading, or at the first dry one if it never rains.
    """
    wet_at = F.when(F.col("precip_increment") > 0, F.col("date_time"))
    return (
        readings.filter("precip_increment >= 0")
        .groupBy("station_id", "precip_increment", wet_at.alias("wet_at"))
        .agg(F.min("date_time").alias("date_time"))
    )


def wet_hours(readings: DataFrame) -> DataFrame:
    """Aggregate current wet readings by station and UTC hour for event and heavy-rain detection."""
    return (
        readings.filter("precip_increment > 0")
        .groupBy("station_id", time_bucket("date_time", MICROS_PER_HOUR).alias("hour"))
        .agg(
            F.min("date_time").alias("start_time"),
            F.max("date_time").alias("end_time"),
            F.count("*").alias("wet_readings"),
            F.sum("precip_increment").alias("total_precip"),
            F.max("precip_increment").alias("peak_increment"),
        )
    )


def sessionize_rain_events(hourly_rain: DataFrame, pause_hours: int = 6) -> DataFrame:
    """Sessionize :func:`wet_hours` into events separated by gaps of at least ``pause_hours``."""
    if pause_hours < 1:
        raise ValueError("A pause must last at least an hour.")
    station_window = Window.partitionBy("station_id").orderBy("hour")
    gap_micros = elapsed_micros(F.lag("end_time").over(station_window), "start_time")
    return (
        hourly_rain.withColumn(
            "starts_event", gap_micros >= pause_hours * MICROS_PER_HOUR
        )
        .withColumn("event", F.count_if("starts_event").over(station_window))
        .groupBy("station_id", "event")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("wet_readings").alias("wet_readings"),
            rounded_sum("total_precip").alias("total_precip"),
            F.max("peak_increment").alias("peak_increment"),
        )
        .drop("event")
    )


def find_heavy_rain_windows(
    hourly_rain: DataFrame, window_hours: int = 3, threshold_mm: float = 20
) -> DataFrame:
    """Find sliding windows over :func:`wet_hours` with at least ``threshold_mm`` of rain.

    A window starts at every UTC hour.
    """
    hour = F.col("hour")
    first_hour = F.col("first_hour")
    return (
        hourly_rain.withColumn(
            "first_hour", explode_range(hour - window_hours + 1, hour)
        )
        .groupBy(
            "station_id",
            time_bucket_start(first_hour, MICROS_PER_HOUR).alias("window_start"),
            time_bucket_start(first_hour + window_hours, MICROS_PER_HOUR).alias(
                "window_end"
            ),
        )
        .agg(
            round_for_comparison(F.sum("total_precip")).alias("total_precip"),
            F.sum("wet_readings").alias("wet_readings"),
        )
        .filter(F.col("total_precip") >= threshold_mm)
    )
