"""Normalize and validate raw user requests: mixed-case station ids, unordered dates, time zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.times import (
    MICROS_PER_HOUR,
    elapsed_micros,
    is_zone,
    local_midnight,
    parse_ymd,
    range_bounds,
)
from stationlake.operators.columns import with_columns_evaluated_once, get_other_columns

DEFAULT_ZONE = "UTC"


def normalize_station_ids(ids: Column) -> Column:
    """Uppercase, deduplicate and sort station ids. Whitespace is significant and is not trimmed."""
    upper_ids = F.transform(
        F.array_compact(ids), lambda station_id: F.upper(station_id)
    )
    return F.coalesce(
        F.sort_array(F.array_distinct(upper_ids)), F.array().cast("array<string>")
    )


def resolve(requests: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each request and, if it is ``ok``, its date and time bounds.

    ``min_date`` is the earliest date and ``max_date`` the day after the latest. ``start_time`` and
    ``end_time`` are the start of those days in the request's time zone, so a requested day lasts
    23 or 25 hours on DST transitions. Other request columns pass through unchanged.
    """
    passthrough_cols = get_other_columns(
        requests, ("station_ids", "date_range", "tzone_out")
    )
    parsed = with_columns_evaluated_once(
        requests,
        ids=normalize_station_ids(F.col("station_ids")),
        dates=F.transform("date_range", parse_ymd),
        zone_name=F.coalesce("tzone_out", F.lit(DEFAULT_ZONE)),
    )
    dates, zone = F.col("dates"), F.col("zone_name")
    status = (
        F.when(dates.isNull() | (F.size(dates) == 0), "no_dates")
        .when(F.exists(dates, lambda day: day.isNull()), "bad_date")
        .when(~is_zone(zone), "bad_zone")
        .when(F.size("ids") == 0, "no_stations")
        .otherwise("ok")
    )
    min_date, max_date = range_bounds(F.when(F.col("status") == "ok", dates))
    resolved = with_columns_evaluated_once(parsed, status=status).select(
        *passthrough_cols,
        F.col("ids").alias("station_ids"),
        zone,
        "status",
        min_date.alias("min_date"),
        max_date.alias("max_date"),
        local_midnight(min_date, zone).alias("start_time"),
        local_midnight(max_date, zone).alias("end_time"),
    )
    return resolved.withColumn(
        "span_hours", elapsed_micros("start_time", "end_time") / MICROS_PER_HOUR
    )


def get_requested_periods(requests: DataFrame, ignore_zone: bool = False) -> DataFrame:
    """Return one row of resolved bounds per valid request and station."""
    if ignore_zone:
        requests = requests.withColumn("tzone_out", F.lit(DEFAULT_ZONE))
    return (
        resolve(requests)
        .filter("status = 'ok'")
        .withColumn("station_id", F.explode("station_ids"))
        .drop("station_ids", "status", "span_hours")
    )


def get_requested_station_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct ``station_id`` values across all requests, including invalid ones."""
    raw_ids = requests.select(F.explode("station_ids").alias("typed"))
    return raw_ids.select(F.upper("typed").alias("station_id")).distinct()
