"""Data quality checks for sub-daily readings and daily records. Stored values are never modified."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.measures import is_plausible, round_for_comparison
from stationlake.functions.times import MICROS_PER_HOUR, elapsed_micros
from stationlake.operators.daily import summarize_days, with_local_date
from stationlake.operators.joins import LOW_SALT_COUNT, lookup_join
from stationlake.operators.nesting import pack_by_month
from stationlake.operators.timeline import (
    TimeBoundaries,
    with_adjacent,
    with_running_totals,
)
from stationlake.operators.versions import transform_timelines, get_latest_versions
from stationlake.schemas import DAY_KEY, READING_KEY
from stationlake.session import materialize

# A spike differs by more than SPIKE_DEGREES from both adjacent readings, each within SPIKE_MAX_GAP.
SPIKE_DEGREES = 10
SPIKE_MAX_GAP = 3 * MICROS_PER_HOUR

# Minimum count and duration for a run of identical temperatures to be flagged as a stuck sensor.
STUCK_MIN_READINGS = 6
STUCK_MIN_DURATION = 12 * MICROS_PER_HOUR

# Z-score threshold and minimum sample size for outlier detection.
OUTLIER_DEVIATIONS = 4
OUTLIER_MIN_SAMPLES = 30

# Checks that need only a reading and its two adjacent readings.
_PER_READING_CHECKS = ["temp_range", "humidity_range", "negative_precip", "spike"]


def flag_readings(reading_versions: DataFrame) -> DataFrame:
    """Return one row per current reading and failed check.

    Runs three range checks, ``spike`` and ``stuck``. A single pass materializes the readings that
    fail a check or repeat a temperature, and only that subset is scanned for stuck runs.
    """
    return transform_timelines(reading_versions, _compute_flags)


def _compute_flags(readings: DataFrame, cuts: TimeBoundaries) -> DataFrame:
    suspects = materialize(_find_suspect_readings(readings, cuts), "suspects")
    check_results = suspects.unpivot(
        list(READING_KEY), _PER_READING_CHECKS, "check_name", "flagged_value"
    )
    stuck_flags = _filter_stuck_runs(suspects.filter("in_run"), cuts).select(
        *READING_KEY,
        F.lit("stuck").alias("check_name"),
        F.col("air_temp").alias("flagged_value"),
    )
    return check_results.filter("flagged_value IS NOT NULL").unionByName(stuck_flags)


def _find_suspect_readings(readings: DataFrame, cuts: TimeBoundaries) -> DataFrame:
    """Return readings that fail a check or repeat a temperature.

    Each check gets a column holding the flagged value, or null if the check did not fail.
    """
    temp, humidity, precip = map(
        F.col, ("air_temp", "relative_humidity", "precip_increment")
    )
    flagged_values = {
        "temp_range": F.when(~is_plausible("air_temp"), temp),
        "humidity_range": F.when(~humidity.between(0, 100), humidity),
        "negative_precip": F.when(precip < 0, precip),
        "spike": F.when(_is_spike(), temp),
    }
    prev_temp = F.col("previous.air_temp")
    next_temp = F.col("next.air_temp")
    run_flags = {
        "in_run": (temp == prev_temp) | (temp == next_temp),
        "starts_run": ~temp.eqNullSafe(prev_temp),
    }
    # Partition null temperatures separately so they do not break runs or hide spikes.
    readings = readings.withColumn("has_temp", temp.isNotNull())
    return (
        with_adjacent(
            readings, ["station_id", "has_temp"], "date_time", ["air_temp"], cuts
        )
        .withColumns({**flagged_values, **run_flags})
        .filter(F.col("in_run") | F.coalesce(*_PER_READING_CHECKS).isNotNull())
        .select(*READING_KEY, temp, *_PER_READING_CHECKS, *run_flags)
    )


def _is_spike() -> Column:
    """Check if a temperature is far above or far below both adjacent readings within the max gap."""
    deltas = [
        F.col("air_temp") - F.col(f"{side}.air_temp") for side in ("previous", "next")
    ]
    spike_magnitude = F.greatest(F.least(*deltas), -F.greatest(*deltas))
    return (
        (round_for_comparison(spike_magnitude) > SPIKE_DEGREES)
        & (elapsed_micros("previous.date_time", "date_time") <= SPIKE_MAX_GAP)
        & (elapsed_micros("date_time", "next.date_time") <= SPIKE_MAX_GAP)
    )


def _filter_stuck_runs(repeated_readings: DataFrame, cuts: TimeBoundaries) -> DataFrame:
    """Keep readings in constant-temperature runs that meet both the minimum count and duration."""
    run_increments = {"run": F.col("starts_run").cast("int")}
    runs = with_running_totals(
        repeated_readings, ["station_id"], "date_time", run_increments, cuts
    )
    duration = elapsed_micros(F.min("date_time"), F.max("date_time"))
    is_long = (F.count("*") >= STUCK_MIN_READINGS) & (duration >= STUCK_MIN_DURATION)
    long_runs = (
        runs.groupBy("station_id", "run")
        .agg(is_long.alias("is_long"))
        .filter("is_long")
    )
    return lookup_join(
        runs, long_runs, ["station_id", "run"], ["date_time"], "left_semi"
    )


def compute_screened_rollup(
    reading_versions: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the daily rollup, excluding and counting flagged temperatures and precip increments."""
    check = F.col("check_name")
    flags = flag_readings(reading_versions)
    flags_by_reading = flags.groupBy(*READING_KEY).agg(
        F.bool_or(check.isin("temp_range", "spike", "stuck")).alias("bad_temp"),
        F.bool_or(check == "negative_precip").alias("bad_precip"),
    )
    screened = (
        get_latest_versions(reading_versions, READING_KEY)
        .join(flags_by_reading, list(READING_KEY), "left")
        .withColumn("air_temp", F.expr("IF(bad_temp, NULL, air_temp)"))
        .withColumn(
            "precip_increment", F.expr("IF(bad_precip, NULL, precip_increment)")
        )
    )
    return summarize_days(
        with_local_date(screened, stations),
        F.count_if("bad_temp").alias("dropped_temps"),
        F.count_if("bad_precip").alias("dropped_increments"),
    )


def flag_days(days: DataFrame) -> DataFrame:
    """Return one row per current daily record, element and failed check.

    The checks are ``range``, ``inverted`` and ``outlier``.
    """
    is_inverted = F.col("tmin") > F.col("tmax")
    checks: Mapping[tuple[str, str], Column] = {
        **{(name, "range"): ~is_plausible(name) for name in ("tmin", "tmax")},
        **{(name, "range"): F.col(name) < 0 for name in ("precip", "snow")},
        **{(name, "inverted"): is_inverted for name in ("tmin", "tmax")},
        **{(name, "outlier"): F.col(f"{name}_is_outlier") for name in ("tmin", "tmax")},
    }
    check_results = (
        F.struct(
            F.lit(element).alias("element"),
            F.lit(check).alias("check_name"),
            F.when(failed, F.col(element)).alias("flagged_value"),
        )
        for (element, check), failed in checks.items()
    )
    return (
        days.withColumn("calendar_month", F.month("obs_date"))
        .withColumns(
            {f"{name}_is_outlier": _is_outlier(name) for name in ("tmin", "tmax")}
        )
        .filter(F.greatest(*checks.values()))
        .select(*DAY_KEY, F.inline(F.array(*check_results)))
        .filter("flagged_value IS NOT NULL")
    )


def _is_outlier(temp_col: str) -> Column:
    month_window = Window.partitionBy("ghcn_id", "calendar_month")
    value = F.when(is_plausible(temp_col), F.col(temp_col))
    stddev = F.stddev_samp(value).over(month_window)
    exceeds_threshold = (
        F.abs(value - F.avg(value).over(month_window)) > OUTLIER_DEVIATIONS * stddev
    )
    return (
        (F.count(value).over(month_window) >= OUTLIER_MIN_SAMPLES)
        & (stddev > 0)
        & exceeds_threshold
    )


def find_duplicate_months(days: DataFrame, min_days: int = 20) -> DataFrame:
    """Find station-months whose daily ``tmin`` and ``tmax`` exactly match another station-month's.

    Months are grouped by content and joined to their group's summary. This avoids a pairwise
    self-join, so the cost stays linear in the number of duplicates.
    """
    month_key = ("ghcn_id", "month_start")
    complete_days = days.filter("tmin IS NOT NULL AND tmax IS NOT NULL")
    months = pack_by_month(complete_days, "ghcn_id", "tmin", "tmax").filter(
        F.col("day_count") >= min_days
    )
    # The fingerprint only short-circuits most full-month comparisons; the values must still match.
    months = materialize(
        months.withColumn("fingerprint", F.xxhash64("tmin", "tmax")), "months"
    )
    content_key = ["fingerprint", "tmin", "tmax"]
    duplicate_groups = (
        months.groupBy(*content_key)
        .agg(
            F.count("*").alias("group_size"),
            F.min(F.struct(*reversed(month_key))).alias("first"),
        )
        .filter("group_size > 1")
    )
    return lookup_join(
        months, duplicate_groups, content_key, month_key, salts=LOW_SALT_COUNT
    ).select(
        *month_key,
        "day_count",
        "group_size",
        F.col("first.ghcn_id").alias("first_ghcn_id"),
        F.col("first.month_start").alias("first_month"),
    )
