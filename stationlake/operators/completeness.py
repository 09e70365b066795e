"""Completeness metrics for daily records, and agreement between the two feeds where they overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.measures import round_for_comparison
from stationlake.operators.columns import unpivot_cases
from stationlake.schemas import CORE_ELEMENTS, DAILY_ELEMENTS, STATION_DAY_KEY


def _with_last_seen(
    daily_df: DataFrame, station_col: str, elements: tuple[str, ...]
) -> DataFrame:
    """Add ``<element>_seen``, the station's most recent prior date with a non-null value."""
    prior_days_window = (
        Window.partitionBy(station_col)
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    observed_dates = {
        name: F.when(F.col(name).isNotNull(), F.col("obs_date")) for name in elements
    }
    return daily_df.withColumns(
        {
            f"{name}_seen": F.max(observed_dates[name]).over(prior_days_window)
            for name in elements
        }
    )


def build_station_inventory(daily_df: DataFrame) -> DataFrame:
    """Compute the period of record, completeness and longest gap per daily station and element."""
    agg_exprs, metrics_by_element = [], {}
    for name in DAILY_ELEMENTS:
        observed_date = F.when(F.col(name).isNotNull(), F.col("obs_date"))
        longest_gap = F.coalesce(
            F.max(F.datediff(observed_date, f"{name}_seen") - 1), F.lit(0)
        )
        metrics = {
            "first_date": F.min(observed_date),
            "last_date": F.max(observed_date),
            "day_count": F.count(observed_date),
            "completeness": F.count(observed_date)
            / (F.datediff(F.max(observed_date), F.min(observed_date)) + 1),
            "longest_gap_days": longest_gap.cast("long"),
        }
        agg_exprs += [
            expr.alias(f"{name}_{metric}") for metric, expr in metrics.items()
        ]
        metrics_by_element[name] = {
            metric: F.col(f"{name}_{metric}") for metric in metrics
        }
    return (
        _with_last_seen(daily_df, "ghcn_id", DAILY_ELEMENTS)
        .groupBy("ghcn_id")
        .agg(*agg_exprs)
        .select("ghcn_id", unpivot_cases("element", metrics_by_element))
        .filter("day_count > 0")
    )


def find_record_gaps(unified_df: DataFrame) -> DataFrame:
    """Find the date ranges with no value, per element, between a station's first and last day.

    Each gap is emitted on the next row with a non-null value, or on the station's last row for a
    trailing gap.
    """
    date_window = Window.partitionBy("station_id").orderBy("obs_date")
    daily_df = _with_last_seen(unified_df, "station_id", CORE_ELEMENTS).withColumns(
        {
            "first_day": F.min("obs_date").over(date_window),
            "is_last_day": F.lead("obs_date").over(date_window).isNull(),
        }
    )
    gap_bounds = {
        name: {
            "gap_start": F.coalesce(F.date_add(f"{name}_seen", 1), "first_day"),
            "gap_end": F.when(F.col(name).isNotNull(), F.date_sub("obs_date", 1)).when(
                F.col("is_last_day"), F.col("obs_date")
            ),
        }
        for name in CORE_ELEMENTS
    }
    return (
        daily_df.select("station_id", unpivot_cases("element", gap_bounds))
        .filter("gap_start <= gap_end")
        .withColumn("gap_days", (F.datediff("gap_end", "gap_start") + 1).cast("long"))
    )


def compute_feed_agreement(rollup_df: DataFrame, linked_df: DataFrame) -> DataFrame:
    """Compute the roll-up's bias, MAE and RMSE against the daily feed, per station and element."""
    differences = {
        name: {"difference": F.col(f"own.{name}") - F.col(f"daily.{name}")}
        for name in CORE_ELEMENTS
    }
    difference = F.col("difference")
    return (
        rollup_df.alias("own")
        .join(linked_df.alias("daily"), list(STATION_DAY_KEY))
        .select("station_id", "ghcn_id", unpivot_cases("element", differences))
        .filter(difference.isNotNull())
        .groupBy("station_id", "element", "ghcn_id")
        .agg(
            F.count("*").alias("paired_days"),
            F.avg(difference).alias("bias"),
            F.avg(F.abs(difference)).alias("mean_abs_diff"),
            F.sqrt(F.avg(difference * difference)).alias("rms_diff"),
        )
    )


def estimate_day_shifts(
    rollup_df: DataFrame, linked_df: DataFrame, min_pairs: int = 20
) -> DataFrame:
    """Find the shift (-1, 0 or 1 days) that best aligns a station's roll-up and daily-feed tmax.

    An observer who reads the thermometer in the morning reports the previous day's maximum under
    the current date, which appears as a shift of 1.
    """
    shifts_by_preference = [0, 1, -1]
    shifts = F.lit(shifts_by_preference)
    shifted_df = (
        rollup_df.filter("tmax IS NOT NULL")
        .select(
            "station_id",
            "obs_date",
            "tmax",
            F.posexplode(shifts).alias("rank", "shift_days"),
        )
        .withColumn("obs_date", F.date_add("obs_date", "shift_days"))
    )
    reported_df = linked_df.filter("tmax IS NOT NULL").withColumnRenamed(
        "tmax", "filed_tmax"
    )
    shift_errors = (
        shifted_df.join(reported_df, list(STATION_DAY_KEY))
        .groupBy("station_id", "ghcn_id", "rank", "shift_days")
        .agg(
            F.count("*").alias("paired_days"),
            F.avg(F.abs(F.col("tmax") - F.col("filed_tmax"))).alias("shifted_error"),
        )
        .filter(F.col("paired_days") >= min_pairs)
    )
    best_shift = F.min_by(
        F.struct("shift_days", "paired_days", "shifted_error"),
        F.struct(round_for_comparison("shifted_error"), "rank"),
    )
    same_day_error = F.max(F.when(F.col("shift_days") == 0, F.col("shifted_error")))
    return (
        shift_errors.groupBy("station_id", "ghcn_id")
        .agg(
            best_shift.alias("best"),
            same_day_error.alias("same_day_error"),
            F.count("*").alias("tried"),
        )
        .filter(F.col("tried") == len(shifts_by_preference))
        .select("station_id", "ghcn_id", "best.*", "same_day_error")
    )
