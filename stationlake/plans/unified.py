"""The unified daily record and the reports derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.jobs.reports import report_stations_without_zone
from stationlake.operators import completeness, daily, quality, summaries
from stationlake.plans.dataset import Dataset


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by station and local date, and report stations without a time zone."""
    dataset = Dataset(spark, data_dir)
    readings = dataset.table("synoptic_weather")
    report_stations_without_zone(
        dataset.new_store(), readings, dataset.synoptic_stations()
    )
    return dataset.rollup()


def screened_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by station and local date, excluding values that fail a quality check."""
    dataset = Dataset(spark, data_dir)
    return quality.compute_screened_rollup(
        dataset.table("synoptic_weather"), dataset.synoptic_stations()
    )


def unify_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unified daily record, preferring daily values and filling gaps from rollups."""
    dataset = Dataset(spark, data_dir)
    return dataset.new_store().unified_daily_weather.write(dataset.unified_days())


def merge_daily(spark: SparkSession, data_dir: str, prefer: str = "ghcnd") -> DataFrame:
    """Merge the two daily series and record which feed each value came from."""
    rollup, linked_days = Dataset(spark, data_dir).both_series()
    return daily.merge_daily(rollup, linked_days.drop("snow"), prefer)


def merge_daily_prefer_synoptic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the two daily series, preferring values from the Synoptic feed."""
    return merge_daily(spark, data_dir, prefer="synoptic")


def unified_record_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges that are still missing after the merge, for backfilling."""
    return completeness.find_record_gaps(Dataset(spark, data_dir).unified_days())


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each linked station's rollup matches its daily record."""
    return completeness.compute_feed_agreement(*Dataset(spark, data_dir).both_series())


def observation_day_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose daily record leads or lags their readings by one day."""
    return completeness.estimate_day_shifts(*Dataset(spark, data_dir).both_series())


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly summaries per station, including wet days and degree days."""
    return summaries.compute_monthly_summary(Dataset(spark, data_dir).unified_days())


def daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily high's departure from normal for its station and calendar month."""
    return summaries.compute_daily_departures(Dataset(spark, data_dir).unified_days())


def water_year_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's cumulative precipitation within the water year."""
    return summaries.compute_water_year_precip(Dataset(spark, data_dir).unified_days())


def state_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three hottest, coldest and wettest stations per state and day."""
    dataset = Dataset(spark, data_dir)
    return summaries.rank_state_extremes(
        dataset.unified_days(), dataset.synoptic_stations()
    )
