"""Data quality checks and climate statistics for the daily feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import (
    climate,
    completeness,
    extremes,
    neighbors,
    quality,
    sites,
    storms,
    versions,
)
from stationlake.plans.dataset import Dataset


def daily_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change that a later delivery made to a stored daily value."""
    return versions.find_daily_revisions(
        Dataset(spark, data_dir).table("ghcnd_weather")
    )


def station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's period of record, completeness and longest gap per element."""
    return completeness.build_station_inventory(Dataset(spark, data_dir).days())


def daily_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values that are impossible, inconsistent or climatological outliers for the station."""
    return quality.flag_days(Dataset(spark, data_dir).days())


def copied_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months of temperature data duplicated under another date or station."""
    return quality.find_duplicate_months(Dataset(spark, data_dir).days())


def neighbor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily highs that are outliers relative to nearby stations on the same day."""
    dataset = Dataset(spark, data_dir)
    return neighbors.find_outlier_highs(dataset.days(), dataset.ghcnd_stations())


def fill_from_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each station's missing daily highs from nearby stations."""
    dataset = Dataset(spark, data_dir)
    return neighbors.estimate_missing_highs(dataset.days(), dataset.ghcnd_stations())


def daily_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's smoothed normals for every day of the year."""
    return climate.compute_daily_normals(Dataset(spark, data_dir).days())


def gridded_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the stations' monthly temperature anomalies over a five-degree grid."""
    dataset = Dataset(spark, data_dir)
    return climate.compute_gridded_anomalies(dataset.days(), dataset.ghcnd_stations())


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's warming per decade, robust to seasonality, gaps and outliers."""
    return climate.compute_temperature_trends(Dataset(spark, data_dir).days())


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting stations per element and country, by month, year and overall."""
    return climate.estimate_active_stations(Dataset(spark, data_dir).days())


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a station broke its own record for that calendar date."""
    return extremes.find_record_breaking_days(Dataset(spark, data_dir).days())


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days that were unusually hot relative to the station's history."""
    return extremes.find_heat_waves(Dataset(spark, data_dir).days())


def annual_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual cold, heat, heavy rain and drought indices for each station."""
    return extremes.compute_annual_indices(Dataset(spark, data_dir).days())


def regional_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify storms by clustering heavy-rain days at nearby stations in space and time."""
    dataset = Dataset(spark, data_dir)
    return storms.find_regional_storms(dataset.days(), dataset.ghcnd_stations())


def thread_site_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice successive stations at a site into one time series, retaining provenance."""
    dataset = Dataset(spark, data_dir)
    return sites.splice_site_records(dataset.days(), dataset.ghcnd_stations())
