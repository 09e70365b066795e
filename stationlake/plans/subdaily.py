"""Quality checks and summaries of the sub-daily readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import quality, rain, subdaily
from stationlake.plans.dataset import Dataset


def subdaily_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag out-of-range values, spikes and stuck thermometers that would distort daily extremes."""
    return quality.flag_readings(Dataset(spark, data_dir).table("synoptic_weather"))


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings of any frequency to hourly values, with wind averaged as a vector."""
    return Dataset(spark, data_dir).readings(then=subdaily.hourly_summary)


def hourly_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperature to a common hourly grid, interpolating short gaps."""
    return Dataset(spark, data_dir).readings(then=subdaily.hourly_temperatures)


def peak_rain_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's peak rainfall over rolling 1-, 6- and 24-hour windows."""
    return rain.compute_peak_intensity(
        Dataset(spark, data_dir).table("synoptic_weather")
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's monthly temperature quantiles, at any reporting frequency."""
    return Dataset(spark, data_dir).readings(
        then=subdaily.monthly_temperature_quantiles
    )
