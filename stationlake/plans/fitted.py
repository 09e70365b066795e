"""Queries that fit a model."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.models import (
    breakpoints,
    climate_zones,
    drought,
    forecasts,
    kriging,
    regional,
    return_levels,
    rollup_correction,
    sensor_faults,
    similarity,
)
from stationlake.plans.dataset import Dataset

# Train/test split dates: models train on earlier days and are evaluated from these dates onward.
FORECAST_TEST_START = datetime.date(2024, 1, 1)
CORRECTION_TEST_START = datetime.date(2024, 12, 1)


def regional_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each grid cell's stations into one monthly series, adjusting for station offsets."""
    dataset = Dataset(spark, data_dir)
    return regional.regional_series(dataset.days(), dataset.ghcnd_stations())


def temperature_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the months with a breakpoint in each station's temperature series."""
    return breakpoints.temperature_breakpoints(Dataset(spark, data_dir).days())


def station_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect non-climatic step changes in each station's series by comparison with neighbours."""
    dataset = Dataset(spark, data_dir)
    return breakpoints.detect_station_steps(dataset.days(), dataset.ghcnd_stations())


def homogenize_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily temperatures for relocations and instrument changes using nearby stations."""
    dataset = Dataset(spark, data_dir)
    return breakpoints.homogenize(dataset.days(), dataset.ghcnd_stations())


def rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's 10-year and 100-year return levels for daily rainfall."""
    return return_levels.fit_rain_return_levels(Dataset(spark, data_dir).days())


def drought_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1, 3 and 12-month precipitation indices against each station's seasonal baseline."""
    return drought.precipitation_index(Dataset(spark, data_dir).days())


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each station's evaporative demand, soil moisture, runoff and deficit over time."""
    dataset = Dataset(spark, data_dir)
    return drought.water_balance(dataset.days(), dataset.ghcnd_stations())


def approx_similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each daily station's five approximate nearest neighbours by temperature profile."""
    days = Dataset(spark, data_dir).days()
    return similarity.find_similar_stations(similarity.build_temperature_profiles(days))


def cluster_climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster daily stations into six climate zones by temperature, seasonality and rainfall."""
    return climate_zones.climate_zones(Dataset(spark, data_dir).days())


def learn_rollup_correction(
    spark: SparkSession, data_dir: str, test_from: datetime.date = CORRECTION_TEST_START
) -> DataFrame:
    """Train a model of the daily feed's high from sub-daily maxima and score held-out dates."""
    dataset = Dataset(spark, data_dir)
    readings = dataset.table("synoptic_weather")
    stations = dataset.synoptic_stations()
    return rollup_correction.predict_corrected_highs(
        readings, stations, dataset.linked_days(), test_from
    )


def forecast_next_day_tmax(
    spark: SparkSession, data_dir: str, test_from: datetime.date = FORECAST_TEST_START
) -> DataFrame:
    """Train a model of the next day's high on all stations and score held-out dates."""
    return forecasts.forecast_highs(Dataset(spark, data_dir).days(), test_from)


def predict_wet_day(
    spark: SparkSession, data_dir: str, test_from: datetime.date = FORECAST_TEST_START
) -> DataFrame:
    """Train a model of a station's next-day precipitation probability and score held-out dates."""
    return forecasts.forecast_wet_days(Dataset(spark, data_dir).days(), test_from)


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station-day for a dead, stuck, drifting or misplaced temperature sensor."""
    dataset = Dataset(spark, data_dir)
    return sensor_faults.compute_fault_scores(
        dataset.readings(), dataset.synoptic_stations()
    )


def kriged_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily highs onto a half-degree grid by kriging, with standard errors."""
    dataset = Dataset(spark, data_dir)
    return kriging.kriged_highs(dataset.days(), dataset.ghcnd_stations())
