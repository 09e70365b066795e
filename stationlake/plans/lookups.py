"""Queries that serve the user requests in the ``fetch_requests`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import fetch, requests
from stationlake.plans.dataset import Dataset
from stationlake.schemas import DAILY_ELEMENTS


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate user-entered requests and resolve them to normalised ids and exact bounds."""
    return requests.resolve(Dataset(spark, data_dir).table("fetch_requests")).drop(
        "requested_at"
    )


def fetch_subdaily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request and station, with readings nested newest first."""
    dataset = Dataset(spark, data_dir)
    readings = dataset.table("synoptic_weather")
    stations = dataset.table("synoptic_meta")
    return fetch.answer_subdaily(dataset.table("fetch_requests"), readings, stations)


def fetch_subdaily_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's current readings in nested pages of 1,000, for extracts of any size."""
    dataset = Dataset(spark, data_dir)
    return fetch.answer_in_pages(
        dataset.table("fetch_requests"), dataset.table("synoptic_weather")
    )


def fetch_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unified daily records for each request and station, nested newest first."""
    dataset = Dataset(spark, data_dir)
    days = dataset.requested_days()
    stations = dataset.unified_stations()
    return fetch.nest_daily(
        dataset.table("fetch_requests"), days, DAILY_ELEMENTS, stations
    )


def fetch_station_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flat rows for each request in station-local time, with an exclusive end bound."""
    dataset = Dataset(spark, data_dir)
    readings = dataset.table("synoptic_weather")
    stations = dataset.synoptic_stations()
    return fetch.answer_in_station_time(
        dataset.table("fetch_requests"), readings, stations
    )


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data coverage of each requested period and the reason for any empty result."""
    dataset = Dataset(spark, data_dir)
    return fetch.compute_request_coverage(
        dataset.table("fetch_requests"), dataset.table("synoptic_weather")
    )
