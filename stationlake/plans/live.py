"""Queries that run the streaming jobs until all available data in a dataset is processed."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.columns import union_by_name
from stationlake.plans.dataset import Dataset
from stationlake.schemas import DAILY_ELEMENTS, DAY_KEY, READING_KEY, READING_MEASURES
from stationlake.session import run_concurrently, new_scratch_path
from stationlake.streaming.daily import DailyRollup, UnifiedDaily
from stationlake.streaming.files import GhcndLoader, SynopticLoader
from stationlake.streaming.monitoring import (
    LateReadingRouter,
    LatestConditions,
    StationOutages,
)
from stationlake.streaming.rain import HeavyRainAlerts, RainEvents
from stationlake.streaming.requests import RequestProcessor


def ingest_new_synoptic_files(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Watch the sub-daily raw folder and append each new file to the store exactly once."""
    dataset = Dataset(spark, data_dir)
    loader = SynopticLoader(dataset.new_store("synoptic"))
    readings = loader.catch_up(
        loader.new_files(_compute_batch_size(dataset, "synoptic", batches))
    )
    return readings.select("file_name", "line_number", *READING_KEY, *READING_MEASURES)


def ingest_new_ghcnd_files(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Watch the daily raw folder and upsert each new file, so later downloads update records."""
    dataset = Dataset(spark, data_dir)
    loader = GhcndLoader(dataset.new_store("ghcnd"))
    days = loader.catch_up(
        loader.new_files(_compute_batch_size(dataset, "ghcnd", batches))
    )
    return days.select(*DAY_KEY, *DAILY_ELEMENTS, "file_name")


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both raw folders concurrently and count the stored rows per file."""
    store = Dataset(spark, data_dir).new_store("synoptic", "ghcnd")
    loaders = {"synoptic": SynopticLoader(store), "ghcnd": GhcndLoader(store)}
    run_concurrently(
        spark, *(partial(job.catch_up, job.new_files()) for job in loaders.values())
    )
    feed_dfs = (
        job.result().withColumn("feed", F.lit(feed)) for feed, job in loaders.items()
    )
    return (
        union_by_name(*feed_dfs)
        .groupBy("feed", "file_name")
        .agg(F.count("*").alias("row_count"))
    )


def _compute_batch_size(dataset: Dataset, feed: str, batches: int) -> int:
    return math.ceil(dataset.archived_files(feed).count() / batches)


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each station's extremes and total rainfall per local date."""
    dataset = Dataset(spark, data_dir)
    job = DailyRollup(
        spark, new_scratch_path(spark, "rollup"), dataset.synoptic_stations()
    )
    return job.catch_up(dataset.stream("synoptic_weather"))


def stream_unify_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the unified table, replacing roll-ups with daily feed values as they arrive."""
    dataset = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "unified")
    job = UnifiedDaily(spark, folder, dataset.synoptic_stations(), dataset.links())
    readings = dataset.stream("synoptic_weather")
    days = dataset.stream("ghcnd_weather")
    return job.catch_up(job.both_feeds(readings, days))


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each station's latest known temperature, humidity and wind."""
    job = LatestConditions(spark, new_scratch_path(spark, "conditions"))
    return job.catch_up(Dataset(spark, data_dir).stream("synoptic_weather"))


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages, route late arrivals to a backfill table and report the delays."""
    job = LateReadingRouter(spark, new_scratch_path(spark, "messages"))
    return job.catch_up(Dataset(spark, data_dir).stream("synoptic_weather"))


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stations that stop reporting, and close or split each outage as readings arrive."""
    job = StationOutages(spark, new_scratch_path(spark, "outages"))
    return job.catch_up(Dataset(spark, data_dir).stream("synoptic_weather"))


def stream_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings with rainfall into events, merging events bridged by late readings."""
    job = RainEvents(spark, new_scratch_path(spark, "rain-events"))
    return job.catch_up(Dataset(spark, data_dir).stream("synoptic_weather"))


def stream_heavy_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for every sliding three-hour window with 20 mm of rain or more."""
    dataset = Dataset(spark, data_dir)
    job = HeavyRainAlerts(
        spark, new_scratch_path(spark, "alerts"), dataset.synoptic_stations()
    )
    return job.catch_up(dataset.stream("synoptic_weather"))


def stream_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of requests with point-in-time lookups as of each request's timestamp."""
    dataset = Dataset(spark, data_dir)
    job = RequestProcessor(
        spark, new_scratch_path(spark, "answers"), dataset.table("synoptic_weather")
    )
    return job.catch_up(dataset.stream("fetch_requests"))
