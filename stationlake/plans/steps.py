"""Individual load, link and fetch steps, each run in isolation over a full dataset.

Use these to inspect intermediate results when debugging a pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions import times
from stationlake.operators import columns, crosswalk, fetch, nesting, requests, stations
from stationlake.operators.joins import lookup_join
from stationlake.plans.dataset import Dataset
from stationlake.schemas import (
    CORE_ELEMENTS,
    DAILY_ELEMENTS,
    DAY_KEY,
    LINE_ORDER,
    READING_KEY,
    SYNOPTIC_ATTRIBUTES,
)
from stationlake.sources import audit, ghcnd, synoptic


def scan_synoptic_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the sub-daily files, inferring their types."""
    files = Dataset(spark, data_dir).raw_files("synoptic")
    return audit.scan_raw_columns(files, synoptic.LAYOUT).drop("received_at")


def scan_ghcnd_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the daily files, inferring their types."""
    files = Dataset(spark, data_dir).raw_files("ghcnd")
    return audit.scan_raw_columns(files, ghcnd.LAYOUT).drop("received_at")


def standardize_ghcnd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the column names, units and missing values of the daily files."""
    return ghcnd.parse_standard_lines(Dataset(spark, data_dir).archived_files("ghcnd"))


def distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the station attributes that the daily files repeat on every line."""
    return ghcnd.stations(standardize_ghcnd(spark, data_dir)).drop(*LINE_ORDER)


def rename_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sub-daily preambles as strings, with standard names for the key columns."""
    preambles = synoptic.parse_preambles(
        Dataset(spark, data_dir).archived_files("synoptic")
    )
    return columns.rename_keys(preambles, synoptic.KEY_COLUMNS)


def rename_unit_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert bracketed units in the renamed preamble columns to suffixes."""
    return columns.rename_unit_suffix(rename_keys(spark, data_dir))


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preambles with their final lowercase column names, before numeric parsing."""
    return columns.lowercase_columns(rename_unit_suffix(spark, data_dir))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the two station tables by column name, filling missing columns with nulls."""
    dataset = Dataset(spark, data_dir)
    return columns.union_by_name(
        dataset.table("synoptic_meta"), dataset.table("ghcnd_meta")
    )


def project_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the station ID and nested readings of each loaded sub-daily file."""
    nested = synoptic.read_nested_readings(
        Dataset(spark, data_dir).archived_files("synoptic")
    )
    return nesting.project_observations(nested, "station_id")


def unnest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the loaded sub-daily files to one row per reading, with the preamble's station ID."""
    return nesting.unnest(project_observations(spark, data_dir))


def project_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the station attributes of each loaded sub-daily file, dropping its readings."""
    nested = synoptic.read_nested_readings(
        Dataset(spark, data_dir).archived_files("synoptic")
    )
    return nesting.project_stations(nested)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all versions of the stored readings."""
    return Dataset(spark, data_dir).table("synoptic_weather")


def write_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily observations to a store, partitioned by year, and read them back."""
    dataset = Dataset(spark, data_dir)
    return dataset.new_store().ghcnd_weather.write(dataset.table("ghcnd_weather"))


def write_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily station table to a store and read it back."""
    dataset = Dataset(spark, data_dir)
    return dataset.new_store().ghcnd_meta.write(dataset.table("ghcnd_meta"))


def crosswalk_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crosswalk in the format that the jobs expect."""
    return crosswalk.as_crosswalk(spark, Dataset(spark, data_dir).table("crosswalk"))


def distinct_crosswalk_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct GHCN IDs in the crosswalk."""
    return crosswalk.get_daily_ids(Dataset(spark, data_dir).table("crosswalk"))


def crosswalked_ghcnd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored daily observations to stations in the crosswalk."""
    dataset = Dataset(spark, data_dir)
    return crosswalk.filter_days_by_crosswalk(
        dataset.table("ghcnd_weather"), dataset.table("crosswalk")
    )


def enrich_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each current sub-daily station with its GHCN IDs from the crosswalk."""
    dataset = Dataset(spark, data_dir)
    return crosswalk.with_daily_ids(
        dataset.synoptic_stations(), dataset.table("crosswalk")
    )


def link_ghcnd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid crosswalk pair to the attributes of its daily station."""
    dataset = Dataset(spark, data_dir)
    return stations.link_ghcnd(dataset.links(), dataset.ghcnd_stations())


def link_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stations of both feeds, keeping each feed's coordinates."""
    synoptic_stations = Dataset(spark, data_dir).synoptic_stations()
    return stations.link_feeds(synoptic_stations, link_ghcnd(spark, data_dir))


def reconcile_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's reconciled coordinates alongside those of the two feeds."""
    reconciled = stations.reconcile_coordinates(
        link_feeds(spark, data_dir), keep_inputs=True
    )
    return reconciled.select(
        "station_id", reconciled.colRegex("`(latitude|longitude).*`")
    )


def derive_and_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each station's per-feed coordinates with the reconciled pair."""
    return stations.reconcile_coordinates(link_feeds(spark, data_dir))


def select_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the merge columns that exist in the stored daily observations."""
    days = Dataset(spark, data_dir).table("ghcnd_weather")
    return columns.select_existing_columns(
        days, ("station_id", *DAY_KEY, *CORE_ELEMENTS)
    )


def nest_ghcnd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each daily station's current observations under its attributes, oldest first."""
    dataset = Dataset(spark, data_dir)
    attributes = dataset.ghcnd_stations().select(*ghcnd.STATION_COLUMNS)
    nested = nesting.nest(
        dataset.days(), ["ghcn_id"], ["obs_date", *DAILY_ELEMENTS], ["obs_date"]
    )
    return attributes.join(nested, "ghcn_id", "right")


def nest_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each station's full unified record under its attributes, newest first."""
    dataset = Dataset(spark, data_dir)
    days = dataset.unified_days()
    fields = ["obs_date", *DAILY_ELEMENTS]
    nested = nesting.nest(days, ["station_id"], fields, ["obs_date"], descending=True)
    enriched = fetch.attach_stations(nested, dataset.synoptic_stations(), "station_id")
    return enriched.select("station_id", *SYNOPTIC_ATTRIBUTES, "obs")


def normalize_station_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the normalized station IDs used as lookup keys for each request."""
    ids = F.explode(requests.normalize_station_ids(F.col("station_ids")))
    return _load_requests(spark, data_dir).select("request_id", ids.alias("station_id"))


def parse_ymd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw date strings alongside their parsed values."""
    raw_dates = _load_requests(spark, data_dir).select(
        "request_id", F.explode("date_range").alias("typed")
    )
    return raw_dates.withColumn("parsed", times.parse_ymd(F.col("typed")))


def range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's earliest date and the day after its latest date."""
    return _load_valid_requests(spark, data_dir).select(
        "request_id", "min_date", "max_date"
    )


def local_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start timestamp of each valid request's earliest date in its time zone."""
    return _load_valid_requests(spark, data_dir).select(
        "request_id", "zone_name", "start_time"
    )


def next_local_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end timestamp of each valid request's latest date in its time zone."""
    return _load_valid_requests(spark, data_dir).select(
        "request_id", "zone_name", "end_time"
    )


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("fetch_requests")


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.resolve(_load_requests(spark, data_dir)).filter("status = 'ok'")


def filter_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored readings to stations that appear in any request."""
    readings = Dataset(spark, data_dir).table("synoptic_weather")
    requested_ids = requests.get_requested_station_ids(_load_requests(spark, data_dir))
    return lookup_join(
        readings, requested_ids, ["station_id"], ["date_time"], "left_semi"
    )


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its stations' stored readings within its local-midnight bounds."""
    readings = Dataset(spark, data_dir).table("synoptic_weather")
    periods = requests.get_requested_periods(_load_requests(spark, data_dir))
    selected = fetch.join_readings_to_periods(readings, periods)
    return selected.select("request_id", *readings.columns)


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its stations' unified daily observations within its date range."""
    days = Dataset(spark, data_dir).requested_days()
    return days.select("request_id", "station_id", "obs_date", *DAILY_ELEMENTS)


def attach_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored reading with its station's current attributes, or nulls if unmatched."""
    dataset = Dataset(spark, data_dir)
    readings = dataset.table("synoptic_weather")
    return fetch.attach_stations(readings, dataset.synoptic_stations(), "date_time")


def to_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored reading's timestamp to local time, if its station has a time zone."""
    dataset = Dataset(spark, data_dir)
    zones = stations.get_station_zones(dataset.synoptic_stations())
    readings = lookup_join(
        dataset.table("synoptic_weather"), zones, ["station_id"], ["date_time"]
    )
    common_zones = stations.get_common_zones(zones, "local_timezone")
    local_time = times.to_local_timestamp(
        "date_time", F.col("local_timezone"), common_zones
    )
    return readings.select(
        *READING_KEY, "local_timezone", local_time.alias("wall_clock")
    )


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored readings from newest to oldest."""
    return fetch.sort_newest_first(
        Dataset(spark, data_dir).table("synoptic_weather"), "date_time"
    )
