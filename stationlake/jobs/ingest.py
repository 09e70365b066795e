"""Load a list of raw files as a nested station table, without a store."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.sources import ghcnd, synoptic
from stationlake.sources.raw_folder import read_listed_files


def ingest_synoptic(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Return one row per listed sub-daily file: its attributes, plus its readings in ``obs``."""
    # Prefix the list position so that duplicate paths stay distinct until the readings are nested.
    raw_df = read_listed_files(spark, paths).withColumn(
        "file_name", F.concat_ws(" ", "list_position", "file_name")
    )
    nested_df = synoptic.read_nested_readings(raw_df, synoptic.extra_measures(raw_df))
    return nested_df.withColumn("file_name", F.split("file_name", " ", 2)[1])


def ingest_ghcnd(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Return one row per station in the listed files, with its daily observations in ``obs``."""
    raw_df = read_listed_files(spark, paths)
    return ghcnd.parse_nested(raw_df, ghcnd.find_extra_elements(raw_df))
