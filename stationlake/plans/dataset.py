"""Readers for a dataset folder, with one ``<name>.parquet`` per table in ``schemas.TABLE_SCHEMAS``.

The ``*_weather`` and ``*_meta`` tables hold every version received so far. The ``*_files`` tables
archive a delivery of raw files, one row per file.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stationlake.functions.measures import nan_to_null
from stationlake.operators import crosswalk, daily, fetch, requests
from stationlake.operators.columns import union_by_name
from stationlake.operators.stations import unified_stations
from stationlake.operators.versions import (
    get_current_days,
    iter_current_parts,
    get_latest_versions,
)
from stationlake.schemas import READING_KEY, TABLE_SCHEMAS
from stationlake.session import (
    read_with_sortable_splits,
    run_concurrently,
    new_scratch_path,
)
from stationlake.sources import raw_folder
from stationlake.store import Store


class Dataset:
    """Provides a dataset folder's tables and the derived views that most queries use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table, replacing NaN with null."""

        def read_parquet(spark: SparkSession) -> DataFrame:
            return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )

        df = (
            read_with_sortable_splits(self.spark, read_parquet)
            if name.endswith("_weather")
            else read_parquet(self.spark)
        )
        return _replace_nan_with_null(df)

    def stream(self, name: str, bytes_per_batch: int = 2**38) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        # Use a glob because the streaming file source does not accept a path to a single file.
        return _replace_nan_with_null(
            reader.parquet(f"{self.folder}/{{{name}}}.parquet")
        )

    def readings(
        self, then: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return each reading's latest version, optionally transformed per station by ``then``."""
        parts = iter_current_parts(self.table("synoptic_weather"), READING_KEY)
        return union_by_name(*(then(df) if then else df for df, _ in parts))

    def days(self) -> DataFrame:
        """Return the latest version of each record in the daily feed."""
        return get_current_days(self.table("ghcnd_weather"))

    def synoptic_stations(self) -> DataFrame:
        """Return the latest metadata for each sub-daily station."""
        return get_latest_versions(self.table("synoptic_meta"), ["station_id"])

    def ghcnd_stations(self) -> DataFrame:
        """Return the latest metadata for each daily station."""
        return get_latest_versions(self.table("ghcnd_meta"), ["ghcn_id"])

    def links(self) -> DataFrame:
        """Return the valid station id pairs from the crosswalk."""
        return crosswalk.links(self.table("crosswalk"))

    def rollup(self) -> DataFrame:
        """Aggregate the readings by station and local date."""
        return daily.daily_rollup(
            self.table("synoptic_weather"), self.synoptic_stations()
        )

    def linked_days(self) -> DataFrame:
        """Return the daily feed keyed by the linked sub-daily station ids."""
        return daily.linked_days(self.table("ghcnd_weather"), self.links())

    def both_series(self) -> list[DataFrame]:
        """Return the daily roll-up and the linked daily records."""
        readings = self.table("synoptic_weather")
        days = self.table("ghcnd_weather")
        return daily.both_series(readings, self.synoptic_stations(), days, self.links())

    def unified_days(self) -> DataFrame:
        """Return the unified daily table."""
        readings = self.table("synoptic_weather")
        days = self.table("ghcnd_weather")
        return daily.unify_daily(readings, self.synoptic_stations(), days, self.links())

    def requested_days(self) -> DataFrame:
        """Return each request's periods joined to the matching unified daily records."""
        periods = requests.get_requested_periods(
            self.table("fetch_requests"), ignore_zone=True
        )
        periods = periods.select(*fetch.ANSWER_KEY, "min_date", "max_date")
        readings = self.table("synoptic_weather")
        days = self.table("ghcnd_weather")
        return fetch.unify_requested(
            periods, readings, self.synoptic_stations(), days, self.links()
        )

    def unified_stations(self) -> DataFrame:
        """Return the unified station table."""
        return unified_stations(
            self.synoptic_stations(), self.ghcnd_stations(), self.links()
        )

    def new_store(self, *feeds: str) -> Store:
        """Create a scratch store and unpack the files archived for ``feeds`` as its raw data."""
        store = Store(self.spark, new_scratch_path(self.spark, "store"))
        unpack_tasks = (
            partial(
                raw_folder.unpack,
                self.table(f"{feed}_files"),
                f"{store.root}/raw/{feed}",
            )
            for feed in feeds
        )
        run_concurrently(self.spark, *unpack_tasks)
        return store

    def raw_files(self, feed: str) -> DataFrame:
        """Unpack a feed's archive into a raw folder and read the data files from it."""
        return raw_folder.read_data_files(
            self.spark, f"{self.new_store(feed).root}/raw/{feed}"
        )

    def archived_files(self, feed: str) -> DataFrame:
        """Read a feed's data files directly from the archive table."""
        return self.table(f"{feed}_files").filter(
            raw_folder.is_data_file(F.col("file_name"))
        )


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    double_cols = (
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    )
    return df.withColumns({name: nan_to_null(F.col(name)) for name in double_cols})
