"""The data store: raw folders and processed tables under one root, with lookup methods."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.units import Mappings
from stationlake.operators.fetch import Dates, Request, lookup_days, lookup_readings
from stationlake.operators.requests import DEFAULT_ZONE
from stationlake.schemas import DAY_KEY, READING_KEY, STATION_DAY_KEY
from stationlake.sources.table import KeyedTable, Table


class Store:
    """The storage layout under a root folder or URI.

    ``raw/<feed>`` holds the downloaded CSV files, ``processed/<feed>/<table>`` an observation table
    and a station table for each feed and for the unified dataset, and ``reports/`` rejected rows.

    :param mappings: Column renames and unit conversions applied when loading sub-daily files.
    """

    def __init__(self, spark: SparkSession, root: str, mappings: Mappings = Mappings()):
        self.spark = spark
        self.mappings = mappings
        self.root = str(root).rstrip("/")
        self.raw_synoptic = f"{self.root}/raw/synoptic"
        self.raw_ghcnd = f"{self.root}/raw/ghcnd"

        synoptic, ghcnd, unified = (
            f"{self.root}/processed/{feed}/{feed}"
            for feed in ("synoptic", "ghcnd", "unified")
        )
        self.synoptic_weather = Table(spark, f"{synoptic}_weather", series=READING_KEY)
        self.synoptic_meta = Table(spark, f"{synoptic}_meta")
        self.synoptic_related = Table(spark, f"{synoptic}_related")
        self.ghcnd_weather = Table(spark, f"{ghcnd}_weather", series=DAY_KEY)
        self.ghcnd_meta = Table(spark, f"{ghcnd}_meta")
        self.ghcnd_removed = Table(spark, f"{ghcnd}_removed")
        self.unified_meta = Table(spark, f"{unified}_meta")
        self.unified_daily_weather = KeyedTable(
            spark, f"{unified}_daily_weather", STATION_DAY_KEY, series=STATION_DAY_KEY
        )

    def tables(self) -> dict[str, Table]:
        """Return the per-feed and unified observation and station tables, keyed by name."""
        return {
            "synoptic_weather": self.synoptic_weather,
            "synoptic_meta": self.synoptic_meta,
            "ghcnd_weather": self.ghcnd_weather,
            "ghcnd_meta": self.ghcnd_meta,
            "unified_meta": self.unified_meta,
            "unified_daily_weather": self.unified_daily_weather,
        }

    def report(self, name: str) -> Table:
        """Return the named report table, which holds rows rejected by a job."""
        return Table(self.spark, f"{self.root}/reports/{name}")

    def fetch_subdaily(
        self,
        station_ids: Iterable[str],
        date_range: Dates,
        zone: str | None = None,
        strict_end: bool = False,
        nested: bool = True,
    ) -> DataFrame:
        """Return readings for the given stations and date range, newest first.

        :param station_ids: Case-insensitive sub-daily IDs. Stations without readings are omitted.
        :param date_range: Dates or strings such as ``2024-8-1``; the min and max define the range.
        :param zone: IANA time zone of the dates and of ``wall_clock``; defaults to the session's.
        :param strict_end: Exclude readings at exactly midnight at the end of the last date.
        :param nested: Return one row per station with its readings in ``obs``. Set to ``False``
            if one station's readings would not fit in a task's memory.
        """
        request = Request.parse(self.spark, station_ids, date_range, zone, strict_end)
        readings = self.synoptic_weather.read(request.years)
        return lookup_readings(request, readings, self.synoptic_meta.read(), nested)

    def fetch_daily(
        self,
        station_ids: Iterable[str],
        date_range: Dates,
        strict_end: bool = False,
        nested: bool = True,
    ) -> DataFrame:
        """Return the stations' unified daily records, newest first; see :meth:`fetch_subdaily`.

        Unless ``strict_end`` is set, the day after the last date is included.
        """
        request = Request.parse(
            self.spark, station_ids, date_range, DEFAULT_ZONE, strict_end
        )
        daily_df = self.unified_daily_weather.read(request.years)
        return lookup_days(request, daily_df, self.unified_meta.read(), nested)
