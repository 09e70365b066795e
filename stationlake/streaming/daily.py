"""Streaming jobs that maintain daily tables from the live feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import daily
from stationlake.operators.columns import union_by_name
from stationlake.operators.joins import fan_out_join
from stationlake.operators.skew import repartition_for_row_count
from stationlake.operators.versions import get_current_records, get_latest_versions
from stationlake.schemas import CORE_ELEMENTS, DAY_KEY, STATION_DAY_KEY
from stationlake.sources.table import KeyedTable
from stationlake.streaming.job import VersionLog, StreamJob

_READING_KEY = (*STATION_DAY_KEY, "date_time")
_ROLLUP_INPUT = (*_READING_KEY, "air_temp", "precip_increment", "received_at")


class DailyRollup(StreamJob):
    """Maintains temperature extremes and total precipitation per station and local date."""

    def __init__(self, spark: SparkSession, folder: str, stations: DataFrame):
        super().__init__(spark, folder)
        self.stations = stations
        self.journal = VersionLog(spark, f"{self.folder}/journal")
        self.days = KeyedTable(
            spark, f"{self.folder}/daily", STATION_DAY_KEY, STATION_DAY_KEY
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_readings = daily.with_local_date(batch_df, self.stations).select(
            *_ROLLUP_INPUT
        )
        readings = get_current_records(
            self.journal.record(new_readings, batch_id), _READING_KEY
        )
        updated_at = F.max("received_at").alias("updated_at")
        self.days.upsert(daily.summarize_days(readings, updated_at), batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class UnifiedDaily(StreamJob):
    """Maintains the unified daily table from both feeds, regardless of which arrives first.

    A day is ``provisional`` while any of its values comes from the sub-daily rollup.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stations: DataFrame, links: DataFrame
    ):
        super().__init__(spark, folder)
        self.stations = stations
        self.links = links
        self.journal = VersionLog(spark, f"{self.folder}/journal")
        self.days = KeyedTable(
            spark, f"{self.folder}/unified", STATION_DAY_KEY, STATION_DAY_KEY
        )

    @staticmethod
    def both_feeds(readings: DataFrame, daily_df: DataFrame) -> DataFrame:
        """Union both feeds into this job's input stream, so they share one query and checkpoint."""
        return union_by_name(readings, daily_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_reading = F.col("date_time").isNotNull()
        readings = daily.with_local_date(batch_df.filter(is_reading), self.stations)
        daily_df = get_current_records(batch_df.filter(~is_reading), DAY_KEY)
        daily_df = daily_df.select(*DAY_KEY, *CORE_ELEMENTS, "received_at")
        linked_df = fan_out_join(daily_df, self.links, "ghcn_id", "obs_date").drop(
            "ghcn_id"
        )
        new_records = union_by_name(readings.select(*_ROLLUP_INPUT), linked_df)
        versions = self.journal.record(new_records, batch_id)
        # Repartition by the join key so that deduplication and the join run in the same stage.
        daily_versions = versions.filter(~is_reading)
        daily_versions = repartition_for_row_count(
            daily_versions, STATION_DAY_KEY, daily_versions.count()
        )
        merged_df = daily.merge_daily(
            daily.summarize_days(
                get_current_records(versions.filter(is_reading), _READING_KEY)
            ),
            get_latest_versions(daily_versions, STATION_DAY_KEY, *CORE_ELEMENTS),
        )
        uses_rollup = F.array_contains(F.array(*daily.SOURCE_COLUMNS), "synoptic")
        provisional = uses_rollup.eqNullSafe(True).alias("provisional")
        self.days.upsert(
            merged_df.select(*STATION_DAY_KEY, *CORE_ELEMENTS, provisional), batch_id
        )

    def result(self) -> DataFrame:
        return self.days.read()
