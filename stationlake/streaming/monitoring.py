"""Streaming monitoring of the sub-daily feed: current conditions, late messages and outages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    elapsed_micros,
    time_bucket,
    utc_date,
)
from stationlake.operators.columns import get_other_columns, union_by_name
from stationlake.operators.versions import get_current_records
from stationlake.schemas import READING_KEY, STATION_DAY_KEY
from stationlake.session import materialize, run_concurrently
from stationlake.sources.table import KeyedTable, Table
from stationlake.streaming.job import VersionLog, StreamJob

# Maps each measure reported in the current conditions to its observation timestamp column.
_MEASURE_TIME_COLUMNS = {
    "air_temp": "temp_time",
    "relative_humidity": "humidity_time",
    "wind_speed": "wind_time",
}


class LatestConditions(StreamJob):
    """Maintains one row per station with the latest non-null value of each measure.

    An intermediate table stores each day's latest values. It is read only when a correction
    retracts a current value, in order to fall back to the previous one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.journal = VersionLog(spark, f"{self.folder}/journal")
        self.day_ends = KeyedTable(
            spark, f"{self.folder}/day_ends", STATION_DAY_KEY, STATION_DAY_KEY
        )
        self.conditions = KeyedTable(spark, f"{self.folder}/conditions", ["station_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dated_batch = batch.select(
            *READING_KEY,
            utc_date("date_time").alias("obs_date"),
            *_MEASURE_TIME_COLUMNS,
            "received_at",
        )
        readings = get_current_records(
            self.journal.record(dated_batch, batch_id), [*STATION_DAY_KEY, "date_time"]
        )
        measure_times = {
            time_col: F.when(F.col(measure).isNotNull(), F.col("date_time"))
            for measure, time_col in _MEASURE_TIME_COLUMNS.items()
        }
        readings = readings.withColumns(
            {"last_time": F.col("date_time"), **measure_times}
        )
        updated_days = self.day_ends.append(
            _aggregate_latest_values(readings, *STATION_DAY_KEY), batch_id
        )
        candidates = self._rivals(updated_days) if self.conditions.exists() else []
        self.conditions.upsert(
            _aggregate_latest_values(
                union_by_name(updated_days, *candidates), "station_id"
            ),
            batch_id,
        )

    def _rivals(self, updated_days: DataFrame) -> list[DataFrame]:
        """Return merge candidates: current values, plus all days for stations with a retraction."""
        station_updates = updated_days.groupBy("station_id").agg(
            F.collect_set("obs_date").alias("dates"),
            *(
                F.max(time_col).alias(f"fresh_{time_col}")
                for time_col in _MEASURE_TIME_COLUMNS.values()
            ),
        )
        is_retracted = F.lit(False)
        for time_col in _MEASURE_TIME_COLUMNS.values():
            has_replacement = (
                F.col(f"fresh_{time_col}") >= F.col(time_col)
            ).eqNullSafe(True)
            is_retracted |= (
                F.array_contains("dates", utc_date(time_col)) & ~has_replacement
            )
        current = self.conditions.read(only=station_updates.select("station_id"))
        current = materialize(
            current.join(station_updates, "station_id"), "shown-conditions"
        )
        unaffected_times = {
            time_col: F.when(
                ~F.array_contains("dates", utc_date(time_col)), F.col(time_col)
            )
            for time_col in _MEASURE_TIME_COLUMNS.values()
        }
        stations_to_rebuild = current.filter(is_retracted).select("station_id")
        history = (
            []
            if stations_to_rebuild.isEmpty()
            else [self.day_ends.read(only=stations_to_rebuild)]
        )
        return [current.withColumns(unaffected_times), *history]

    def result(self) -> DataFrame:
        return self.conditions.read()


def _aggregate_latest_values(df: DataFrame, *keys: str) -> DataFrame:
    aggregations = [F.max("last_time").alias("last_time")]
    for measure, time_col in _MEASURE_TIME_COLUMNS.items():
        aggregations += [
            F.max_by(measure, time_col).alias(measure),
            F.max(time_col).alias(time_col),
        ]
    return df.groupBy(*keys).agg(*aggregations)


class LateReadingRouter(StreamJob):
    """Deduplicates messages and routes them to ``live``, or to ``backfill`` if they arrive late."""

    _MESSAGE = (*READING_KEY, "received_at")

    def __init__(
        self, spark: SparkSession, folder: str, late_after_seconds: int = 7200
    ):
        super().__init__(spark, folder)
        self._delay = elapsed_micros("date_time", "received_at")
        self._is_late = self._delay > late_after_seconds * MICROS_PER_SECOND
        arrival_key = ("station_id", "received_at")
        self.live = Table(spark, f"{self.folder}/live", series=arrival_key)
        self.backfill = Table(spark, f"{self.folder}/backfill", series=arrival_key)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            partial(
                self._add_unseen, self.live, batch.filter(~self._is_late), batch_id
            ),
            partial(
                self._add_unseen, self.backfill, batch.filter(self._is_late), batch_id
            ),
        )

    def _add_unseen(self, table: Table, incoming: DataFrame, batch_id: int) -> None:
        messages = get_current_records(incoming, self._MESSAGE)
        if table.exists():
            # Duplicates share an arrival time, so only the batch's time range needs to be scanned.
            received_micros = F.unix_micros("received_at")
            min_micros, max_micros = incoming.agg(
                F.min(received_micros), F.max(received_micros)
            ).first()
            bounds = (
                F.timestamp_micros(F.lit(micros).cast("long"))
                for micros in (min_micros, max_micros)
            )
            existing = table.read().filter(F.col("received_at").between(*bounds))
            new_messages = messages.join(existing, list(self._MESSAGE), "left_anti")
            messages = new_messages.select(
                *self._MESSAGE, *get_other_columns(incoming, self._MESSAGE)
            )
        table.append(messages, batch_id)

    def result(self) -> DataFrame:
        """Return the message count, late count and max delay per station and UTC arrival date."""
        messages = self.live.read().unionByName(self.backfill.read())
        return messages.groupBy(
            "station_id", utc_date("received_at").alias("received_date")
        ).agg(
            F.count("*").alias("message_count"),
            F.count_if(self._is_late).alias("late_count"),
            (F.max(self._delay) / MICROS_PER_SECOND).alias("max_delay_seconds"),
        )


class StationOutages(StreamJob):
    """Tracks reporting gaps longer than ``silence_hours`` for each station.

    The table has one row per session of continuous reporting and the outage that follows it. New
    readings can only add, extend or merge sessions, so the readings themselves are not stored.
    """

    def __init__(self, spark: SparkSession, folder: str, silence_hours: int = 12):
        super().__init__(spark, folder)
        self._silence = silence_hours * MICROS_PER_HOUR
        self.outages = KeyedTable(spark, f"{self.folder}/outages", ["station_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        interval_cols = ("station_id", "first_seen", "last_seen")
        intervals = (
            batch.groupBy("station_id", time_bucket("date_time", self._silence))
            .agg(
                F.min("date_time").alias("first_seen"),
                F.max("date_time").alias("last_seen"),
            )
            .select(*interval_cols)
        )
        if self.outages.exists():
            existing = self.outages.read(only=batch.select("station_id").distinct())
            intervals = intervals.union(existing.select(*interval_cols))
        station_window = Window.partitionBy("station_id").orderBy("first_seen")
        previous_end = F.max("last_seen").over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions = (
            intervals.withColumn(
                "after_silence",
                elapsed_micros(previous_end, "first_seen") > self._silence,
            )
            .withColumn("stretch", F.count_if("after_silence").over(station_window))
            .groupBy("station_id", "stretch")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .select(
                *interval_cols,
                F.lead("first_seen").over(station_window).alias("resumed_at"),
            )
        )
        self.outages.upsert(sessions, batch_id)

    def result(self) -> DataFrame:
        """Return the outages, measuring ongoing ones up to the latest reading of any station."""
        latest_time = self.outages.read().agg(F.max("last_seen")).scalar()
        duration = elapsed_micros("last_seen", F.coalesce("resumed_at", latest_time))
        return (
            self.outages.read()
            .filter(duration > self._silence)
            .select(
                "station_id",
                "last_seen",
                "resumed_at",
                (duration / MICROS_PER_HOUR).alias("outage_hours"),
            )
        )
