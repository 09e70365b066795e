"""Streaming jobs that derive rain events and heavy-rain alerts from the sub-daily feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from stationlake.operators import rain
from stationlake.operators.dates import collect_date_ranges, pad_date_ranges
from stationlake.operators.joins import explode_range
from stationlake.operators.versions import get_latest_versions
from stationlake.schemas import READING_KEY, STATION_DAY_KEY
from stationlake.session import materialize
from stationlake.sources.table import KeyedTable
from stationlake.streaming.job import VersionLog, StreamJob


class _RainJob(StreamJob):
    """Maintains a table of wet hours so results can be computed without rescanning readings."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.journal = VersionLog(spark, f"{self.folder}/journal")
        self.wet_hours = KeyedTable(
            spark, f"{self.folder}/wet_hours", STATION_DAY_KEY, STATION_DAY_KEY
        )

    def _update_wet_hours(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Upsert wet hours and return the batch's station days that have rain in any version."""
        dated_batch = batch.select(
            *READING_KEY,
            utc_date("date_time").alias("obs_date"),
            "precip_increment",
            "received_at",
        )
        versions = self.journal.record(dated_batch, batch_id)
        hourly_rain = rain.wet_hours(get_latest_versions(versions, READING_KEY))
        days_with_rain = (
            versions.filter("precip_increment > 0").select(*STATION_DAY_KEY).distinct()
        )
        hourly_rain = hourly_rain.withColumn("obs_date", utc_date("start_time"))
        return self.wet_hours.upsert(hourly_rain, batch_id, touched=days_with_rain)


class RainEvents(_RainJob):
    """Maintains rain events per station. Late readings may merge them; corrections may split them."""

    def __init__(self, spark: SparkSession, folder: str, pause_hours: int = 6):
        super().__init__(spark, folder)
        self.pause_hours = pause_hours
        event_key = ["station_id", "start_time", "end_time"]
        self.events = KeyedTable(
            spark, f"{self.folder}/events", event_key, ("station_id", "end_time")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changed_days = self._update_wet_hours(batch, batch_id)
        if not self.events.exists():
            self.events.upsert(
                rain.sessionize_rain_events(self.wet_hours.read(), self.pause_hours),
                batch_id,
            )
            return
        # Re-sessionize only the changed days and the events within one session gap of them.
        day_start = F.unix_date("obs_date").cast("long") * MICROS_PER_DAY
        gap_micros = self.pause_hours * MICROS_PER_HOUR
        spans = changed_days.groupBy("station_id").agg(
            F.min(day_start).alias("first"),
            (F.max(day_start) + MICROS_PER_DAY - 1).alias("last"),
        )
        nearby_events = materialize(
            _filter_overlapping_spans(self.events.read(), spans, gap_micros),
            "nearby-events",
        )
        spans = spans.union(
            nearby_events.select(
                "station_id", *map(F.unix_micros, self.events.keys[1:])
            )
        )
        spans = spans.groupBy("station_id").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        events = rain.sessionize_rain_events(
            _filter_overlapping_spans(self.wet_hours.read(), spans), self.pause_hours
        )
        self.events.upsert(
            events, batch_id, touched=nearby_events.select(self.events.keys)
        )

    def result(self) -> DataFrame:
        return self.events.read()


def _filter_overlapping_spans(
    df: DataFrame, spans: DataFrame, margin_micros: int = 0
) -> DataFrame:
    """Return rows that overlap their station's span, ``first`` to ``last`` in epoch microseconds.

    The overall bounds are pushed down as literal predicates so the scan can skip older files.
    """

    def overlaps(start_micros: Column, end_micros: Column) -> Column:
        start = F.timestamp_micros(start_micros - margin_micros)
        end = F.timestamp_micros(end_micros + margin_micros)
        return (F.col("end_time") >= start) & (F.col("start_time") <= end)

    bounds = (
        F.lit(micros).cast("long")
        for micros in spans.agg(F.min("first"), F.max("last")).first()
    )
    candidates = df.filter(overlaps(*bounds)).join(spans, "station_id")
    return candidates.filter(overlaps(F.col("first"), F.col("last"))).drop(
        "first", "last"
    )


class HeavyRainAlerts(_RainJob):
    """Maintains one alert per three-hour window with heavy rain; a correction can retract it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stations: DataFrame,
        threshold_mm: float = 20,
    ):
        super().__init__(spark, folder)
        self.names = stations.select("station_id", "station_name", "state_code")
        self.threshold_mm = threshold_mm
        self.alerts = KeyedTable(spark, f"{self.folder}/alerts", STATION_DAY_KEY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Alerts are keyed by the window's start date, and a window may cross midnight.
        changed_days = self._update_wet_hours(batch, batch_id)
        affected_days = _expand_station_days(changed_days, before=1, after=0)
        days_to_read = _expand_station_days(changed_days, before=1, after=1)
        hourly_rain = self.wet_hours.read(
            only=days_to_read,
            stretches=pad_date_ranges(collect_date_ranges(changed_days), 1),
        )
        heavy_rain_windows = (
            rain.find_heavy_rain_windows(hourly_rain, threshold_mm=self.threshold_mm)
            .withColumn("obs_date", utc_date("window_start"))
            .join(affected_days, list(STATION_DAY_KEY), "left_semi")
        )
        alerts = heavy_rain_windows.join(self.names, "station_id", "left")
        self.alerts.upsert(alerts, batch_id, touched=affected_days)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("obs_date")


def _expand_station_days(station_days: DataFrame, before: int, after: int) -> DataFrame:
    dates = explode_range(F.date_sub("obs_date", before), F.date_add("obs_date", after))
    return station_days.select("station_id", dates.alias("obs_date")).distinct()
