"""Shared streaming infrastructure: query startup, checkpoint recovery, and a row version log."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationlake.operators.dates import collect_date_ranges
from stationlake.operators.joins import LOW_SALT_COUNT, lookup_join
from stationlake.schemas import STATION_DAY_KEY
from stationlake.session import use_sortable_splits
from stationlake.sources.table import Table


class StreamJob(ABC):
    """Base class for streaming jobs that checkpoint to ``folder`` and write one or more tables.

    On restart, Spark replays the unfinished batch. Table writes are idempotent per batch, so the
    job can stop between any two writes without losing or duplicating rows.
    """

    # Number of batches between compactions; each batch adds a folder to each table.
    compact_every = 100

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query at an interval such as ``"5 minutes"``, or by default ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            source.writeStream.foreachBatch(self._step)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the :meth:`result`."""
        # A backlog produces large batches, whose scans are planned before a table write sorts them.
        with use_sortable_splits(source.sparkSession):
            self.start(source).awaitTermination()
        if not any(table.exists() for table in self.tables()):
            self.process(self.spark.createDataFrame([], source.schema), batch_id=-1)
        return self.result()

    def tables(self) -> list[Table]:
        """Return the tables that the job writes."""
        return [value for value in vars(self).values() if isinstance(value, Table)]

    def compact(self) -> None:
        """Compact each table's recent batches to keep reads efficient."""
        for table in self.tables():
            table.compact()

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        # Skip compaction on replay: the batch must still be able to read back its own rows.
        is_replay = any(table.last_batch_id() == batch_id for table in self.tables())
        if batch_id % self.compact_every == 0 and not is_replay:
            self.compact()
        self.process(batch_df, batch_id)


class VersionLog(Table):
    """An append-only log of a stream's row versions, sorted by ``station_id`` and ``obs_date``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, series=STATION_DAY_KEY)

    def record(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return all logged versions for the station-days it affects."""
        is_first_batch = not self.exists()
        appended_df = self.append(df, batch_id)
        if is_first_batch:
            return appended_df
        history_df = self.read(stretches=collect_date_ranges(appended_df))
        affected_keys = appended_df.select(*STATION_DAY_KEY).distinct()
        return lookup_join(
            history_df,
            affected_keys,
            STATION_DAY_KEY,
            ["date_time"],
            "left_semi",
            LOW_SALT_COUNT,
        )
