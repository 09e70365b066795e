"""Watch a store's raw folders and ingest each new file exactly once.

The stream carries file names, not contents. The tables track which files are loaded, so a watcher
can run after or between build, extend and compaction jobs.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

from stationlake.jobs.extend import add_ghcnd_files, add_synoptic_files
from stationlake.schemas import DAY_KEY, LINE_ORDER, RAW_FILES_SCHEMA
from stationlake.sources import ghcnd, raw_folder, synoptic
from stationlake.sources.table import KeyedTable
from stationlake.store import Store
from stationlake.streaming.job import StreamJob


class _FileLoader(StreamJob):
    def __init__(self, store: Store, feed: str, raw_path: str):
        super().__init__(store.spark, f"{store.root}/streams/{feed}")
        self.store = store
        self.raw = raw_path

    def new_files(self, files_per_batch: int | None = None) -> DataFrame:
        """Return this job's input stream. Files modified in place are not reprocessed."""
        return raw_folder.watch_file_names(self.spark, self.raw, files_per_batch)

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Load all pending files, including hidden files that the streaming source skips."""
        self.start(source).awaitTermination()
        if (
            hidden_files := raw_folder.list_hidden_file_names(self.spark, self.raw)
        ) is not None:
            self.process(hidden_files, batch_id=-1)
        return self.result()

    def watch(self, poll_interval_seconds: float) -> None:
        """Poll for new files indefinitely, since Spark's trigger does not fire for hidden files."""
        while True:
            self.catch_up(self.new_files())
            time.sleep(poll_interval_seconds)

    def _no_files(self) -> DataFrame:
        return self.spark.createDataFrame([], RAW_FILES_SCHEMA)


class SynopticLoader(_FileLoader):
    """Appends the readings and the station row of each new sub-daily file to the store."""

    def __init__(self, store: Store):
        super().__init__(store, "synoptic", store.raw_synoptic)
        self.readings = store.synoptic_weather
        self.stations = store.synoptic_meta

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        add_synoptic_files(self.store, batch_df)

    def result(self) -> DataFrame:
        if not self.readings.exists():
            return synoptic.readings(self._no_files())
        return self.readings.read()


class GhcndLoader(_FileLoader):
    """Upserts the records of each new daily file, so that a new download updates existing rows.

    The most recently received file takes precedence, regardless of the order of discovery.
    """

    def __init__(self, store: Store):
        super().__init__(store, "ghcnd", store.raw_ghcnd)
        self.days = KeyedTable(
            store.spark, store.ghcnd_weather.path, DAY_KEY, DAY_KEY, LINE_ORDER
        )
        self.stations = store.ghcnd_meta

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        add_ghcnd_files(self.store, batch_df, self.days)

    def result(self) -> DataFrame:
        if not self.days.exists():
            return ghcnd.days(ghcnd.parse_standard_lines(self._no_files()))
        return self.store.ghcnd_weather.read()
