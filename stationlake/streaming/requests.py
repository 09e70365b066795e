"""Streaming job that serves lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.fetch import answer_as_of
from stationlake.operators.requests import get_requested_station_ids
from stationlake.sources.table import Table
from stationlake.streaming.job import StreamJob

# Up to this many station IDs per batch are pushed down as an IN filter to skip other stations.
_MAX_LISTED_IDS = 500


class RequestProcessor(StreamJob):
    """Answers each request once, using the readings received as of the request time.

    Requests are stored alongside the answers so that any answer can be reproduced later.
    """

    def __init__(self, spark: SparkSession, folder: str, reading_versions: DataFrame):
        super().__init__(spark, folder)
        self.reading_versions = reading_versions
        self.requests = Table(spark, f"{self.folder}/requests")
        self.answers = Table(spark, f"{self.folder}/answers")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        requests = self.requests.append(batch, batch_id)
        versions = self.reading_versions
        station_ids = [
            station_id
            for (station_id,) in get_requested_station_ids(requests).take(
                _MAX_LISTED_IDS + 1
            )
        ]
        if len(station_ids) <= _MAX_LISTED_IDS:
            versions = versions.filter(versions["station_id"].isin(station_ids))
        self.answers.append(answer_as_of(requests, versions), batch_id)

    def result(self) -> DataFrame:
        return self.answers.read()
