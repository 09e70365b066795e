"""Tests that streaming jobs match batch results despite out-of-order data and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stationlake import Store
from stationlake.plans.dataset import Dataset
from stationlake.sources import raw_folder
from stationlake.sources.filesystem import Folder
from stationlake.streaming.daily import DailyRollup, UnifiedDaily
from stationlake.streaming.files import GhcndLoader, SynopticLoader
from stationlake.streaming.job import StreamJob
from stationlake.streaming.monitoring import (
    LateReadingRouter,
    LatestConditions,
    StationOutages,
)
from stationlake.streaming.rain import HeavyRainAlerts, RainEvents
from stationlake.streaming.requests import RequestProcessor
from tests.support import (
    assert_same_rows,
    at,
    run_reference_query,
    write_raw_file,
    table,
    collect_sorted_tuples,
)

NUM_BATCHES = 3

# Maps each query name to (job class, static input readers, streaming source tables).
JOBS = {
    "stream_daily_rollup": (
        DailyRollup,
        [Dataset.synoptic_stations],
        ["synoptic_weather"],
    ),
    "stream_unify_daily": (
        UnifiedDaily,
        [Dataset.synoptic_stations, Dataset.links],
        ["synoptic_weather", "ghcnd_weather"],
    ),
    "stream_latest_conditions": (LatestConditions, [], ["synoptic_weather"]),
    "stream_late_readings": (LateReadingRouter, [], ["synoptic_weather"]),
    "stream_station_outages": (StationOutages, [], ["synoptic_weather"]),
    "stream_rain_events": (RainEvents, [], ["synoptic_weather"]),
    "stream_heavy_rain_alerts": (
        HeavyRainAlerts,
        [Dataset.synoptic_stations],
        ["synoptic_weather"],
    ),
    "stream_fetch_requests": (
        RequestProcessor,
        [lambda dataset: dataset.table("synoptic_weather")],
        ["fetch_requests"],
    ),
}


def get_input_batch(data_dir, table_name, batch_index):
    """Return one batch from a seeded random split of the table."""
    rows = pq.read_table(data_dir / f"{table_name}.parquet")
    shuffled_indices = random.Random(3).sample(range(rows.num_rows), rows.num_rows)
    return rows.take(shuffled_indices[batch_index::NUM_BATCHES])


def fail_after_first_write(monkeypatch, run_job):
    """Run the job and inject a failure right after the micro-batch's first table commit."""
    original_publish = Folder.publish_text
    first_call = iter([True])

    def publish_once_then_fail(folder, name, text):
        if next(first_call, False):
            original_publish(folder, name, text)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Folder, "publish_text", publish_once_then_fail)
        run_job()


@pytest.mark.parametrize("name", JOBS)
def test_row_streams_handle_out_of_order_data_and_restarts(
    name, spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(StreamJob, "compact_every", 2)
    job_type, static_inputs, source_tables = JOBS[name]
    static_dataset = Dataset(spark, awkward_dir)
    stream_dataset = Dataset(spark, tmp_path)

    def run_job():
        job = job_type(
            spark, tmp_path / "job", *(read(static_dataset) for read in static_inputs)
        )
        streams = [stream_dataset.stream(table_name) for table_name in source_tables]
        return job.catch_up(
            job.both_feeds(*streams) if len(streams) > 1 else streams[0]
        )

    for batch_index in range(NUM_BATCHES):
        for table_name in source_tables:
            folder = tmp_path / f"{table_name}.parquet"
            folder.mkdir(exist_ok=True)
            pq.write_table(
                get_input_batch(awkward_dir, table_name, batch_index),
                folder / f"{batch_index}.parquet",
            )
        if batch_index == 1:
            fail_after_first_write(monkeypatch, run_job)
        run_job()
    assert_same_rows(run_job(), run_reference_query(name, awkward_dir))


@pytest.mark.parametrize(
    ("feed", "loader_type", "station_query"),
    [
        ("synoptic", SynopticLoader, "project_stations"),
        ("ghcnd", GhcndLoader, "distinct_stations"),
    ],
)
def test_file_streams_handle_out_of_order_data_and_restarts(
    feed, loader_type, station_query, spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(StreamJob, "compact_every", 2)

    def run_job():
        loader = loader_type(Store(spark, tmp_path))
        return loader.catch_up(loader.new_files()), loader.stations.read()

    for batch_index in range(NUM_BATCHES):
        files = spark.createDataFrame(
            get_input_batch(awkward_dir, f"{feed}_files", batch_index)
        )
        raw_folder.unpack(files, str(tmp_path / "raw" / feed))
        if batch_index == 1:
            fail_after_first_write(monkeypatch, run_job)
        run_job()

    output_paths = set(tmp_path.glob("processed/**/*"))
    for result, query_name in zip(
        run_job(), (f"ingest_new_{feed}_files", station_query)
    ):
        expected = run_reference_query(query_name, awkward_dir)
        assert_same_rows(result.select(expected.column_names), expected)
    assert set(tmp_path.glob("processed/**/*")) == output_paths


def test_late_file_is_loaded_without_overwriting_newer_records(raw_store):
    loader = GhcndLoader(raw_store)
    loader.catch_up(loader.new_files())
    csv_text = "STATION,DATE,TMAX\nXA0003,2024-08-01,1\nXA0003,2024-07-01,2\n"
    write_raw_file(raw_store.raw_ghcnd, "found.csv", csv_text, received="2024-08-02")
    days = loader.catch_up(loader.new_files()).filter("ghcn_id = 'XA0003'")
    assert collect_sorted_tuples(days, "tmax", "file_name") == [
        (0.2, "found.csv"),
        (30.0, "XA0003.csv"),
    ]


def test_stream_loads_very_wide_file_without_data_loss(raw_store):
    extra_columns = ",".join(f"c{i:04d}" for i in range(2100))
    header = f"Station_ID,Date_Time,{extra_columns}\nunits\n"
    write_raw_file(raw_store.raw_synoptic, "bare.csv", header)
    loader = SynopticLoader(raw_store)
    assert "c0000" not in loader.catch_up(loader.new_files()).columns
    write_raw_file(
        raw_store.raw_synoptic,
        "wide.csv",
        header + "W,2024-01-01T00:00:00Z" + ",7" * 2100,
    )
    [row] = loader.catch_up(loader.new_files()).filter("station_id = 'W'").collect()
    assert list(row).count(7.0) + len(row.other_fields) == 2100
    assert row.other_fields[-1] == ("c2099", "7")


def feed(job, batch_id, measure, values_by_hour):
    """Process one station's readings as a micro-batch and return the job's result.

    `received_at` increases with `batch_id`, so later batches supersede earlier versions.
    """
    rows = [
        {
            "station_id": "A",
            "date_time": at("2024-10-01", hours=hour),
            measure: value,
            "received_at": at("2024-11-01", days=batch_id),
        }
        for hour, value in values_by_hour.items()
    ]
    job.process(table(job.spark, "synoptic_weather", rows), batch_id)
    return job.result()


def test_retracted_value_falls_back_to_previous_reading(spark, tmp_path):
    job = LatestConditions(spark, tmp_path)
    assert collect_sorted_tuples(
        feed(job, 0, "air_temp", {1: 5.0, 50: 6.0}), "air_temp"
    ) == [(6.0,)]
    assert collect_sorted_tuples(
        feed(job, 1, "air_temp", {0: 4.0, 50: None}), "air_temp"
    ) == [(5.0,)]


def test_late_reading_merges_rain_events_and_correction_splits_them(spark, tmp_path):
    job = RainEvents(spark, tmp_path)
    measure = "precip_increment"
    assert collect_sorted_tuples(
        feed(job, 0, measure, {20: 1.0, 26: 2.0}), "total_precip"
    ) == [(1,), (2,)]
    assert collect_sorted_tuples(feed(job, 1, measure, {23: 4.0}), "total_precip") == [
        (7,)
    ]
    assert collect_sorted_tuples(
        feed(job, 2, measure, {20: 0.0, 23: None}), "total_precip"
    ) == [(2,)]


def test_correction_retracts_alerts_across_day_boundary(spark, tmp_path):
    job = HeavyRainAlerts(spark, tmp_path, table(spark, "synoptic_meta", []))
    alerts = feed(job, 0, "precip_increment", {23: 10.0, 24: 10.0})
    assert [
        start.hour for (start,) in collect_sorted_tuples(alerts, "window_start")
    ] == [22, 23]
    assert feed(job, 1, "precip_increment", {24: 0.0}).isEmpty()


def test_late_reading_splits_outage(spark, tmp_path):
    job = StationOutages(spark, tmp_path)
    assert collect_sorted_tuples(
        feed(job, 0, "air_temp", {0: 1.0, 40: 1.0}), "outage_hours"
    ) == [(40,)]
    assert collect_sorted_tuples(
        feed(job, 1, "air_temp", {13: 1.0, 25: 1.0}), "outage_hours"
    ) == [(13,), (15,)]


def test_new_day_does_not_read_stored_end_of_day_state(spark, tmp_path, monkeypatch):
    job = LatestConditions(spark, tmp_path)
    feed(job, 0, "air_temp", {1: 5.0, 50: 6.0})
    monkeypatch.setattr(job.day_ends, "read", None)
    assert collect_sorted_tuples(
        feed(job, 1, "air_temp", {50: 6.5, 30: 1.0}), "air_temp"
    ) == [(6.5,)]


def test_new_rain_does_not_rewrite_unaffected_events(spark, tmp_path):
    job = RainEvents(spark, tmp_path)
    feed(job, 0, "precip_increment", {1: 1.0, 95: 2.0})
    assert collect_sorted_tuples(
        feed(job, 1, "precip_increment", {97: 4.0}), "total_precip"
    ) == [(1,), (6,)]
    commit_df = spark.read.parquet(f"{job.events.path}/commit=000000002")
    assert collect_sorted_tuples(commit_df, "total_precip", "withdrawn") == [
        (None, True),
        (6, False),
    ]
