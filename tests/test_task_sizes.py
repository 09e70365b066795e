"""Test that task sizes stay bounded as tables grow and that queries avoid unnecessary shuffles."""

import random
from collections import namedtuple

import pytest
from pyspark.sql import functions as F
from stationlake.models import kriging
from stationlake.operators import skew, summaries
from stationlake.operators.extremes import find_heat_waves
from stationlake.plans import climate, live, loading, lookups, subdaily
from stationlake.plans.dataset import Dataset
from stationlake.schemas import DAY_KEY
from stationlake.session import use_sortable_splits
from stationlake.sources import audit, raw_folder
from stationlake.sources.table import KeyedTable
from tests.support import (
    at,
    day,
    get_physical_plan,
    table,
    collect_sorted_tuples,
    write_dataset,
)

NUM_STATIONS = 400
NUM_ROWS = 60_000
ROWS_PER_TASK = 2000

Work = namedtuple(
    "Work", "shuffled_rows largest_task read_rows tasks shuffled_bytes read_bytes"
)


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session with far too few shuffle partitions for its rows-per-task target."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(skew.ROWS_PER_TASK_CONF, ROWS_PER_TASK)
    return session


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory) -> str:
    """Write a synthetic dataset with 150 readings and 150 daily records per station."""
    data_dir = tmp_path_factory.mktemp("network")
    rows_df = spark.range(0, NUM_ROWS, 1, 2)
    stations_df = spark.range(0, NUM_STATIONS, 1, 1)
    station_id = f"'S' || id % {NUM_STATIONS} station_id"
    ghcn_id = f"'G' || id % {NUM_STATIONS} ghcn_id"
    time_step = f"int(id div {NUM_STATIONS})"
    received_at = "timestamp_seconds(90000) received_at"

    def build_numeric_exprs(*names):
        return [f"double(id % 37) {name}" for name in names]

    measure_exprs = build_numeric_exprs(
        "air_temp", "precip_increment", "relative_humidity", "wind_speed"
    )
    element_exprs = build_numeric_exprs("tmin", "tmax", "precip")
    coord_exprs = build_numeric_exprs("latitude", "longitude")
    tables = {
        "synoptic_weather": rows_df.selectExpr(
            station_id,
            f"timestamp_seconds({time_step} * 600) date_time",
            *measure_exprs,
            received_at,
        ),
        "ghcnd_weather": rows_df.selectExpr(
            ghcn_id,
            f"date_from_unix_date({time_step}) obs_date",
            *element_exprs,
            received_at,
        ),
        "synoptic_meta": stations_df.selectExpr(
            station_id, "'Z' || id % 50 state_code", "'UTC' local_timezone", received_at
        ),
        "ghcnd_meta": stations_df.selectExpr(ghcn_id, *coord_exprs, received_at),
        "synoptic_files": spark.range(1).selectExpr(
            "'S1.csv' file_name",
            r"'Station_ID,Date_Time,air_temp\nunits\nS1,1970-01-01T00:00:00Z,5' file_text",
            received_at,
        ),
        "crosswalk": stations_df.selectExpr(station_id, ghcn_id),
        "fetch_requests": stations_df.selectExpr(
            "id request_id",
            "array('S' || id) station_ids",
            "array('1970-01-02') date_range",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def redelivered(spark, network, tmp_path_factory) -> str:
    """Write the network's daily records, skewed by 1,000 redeliveries of one station with rising tmax."""
    data_dir = tmp_path_factory.mktemp("redelivered")
    daily_df = spark.read.parquet(f"{network}/ghcnd_weather.parquet")
    redelivered_df = daily_df.filter("ghcn_id = 'G7'").crossJoin(spark.range(1, 1001))
    redelivered_df = redelivered_df.withColumns(
        {
            "tmax": F.expr("tmax + id"),
            "received_at": F.expr("timestamp_seconds(90000 + id)"),
        }
    )
    daily_df.unionByName(redelivered_df.drop("id")).write.parquet(
        f"{data_dir}/ghcnd_weather.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corrected(spark, network, tmp_path_factory) -> str:
    """Write the network's readings and stations, with a late-arriving correction to one reading."""
    readings, stations = (
        spark.read.parquet(f"{network}/{name}.parquet").toArrow().to_pylist()
        for name in ("synoptic_weather", "synoptic_meta")
    )
    readings.append(readings[0] | {"air_temp": 50.0, "received_at": at("2025-02-01")})
    data_dir = tmp_path_factory.mktemp("corrected")
    return str(
        write_dataset(data_dir, synoptic_weather=readings, synoptic_meta=stations)
    )


def measure_action(session, action) -> Work:
    """Run an action and return its shuffle and input totals, task count and max shuffle rows per task."""
    context = session.sparkContext._jsc.sc()
    jvm = session.sparkContext._jvm

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = session.sparkContext._gateway.new_array(jvm.double, 0)
        stage_iter = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stage_iter.hasNext():
            yield stage_iter.next()

    session.range(1).collect()
    baseline_stage_id = next(iter_stages()).stageId()
    action()
    shuffled_rows = max_task_rows = read_rows = num_tasks = shuffled_bytes = (
        read_bytes
    ) = 0
    for stage in iter_stages():
        if stage.stageId() <= baseline_stage_id:
            break
        shuffled_rows += stage.shuffleWriteRecords()
        read_rows += stage.inputRecords()
        num_tasks += stage.numCompleteTasks()
        shuffled_bytes += stage.shuffleWriteBytes()
        read_bytes += stage.inputBytes()
        task_iter = (
            context.statusStore()
            .taskList(stage.stageId(), stage.attemptId(), NUM_ROWS)
            .iterator()
        )
        while task_iter.hasNext():
            if (metrics := task_iter.next().taskMetrics()).isDefined():
                max_task_rows = max(
                    max_task_rows, metrics.get().shuffleReadMetrics().recordsRead()
                )
    return Work(
        shuffled_rows, max_task_rows, read_rows, num_tasks, shuffled_bytes, read_bytes
    )


def measure_query(session, query, data_dir) -> Work:
    return measure_action(
        session,
        lambda: query(session, data_dir).write.save(format="noop", mode="append"),
    )


def test_split_size_is_restored_when_last_context_exits(spark):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_conf = session.conf.getAll
    first_context = use_sortable_splits(session)
    second_context = use_sortable_splits(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(conf_key) == str(8 << 20)
    assert session.conf.getAll == original_conf


def test_stream_unify_daily_bounds_task_size(cramped, network):
    metrics = measure_query(cramped, live.stream_unify_daily, network)
    assert 0 < metrics.largest_task < 3 * ROWS_PER_TASK


def test_upsert_synoptic_readings_bounds_task_size(cramped, network):
    metrics = measure_query(cramped, loading.upsert_synoptic_readings, network)
    assert 0 < metrics.largest_task < 3 * ROWS_PER_TASK


def test_record_breaking_days_bounds_task_size(cramped, network):
    metrics = measure_query(cramped, climate.record_breaking_days, network)
    assert 0 < metrics.largest_task < 3 * ROWS_PER_TASK


def test_kriging_does_not_shuffle_highs_per_grid_node(cramped):
    num_months = 240
    daily_df = cramped.range(num_months).selectExpr(
        "'G1' ghcn_id", "add_months(DATE'2000-01-01', int(id)) obs_date", "20D tmax"
    )
    station_df = cramped.sql(
        "SELECT 'G1' ghcn_id, 45.1D latitude, 7.1D longitude, 0D elevation"
    )
    rows = []
    metrics = measure_action(
        cramped,
        lambda: rows.extend(kriging.kriged_highs(daily_df, station_df).collect()),
    )
    assert len(rows) == num_months * len({(row.grid_lat, row.grid_lon) for row in rows})
    assert {round(row.tmax, 9) for row in rows} == {20}
    assert metrics.shuffled_rows < len(rows) / 2


def test_stream_latest_conditions_bounds_task_size(cramped, network):
    metrics = measure_query(cramped, live.stream_latest_conditions, network)
    assert 0 < metrics.largest_task < 3 * ROWS_PER_TASK


def test_heat_waves_bounds_task_size(cramped, network):
    metrics = measure_query(cramped, climate.heat_waves, network)
    assert 0 < metrics.largest_task < 3 * ROWS_PER_TASK


def test_hourly_interpolation_bounds_task_size(cramped, network):
    metrics = measure_query(cramped, subdaily.hourly_interpolation, network)
    assert 0 < metrics.largest_task < 3 * ROWS_PER_TASK


def test_upserts_are_resolved_without_sort_in_scan_stage(cramped, network, tmp_path):
    daily_df = cramped.read.parquet(f"{network}/ghcnd_weather.parquet")
    keyed_table = KeyedTable(cramped, tmp_path / "days", DAY_KEY, DAY_KEY)
    keyed_table.upsert(daily_df)
    keyed_table.upsert(daily_df.withColumn("tmax", F.lit(50.0)))
    assert "Sort" not in get_physical_plan(keyed_table.read()).rsplit("Exchange", 1)[1]
    assert collect_sorted_tuples(keyed_table.read().groupBy("tmax").count()) == [
        (50, NUM_ROWS)
    ]


def test_rank_state_extremes_bounds_task_size(cramped, network):
    def rank_extremes(session, data_dir):
        daily_df = session.read.parquet(f"{data_dir}/ghcnd_weather.parquet")
        daily_df = daily_df.withColumn("station_id", F.translate("ghcn_id", "G", "S"))
        stations_df = session.read.parquet(f"{data_dir}/synoptic_meta.parquet")
        return summaries.rank_state_extremes(daily_df, stations_df)

    assert (
        0 < measure_query(cramped, rank_extremes, network).largest_task < ROWS_PER_TASK
    )


def test_unpack_bounds_arrow_batch_size(spark, tmp_path, monkeypatch):
    archive_df = spark.range(0, 40, 1, 1).selectExpr(
        "id || '.csv' file_name",
        "timestamp_seconds(0) received_at",
        "space(500000) file_text",
    )
    original_map_in_arrow = type(archive_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 5 << 20:
            raise MemoryError(f"A batch of {batch.nbytes} bytes.")
        return batch

    def map_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(archive_df), "mapInArrow", map_with_size_check)
    raw_folder.unpack(archive_df, str(tmp_path / "raw"))
    assert [file.stat().st_size for file in (tmp_path / "raw").iterdir()] == [
        500_000
    ] * 40


def test_local_time_lookup_shuffles_only_requested_readings(cramped, network):
    metrics = measure_query(cramped, lookups.fetch_station_local_time, network)
    assert 6 * NUM_STATIONS <= metrics.shuffled_rows < NUM_ROWS / 4


def test_stream_daily_rollup_bounds_task_size(cramped, network):
    metrics = measure_query(cramped, live.stream_daily_rollup, network)
    assert 0 < metrics.largest_task < 3 * ROWS_PER_TASK


def test_stream_deduplication_bounds_task_size(cramped, network):
    metrics = measure_query(cramped, live.stream_late_readings, network)
    assert 0 < metrics.largest_task < 3 * ROWS_PER_TASK


def test_record_breaking_days_bounds_task_size_with_hot_key(cramped, redelivered):
    metrics = measure_query(cramped, climate.record_breaking_days, redelivered)
    assert 0 < metrics.largest_task < 3 * ROWS_PER_TASK
    assert metrics.shuffled_rows < 1.1 * NUM_ROWS


def test_deduplication_keeps_latest_version_of_hot_key(cramped, network, redelivered):
    latest_tmax = F.expr("IF(ghcn_id = 'G7', tmax + 1000, tmax)")
    expected_df = cramped.read.parquet(f"{network}/ghcnd_weather.parquet").withColumn(
        "tmax", latest_tmax
    )
    actual_df = Dataset(cramped, redelivered).days()
    assert collect_sorted_tuples(
        actual_df, *DAY_KEY, "tmin", "tmax"
    ) == collect_sorted_tuples(expected_df, *DAY_KEY, "tmin", "tmax")


@pytest.mark.parametrize(
    ("name", "measure"), [("ghcnd_weather", "tmax"), ("synoptic_weather", "air_temp")]
)
def test_observations_are_scanned_in_small_splits(spark, tmp_path, name, measure):
    random_df = spark.range(0, 3_000_000, 1, 6).select(F.rand(0).alias(measure))
    random_df.write.parquet(f"{tmp_path}/{name}.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    original_conf = session.conf.getAll
    df = Dataset(session, tmp_path).table(name).select(measure)
    partition_sizes = [
        count
        for _, count in collect_sorted_tuples(
            df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 3_000_000 and max(partition_sizes) <= 1_000_000
    assert "Union" not in get_physical_plan(
        df
    ) and "received_at" not in get_physical_plan(df)
    assert df.sparkSession is session and session.conf.getAll == original_conf


def test_heat_waves_bounds_task_size_with_hot_key(cramped, redelivered):
    metrics = measure_query(cramped, climate.heat_waves, redelivered)
    assert 0 < metrics.largest_task < 3 * ROWS_PER_TASK


def test_heat_waves_reuses_deduplication_sort(cramped, network):
    plan = get_physical_plan(climate.heat_waves(cramped, network))
    assert plan.count("Sort [") == len(["versions", "hot days"])


@pytest.mark.parametrize(
    ("count", "percent", "threshold"),
    [(100, 0, 1), (100, 55, 55), (370, 90, 333), (371, 90, 334)],
)
def test_heat_wave_threshold_is_exact_nearest_rank_percentile(
    spark, count, percent, threshold
):
    daily_df = spark.range(1, count + 1).selectExpr(
        "'G1' ghcn_id", "date_from_unix_date(int(id)) obs_date", "double(id) tmax"
    )
    heat_waves_df = find_heat_waves(daily_df, percent, min_values=count)
    assert collect_sorted_tuples(heat_waves_df, "threshold", "day_count") == [
        (threshold, count - threshold)
    ]


def test_hourly_interpolation_splits_hot_key_with_small_row_share(
    spark, network, tmp_path
):
    readings_df = spark.read.parquet(f"{network}/synoptic_weather.parquet")
    hot_key_df = spark.range(0, NUM_ROWS // 5, 1, 1).selectExpr(
        "'TOWER' station_id",
        "timestamp_seconds(id * 7) date_time",
        "id * 7 / 3600 air_temp",
        "timestamp_seconds(90000) received_at",
    )
    readings_df = readings_df.select(hot_key_df.columns).union(hot_key_df)
    readings_df.write.parquet(f"{tmp_path}/synoptic_weather.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(skew.ROWS_PER_TASK_CONF, ROWS_PER_TASK)
    session.conf.set(skew.MIN_HOT_KEY_ROWS_CONF, ROWS_PER_TASK)
    metrics = measure_query(session, subdaily.hourly_interpolation, tmp_path)
    assert 0 < metrics.largest_task < 0.6 * hot_key_df.count()
    hourly_df = subdaily.hourly_interpolation(session, tmp_path).filter(
        "station_id = 'TOWER'"
    )
    assert [row[2] for row in collect_sorted_tuples(hourly_df)] == pytest.approx(
        list(range(24))
    )


def test_build_and_refresh_share_one_planning_scan(cramped, corrected):
    metrics = measure_query(cramped, loading.refresh_unified_daily, corrected)
    assert metrics.read_rows // NUM_ROWS == len(
        ["spans", "build", "arrivals", "touched days"]
    )
    assert 0 < metrics.largest_task < 3 * ROWS_PER_TASK


def test_file_inventory_reads_contents_once_without_shuffling_them(
    spark_at_scale, tmp_path
):
    # Use random data so that compression cannot hide a shuffle of the file contents.
    texts = [random.Random(seed).randbytes(100_000).hex() for seed in range(20)]
    archive_rows = [
        {"file_name": f"{n}.csv", "file_text": text} for n, text in enumerate(texts)
    ]
    raw_dir = str(tmp_path / "raw")
    total_bytes = sum(map(len, texts))
    raw_folder.unpack(table(spark_at_scale, "ghcnd_files", archive_rows), raw_dir)
    listing_df = raw_folder.list_files(spark_at_scale, raw_dir)
    files_df = raw_folder.read_data_files(spark_at_scale, raw_dir)
    metrics = measure_action(
        spark_at_scale,
        lambda: audit.build_file_inventory(listing_df, files_df).collect(),
    )
    assert metrics.shuffled_bytes < total_bytes / 100
    assert total_bytes <= metrics.read_bytes < 1.5 * total_bytes
