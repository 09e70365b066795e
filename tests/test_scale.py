"""Tests that plans balance skewed data and avoid unnecessary shuffles on unskewed data."""

import pytest
from pyspark.sql import functions as F

from stationlake.operators import daily, joins, skew, timeline, versions
from stationlake.plans import climate, lookups
from stationlake.plans.dataset import Dataset
from stationlake.schemas import READING_KEY
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples

NUM_ROWS = 60_000
NUM_TASKS = 16


@pytest.fixture(scope="module")
def cluster(spark):
    """Create a session with more shuffle partitions and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", NUM_TASKS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set(skew.MIN_HOT_KEY_ROWS_CONF, "10000")
    return session


def generate_skewed_readings(session, rows=NUM_ROWS, tower_seconds="id"):
    """Generate readings for many stations, with a third of the rows on the hot key TOWER."""
    return session.range(rows).selectExpr(
        "IF(id % 3 = 0, 'TOWER', 'S' || id % 499) AS station_id",
        f"timestamp_seconds(IF(id % 3 = 0, {tower_seconds}, id) * 100) AS date_time",
        "CAST(id % 3 AS double) AS air_temp",
        "timestamp_seconds(0) AS received_at",
    )


def largest_task(df) -> int:
    """Return the row count of the largest partition in the final stage."""
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .max()
    )


def test_hot_keys_require_large_row_count_and_share(cluster):
    assert skew.find_hot_keys(generate_skewed_readings(cluster), "station_id") == [
        "TOWER"
    ]
    assert (
        skew.find_hot_keys(generate_skewed_readings(cluster, rows=3000), "station_id")
        == []
    )
    uniform_df = cluster.range(1_000_000).selectExpr("id % 50 AS key")
    assert skew.find_hot_keys(uniform_df, "key") == []


def test_hot_key_is_distributed_across_partitions(cluster):
    current = versions.get_current_records(
        generate_skewed_readings(cluster), READING_KEY
    )
    assert current.count() == NUM_ROWS
    assert largest_task(current) < 2 * NUM_ROWS / NUM_TASKS


def test_hot_key_is_detected_from_precomputed_counts(cluster):
    readings = generate_skewed_readings(cluster)
    counts = skew.count_rows_by_key(readings, "station_id")
    assert skew.get_key_skew_from_counts(counts, "station_id") == (
        ["TOWER"],
        NUM_ROWS * 2 / 3,
    )
    assert (
        largest_task(versions.get_current_records(readings, READING_KEY, counts=counts))
        < 2 * NUM_ROWS / NUM_TASKS
    )


def test_duplicate_readings_are_partially_aggregated_before_shuffle(cluster):
    readings = generate_skewed_readings(cluster, tower_seconds="0")
    _, (hot_key_df, is_hot) = versions.iter_current_parts(readings, READING_KEY)
    assert is_hot and hot_key_df.count() == 1
    assert "partial_max_by" in get_physical_plan(hot_key_df).split("Exchange")[1]


def test_lookup_join_is_salted_when_too_large_to_broadcast(cluster):
    readings = generate_skewed_readings(cluster)
    names = readings.selectExpr("station_id", "lower(station_id) AS name").distinct()
    joined = joins.lookup_join(readings, names, ["station_id"], ["date_time"])
    assert "Broadcast" not in get_physical_plan(joined)
    assert joined.where("name = lower(station_id)").count() == NUM_ROWS
    assert largest_task(joined) < 2 * NUM_ROWS / NUM_TASKS


def test_fan_out_join_distributes_hot_key_across_partitions(spark):
    days = spark.range(0, 2000, 1, 1).selectExpr("id % 10 AS ghcn_id", "id AS obs_date")
    links = spark.range(300).selectExpr(
        "IF(id < 10, id, 0) AS ghcn_id", "id AS station_id"
    )
    joined = joins.fan_out_join(days, links, "ghcn_id", "obs_date")
    assert joined.count() == NUM_ROWS
    assert largest_task(joined) < NUM_ROWS / 4


def test_versions_are_deduplicated_before_joining_linked_stations(cluster, awkward_dir):
    plan = get_physical_plan(Dataset(cluster, awkward_dir).linked_days())
    assert plan.index("Join") < plan.index("lead(obs_date")


@pytest.mark.parametrize("step", [timeline.with_adjacent, timeline.with_running_totals])
def test_time_bucketing_reduces_skew_and_preserves_results(cluster, step):
    values = (
        ["air_temp"]
        if step is timeline.with_adjacent
        else {"total": F.col("air_temp") + 1}
    )
    readings = generate_skewed_readings(cluster, rows=15_000)
    bucketed, baseline = (
        step(readings, ["station_id"], "date_time", values, boundaries)
        for boundaries in (timeline.compute_time_boundaries(readings, "date_time"), ())
    )
    assert_same_rows(bucketed.select(baseline.columns), baseline)
    assert largest_task(bucketed) < largest_task(baseline) / 3


def test_time_bucketing_splits_subsecond_bursts(cluster):
    def add_row_numbers(readings, boundaries):
        counter = {"number": F.lit(1)}
        return timeline.with_running_totals(
            readings, ["station_id"], "date_time", counter, boundaries
        )

    burst = generate_skewed_readings(cluster, tower_seconds="id * 0.00000001")
    result = versions.transform_timelines(burst, add_row_numbers)
    assert result.agg(F.max("number")).first()[0] == NUM_ROWS / 3
    assert largest_task(result) < 2 * NUM_ROWS / NUM_TASKS


def test_daily_rollup_shuffles_readings_once_and_prunes_columns(cluster, awkward_dir):
    dataset = Dataset(cluster, awkward_dir)
    stations = cluster.createDataFrame(
        [("CUBA", "UTC")], ["station_id", "local_timezone"]
    )
    plan = get_physical_plan(
        daily.daily_rollup(dataset.table("synoptic_weather"), stations)
    )
    assert plan.count("Exchange") == len(["readings", "stations"])
    assert "wind_speed" not in plan and "Broadcast" not in plan


def test_unified_days_has_no_shuffle_after_full_outer_join(cluster, awkward_dir):
    plan = get_physical_plan(Dataset(cluster, awkward_dir).unified_days())
    assert plan.index("FullOuter") < plan.index("Exchange")


@pytest.mark.parametrize(
    "query",
    [
        climate.annual_climate_indices,
        climate.daily_normals,
        climate.daily_quality_flags,
        climate.daily_revisions,
        climate.heat_waves,
        climate.record_breaking_days,
        climate.station_inventory,
        climate.temperature_trends,
    ],
)
def test_per_station_statistics_use_one_shuffle(cluster, awkward_dir, query):
    assert get_physical_plan(query(cluster, awkward_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    "query", [lookups.fetch_subdaily, lookups.fetch_daily, climate.neighbor_check]
)
def test_queries_respect_broadcast_threshold(cluster, awkward_dir, query):
    assert "Broadcast" not in get_physical_plan(query(cluster, awkward_dir))


def test_intermediate_tables_use_configured_checkpoint_dir(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    duplicate_months = climate.copied_months(session, awkward_dir)
    assert collect_sorted_tuples(duplicate_months.select("group_size").distinct()) == [
        (3,)
    ]
    assert all(str(tmp_path) in file for file in duplicate_months.inputFiles())


def test_skew_join_salts_only_hot_keys(cluster):
    readings = generate_skewed_readings(cluster)
    names = readings.selectExpr("station_id", "lower(station_id) AS name").distinct()
    joined = joins.skew_join(readings, names, "station_id", ["date_time"])
    assert joined.where("name = lower(station_id)").count() == NUM_ROWS
    assert largest_task(joined) < NUM_ROWS / 6 and "TOWER" in get_physical_plan(joined)


def test_prefilter_prunes_rows_when_keys_exceed_broadcast_threshold(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "20000")
    df = spark.range(100_000)
    keys = spark.range(0, 100_000, 20)
    filtered = joins.prefilter(df, keys)
    assert keys.subtract(filtered).isEmpty() and filtered.count() < 8000


def test_fetch_subdaily_scans_once_and_does_not_shuffle_collected_arrays(
    cluster, awkward_dir
):
    plan = get_physical_plan(lookups.fetch_subdaily(cluster, awkward_dir))
    [scan] = [line for line in plan.splitlines() if "synoptic_weather.parquet" in line]
    assert "GreaterThanOrEqual(date_time" in scan
    assert plan.index("collect_list") < plan.index("Exchange")


def test_fetch_daily_filters_both_feeds_before_first_shuffle(
    spark, awkward_dir, setting
):
    setting("spark.sql.maxMetadataStringLength", "5000")
    plan = get_physical_plan(lookups.fetch_daily(spark, awkward_dir))
    for feed in ("synoptic_weather.parquet", "ghcnd_weather.parquet"):
        plan_prefix, plan_suffix = plan.split(feed)
        assert "LeftSemi" in plan_prefix.rsplit("Exchange", 1)[1]
        assert "GreaterThanOrEqual(" in plan_suffix.splitlines()[0]
