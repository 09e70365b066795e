"""Tests for every named query on sample, edge-case and empty datasets."""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from stationlake.plans.catalog import named_queries
from stationlake.plans.sql import list_sql_queries
from tests.support import (
    assert_same_rows,
    run_reference_query,
    get_physical_plan,
    write_dataset,
)

QUERIES = named_queries()
LAYOUTS = tomllib.loads(Path(__file__).with_name("result_layouts.toml").read_text())


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, spark_at_scale, awkward_dir, tmp_path_factory):
    """Yield the dataset path and a future per selected query, run concurrently to save time."""
    if request.param == "sample":
        session, data_dir = spark, request.getfixturevalue("data_root") / "sf0.001"
    elif request.param == "awkward":
        session, data_dir = spark_at_scale, awkward_dir
    else:
        session, data_dir = spark, write_dataset(tmp_path_factory.mktemp("empty"))

    def run_query(name):
        result_df = QUERIES[name](session, str(data_dir))
        return get_physical_plan(result_df), result_df.schema, result_df.toArrow()

    tests = request.session.items
    selected_params = (
        test.callspec.params for test in tests if "runs" in test.fixturenames
    )
    query_names = [
        params["name"] for params in selected_params if params["runs"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_avoids_expensive_operators_and_matches_reference(name, runs):
    data_dir, futures = runs
    plan, _, result_table = futures[name].result()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    if name in list_sql_queries():
        assert_same_rows(result_table, run_reference_query(name, data_dir))


@pytest.mark.parametrize("name", LAYOUTS)
def test_result_has_expected_schema_and_unique_key(name, runs):
    _, schema, result_table = runs[1][name].result()
    assert (
        schema.simpleString()
        == StructType.fromDDL(LAYOUTS[name]["columns"]).simpleString()
    )
    if key_columns := LAYOUTS[name].get("key", "").replace(",", " ").split():
        assert (
            result_table.group_by(key_columns).aggregate([]).num_rows
            == result_table.num_rows
        )


@pytest.mark.parametrize(
    ("name", "stated", "columns"),
    [
        (
            "scan_synoptic_csv",
            "build_synoptic",
            ["station_id", "date_time", "wind_speed"],
        ),
        (
            "scan_ghcnd_csv",
            "standardize_ghcnd",
            ["ghcn_id", "obs_date", "latitude", "snow"],
        ),
        ("project_observations", "ingest_synoptic", ["station_id", "obs"]),
    ],
)
def test_intermediate_step_matches_downstream_reference(
    spark, awkward_dir, name, stated, columns
):
    result_df = QUERIES[name](spark, awkward_dir).select(columns)
    assert_same_rows(
        result_df, run_reference_query(stated, awkward_dir).select(columns)
    )


def test_preambles_cover_all_data_files_and_match_loaded_stations(spark, awkward_dir):
    columns = [
        "file_name",
        "station_id",
        "station_name",
        "state_code",
        "local_timezone",
    ]
    preambles_df = QUERIES["lowercase_columns"](spark, awkward_dir).select(columns)
    files_df = spark.createDataFrame(run_reference_query("list_raw_files", awkward_dir))
    data_files_df = files_df.filter("feed = 'synoptic' AND is_data_file")
    assert_same_rows(
        preambles_df.select("file_name"), data_files_df.select("file_name")
    )
    loaded_stations = run_reference_query("project_stations", awkward_dir).select(
        columns
    )
    assert_same_rows(preambles_df.filter("station_id IS NOT NULL"), loaded_stations)


def test_every_reference_query_has_named_query():
    assert set(list_sql_queries()) <= set(QUERIES)


def test_every_reference_query_returns_rows_on_edge_case_dataset(awkward_dir):
    assert [
        name
        for name in list_sql_queries()
        if not run_reference_query(name, awkward_dir).num_rows
    ] == []
