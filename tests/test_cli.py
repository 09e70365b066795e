"""Tests for the command-line interface."""

import pytest

from stationlake import cli
from tests import harbor
from tests.support import day, write_raw_file, collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads its Parquet output."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "rows")
        cli.main([*map(str, args), "--output", output_path], spark)
        return spark.read.parquet(output_path)

    return run_command


@pytest.fixture
def crosswalk(tmp_path):
    rows = [("station_id", "ghcn_id"), *harbor.CROSSWALK]
    write_raw_file(tmp_path, "crosswalk.csv", "\n".join(map(",".join, rows)))
    return "--crosswalk", tmp_path / "crosswalk.csv"


def test_establish_merge_refresh_and_fetch_end_to_end(
    run, raw_store, crosswalk, tmp_path
):
    root_args = ("--root", raw_store.root)
    assert run("establish", *root_args, *crosswalk).count() == 6

    batch_dir = tmp_path / "delivery"
    write_raw_file(
        batch_dir,
        "XA0002.csv",
        "STATION,DATE,TMAX\nXA0002,2024-08-01,295\n",
        "2025-03-01",
    )
    run("merge", *root_args, "ghcnd", batch_dir)
    changes_df = run("refresh", *root_args, *crosswalk, "--since", "2025-02-01")
    assert collect_sorted_tuples(changes_df, "station_id", "old_tmax", "tmax") == [
        ("MESA", 29.0, 29.5)
    ]

    result_df = run(
        "fetch",
        "daily",
        *root_args,
        "--stations",
        "mesa",
        "--dates",
        "2024-8-1",
        "--flat"
    )
    assert collect_sorted_tuples(result_df, "obs_date", "tmin", "tmax") == [
        (day("2024-08-01"), 29.0, 29.5)
    ]


def test_watch_and_quarantine_commands(run, raw_store):
    root_args = ("--root", raw_store.root)
    assert run("watch", *root_args, "synoptic").count() == 8
    assert collect_sorted_tuples(
        run("quarantine", *root_args), "file_name", "reason"
    ) == [("DOCK.csv", "bad_time")]


def test_unified_build_requires_crosswalk(run, raw_store):
    with pytest.raises(SystemExit, match="--crosswalk"):
        run("build", "--root", raw_store.root, "unified")


def test_query_command_prints_result(spark, awkward_dir, capsys):
    cli.main(["query", "validate_crosswalk", str(awkward_dir)], spark)
    assert "conflict" in capsys.readouterr().out
