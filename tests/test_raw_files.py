"""Tests for raw file ingestion and the GHCNd and Synoptic file formats."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

import stationlake
from stationlake.operators.daily import daily_rollup
from stationlake.plans import loading
from stationlake.sources import audit, ghcnd, raw_folder, synoptic
from tests import harbor
from tests.support import (
    at,
    day,
    write_raw_file,
    collect_records,
    table,
    collect_sorted_tuples,
    write_dataset,
)


def test_archive_round_trips_through_raw_folder(spark, tmp_path):
    names = ["a b.csv", "50% [x] {y} *.csv", "Åre.csv", "_a.csv", ".b.csv", "10:30.csv"]
    received_at = at("2020-05-01T01:02:03.456789")
    rows = [
        {
            "file_name": name,
            "file_text": f"\ufeff{name}\r\n",
            "received_at": received_at,
        }
        for name in names
    ]
    archive = table(spark, "ghcnd_files", rows)
    folder = str(tmp_path / "raw data")
    raw_folder.unpack(archive, folder)
    assert collect_sorted_tuples(
        raw_folder.read_data_files(spark, folder), *archive.columns
    ) == collect_sorted_tuples(archive)


def test_unpack_is_idempotent_and_never_overwrites(spark, tmp_path):
    def unpack(text):
        archive = table(
            spark, "ghcnd_files", [{"file_name": "a.csv", "file_text": text}]
        )
        raw_folder.unpack(archive, str(tmp_path / "raw"))

    unpack("first")
    unpack("first")
    with pytest.raises(PythonException, match="other content"):
        unpack("second")
    assert (tmp_path / "raw" / "a.csv").read_text() == "first"


@pytest.mark.parametrize("name", ["../outside.csv", "/outside.csv"])
def test_unpack_rejects_path_traversal(spark, tmp_path, name):
    archive = table(spark, "ghcnd_files", [{"file_name": name, "file_text": "x"}])
    with pytest.raises(PythonException, match="not a path within"):
        raw_folder.unpack(archive, str(tmp_path / "raw"))
    assert not (tmp_path / "outside.csv").exists()


def test_all_files_are_listed_but_only_data_files_are_read(spark, tmp_path):
    sizes = {"a.csv": 1, "b.CSV": 2, "c.csv.bak": 3, "empty.csv": 0, "old.csv/d.csv": 4}
    for name, size in sizes.items():
        write_raw_file(tmp_path, name, "x" * size, received="2024-06-01")
    listing = raw_folder.list_files(spark, str(tmp_path))
    assert dict(collect_sorted_tuples(listing, "file_name", "size_bytes")) == sizes
    files = raw_folder.read_data_files(spark, str(tmp_path))
    assert collect_sorted_tuples(files) == [("a.csv", at("2024-06-01"), "x")]


def test_each_file_is_parsed_with_its_own_header(raw_store):
    files = raw_folder.read_data_files(raw_store.spark, raw_store.raw_ghcnd)
    lines = ghcnd.parse_standard_lines(files, ghcnd.find_extra_elements(files))
    assert collect_sorted_tuples(
        lines, "ghcn_id", "obs_date", "tmin", "tmax", "precip", "snwd"
    ) == [
        ("XA0001", day("2024-08-01"), None, 25.0, 0.5, None),
        ("XA0001", day("2024-08-03"), 18.0, 24.0, 0.0, None),
        ("XA0003", day("2024-08-01"), 17.0, 30.0, None, 25.0),
        ("XA0004", day("2024-08-01"), None, None, 1.2, None),
    ]


def test_nested_readings_have_typed_attributes_and_extra_measures(raw_store):
    files = raw_folder.read_data_files(raw_store.spark, raw_store.raw_synoptic)
    nested = synoptic.read_nested_readings(files, synoptic.extra_measures(files))
    (mesa,) = collect_records(nested.filter("file_name = 'MESA.csv'"))
    assert (mesa["state_code"], mesa["latitude"], mesa["elevation_ft"]) == (
        "CA",
        32.81,
        13,
    )
    assert [(row["air_temp"], row["pressure"]) for row in mesa["obs"]] == [
        (29.0, 1013.2)
    ]


def test_extra_columns_are_suffixed_on_name_collision(spark, tmp_path):
    header = "Station_ID,Date_Time,AIR_TEMP,air_temp,file_name,obs_year"
    write_raw_file(
        tmp_path, "a.csv", f"{header}\nunits\nA,2024-01-01T00:00:00Z,1,2,3,4\n"
    )
    files = raw_folder.read_data_files(spark, str(tmp_path))
    readings = synoptic.readings(files, synoptic.extra_measures(files))
    columns = ("AIR_TEMP_", "air_temp", "file_name_", "obs_year_", "file_name")
    assert collect_sorted_tuples(readings, *columns) == [(1, 2, 3, 4, "a.csv")]


def test_raw_scan_preserves_source_column_names_and_units(raw_store):
    files = raw_folder.read_data_files(raw_store.spark, raw_store.raw_ghcnd)
    lines = audit.scan_raw_columns(files, ghcnd.LAYOUT).filter("ghcn_id = 'XA0001'")
    assert collect_sorted_tuples(lines, "NAME", "TMIN", "TMAX", "SNWD") == [
        ("HARBOR, CA XA", -9999, 250, None),
        ("HARBOR, CA XA", 180, 240, None),
    ]


def test_every_data_line_is_either_loaded_or_rejected(raw_store):
    files = raw_folder.read_data_files(raw_store.spark, raw_store.raw_synoptic)
    line_key = ("file_name", "line_number")
    loaded = collect_sorted_tuples(
        audit.scan_raw_columns(files, synoptic.LAYOUT), *line_key
    )
    rejected = collect_sorted_tuples(
        audit.find_rejected_lines(files, synoptic.LAYOUT), *line_key
    )
    assert rejected == [("DOCK.csv", 15)]
    assert sorted(loaded + rejected) == [
        (path.name, line_number)
        for path in sorted(Path(raw_store.raw_synoptic).iterdir())
        for line_number, line in enumerate(path.read_text().splitlines(), start=1)
        if line.startswith(path.stem)
    ]


def test_preambles_are_parsed_as_strings_with_source_keys(raw_store):
    files = raw_folder.read_data_files(raw_store.spark, raw_store.raw_synoptic)
    preamble = synoptic.parse_preambles(files).filter("file_name = 'HILL.csv'")
    assert collect_sorted_tuples(preamble, *synoptic.PREAMBLE_KEYS) == [
        (
            "HILL",
            "Hillside, North",
            "32.9",
            "-117.0",
            "13.0",
            "CA",
            "America/Los_Angeles",
        )
    ]


def test_folder_listing_is_distributed_across_tasks(spark, tmp_path):
    names = {f"{i}.csv" for i in range(200)} | {"_hidden.csv", ".csv"}
    for name in names:
        write_raw_file(tmp_path, name, "")
    listing = raw_folder.list_files(spark, str(tmp_path), recursive=False)
    file_tasks = collect_sorted_tuples(
        listing.withColumn("task", F.spark_partition_id()), "file_name", "task"
    )
    assert [name for name, _ in file_tasks] == sorted(names)
    assert len({task for _, task in file_tasks}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_explicit_paths_are_ingested_without_filtering_or_deduplication(
    spark, tmp_path
):
    write_raw_file(tmp_path, "old/_mesa [1].bak", harbor.SYNOPTIC_FILES["MESA.csv"])
    write_raw_file(tmp_path, "ridge.txt", harbor.GHCND_FILES["XA0004.csv"])
    mesa_path = str(tmp_path / "old/_mesa [1].bak")
    nested = collect_records(stationlake.ingest_synoptic(spark, [mesa_path, mesa_path]))
    assert [(row["file_name"], len(row["obs"])) for row in nested] == [
        (mesa_path, 1)
    ] * 2
    [ridge] = collect_records(
        stationlake.ingest_ghcnd(spark, [tmp_path / "ridge.txt"] * 2)
    )
    assert [row["precip"] for row in ridge["obs"]] == [1.2, 1.2]
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        stationlake.ingest_ghcnd(spark, [mesa_path, tmp_path / "gone.csv"])


def test_listed_files_are_numbered_by_arrival_then_name(spark, tmp_path):
    text = harbor.GHCND_FILES["XA0004.csv"]
    ghcnd_files = [
        {"file_name": "b.csv.tmp", "file_text": text},
        {"file_name": "a.csv", "file_text": ""},
        {"file_name": "old/z.csv", "file_text": text, "received_at": at("2020-01-01")},
    ]
    synoptic_files = [
        {"file_name": "m.CSV", "file_text": harbor.SYNOPTIC_FILES["MESA.csv"]}
    ]
    result = loading.ingest_file_list(
        spark,
        write_dataset(tmp_path, ghcnd_files=ghcnd_files, synoptic_files=synoptic_files),
    )
    assert collect_sorted_tuples(result, *result.columns[:5], "air_temp", "precip") == [
        ("ghcnd", "b.csv.tmp", 2, 3, "XA0004", None, 1.2),
        ("ghcnd", "old/z.csv", 2, 1, "XA0004", None, 1.2),
        ("synoptic", "m.CSV", 10, 1, "MESA", 29.0, None),
    ]


def test_duplicate_detection_handles_empty_hidden_repeated_and_undated_files(
    spark, tmp_path
):
    files = [
        ("a.csv", "same", at("2020-03-01")),
        ("a.csv", "same", at("2020-03-01")),
        ("_z.csv", "same", at("2020-02-01")),
        ("b.csv", "same", at("2020-02-01")),
        ("0 undated.csv", "same", None),
        ("old/a.csv", "same", at("2020-01-01")),
        ("empty.csv", "", at("2020-01-01")),
        ("void.csv", "", at("2020-02-01")),
    ]
    rows = [
        dict(zip(("file_name", "file_text", "received_at"), file)) for file in files
    ]
    inventory = loading.list_raw_files(spark, write_dataset(tmp_path, ghcnd_files=rows))
    assert collect_sorted_tuples(inventory.drop("feed")) == [
        ("0 undated.csv", 4, True, "_z.csv"),
        ("_z.csv", 4, True, None),
        ("a.csv", 4, True, "_z.csv"),
        ("b.csv", 4, True, "_z.csv"),
        ("empty.csv", 0, True, None),
        ("old/a.csv", 4, False, None),
        ("void.csv", 0, True, None),
    ]
