"""Tests for table storage: atomic writes, idempotent batch replay and upserts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from stationlake import TableExistsError
from stationlake.schemas import READING_KEY
from stationlake.sources.table import KeyedTable, Table
from tests.support import at, table, collect_sorted_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value int"
    ).coalesce(1)


def test_replacing_table_requires_overwrite(spark, tmp_path, pairs):
    target = Table(spark, tmp_path)
    target.write(pairs(("a", 1)))
    with pytest.raises(TableExistsError):
        target.write(pairs(("b", 2)))
    doubled = target.read().selectExpr("key", "2 * value AS value")
    assert collect_sorted_tuples(target.write(doubled, overwrite=True)) == [("a", 2)]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path, pairs):
    target = Table(spark, tmp_path)
    failing_df = pairs(("b", 0)).selectExpr("key", "CAST(1 / value AS int) AS value")
    with pytest.raises(PySparkException):
        target.write(failing_df)
    with pytest.raises(FileNotFoundError):
        target.read()

    target.write(pairs(("a", 1)))
    with pytest.raises(PySparkException):
        target.write(failing_df, overwrite=True)
    assert collect_sorted_tuples(Table(spark, tmp_path).read()) == [("a", 1)]


def test_append_is_idempotent_and_supports_schema_evolution(spark, tmp_path, pairs):
    target = Table(spark, tmp_path)
    target.append(pairs(("a", 1)), batch_id=0)
    for _ in range(2):
        appended = target.append(
            pairs(("b", 2)).selectExpr("*", "3 AS extra"), batch_id=1
        )
        assert collect_sorted_tuples(appended) == [("b", 2, 3)]
    assert collect_sorted_tuples(target.read()) == [("a", 1, None), ("b", 2, 3)]


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path, pairs):
    target = KeyedTable(spark, tmp_path, ["key"])
    target.upsert(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    target.upsert(pairs(("a", 5)), touched=pairs(("a", 0), ("b", 0)).select("key"))
    assert collect_sorted_tuples(target.read()) == [("a", 5), ("c", 4)]
    assert target.obsolete_folders() == []

    target.compact()
    assert collect_sorted_tuples(target.read()) == [("a", 5), ("c", 4)]
    assert len(target.obsolete_folders()) == 2

    target.upsert(pairs(("b", 6)), touched=pairs(("c", 0)).select("key"))
    assert collect_sorted_tuples(target.read()) == [("a", 5), ("b", 6)]


def test_order_column_takes_precedence_over_commit_order(spark, tmp_path, pairs):
    target = KeyedTable(spark, tmp_path, ["key"], order=["value"])
    target.upsert(pairs(("a", 2), ("b", 2)))
    target.upsert(pairs(("a", 1), ("b", 3)))
    assert collect_sorted_tuples(target.read()) == [("a", 2), ("b", 3)]


def test_time_series_is_partitioned_by_utc_year_with_timestamp_statistics(
    spark, tmp_path
):
    timestamps = [at("2024-12-31T23:59:59.999999"), at("2025-01-01")]
    rows = [{"station_id": "A", "date_time": timestamp} for timestamp in timestamps]
    original_timestamp_type = spark.conf.get("spark.sql.parquet.outputTimestampType")
    target = Table(spark, tmp_path, series=READING_KEY)
    target.write(table(spark, "synoptic_weather", rows))

    assert collect_sorted_tuples(target.read(years=(2025, 2026)), "date_time") == [
        (timestamps[1],)
    ]
    (file,) = Path(tmp_path).glob("*/obs_year=2024/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(1).statistics.max == timestamps[0]
    assert (
        spark.conf.get("spark.sql.parquet.outputTimestampType")
        == original_timestamp_type
    )


def test_compaction_leaves_older_commits_untouched(spark, tmp_path, pairs):
    target = KeyedTable(spark, tmp_path, ["key"])
    target.write(pairs(("a", 1), ("b", 2)))
    for value in (3, 5):
        target.upsert(pairs(("c", value)), touched=pairs(("a", 0)).select("key"))
        target.upsert(pairs(("c", value + 1)), batch_id=value)
        target.compact()
    assert collect_sorted_tuples(Table(spark, tmp_path).read()) == [("b", 2), ("c", 6)]
    assert [int(folder[-3:]) for folder in target.obsolete_folders()] == [2, 3, 5, 6]
    assert target.last_batch_id() == 5


def test_loaded_files_persist_across_rewrites_and_reset_on_full_reload(
    spark, tmp_path, pairs
):
    target = Table(spark, tmp_path)
    for name in "ab":
        target.append(
            pairs((name, 1)), files=pairs((name, 0)).toDF("file_name", "size")
        )
    target.compact()
    target.write(pairs(), overwrite=True)
    assert collect_sorted_tuples(target.loaded_files()) == [("a",), ("b",)]
    target.write(
        pairs(), overwrite=True, files=pairs(("c", 0)).toDF("file_name", "size")
    )
    assert collect_sorted_tuples(target.loaded_files()) == [("c",)]
