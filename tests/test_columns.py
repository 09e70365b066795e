"""Tests for column renaming, unions and nesting on DataFrames with dynamic schemas."""

import pytest

from stationlake.operators import columns, nesting
from tests.support import (
    assert_same_rows,
    day,
    collect_records,
    table,
    collect_sorted_tuples,
)


def test_normalizes_feed_column_names(spark):
    df = (
        spark.range(1)
        .selectExpr("1", "2", "3")
        .toDF("STATION NAME", "ELEVATION [ft]", "Kept")
    )
    renamed_df = columns.rename_unit_suffix(
        columns.rename_keys(df, {"STATION NAME": "Name"})
    )
    assert columns.lowercase_columns(renamed_df, ["Kept"]).columns == [
        "name",
        "elevation_ft",
        "Kept",
    ]


def test_rename_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="STATION"):
        columns.rename_keys(spark.range(1), {"STATION": "station_id"})


def test_select_skips_missing_columns_and_escapes_names(spark):
    df = spark.range(1).selectExpr("1", "2").toDF("wind.gust", "a`b")
    assert collect_records(
        columns.select_existing_columns(df, ["a`b", "tmin", "wind.gust"])
    ) == [{"a`b": 2, "wind.gust": 1}]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    left_df = spark.range(2).selectExpr("1 AS tmin", "9 AS tmax")
    right_df = spark.range(1).selectExpr("8 AS tmax", "5 AS snow")
    assert collect_sorted_tuples(columns.union_by_name(left_df, right_df)) == [
        (None, 8, 5),
        (1, 9, None),
        (1, 9, None),
    ]


def test_nest_unnest_round_trip(spark):
    df = spark.range(60).selectExpr(
        "nullif(id % 4, 0) AS key", "id % 7 AS time", "id % 2 AS x"
    )
    nested_df = nesting.nest(df, ["key"], ["x", "time"], ["time"], descending=True)
    for station in collect_records(nested_df):
        sort_keys = [(row["time"], row["x"]) for row in station["obs"]]
        assert sort_keys == sorted(sort_keys, reverse=True)
    assert collect_sorted_tuples(nesting.project_stations(nested_df)) == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]
    assert_same_rows(nesting.unnest(nested_df).select(*df.columns), df)


def test_pack_by_month_indexes_values_by_day_of_month(spark):
    tmax_by_date = {"2024-01-31": 1.0, "2024-02-01": 2.0, "2024-02-29": 3.0}
    rows = [
        {"ghcn_id": "A", "obs_date": day(date), "tmax": tmax}
        for date, tmax in tmax_by_date.items()
    ]
    monthly_df = nesting.pack_by_month(
        table(spark, "ghcnd_weather", rows), "ghcn_id", "tmax"
    )
    assert collect_sorted_tuples(monthly_df, "month_start", "day_count", "tmax") == [
        (day("2024-01-01"), 1, [*[None] * 30, 1.0]),
        (day("2024-02-01"), 2, [2.0, *[None] * 27, 3.0, None, None]),
    ]
