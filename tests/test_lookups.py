"""Tests for store lookups and boundary cases of request-table lookups."""

import pytest

from stationlake.operators import fetch
from tests.support import at, day, collect_records, table, collect_sorted_tuples

PACIFIC = "America/Los_Angeles"


def values(result_df, field):
    return {
        row["station_id"]: [obs[field] for obs in row["obs"]]
        for row in collect_records(result_df)
    }


def test_full_date_range_returns_far_past_and_future_rows(spark):
    dates = ["2300-01-01", "2024-08-01", "1700-01-01"]
    date_ranges = [["0001-01-01", "9999-12-31"], ["1699-01-01", "1699-12-30"]]
    requests = [
        {"request_id": request_id, "station_ids": ["a"], "date_range": date_range}
        for request_id, date_range in enumerate(date_ranges)
    ]
    requests = table(spark, "fetch_requests", requests)
    stations_df = table(spark, "synoptic_meta", [])
    readings = [{"station_id": "A", "date_time": at(date)} for date in dates]
    daily_df = spark.createDataFrame(
        [("A", day(date)) for date in dates], ["station_id", "obs_date"]
    )

    subdaily_result_df = fetch.answer_subdaily(
        requests, table(spark, "synoptic_weather", readings), stations_df
    )
    assert collect_sorted_tuples(subdaily_result_df, "request_id", "obs.date_time") == [
        (0, [*map(at, dates)])
    ]
    daily_result_df = fetch.answer_daily(requests, daily_df, stations_df)
    assert collect_sorted_tuples(daily_result_df, "request_id", "obs.obs_date") == [
        (0, [*map(day, dates)])
    ]
