"""Tests for column expressions against Python's csv, datetime and zoneinfo modules."""

import csv
import datetime
import io
import math
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationlake.functions import geo, measures, text, times
from tests.support import at, day, make_date_range, collect_records

ZONES = [
    "America/New_York",
    "America/Havana",
    "Asia/Kathmandu",
    "Australia/Lord_Howe",
    "UTC",
]


def evaluate(spark, expression, schema, rows):
    """Evaluate a column expression on rows (tuples or scalars) and return the results as a list."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    result_df = spark.createDataFrame(rows, schema).select(expression.alias("value"))
    return [row["value"] for row in collect_records(result_df)]


def assert_maps(spark, column_fn, cases):
    actual = evaluate(spark, column_fn(F.col("x")), "x string", list(cases))
    assert dict(zip(cases, actual)) == cases


def fields_of(line):
    return F.transform(text.split_fields(line), text.field_value)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a1é ,"', max_size=5), min_size=2, max_size=5), min_size=20
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_parses_csv_writer_output(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    actual = evaluate(
        spark, fields_of(F.col("x")), "x string", buffer.getvalue().splitlines()
    )
    assert actual == [[field.strip(" ") for field in row] for row in rows]


def test_split_fields_handles_padded_and_unclosed_quotes(spark):
    cases = {
        ' "a,b" , c ,': ["a,b", "c", ""],
        'a,"b,c': ["a", "b,c"],
        '5" gauge,b': ['5" gauge', "b"],
        '"",""""': ["", '"'],
        '"' + "x," * 100_000 + '"': ["x," * 100_000],
    }
    assert_maps(spark, fields_of, cases)


def test_parse_number_accepts_only_plain_decimals(spark):
    invalid = dict.fromkeys(
        ["", "M", "T", "--", "NaN", "Infinity", "1e3", "1d", ".5", "5.", "٣"]
    )
    assert_maps(
        spark, text.parse_number, {"  -1.5": -1.5, "+3": 3.0, "007": 7.0, **invalid}
    )


def test_parse_instant_requires_utc_offset(spark):
    expected = at("2025-01-05T09:00")
    cases = {
        "2025-01-05T09:00:00Z": expected,
        "2025-01-05T02:00:00-07:00": expected,
        "2025-01-05T14:45:00+0545": expected,
        "2025-01-05T09:00:00": None,
        "2025-01-05 09:00:00Z": None,
        "2025-02-30T09:00:00Z": None,
        "2025-01-05T24:00:00Z": None,
        "2025-01-05T09:00:00+25:00": None,
    }
    assert_maps(spark, text.parse_instant, cases)


def test_parse_ymd_accepts_only_valid_dates_in_supported_formats(spark):
    valid = dict.fromkeys(["2024-2-9", " 2024/02/09 ", "20240209"], day("2024-02-09"))
    invalid = ["2023-02-29", "2024-2/9", "202429", "24-2-9", "2024-02-09\n", "", None]
    assert_maps(spark, times.parse_ymd, valid | dict.fromkeys(invalid))


def test_is_zone_accepts_only_iana_names(spark):
    invalid = dict.fromkeys(
        ["+02:00", "UTC+1", "PST", "utc", "", " UTC", "UTC Universal"], False
    )
    assert_maps(
        spark, times.is_zone, dict.fromkeys([*ZONES, "Etc/GMT+5"], True) | invalid
    )


@pytest.mark.parametrize("common", [[], ZONES[:2]])
def test_local_timestamps_and_dates_across_dst_transitions(spark, common):
    start_dates = ["2024-03-10", "2024-11-03", "2024-10-05", "1969-12-31"]
    timestamps = [
        at(start_date, minutes=15 * step, microseconds=offset_us)
        for start_date in start_dates
        for step in range(100)
        for offset_us in (0, -1)
    ]
    rows = [(ts, zone) for ts in timestamps for zone in ZONES]
    local_struct = F.struct(
        times.to_local_timestamp("t", F.col("zone"), common).alias("clock"),
        times.local_date("t", F.col("zone"), common).alias("date"),
    )
    local_timestamps = [
        ts.astimezone(ZoneInfo(zone)).replace(tzinfo=None) for ts, zone in rows
    ]
    actual = evaluate(spark, local_struct, "t timestamp, zone string", rows)
    assert actual == [
        {"clock": local_ts, "date": local_ts.date()} for local_ts in local_timestamps
    ]


def test_local_midnight_handles_dst_gaps_and_overlaps(spark):
    cases = {
        (day("2024-03-10"), "America/Havana"): at("2024-03-10T05:00"),
        (day("2024-11-03"), "America/Havana"): at("2024-11-03T04:00"),
        (day("2024-11-04"), "America/Los_Angeles"): at("2024-11-04T08:00"),
        (day("2024-11-04"), "Nowhere/Town"): None,
    }
    midnight = times.local_midnight(F.col("d"), F.col("zone"))
    assert evaluate(spark, midnight, "d date, zone string", list(cases)) == list(
        cases.values()
    )


def test_common_day_of_year_maps_leap_day_to_feb_28(spark):
    dates = make_date_range("1899-12-01", 500) + make_date_range("1999-12-01", 500)
    non_leap_dates = [
        datetime.date(
            2001, date.month, min(date.day, 28) if date.month == 2 else date.day
        )
        for date in dates
    ]
    actual = evaluate(spark, times.common_day_of_year("d"), "d date", dates)
    assert actual == [date.timetuple().tm_yday for date in non_leap_dates]


def test_great_circle_distance_handles_antimeridian_pole_and_antipodes(spark):
    km_per_degree = math.pi * geo.EARTH_RADIUS_KM / 180
    cases = {
        (0.0, 179.5, 0.0, -179.5): km_per_degree,
        (89.5, 0.0, 89.5, 180.0): km_per_degree,
        (10.0, 20.0, -10.0, -160.0): 180 * km_per_degree,
        (10.0, 20.0, 10.0, 20.0): 0,
    }
    schema = "a double, b double, c double, d double"
    actual = evaluate(spark, geo.great_circle_km(*"abcd"), schema, list(cases))
    assert actual == pytest.approx(list(cases.values()))


def test_reconcile_coordinate_ignores_null_and_nan(spark):
    rows = [(2.0, -1.0), (None, 3.0), (math.nan, 3.0), (math.nan, None)]
    reconciled = geo.reconcile_coordinate(F.col("a"), F.col("b"))
    assert evaluate(spark, reconciled, "a double, b double", rows) == [
        -1.0,
        3.0,
        3.0,
        None,
    ]


def test_rounded_sum_removes_floating_point_error(spark):
    assert evaluate(
        spark, measures.rounded_sum("x"), "x double", [0.1, 0.2, None, -0.3]
    ) == [0.0]
    assert evaluate(spark, measures.rounded_sum("x"), "x double", [None]) == [None]
