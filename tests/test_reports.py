"""Edge-case tests for reports, using synthetic stations and hand-computed expected values."""

import math

import pytest

from stationlake.plans import climate, lookups, stations, subdaily, unified
from tests.support import at, day, make_date_range, collect_sorted_tuples, write_dataset

KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_dataset(tmp_path, **tables))


def record(station, start_date, **elements):
    days = [dict(zip(elements, values)) for values in zip(*elements.values())]
    dates = make_date_range(start_date, len(days))
    return [
        {"ghcn_id": station, "obs_date": date} | values
        for date, values in zip(dates, days)
    ]


def build_linked_station_tables(days, noon_temperatures=()):
    """Link each GHCNd station to a Synoptic station with the same ID.

    Station A gets one noon reading per value in `noon_temperatures`, starting on 2024-01-01.
    """
    station_ids = sorted({row["ghcn_id"] for row in days})
    return {
        "ghcnd_weather": days,
        "crosswalk": [{"station_id": sid, "ghcn_id": sid} for sid in station_ids],
        "synoptic_meta": [
            {"station_id": sid, "state_code": "JZ", "local_timezone": "UTC"}
            for sid in station_ids
        ],
        "synoptic_weather": [
            {
                "station_id": "A",
                "date_time": at("2024-01-01", days=n, hours=12),
                "air_temp": value,
            }
            for n, value in enumerate(noon_temperatures)
        ],
    }


def make_equator_stations(**km_east):
    return [
        {"ghcn_id": ghcn_id, "latitude": 0.0, "longitude": km / KM_PER_DEGREE}
        for ghcn_id, km in km_east.items()
    ]


def test_station_history_ignores_reloads_and_versions_reverted_renames(run):
    times = [at("2024-01-01", days=n) for n in range(4)]
    metadata = [
        {"ghcn_id": "A", "ghcn_name": name, "received_at": time}
        for name, time in zip(["Old", "Old", None, "Old"], times)
    ]
    history = run(stations.station_history, ghcnd_meta=metadata)
    assert collect_sorted_tuples(
        history, "version_number", "site_name", "valid_from", "valid_to"
    ) == [
        (1, "Old", times[0], times[2]),
        (2, None, times[2], times[3]),
        (3, "Old", times[3], None),
    ]


def test_link_stations_uses_minimum_coordinates_and_skips_conflicting_links(run):
    linked = run(
        stations.link_stations,
        synoptic_meta=[
            {"station_id": sid, "latitude": 1.0, "longitude": 4.0} for sid in "ST"
        ],
        ghcnd_meta=[{"ghcn_id": "A", "latitude": 2.0, "longitude": 3.0}],
        crosswalk=[
            {"station_id": s, "ghcn_id": g} for s, g in ["SA", "SA", "TA", "TB", "UB"]
        ],
    )
    assert collect_sorted_tuples(
        linked, "station_id", "ghcn_id", "latitude", "longitude"
    ) == [("S", "A", 1, 3), ("T", None, 1, 4), ("U", "B", None, None)]


def test_crosswalk_suggestions_use_metre_precision_and_25_km_radius(run):
    suggestions = run(
        stations.suggest_crosswalk,
        synoptic_meta=[{"station_id": "S", "latitude": 0.0, "longitude": 0.0}],
        ghcnd_meta=make_equator_stations(A=24.9994, B=-24.9991, C=25.001),
        crosswalk=[{"station_id": "S", "ghcn_id": None}],
    )
    assert collect_sorted_tuples(suggestions, "choice", "ghcn_id") == [
        (1, "A"),
        (2, "B"),
    ]


def test_distance_audit_handles_antimeridian(run):
    station = {
        "station_id": "S",
        "latitude": 0.0,
        "longitude": 179.5,
        "elevation_ft": 1000.0,
    }
    audit = run(
        stations.crosswalk_distance_audit,
        synoptic_meta=[station],
        ghcnd_meta=[
            {"ghcn_id": "A", "latitude": 0.0, "longitude": -179.5, "elevation": 300.0}
        ],
        crosswalk=[{"station_id": "S", "ghcn_id": "A"}] * 2,
    )
    assert collect_sorted_tuples(audit) == [
        ("S", "A", pytest.approx(KM_PER_DEGREE), pytest.approx(4.8), False)
    ]


def test_merge_prefers_synoptic_and_falls_back_to_ghcnd(run):
    tables = build_linked_station_tables(
        record("A", "2024-01-01", tmax=[5.0, 6.0, None]), [9.0, None]
    )
    merged = run(unified.merge_daily_prefer_synoptic, **tables)
    assert [
        row[1:]
        for row in collect_sorted_tuples(merged, "obs_date", "tmax", "tmax_source")
    ] == [(9, "synoptic"), (6, "ghcnd"), (None, None)]


def test_null_and_missing_days_form_one_gap(run):
    days = record("A", "2024-02-27", tmax=[1.0, None], tmin=[0.0, 0.0])
    days += record("A", "2024-03-01", tmax=[1.0], tmin=[None])
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            run(unified.unified_record_gaps, **build_linked_station_tables(days))
        )
    ] == [
        ("precip", day("2024-02-27"), day("2024-03-01"), 4),
        ("tmax", day("2024-02-28"), day("2024-02-29"), 2),
        ("tmin", day("2024-02-29"), day("2024-03-01"), 2),
    ]


def test_feed_agreement_counts_only_overlapping_days(run):
    tables = build_linked_station_tables(
        record("A", "2024-01-01", tmax=[3.0, 11.0, None, 5.0]), [10.0] * 3
    )
    assert collect_sorted_tuples(run(unified.feed_agreement, **tables)) == [
        ("A", "tmax", "A", 2, 3, 4, 5)
    ]


def test_observation_day_shift_prefers_positive_shift_on_tie(run):
    days = record("A", "2024-01-01", tmax=[0.0, 4.0] * 10 + [0.0])
    tables = build_linked_station_tables(days, [4.0, 0.0] * 10 + [4.0])
    assert collect_sorted_tuples(run(unified.observation_day_shift, **tables)) == [
        ("A", "A", 1, 20, 0, 4)
    ]


def test_degree_days_require_tmin_and_tmax_and_wet_day_threshold_is_1_mm(run):
    days = record(
        "A",
        "2024-01-01",
        tmin=[10.0, 18.0, None],
        tmax=[20.0, 22.0, 30.0],
        precip=[1.0, 0.5, None],
    )
    assert collect_sorted_tuples(
        run(unified.monthly_summary, **build_linked_station_tables(days))
    ) == [("A", day("2024-01-01"), 3, 14, 24, 10, 30, 1.5, 1, 3, 2)]


def test_departures_require_20_samples_and_use_midrank_for_ties(run):
    days = record("A", "2023-01-01", tmax=[0.0] * 15) + record(
        "A", "2024-01-01", tmax=[4.0] * 5
    )
    days += record("A", "2024-02-01", tmax=[9.0] * 19)
    departures = run(unified.daily_departures, **build_linked_station_tables(days))
    assert [row[2:] for row in collect_sorted_tuples(departures)] == (
        [(0, 20, -1, 37.5)] * 15 + [(4, 20, 3, 87.5)] * 5
    )


def test_extremes_break_ties_by_id_and_exclude_dry_stations_from_wettest(run):
    values = {"A": (5.0, 0.0), "B": (5.0, -1.0), "C": (5.0, 0.1), "D": (6.0, None)}
    days = [
        record(s, "2024-01-01", tmax=[t], precip=[p])[0] for s, (t, p) in values.items()
    ]
    ranked = run(unified.state_daily_extremes, **build_linked_station_tables(days))
    assert collect_sorted_tuples(ranked, "category", "place", "station_id") == [
        ("hottest", 1, "D"),
        ("hottest", 2, "A"),
        ("hottest", 3, "B"),
        ("wettest", 1, "C"),
    ]


def test_mean_wind_vector_includes_calms_and_skips_other_null_directions(run):
    winds = {0: (6.0, 90.0), 20: (0.0, None), 59: (9.0, None), 60: (2.0, 180.0)}
    readings = [
        {
            "station_id": "A",
            "date_time": at("2024-01-01", minutes=minute),
            "wind_speed": speed,
            "wind_direction": direction,
        }
        for minute, (speed, direction) in winds.items()
    ]
    summary = run(subdaily.hourly_summary, synoptic_weather=readings)
    assert collect_sorted_tuples(
        summary, "reading_count", "mean_wind_speed", "wind_east", "wind_north"
    ) == [pytest.approx((1, 2, 0, 2)), pytest.approx((3, 5, -3, 0))]


def test_gridded_anomalies_require_3_months_of_20_days_and_floor_coordinates(run):
    days = []
    for year, count, value in [
        (2020, 19, 9.0),
        (2021, 20, 1.0),
        (2022, 20, 2.0),
        (2023, 20, 6.0),
    ]:
        days += record("A", f"{year}-01-01", tmin=[value] * count, tmax=[value] * count)
    grid = run(
        climate.gridded_anomalies,
        ghcnd_weather=days,
        ghcnd_meta=make_equator_stations(A=-1),
    )
    assert collect_sorted_tuples(grid) == [
        (0, -5, day(f"{year}-01-01"), 1, anomaly)
        for year, anomaly in [(2021, -2), (2022, -1), (2023, 3)]
    ]


def test_storms_link_nearby_stations_transitively_and_split_on_date_gaps(run):
    days = record("A", "2024-01-01", precip=[25.0]) + record(
        "B", "2024-01-02", precip=[40.0]
    )
    days += record("C", "2024-01-03", precip=[40.0, 24.9, 30.0])
    metadata = make_equator_stations(A=0, B=24.9, C=49.8)
    assert collect_sorted_tuples(
        run(climate.regional_storms, ghcnd_weather=days, ghcnd_meta=metadata)
    ) == [
        (
            day("2024-01-01"),
            "A",
            day("2024-01-03"),
            3,
            3,
            35,
            40,
            day("2024-01-02"),
            "B",
        ),
        (
            day("2024-01-05"),
            "C",
            day("2024-01-05"),
            1,
            1,
            30,
            30,
            day("2024-01-05"),
            "C",
        ),
    ]


def test_site_records_prefer_latest_station_and_fall_back_to_earlier(run):
    days = record("A", "2024-01-01", tmax=[1.0, 2.0])
    days += record("B", "2024-01-01", tmax=[None, 5.0, None])
    metadata = make_equator_stations(A=0, B=0.999)
    threaded = run(climate.thread_site_records, ghcnd_weather=days, ghcnd_meta=metadata)
    rows = collect_sorted_tuples(
        threaded, "obs_date", "site_id", "station_count", "tmax", "tmax_from"
    )
    assert [row[1:] for row in rows] == [
        ("B", 2, 1, "A"),
        ("B", 2, 5, "B"),
        ("B", 1, None, None),
    ]


def test_resolve_requests_returns_first_validation_error_or_span_hours(run):
    raw_inputs = [
        ([], [], "Nowhere"),
        ([], ["2023-02-29"], "Nowhere"),
        ([], ["20240229"], "Nowhere"),
        ([None], ["20240229"], None),
        (["b", " a", "B"], [" 2024/3/10 "], "America/New_York"),
    ]
    requests = [
        {
            "request_id": request_id,
            "station_ids": ids,
            "date_range": dates,
            "tzone_out": timezone,
        }
        for request_id, (ids, dates, timezone) in enumerate(raw_inputs)
    ]
    resolved = run(lookups.resolve_requests, fetch_requests=requests)
    assert collect_sorted_tuples(
        resolved, "request_id", "status", "station_ids", "span_hours"
    ) == [
        (0, "no_dates", [], None),
        (1, "bad_date", [], None),
        (2, "bad_zone", [], None),
        (3, "no_stations", [], None),
        (4, "ok", [" A", "B"], 23),
    ]


def test_station_day_is_half_open_interval_in_local_time(run):
    times = [at("2024-01-01", hours=hours) for hours in (-9.5, -9, 14.5, 15)]
    result = run(
        lookups.fetch_station_local_time,
        fetch_requests=[
            {
                "request_id": 1,
                "station_ids": ["a"],
                "date_range": ["2024-1-1"],
                "tzone_out": "None",
            }
        ],
        synoptic_meta=[{"station_id": "A", "local_timezone": "Asia/Tokyo"}],
        synoptic_weather=[{"station_id": "A", "date_time": time} for time in times],
    )
    assert collect_sorted_tuples(result, "recency", "date_time") == [
        (1, times[2]),
        (2, times[1]),
    ]
