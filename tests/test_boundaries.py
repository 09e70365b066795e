"""Boundary tests for queries, using small synthetic inputs and hand-computed expected results."""

import pytest

from stationlake.plans import climate, fitted, lookups, steps, subdaily, unified
from tests.support import at, day, make_date_range, collect_sorted_tuples, write_dataset


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_dataset(tmp_path, **tables))


def record(element, values, start_date="2024-01-01", station="A"):
    dates = make_date_range(start_date, len(values))
    return [
        {"ghcn_id": station, "obs_date": d, element: v} for d, v in zip(dates, values)
    ]


def readings(measure, values_by_hour):
    return [
        {"station_id": "A", "date_time": hour(hours), measure: value}
        for hours, value in values_by_hour.items()
    ]


def hour(hours):
    return at("2024-11-03", hours=hours)


def make_equator_stations(**longitudes):
    return [
        {"ghcn_id": ghcn_id, "latitude": 0.0, "longitude": lon}
        for ghcn_id, lon in longitudes.items()
    ]


def test_heat_wave_requires_three_days_above_threshold(run):
    highs = [10.0] * 364 + [12.0, 13.0, 13.0, 10.0, 15.0, 15.0, None, 15.0]
    assert collect_sorted_tuples(
        run(climate.heat_waves, ghcnd_weather=record("tmax", highs))
    ) == [("A", day("2024-12-30"), day("2025-01-01"), 3, 10, 13, day("2024-12-31"), 8)]


def test_daily_normals_map_leap_day_to_feb_28_and_wrap_at_year_end(run):
    rows = record("tmax", [1.0, 3.0], "2024-02-28") + record(
        "tmax", [7.0], "2024-12-31"
    )
    normals = collect_sorted_tuples(
        run(climate.daily_normals, ghcnd_weather=rows), "day_of_year", "normal_tmax"
    )
    year_end_normals = dict.fromkeys([*range(1, 8), *range(358, 366)], 7)
    assert dict(normals) == year_end_normals | dict.fromkeys(range(52, 67), 2)


def test_annual_spells_reset_on_null_and_year_boundary(run):
    precip = [1.0, 1.0, 0.9, 0.0, 2.0, None, 0.0, 9.0, 9.0]
    indices_df = run(
        climate.annual_climate_indices,
        ghcnd_weather=record("precip", precip, "2023-12-24"),
    )
    assert collect_sorted_tuples(indices_df) == [
        ("A", 2023, 8, 0, 0, 9, pytest.approx(4.9), 2, 2),
        ("A", 2024, 1, 0, 0, 9, None, 0, 1),
    ]


def test_record_breaking_days_exclude_ties_and_track_leap_day_separately(run):
    tmax_by_year = {2019: 5.0, 2020: 4.0, 2021: 6.0, 2022: 6.0, 2023: 6.1}
    rows = [
        row
        for year, tmax in tmax_by_year.items()
        for row in record("tmax", [tmax], f"{year}-02-28")
    ]
    result_df = run(
        climate.record_breaking_days,
        ghcnd_weather=rows + record("tmax", [30.0], "2024-02-29"),
    )
    assert collect_sorted_tuples(result_df) == [
        ("A", day("2023-02-28"), "tmax", 6.1, 6, day("2022-02-28"), 4)
    ]


def test_interpolates_gap_of_exactly_six_hours(run):
    series = readings("air_temp", {0: 0.0, 6: 12.0, 12.001: 0.0})
    hourly_rows = collect_sorted_tuples(
        run(subdaily.hourly_interpolation, synoptic_weather=series)
    )
    assert [row[2] for row in hourly_rows] == pytest.approx(
        [0, 2, 4, 6, 8, 10, 12] + [None] * 6
    )


def test_peak_rain_window_excludes_lower_bound(run):
    series = readings("precip_increment", {0: 3.0, 1: 3.0, 2: -5.0, 6: 1.0, 24: 0.5})
    peaks = collect_sorted_tuples(
        run(subdaily.peak_rain_intensity, synoptic_weather=series)
    )
    assert peaks == [("A", 1, 3, hour(0)), ("A", 6, 6, hour(1)), ("A", 24, 7, hour(6))]


def test_quality_checks_allow_ten_degree_jump_and_flag_twelve_hour_flatline(run):
    constant_temps = dict.fromkeys([20, 21, 22, 23, 24, 32], 57.0)
    series = readings(
        "air_temp", {0: 6.1, 1: 16.1, 2: 6.1, 5: 16.2, 8: 6.1} | constant_temps
    )
    flags_df = run(subdaily.subdaily_quality_flags, synoptic_weather=series)
    stuck_flags = [(hour(hours), "stuck") for hours in constant_temps]
    assert collect_sorted_tuples(flags_df, "date_time", "check_name") == [
        (hour(5), "spike"),
        *stuck_flags,
    ]


def test_outlier_check_requires_thirty_in_range_values(run):
    rows = record("tmax", [1.0] * 29 + [57.0])
    rows += record("tmax", [1.0] * 28 + [57.0, 57.1], station="B")
    flags_df = run(climate.daily_quality_flags, ghcnd_weather=rows)
    assert collect_sorted_tuples(
        flags_df, "ghcn_id", "check_name", "flagged_value"
    ) == [("A", "outlier", 57), ("B", "range", 57.1)]


def test_neighbor_check_requires_deviation_above_ten_and_three_neighbors(run):
    highs = {"A": [12.0, 12.1, 40.0], "B": [2.0] * 3, "C": [2.0] * 3, "D": [3.0, 3.0]}
    rows = [
        row
        for ghcn_id, values in highs.items()
        for row in record("tmax", values, station=ghcn_id)
    ]
    stations = make_equator_stations(A=179.9, B=-179.9, C=179.8, D=180.0)
    flagged_df = run(climate.neighbor_check, ghcnd_weather=rows, ghcnd_meta=stations)
    assert collect_sorted_tuples(flagged_df) == [
        ("A", day("2024-01-02"), 12.1, 3, 2, 10.1)
    ]


def test_fill_from_neighbors_weights_by_inverse_squared_distance(run):
    rows = record("tmax", [0.0, None, None, 0.0])
    rows += record("tmax", [10.0], "2024-01-02", "B") + record(
        "tmax", [20.0], "2024-01-02", "C"
    )
    stations = make_equator_stations(A=0.0, B=0.1, C=-0.2)
    filled_df = run(
        climate.fill_from_neighbors, ghcnd_weather=rows, ghcnd_meta=stations
    )
    assert collect_sorted_tuples(filled_df) == [
        ("A", day("2024-01-02"), 2, pytest.approx(12)),
        ("A", day("2024-01-03"), 0, None),
    ]


def test_water_year_total_resets_on_october_first(run):
    rows = record("precip", [4.0, None, 2.0], "2024-09-30")
    totals_df = run(
        unified.water_year_precip,
        ghcnd_weather=rows,
        crosswalk=[{"station_id": "S", "ghcn_id": "A"}],
    )
    assert [row[2:] for row in collect_sorted_tuples(totals_df)] == [
        (2024, 4, 4, 365),
        (2025, None, None, 1),
        (2025, 2, 2, 1),
    ]


def test_coverage_spans_25_hour_dst_day_and_excludes_next_midnight(run):
    request = {
        "request_id": 1,
        "station_ids": ["a", "b"],
        "date_range": ["2024-11-3"],
        "tzone_out": "America/New_York",
    }
    series = readings("air_temp", {3.9: 1.0, 4: 1.0, 28.5: None, 29: 1.0})
    coverage_df = run(
        lookups.request_coverage, synoptic_weather=series, fetch_requests=[request]
    )
    assert collect_sorted_tuples(coverage_df) == [
        (1, "A", 1, 1, 2, "complete"),
        (1, "B", 1, 0, 0, "unknown_station"),
    ]


def test_ten_year_return_level_matches_gumbel_quantile(run):
    rows = [
        row
        for n in range(5)
        for row in record("precip", [10.0 + n] * 300, f"200{n}-01-01")
    ]
    [fit] = run(fitted.rain_return_levels, ghcnd_weather=rows).collect()
    assert fit.year_count == 5
    assert fit.level_10y == pytest.approx(fit.location_mm + 2.250367 * fit.scale_mm)


def test_bracketed_unit_becomes_column_suffix(run):
    files = [{"file_name": "a.csv", "file_text": "# ELEVATION [ft]: 13\n"}]
    assert collect_sorted_tuples(
        run(steps.rename_unit_suffix, synoptic_files=files), "ELEVATION_ft"
    ) == [("13",)]
