"""Tests for drought metrics against numerical integration and hand-computed examples."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from stationlake.models import drought
from tests.support import day, make_date_range, table, collect_sorted_tuples


@pytest.mark.parametrize(
    "totals", [[1, 2, 3, 50, 900], [100, 100, 100, 100, 101.1], [0.01, 9, 9]]
)
def test_gamma_shape_maximizes_likelihood(totals):
    mean = np.mean(totals)
    mean_log = np.log(totals).mean()
    [shape] = drought.fit_gamma_shape(np.array([math.log(mean) - mean_log]))

    def log_likelihood(k):
        return (k - 1) * mean_log - k - k * math.log(mean / k) - math.lgamma(k)

    assert log_likelihood(shape) > max(
        log_likelihood(shape * 1.001), log_likelihood(shape / 1.001)
    )


@pytest.mark.parametrize(
    ("shape", "value"), [(1, 0.5), (2.5, 9), (40, 33), (50_000, 50_300)]
)
def test_gamma_cdf_matches_numerical_integration(shape, value):
    midpoints = (np.arange(400_000) + 0.5) * value / 400_000
    integral = (
        np.exp((shape - 1) * np.log(midpoints) - midpoints - math.lgamma(shape)).mean()
        * value
    )
    assert drought.gamma_cdf(np.array([shape]), np.array([value])) == pytest.approx(
        [integral]
    )


def test_spi_uses_zero_precip_probability_and_skips_incomplete_months(spark):
    january_precip = {
        2001: 0.0,
        2002: 1.0,
        2003: 2.0,
        2004: 3.0,
        2005: 4.0,
        2006: 9.0,
        2007: 5.0,
    }
    rows = [
        {"ghcn_id": "A", "obs_date": date, "precip": precip}
        for year, precip in january_precip.items()
        for date in make_date_range(f"{year}-01-01", 24 if year == 2007 else 25)
    ]
    spi_df = drought.precipitation_index(table(spark, "ghcnd_weather", rows))
    totals, scales, peer_counts, spi_values = zip(
        *collect_sorted_tuples(
            spi_df, "precip_total", "scale_months", "peer_count", "spi"
        )
    )
    assert (
        totals == (0, 31, 62, 93, 124, 279)
        and {*scales} == {1}
        and {*peer_counts} == {6}
    )
    assert spi_values[0] == pytest.approx(NormalDist().inv_cdf(1 / 6)) and list(
        spi_values
    ) == sorted(spi_values)


def test_rolling_totals_require_every_month_in_window(spark):
    dates = (
        date
        for date in make_date_range("2001-01-01", 2922)
        if (date.year, date.month) != (2004, 2)
    )
    rows = [
        {"ghcn_id": "A", "obs_date": date, "precip": date.year - 2000.0}
        for date in dates
    ]
    spi_df = drought.precipitation_index(table(spark, "ghcnd_weather", rows))
    spi_df = spi_df.filter("month_start IN (DATE '2004-04-01', DATE '2004-01-01')")
    assert collect_sorted_tuples(spi_df, "scale_months", "precip_total") == [
        (1, 120),
        (1, 124),
        (3, 307),
        (12, 1126),
    ]


def test_water_balance_tracks_runoff_and_deficit_and_skips_invalid_days(spark):
    dates = make_date_range("2021-09-03", 40)
    rows = [
        {"obs_date": date, "tmin": 14.0, "tmax": 30.0, "precip": 0.0} for date in dates
    ]
    rows[0]["precip"], rows[1]["tmin"], rows[-1]["precip"] = 20.0, 31.0, 30.0
    daily_df = table(
        spark,
        "ghcnd_weather",
        [row | {"ghcn_id": ghcn_id} for row in rows for ghcn_id in "AB"],
    )
    stations_df = table(
        spark, "ghcnd_meta", [{"ghcn_id": "A", "latitude": -20.0}, {"ghcn_id": "B"}]
    )
    first, second, *_, dry_day, last = (
        drought.water_balance(daily_df, stations_df).orderBy("obs_date").collect()
    )
    # The FAO worked example gives extraterrestrial radiation of 32.2 MJ/m^2 at 20 S on 3 September.
    assert first.et0 == pytest.approx(0.0023 * 0.408 * 32.2 * 39.8 * 4, rel=1e-3)
    assert (first.soil_water, first.runoff) == (100, pytest.approx(20 - first.et0))
    assert (second.obs_date, second.soil_water) == (day("2021-09-05"), 100 - second.et0)
    assert (dry_day.soil_water, dry_day.deficit, last.soil_water) == (
        0,
        dry_day.et0,
        30 - last.et0,
    )
