"""Tests for models and approximations using brute force, held-out data and injected faults."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationlake.models import (
    breakpoints,
    climate_zones,
    forecasts,
    kriging,
    regional,
    return_levels,
    rollup_correction,
    sensor_faults,
    similarity,
)
from stationlake.plans import climate, fitted, subdaily
from stationlake.plans.dataset import Dataset
from stationlake.plans.sql import with_views
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_date_range,
    connect_duckdb,
    table,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_sql(data_dir, sql: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(with_views(sql)).to_arrow_table().to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT station_id, date_trunc('month', date_time)::DATE AS month_start,
                  list(air_temp ORDER BY air_temp) AS temps
           FROM current_readings WHERE air_temp IS NOT NULL GROUP BY ALL""",
    )
    actual = to_pandas(subdaily.approx_temperature_quantiles(spark, data_dir))
    for row in exact.merge(actual, how="outer").itertuples():
        assert row.value_count == len(row.temps)
        for quantile, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = np.flatnonzero(row.temps == value) + 1
            assert (
                np.abs(ranks - quantile * row.value_count).min()
                <= 0.005 * row.value_count + 1
            )


def test_approx_station_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT ghcn_id[:2] AS country_code, element, period_name,
                  count(*) AS true_values, count(DISTINCT ghcn_id) AS stations
           FROM current_values,
                unnest([strftime(obs_date, '%Y-%m'), year(obs_date)::TEXT, 'all']) p(period_name)
           GROUP BY ALL""",
    )
    joined = exact.merge(
        to_pandas(climate.approx_active_stations(spark, data_dir)), how="outer"
    )
    assert (joined.value_count == joined.true_values).all()
    assert (
        (joined.station_estimate - joined.stations).abs()
        <= (0.05 * joined.stations).clip(2)
    ).all()


def test_regional_series_matches_least_squares_regardless_of_shard_size(
    spark, data_dir
):
    monthly_means = run_sql(
        data_dir,
        """SELECT *, 5 * floor(latitude / 5) AS cell_lat, 5 * floor(longitude / 5) AS cell_lon
           FROM monthly_means JOIN ghcnd_stations USING (ghcn_id)""",
    )
    expected = []
    for cell, rows in monthly_means.groupby(["cell_lat", "cell_lon"]):
        month_dummies, station_dummies = pd.get_dummies(
            rows.month_start
        ), pd.get_dummies(rows.ghcn_id)
        penalty = np.eye(month_dummies.shape[1] + station_dummies.shape[1])[
            month_dummies.shape[1] :
        ]
        design_matrix = np.vstack(
            [np.hstack([month_dummies, station_dummies]), penalty]
        )
        coefficients = np.linalg.lstsq(
            design_matrix, np.pad(rows.mean_temp, (0, len(penalty)))
        )[0]
        expected += [
            (*cell, month, count, pytest.approx(level + 273.15, rel=1e-9))
            for (month, count), level in zip(month_dummies.sum().items(), coefficients)
        ]
    dataset = Dataset(spark, data_dir)
    for shard_size in (2, 1000):
        actual_df = regional.regional_series(
            dataset.days(), dataset.ghcnd_stations(), 5, shard_size
        )
        assert collect_sorted_tuples(actual_df) == expected


def brute_force_changepoints(months: list, values: np.ndarray) -> list[tuple]:
    if len(values) < 24 or values.var(ddof=1) <= 1e-9:
        return []

    def score_split(index):
        segments = np.split(values, [index])
        return sum(
            len(s) * (s.mean() - values.mean()) ** 2 for s in segments
        ) / values.var(ddof=1)

    best_index = max(range(12, len(values) - 11), key=score_split)
    if score_split(best_index) <= 10:
        return []
    shift = values[best_index:].mean() - values[:best_index].mean()
    return [
        *brute_force_changepoints(months[:best_index], values[:best_index]),
        (
            months[best_index],
            pytest.approx(shift),
            pytest.approx(score_split(best_index)),
        ),
        *brute_force_changepoints(months[best_index:], values[best_index:]),
    ]


def test_breakpoints_match_brute_force_search(spark, data_dir):
    anomalies = run_sql(
        data_dir,
        """SELECT ghcn_id, month_start, mean_temp - avg(mean_temp) OVER season AS anomaly
           FROM monthly_means WINDOW season AS (PARTITION BY ghcn_id, month(month_start))
           QUALIFY count(*) OVER season >= 3 ORDER BY ALL""",
    )
    expected = [
        (station, *split)
        for station, rows in anomalies.groupby("ghcn_id")
        for split in brute_force_changepoints(
            list(rows.month_start), rows.anomaly.to_numpy()
        )
    ]
    assert (
        collect_sorted_tuples(fitted.temperature_breakpoints(spark, data_dir))
        == expected
    )


def test_segment_series_breaks_ties_by_earliest_index_and_skips_constant_series():
    plateau = np.repeat([0.0, 1.0, 0.0], 20)
    assert [
        split["place"] for split in breakpoints.segment_series(plateau, 12, 10)
    ] == [20, 40]
    assert breakpoints.segment_series(np.full(60, 0.1), 12, 10) == []


def test_return_levels_use_maximum_likelihood_gumbel_fit(spark):
    maxima_by_station = {
        "usual": [31.0, 48.2, 40.5, 77.1, 35.0, 52.3],
        "one flood": [0.0, 0.0, 0.0, 0.0, 9000.0],
        "narrow": [900.0, 900.1, 900.1, 900.1, 900.1],
        "constant": [5.0] * 5,
        "short": [1.0, 2.0, 3.0, 4.0],
    }
    rows = [
        {
            "ghcn_id": station,
            "obs_date": date,
            "precip": max_precip if date.day == 9 else 0.0,
        }
        for station, annual_maxima in maxima_by_station.items()
        for year, max_precip in enumerate([*annual_maxima, 1e5])
        for date in make_date_range(
            f"200{year}-01-01", 300 if year < len(annual_maxima) else 299
        )
    ]
    fits = to_pandas(
        return_levels.fit_rain_return_levels(table(spark, "ghcnd_weather", rows))
    )
    assert set(fits.ghcn_id) == {"usual", "one flood", "narrow"}
    for fit in fits.itertuples():
        standardized = (
            np.array(maxima_by_station[fit.ghcn_id]) - fit.location_mm
        ) / fit.scale_mm
        assert np.exp(-standardized).mean() == pytest.approx(1, rel=1e-9)
        assert (standardized * (1 - np.exp(-standardized))).mean() == pytest.approx(
            1, rel=1e-9
        )
        standardized_level = (fit.level_100y - fit.location_mm) / fit.scale_mm
        assert np.exp(-np.exp(-standardized_level)) == pytest.approx(0.99)


@pytest.mark.parametrize("count", [4, 6000])
def test_similar_stations_have_high_nearest_neighbor_recall(spark, count):
    rng = np.random.default_rng(2)
    seasonality = np.repeat(np.cos(np.arange(12) / 12 * 2 * np.pi), 2)
    signal = rng.normal(size=(count, 3)) @ np.stack(
        [np.full(24, 9), 8 * seasonality, [-1, 1] * 12]
    )
    points = signal + rng.normal(0, 0.5, (count, 24))
    points[: count // 3] = points[0]
    profiles = pd.DataFrame(
        {"ghcn_id": np.arange(count).astype(str), "profile": points.tolist()}
    )
    actual = to_pandas(
        similarity.find_similar_stations(spark.createDataFrame(profiles), block=64)
    )

    query_ids = actual.ghcn_id.astype(int)
    neighbor_ids = actual.similar_id.astype(int)
    k = min(5, count - 1)
    assert (
        list(np.bincount(query_ids)) == [k] * count
        and (query_ids != neighbor_ids).all()
    )
    assert np.allclose(
        actual.profile_distance,
        np.linalg.norm(points[query_ids] - points[neighbor_ids], axis=1),
    )
    kth_distances = np.array(
        [np.sort(np.linalg.norm(points - p, axis=1))[k] for p in points]
    )
    assert (actual.profile_distance <= kth_distances[query_ids] + 1e-9).mean() >= 0.9


def test_similar_stations_are_exact_for_small_network(spark, data_dir):
    reference_sql = with_views("""WITH months AS (
             SELECT ghcn_id, month(obs_date) AS month, avg(tmin) AS low, avg(tmax) AS high
             FROM current_days WHERE tmin BETWEEN -89 AND 57 AND tmax BETWEEN -89 AND 57
             GROUP BY ALL
           ), apart AS (
             SELECT a.ghcn_id, b.ghcn_id AS similar_id,
                    sqrt(sum((a.low - b.low) ** 2 + (a.high - b.high) ** 2)) AS profile_distance
             FROM months a JOIN months b ON a.month = b.month AND a.ghcn_id <> b.ghcn_id
             GROUP BY ALL HAVING count(*) = 12
           )
           SELECT ghcn_id, rank() OVER (PARTITION BY ghcn_id ORDER BY profile_distance) AS place,
                  similar_id, profile_distance
           FROM apart QUALIFY place <= 5""")
    actual_df = fitted.approx_similar_stations(spark, data_dir)
    assert_same_rows(
        actual_df, connect_duckdb(data_dir).sql(reference_sql).to_arrow_table()
    )


def test_climate_features_weight_months_equally(spark, data_dir):
    reference_sql = with_views(
        """SELECT ghcn_id, avg(warmth) AS mean_temp, max(warmth) - min(warmth) AS temp_range,
                  avg(rain) AS mean_precip
           FROM (SELECT ghcn_id, month(obs_date), avg((tmin + tmax) / 2) AS warmth,
                        avg(precip) AS rain
                 FROM current_days
                 WHERE tmin BETWEEN -89 AND 57 AND tmax BETWEEN -89 AND 57 AND precip >= 0
                 GROUP BY ALL)
           GROUP BY ALL HAVING count(*) = 12"""
    )
    actual_df = climate_zones.compute_climate_features(Dataset(spark, data_dir).days())
    assert_same_rows(
        actual_df, connect_duckdb(data_dir).sql(reference_sql).to_arrow_table()
    )


def test_climate_zones_converge_with_low_inertia(spark, sample_dir):
    zones = to_pandas(fitted.cluster_climate_zones(spark, sample_dir))
    features = zones[list(climate_zones.CLIMATE_FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(zones.zone_number).mean()
    sq_distances = ((standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5, 6]
        and centroids.mean_temp.is_monotonic_increasing
    )
    assert (sq_distances.argmin(axis=1) + 1 == zones.zone_number).all()
    assert sq_distances.min(axis=1).sum() <= 0.4 * (standardized**2).sum().sum()


def test_zone_count_is_capped_at_distinct_feature_vectors(spark):
    rows = [
        {"ghcn_id": station, "obs_date": date, "tmin": 0.0, "tmax": tmax, "precip": 1.0}
        for station, tmax in {"A": 20.0, "B": 10.0, "C": 20.0}.items()
        for date in make_date_range("2020-01-01", 366)[::20]
    ]
    zones_df = climate_zones.climate_zones(table(spark, "ghcnd_weather", rows))
    assert collect_sorted_tuples(zones_df) == [
        ("A", 10, 0, 1, 2),
        ("B", 5, 0, 1, 1),
        ("C", 10, 0, 1, 2),
    ]


def test_clustering_raises_when_every_restart_has_empty_cluster(spark, monkeypatch):
    rows = [
        {"ghcn_id": station, "obs_date": date, "tmin": 0.0, "tmax": tmax, "precip": 1.0}
        for station, tmax in {"A": 20.0, "B": 10.0}.items()
        for date in make_date_range("2020-01-01", 366)[::20]
    ]
    stub_model = SimpleNamespace(summary=SimpleNamespace(clusterSizes=[2, 0]))
    monkeypatch.setattr(climate_zones.KMeans, "fit", lambda self, df: stub_model)
    with pytest.raises(ValueError, match="filled 2 zones"):
        climate_zones.climate_zones(table(spark, "ghcnd_weather", rows))


def test_tmax_forecast_beats_persistence_baseline(spark, sample_dir):
    predictions = to_pandas(fitted.forecast_next_day_tmax(spark, sample_dir))
    mae = (
        predictions[["predicted_tmax", "previous_tmax"]]
        .sub(predictions.actual_tmax, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_tmax <= 0.97 * mae.previous_tmax


def test_wet_day_brier_score_beats_base_rate(spark, sample_dir):
    predictions = to_pandas(fitted.predict_wet_day(spark, sample_dir))
    assert predictions.wet_probability.between(0, 1).all()
    assert (
        (predictions.wet_probability - predictions.was_wet) ** 2
    ).mean() <= 0.97 * predictions.was_wet.var(ddof=0)


@pytest.mark.parametrize(
    ("forecast", "element", "usable"),
    [
        (forecasts.forecast_highs, "tmax", "BETWEEN -89 AND 57"),
        (forecasts.forecast_wet_days, "precip", "IS NOT NULL"),
    ],
)
def test_forecasts_cover_all_held_out_days_without_data_leakage(
    spark, awkward_dir, forecast, element, usable
):
    daily_df = Dataset(spark, awkward_dir).days()
    cutoff = day("2024-11-15")
    offset = F.when(daily_df.obs_date >= cutoff, 0.5).otherwise(0.0)
    perturbed_df = daily_df.withColumns(
        {name: daily_df[name] + offset for name in ("tmin", "tmax", "precip")}
    )
    before_df, after_df = (
        forecast(df, day("2024-01-01")) for df in (daily_df, perturbed_df)
    )
    columns = ["ghcn_id", "obs_date", before_df.columns[-1]]
    up_to_cutoff = F.col("obs_date") <= cutoff
    assert_same_rows(
        after_df.where(up_to_cutoff).select(columns),
        before_df.where(up_to_cutoff).select(columns),
    )

    expected_keys = run_sql(
        awkward_dir,
        f"""SELECT d.ghcn_id, d.obs_date FROM current_days d
            JOIN current_days p ON p.ghcn_id = d.ghcn_id AND p.obs_date + 1 = d.obs_date
            WHERE year(d.obs_date) >= 2024 AND d.{element} {usable} AND p.{element} {usable}""",
    )
    joined = expected_keys.merge(to_pandas(before_df), how="outer")
    assert len(joined) == len(expected_keys) and np.isfinite(joined[columns[-1]]).all()


def test_corrected_tmax_beats_rollup_without_label_leakage(spark, sample_dir):
    result_df = fitted.learn_rollup_correction(spark, sample_dir)
    predictions = to_pandas(result_df)
    errors = (
        predictions[["predicted_tmax", "rollup_tmax"]]
        .sub(predictions.actual_tmax, axis=0)
        .abs()
    )
    assert errors.predicted_tmax.mean(skipna=False) <= 0.9 * errors.rollup_tmax.mean()

    dataset = Dataset(spark, sample_dir)
    cutoff = fitted.CORRECTION_TEST_START
    is_test_label = (F.col("obs_date") >= cutoff) & F.col("tmax").between(-50, 50)
    masked_df = dataset.linked_days().withColumn(
        "tmax", F.when(is_test_label, 0.0).otherwise(F.col("tmax"))
    )
    readings_df = dataset.table("synoptic_weather")
    stations_df = dataset.synoptic_stations()
    masked_result_df = rollup_correction.predict_corrected_highs(
        readings_df, stations_df, masked_df, cutoff
    )
    assert_same_rows(
        masked_result_df.drop("actual_tmax"), result_df.drop("actual_tmax")
    )


def test_rollup_correction_covers_all_in_range_tmax_pairs(spark, awkward_dir):
    reference_sql = with_views(
        """SELECT station_id, obs_date, r.tmax AS rollup_tmax, d.tmax AS actual_tmax
           FROM rolled_days r JOIN linked_days d USING (station_id, obs_date)
           WHERE obs_date >= DATE '2024-12-01'
             AND r.tmax BETWEEN -89 AND 57 AND d.tmax BETWEEN -89 AND 57"""
    )
    actual_df = (
        fitted.learn_rollup_correction(spark, awkward_dir)
        .dropna()
        .drop("predicted_tmax")
    )
    assert_same_rows(
        actual_df, connect_duckdb(awkward_dir).sql(reference_sql).to_arrow_table()
    )


def generate_station_network(
    count: int, day_count: int, noise: float
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Generate spatially correlated daily temperatures and stations at varying elevations."""
    rng = np.random.default_rng(4)
    lat, lon_offset, relative_elevation = rng.uniform(size=(3, count))
    stations = pd.DataFrame(
        {
            "ghcn_id": [f"S{number}" for number in range(count)],
            "latitude": lat,
            "longitude": (lon_offset + 359.5) % 360 - 180,
            "elevation": 2000 * relative_elevation,
        }
    )
    distances_km = 111 * np.hypot(lat - lat[:, None], lon_offset - lon_offset[:, None])
    signal = rng.multivariate_normal(
        20 - 10 * relative_elevation, 9 * np.exp(-distances_km / 400), day_count
    )
    highs = signal + rng.normal(0, noise, signal.shape)
    dates = pd.Index(make_date_range("2015-01-01", day_count), name="obs_date")
    daily = (
        pd.DataFrame(highs, dates, stations.ghcn_id).stack().reset_index(name="tmax")
    )
    return daily.assign(tmin=daily.tmax - 8), stations


def test_injected_step_changes_are_attributed_to_station_and_corrected(spark):
    ground_truth, stations = generate_station_network(
        count=8, day_count=2200, noise=0.5
    )
    injected = [
        ("S0", "2016-07-01", 1.5),
        ("S0", "2019-02-01", -1.0),
        ("S3", "2018-01-01", 2.0),
    ]
    daily = ground_truth.copy()
    for station, month, shift in injected:
        before_break = (daily.ghcn_id == station) & (daily.obs_date < day(month))
        daily.loc[before_break, ["tmin", "tmax"]] -= shift
    daily = spark.createDataFrame(daily)
    stations = spark.createDataFrame(stations)

    detected = collect_sorted_tuples(
        breakpoints.detect_station_steps(daily, stations),
        "ghcn_id",
        "break_month",
        "shift",
    )
    assert detected == [
        (s, day(month), pytest.approx(shift, abs=0.15)) for s, month, shift in injected
    ]
    homogenized = ground_truth.merge(
        to_pandas(breakpoints.homogenize(daily, stations).drop("tmin", "tmax"))
    )
    assert (
        len(homogenized) == len(ground_truth)
        and (homogenized.adjusted_tmax - homogenized.tmax).abs().max() < 0.2
    )


def test_detects_each_consecutive_step_change(spark):
    daily, stations = generate_station_network(count=8, day_count=3650, noise=0.5)
    break_months = [day(f"{year}-07-01") for year in range(2016, 2023)]
    for month in break_months:
        daily.loc[
            (daily.ghcn_id == "S0") & (daily.obs_date < month), ["tmin", "tmax"]
        ] -= 1.5
    steps_df = breakpoints.detect_station_steps(
        spark.createDataFrame(daily), spark.createDataFrame(stations)
    )
    expected = [("S0", month, pytest.approx(1.5, abs=0.15)) for month in break_months]
    assert (
        collect_sorted_tuples(steps_df, "ghcn_id", "break_month", "shift") == expected
    )


def test_kriging_predicts_held_out_stations_with_calibrated_standard_error(spark):
    daily, stations = generate_station_network(count=60, day_count=100, noise=0.3)
    held_out_df = spark.createDataFrame(stations[:10])
    train_df = spark.createDataFrame(stations[10:])
    sampled_df = spark.createDataFrame(daily.sample(frac=0.8, random_state=0))
    joined = to_pandas(
        kriging.kriged_highs(sampled_df, train_df, nodes=held_out_df)
    ).merge(
        daily.merge(stations),
        left_on=["grid_lat", "obs_date"],
        right_on=["latitude", "obs_date"],
        suffixes=("", "_true"),
    )
    errors = joined.tmax - joined.tmax_true
    assert len(errors) == 10 * 100
    assert (errors**2).mean() ** 0.5 < 0.8
    assert 0.7 < ((errors / joined.standard_error) ** 2).mean() ** 0.5 < 1.3


def test_kriging_grid_includes_all_in_range_nodes_across_antimeridian(spark):
    daily_df, stations_df = map(
        spark.createDataFrame,
        generate_station_network(count=30, day_count=2, noise=0.3),
    )
    grid_df = kriging.kriged_highs(daily_df, stations_df).where(
        "obs_date = '2015-01-02'"
    )
    grid_lat, grid_lon = np.radians(np.mgrid[-3:4:0.5, -180:180:0.5]).reshape(2, -1, 1)
    lat, lon = np.radians(
        to_pandas(stations_df)[["latitude", "longitude"]].to_numpy()
    ).T
    distances_km = 6371 * np.arccos(
        np.sin(grid_lat) * np.sin(lat)
        + np.cos(grid_lat) * np.cos(lat) * np.cos(grid_lon - lon)
    )
    expected_nodes = np.degrees(
        np.hstack([grid_lat, grid_lon])[distances_km.min(axis=1) <= 150]
    ).round(6)
    assert collect_sorted_tuples(grid_df, "grid_lat", "grid_lon") == sorted(
        map(tuple, expected_nodes)
    )


def test_kriging_estimates_node_from_single_reporting_station(spark):
    daily, stations = generate_station_network(count=30, day_count=30, noise=0.3)
    stations.loc[3, "elevation"] = None
    one_per_day_df = spark.createDataFrame(daily[::31])
    stations_df = spark.createDataFrame(stations).replace(float("nan"), None)
    node_df = spark.createDataFrame(
        [(0.5, 180.0, 0.0)], ["latitude", "longitude", "elevation"]
    )
    actual_df = kriging.kriged_highs(
        one_per_day_df, stations_df, nodes=node_df
    ).dropna()
    assert (
        collect_sorted_tuples(actual_df, "station_count", "model_fitted")
        == [(1, False)] * 30
    )


def test_classifies_injected_sensor_faults_without_false_positives(spark):
    rng = np.random.default_rng(5)
    hours = np.arange(60 * 24)
    signal = 10 + 4 * np.sin(hours / 50) + 5 * np.cos((hours - 15) / 24 * 2 * np.pi)
    series = {
        f"OK{number}": signal + rng.normal(0, 0.4, len(hours)) for number in range(12)
    }
    series["stuck"] = np.where(hours >= 50 * 24, 7.7, series["OK0"])
    series["drift"] = series["OK1"] + (hours / 24 - 30).clip(0) / 7
    series["dead"] = np.where(hours >= 57 * 24, -99.9, series["OK3"])
    series["repaired"] = series["OK4"] + 8 * (hours < 25 * 24)
    series["misplaced"] = series["OK2"] + 8
    readings = [
        {
            "station_id": station,
            "date_time": at("2024-10-01", hours=hour),
            "air_temp": temp,
        }
        for station, temps in series.items()
        for hour, temp in enumerate(temps.round(1))
    ]
    stations = [
        {"station_id": station, "latitude": lat, "longitude": lon, "elevation_ft": 0.0}
        for station, (lat, lon) in zip(series, rng.uniform(0, 0.5, (len(series), 2)))
    ]
    scores_df = sensor_faults.compute_fault_scores(
        table(spark, "synoptic_weather", readings),
        table(spark, "synoptic_meta", stations),
    )
    assert scores_df.count() == len(series) * 60
    faults_df = scores_df.where("station_id <> 'repaired' OR obs_date > '2024-10-30'")
    faults_df = faults_df.select("station_id", "likely_fault").dropna().distinct()
    assert collect_sorted_tuples(faults_df) == [
        (fault, fault) for fault in ("dead", "drift", "misplaced", "stuck")
    ]
