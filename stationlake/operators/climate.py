"""Climate statistics from current daily records: normals, monthly means and trends."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.geo import floor_to_grid, has_coordinates
from stationlake.functions.measures import is_plausible, mean_temperature
from stationlake.functions.times import common_day_of_year, month_start
from stationlake.operators.columns import unpivot_cases
from stationlake.schemas import CORE_ELEMENTS, DAILY_ELEMENTS

CELL_KEY = ("cell_lat", "cell_lon")

# Percentile thresholds for cold nights (tmin) and warm days (tmax).
_TAIL_PERCENTILES = {"tmin": 10, "tmax": 90}


def compute_daily_normals(daily_df: DataFrame, half_width: int = 7) -> DataFrame:
    """Compute means and tail percentiles per day of year over a centred window across all years.

    Each value belongs to many overlapping windows, each of which must be sorted. Doing this per
    station in NumPy is several times faster than exploding the rows in Spark.
    """
    day_of_year_df = daily_df.select(
        "ghcn_id", common_day_of_year("obs_date").alias("day"), *CORE_ELEMENTS
    )
    return day_of_year_df.groupBy("ghcn_id").applyInArrow(
        lambda station_table: _compute_station_normals(station_table, half_width),
        "ghcn_id string, day_of_year int, day_count long, normal_tmin double, normal_tmax double, "
        "normal_precip double, tmin_p10 double, tmax_p90 double",
    )


def _compute_station_normals(station_table: pa.Table, half_width: int) -> pa.Table:
    station_table = station_table.sort_by("day")
    day_idx = station_table["day"].to_numpy() - 1
    calendar_days = np.arange(365, dtype=np.int32)
    occurrence_idx = np.arange(len(day_idx)) - np.searchsorted(day_idx, day_idx)
    window_idx = (
        calendar_days[:, None] + np.arange(-half_width, half_width + 1)
    ) % len(calendar_days)

    def sum_over_windows(weights: np.ndarray) -> np.ndarray:
        return np.bincount(day_idx, weights, len(calendar_days))[window_idx].sum(axis=1)

    day_count = sum_over_windows(np.ones(len(day_idx))).astype(np.int64)
    normals = {"day_of_year": calendar_days + 1, "day_count": day_count}
    for name in CORE_ELEMENTS:
        values = station_table[name].to_numpy()
        has_value = ~np.isnan(values)
        count = sum_over_windows(has_value).astype(np.int64)
        mean = sum_over_windows(np.where(has_value, values, 0)) / count.clip(1)
        normals[f"normal_{name}"] = pa.array(mean, mask=count == 0)
        if percentile := _TAIL_PERCENTILES.get(name):
            # Build one row of values per window, padded with NaN, which sorts last.
            values_by_day = np.full(
                (len(calendar_days), occurrence_idx.max() + 1), np.nan
            )
            values_by_day[day_idx, occurrence_idx] = values
            sorted_windows = np.sort(
                values_by_day[window_idx].reshape(len(calendar_days), -1)
            )
            thresholds = sorted_windows[calendar_days, (count * percentile - 1) // 100]
            normals[f"{name}_p{percentile}"] = pa.array(thresholds, mask=count == 0)
    ghcn_ids = pa.repeat(station_table["ghcn_id"][0], len(calendar_days))
    return pa.table({"ghcn_id": ghcn_ids, **normals}).filter(day_count > 0)


def compute_monthly_means(daily_df: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute ``mean_temp`` for station-months with at least ``min_days`` days of plausible data."""
    return (
        daily_df.filter(is_plausible("tmin", "tmax"))
        .groupBy("ghcn_id", month_start("obs_date").alias("month_start"))
        .agg(
            F.avg(mean_temperature()).alias("mean_temp"),
            F.count("*").alias("day_count"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("day_count")
    )


def compute_monthly_anomalies(
    monthly_means: DataFrame, min_years: int = 3
) -> DataFrame:
    """Add ``anomaly``, the deviation from the station's average for that calendar month.

    Calendar months with fewer than ``min_years`` years of data have no baseline and are dropped.
    """
    baseline_window = Window.partitionBy("ghcn_id", "calendar_month")
    anomaly = F.col("mean_temp") - F.avg("mean_temp").over(baseline_window)
    return (
        monthly_means.withColumn("calendar_month", F.month("month_start"))
        .withColumn(
            "anomaly", F.when(F.count("*").over(baseline_window) >= min_years, anomaly)
        )
        .filter("anomaly IS NOT NULL")
        .drop("calendar_month")
    )


def with_grid_cells(
    df: DataFrame, stations: DataFrame, cell_size_deg: int = 5
) -> DataFrame:
    """Add the south-west corner of each station's grid cell. Drop stations without coordinates."""
    station_cells = stations.filter(has_coordinates()).select(
        "ghcn_id",
        floor_to_grid("latitude", cell_size_deg).alias("cell_lat"),
        floor_to_grid("longitude", cell_size_deg).alias("cell_lon"),
    )
    return df.join(station_cells, "ghcn_id")


def compute_gridded_anomalies(
    daily_df: DataFrame, stations: DataFrame, cell_size_deg: int = 5
) -> DataFrame:
    """Compute the unweighted mean of station anomalies per grid cell and month."""
    return (
        with_grid_cells(
            compute_monthly_anomalies(compute_monthly_means(daily_df)),
            stations,
            cell_size_deg,
        )
        .groupBy(*CELL_KEY, "month_start")
        .agg(
            F.count("*").alias("station_count"), F.avg("anomaly").alias("mean_anomaly")
        )
    )


def compute_temperature_trends(daily_df: DataFrame, min_slopes: int = 24) -> DataFrame:
    """Estimate each station's temperature trend per decade with the seasonal Theil-Sen estimator.

    The estimate is the median slope between means of the same calendar month in different years,
    which is robust to seasonality, gaps and a few outlier months. The number of slopes depends only
    on the length of the record.
    """
    prior_years_window = (
        Window.partitionBy("ghcn_id", F.month("month_start"))
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    month_pairs = (
        compute_monthly_means(daily_df)
        .repartition("ghcn_id")
        .withColumn("year", F.year("month_start"))
        .withColumn(
            "history",
            F.collect_list(F.struct("year", "mean_temp")).over(prior_years_window),
        )
        .select("*", F.posexplode_outer("history").alias("place", "earlier"))
    )
    slope = F.expr("(mean_temp - earlier.mean_temp) / (year - earlier.year)")
    return (
        month_pairs.groupBy("ghcn_id")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0)
            .cast("int")
            .alias("month_count"),
            F.count("place").alias("pair_count"),
            (10 * F.median(slope)).alias("trend_per_decade"),
        )
        .filter(F.col("pair_count") >= min_slopes)
    )


def estimate_active_stations(daily_df: DataFrame) -> DataFrame:
    """Count values and estimate distinct stations per country and element.

    Results are reported by month, by year and overall. HyperLogLog sketches (about 0.8% standard
    error) are built once per month and merged for longer periods to avoid rescanning the daily data.
    """
    station_months = daily_df.groupBy(
        "ghcn_id", month_start("obs_date").alias("month")
    ).agg(*(F.count(name).alias(name) for name in DAILY_ELEMENTS))
    counts_by_element = {name: {"value_count": F.col(name)} for name in DAILY_ELEMENTS}
    monthly_sketches = (
        station_months.select(
            "ghcn_id", "month", unpivot_cases("element", counts_by_element)
        )
        .filter("value_count > 0")
        .groupBy(F.substring("ghcn_id", 1, 2).alias("country_code"), "element", "month")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.hll_sketch_agg(F.xxhash64("ghcn_id"), 14).alias("stations"),
        )
    )
    year = F.format_string("%04d", F.year("month"))
    periods = F.array(
        F.format_string("%s-%02d", year, F.month("month")), year, F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period_name", F.explode(periods))
        .groupBy("country_code", "element", "period_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias(
                "station_estimate"
            ),
        )
    )
