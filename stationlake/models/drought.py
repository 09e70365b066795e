"""Drought metrics: the standardised precipitation index and a daily soil water balance."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.measures import (
    is_plausible,
    mean_temperature,
    round_for_comparison,
)
from stationlake.functions.times import month_start
from stationlake.operators.columns import unpivot_cases
from stationlake.schemas import DAY_KEY

# The SPI is clipped to this many standard deviations, a tail probability of 0.001.
MAX_INDEX = 3.09


def precipitation_index(
    days: DataFrame,
    scales: Sequence[int] = (1, 3, 12),
    min_days: int = 25,
    min_samples: int = 5,
) -> DataFrame:
    """Compute the standardised precipitation index (McKee et al. 1993) per month and time scale.

    Each rolling total over ``scale_months`` is compared with the station's totals for the same
    calendar months in all years, using a gamma distribution fitted to the positive totals. ``spi``
    is the cumulative probability expressed as a standard normal quantile. A month needs at least
    ``min_days`` observations and is scaled up to its full length. A fit needs at least
    ``min_samples`` positive totals, with the largest more than 1% above the smallest.
    """
    monthly_precip = (
        days.where("precip >= 0")
        .groupBy("ghcn_id", month_start("obs_date").alias("month_start"))
        .agg(F.avg("precip").alias("mean"), F.count("*").alias("day_count"))
        .where(F.col("day_count") >= min_days)
        .withColumn("amount", F.col("mean") * F.day(F.last_day("month_start")))
    )
    station_window = Window.partitionBy("ghcn_id").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    rolling_sums = {}
    for scale in scales:
        window = station_window.rangeBetween(1 - scale, 0)
        is_complete = F.count("*").over(window) == scale
        rolling_sums[f"total_{scale}"] = F.when(
            is_complete, F.sum("amount").over(window)
        )
    by_scale = {scale: {"precip_total": F.col(f"total_{scale}")} for scale in scales}
    totals = monthly_precip.withColumns(rolling_sums).select(
        "ghcn_id", "month_start", unpivot_cases("scale_months", by_scale)
    )

    fit_window = Window.partitionBy("ghcn_id", "scale_months", F.month("month_start"))
    wet_total = F.when(F.col("precip_total") > 0, F.col("precip_total"))
    with_stats = totals.where("precip_total IS NOT NULL").withColumns(
        {
            "peer_count": F.count("*").over(fit_window).cast("int"),
            "wet_count": F.count(wet_total).over(fit_window),
            "wet_mean": F.avg(wet_total).over(fit_window),
            "log_gap": F.log(F.avg(wet_total).over(fit_window))
            - F.avg(F.log(wet_total)).over(fit_window),
            "spread": round_for_comparison(
                100
                * F.max(wet_total).over(fit_window)
                / F.min(wet_total).over(fit_window)
            ),
        }
    )
    spi = F.pandas_udf(_standardise, "double")(
        F.col("precip_total") / F.col("wet_mean"),
        "log_gap",
        F.expr("wet_count / peer_count"),
    )
    eligible = with_stats.where(
        (F.col("wet_count") >= min_samples) & (F.col("spread") > 101)
    )
    return eligible.select(*totals.columns, "peer_count", spi.alias("spi"))


def _standardise(
    ratio: pd.Series, log_gap: pd.Series, wet_share: pd.Series
) -> pd.Series:
    shape = fit_gamma_shape(log_gap.to_numpy())
    normal = NormalDist()
    probability = 1 - wet_share + wet_share * gamma_cdf(shape, shape * ratio.to_numpy())
    clipped = probability.clip(normal.cdf(-2 * MAX_INDEX), normal.cdf(2 * MAX_INDEX))
    return clipped.map(normal.inv_cdf).clip(-MAX_INDEX, MAX_INDEX)


def fit_gamma_shape(log_gap: np.ndarray) -> np.ndarray:
    """Solve ``log k - digamma k = log(mean) - mean(log)`` for the maximum-likelihood shape."""
    shape = (3 - log_gap + np.sqrt((log_gap - 3) ** 2 + 24 * log_gap)) / (12 * log_gap)
    for _ in range(20):
        # Shift the argument by 10 so the asymptotic series for digamma is accurate enough.
        shifted = shape + 10
        series = (
            1 / (2 * shifted)
            + 1 / (12 * shifted**2)
            - 1 / (120 * shifted**4)
            + 1 / (252 * shifted**6)
        )
        implied_log_gap = (
            series
            - np.log1p(10 / shape)
            + sum(1 / (shape + step) for step in range(10))
        )
        shape = shape * implied_log_gap / log_gap
    return shape


def gamma_cdf(shape: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Evaluate the CDF of a unit-scale gamma distribution using its power series."""
    result = np.zeros(len(value))
    active_idx = np.flatnonzero(value > 0)
    shape = shape[active_idx]
    value = value[active_idx]
    term = np.exp(
        shape * np.log(value) - value - np.fromiter(map(math.lgamma, shape + 1), float)
    )
    # Far above the mean, even the first term underflows and the CDF is effectively 1.
    result[active_idx[(term == 0) & (value > shape)]] = 1
    while len(active_idx):
        result[active_idx] += term
        shape, term = shape + 1, term * value / (shape + 1)
        unconverged = term > 1e-14 * result[active_idx]
        active_idx = active_idx[unconverged]
        shape = shape[unconverged]
        value = value[unconverged]
        term = term[unconverged]
    return result


def water_balance(
    days: DataFrame, stations: DataFrame, capacity_mm: float = 100
) -> DataFrame:
    """Compute each station's daily soil water balance with a bucket model.

    Storage starts at capacity, gains each day's precipitation and loses its ``et0``. Water above
    capacity is ``runoff`` and unmet demand is ``deficit``. Days without valid values and stations
    without a latitude are skipped. Group size is bounded at one row per calendar day.
    """
    valid_days = days.where(is_plausible("tmin", "tmax")).where(
        "tmin <= tmax AND precip >= 0"
    )
    latitudes = stations.where("latitude IS NOT NULL").select("ghcn_id", "latitude")
    with_et0 = valid_days.join(latitudes, "ghcn_id").select(
        *DAY_KEY, "precip", _hargreaves_et0().alias("et0")
    )

    def simulate_station(table: pa.Table) -> pa.Table:
        table = table.sort_by("obs_date")
        net_inflows = table["precip"].to_numpy() - table["et0"].to_numpy()
        levels = itertools.accumulate(
            net_inflows.tolist(),
            lambda level, net_inflow: min(max(level + net_inflow, 0), capacity_mm),
            initial=capacity_mm,
        )
        levels = np.fromiter(levels, float)
        balances = levels[:-1] + net_inflows
        new_columns = (
            levels[1:],
            np.maximum(balances - capacity_mm, 0),
            np.maximum(0 - balances, 0),
        )
        names = [*table.column_names, "soil_water", "runoff", "deficit"]
        return pa.table([*table.columns, *new_columns], names)

    measures_ddl = ", ".join(
        f"{name} double"
        for name in ("precip", "et0", "soil_water", "runoff", "deficit")
    )
    return with_et0.groupBy("ghcn_id").applyInArrow(
        simulate_station, f"ghcn_id string, obs_date date, {measures_ddl}"
    )


def _hargreaves_et0() -> Column:
    """Estimate reference evapotranspiration in mm from temperature (FAO-56, eqs. 21 and 52)."""
    latitude = F.radians("latitude")
    day_angle = 2 * math.pi * F.dayofyear("obs_date") / 365
    declination = 0.409 * F.sin(day_angle - 1.39)
    cos_sunset = -F.tan(latitude) * F.tan(declination)
    sunset_angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cos_sunset)))
    exposure = sunset_angle * F.sin(latitude) * F.sin(declination)
    exposure += F.cos(latitude) * F.cos(declination) * F.sin(sunset_angle)
    radiation = 37.586 * (1 + 0.033 * F.cos(day_angle)) * exposure
    temperature_term = (mean_temperature() + 17.8) * F.sqrt(
        F.col("tmax") - F.col("tmin")
    )
    return F.greatest(0.0023 * 0.408 * radiation * temperature_term, F.lit(0.0)) + 0.0
