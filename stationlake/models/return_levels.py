"""Return levels of daily precipitation, from a Gumbel fit to annual maxima."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each iteration halves the interval bracketing the scale; this many reach full double precision.
_BISECTION_ITERATIONS = 56


def fit_rain_return_levels(
    days: DataFrame,
    periods: Sequence[int] = (10, 100),
    min_days: int = 300,
    min_years: int = 5,
) -> DataFrame:
    """Fit a Gumbel distribution per station and compute ``level_<T>y`` for each return period.

    The maximum-likelihood scale equals the mean of the maxima minus their mean weighted by
    ``exp(-x / scale)``. That equation has a single root, which is found by bisection in SQL. The
    smallest annual maximum is subtracted from all maxima to keep the weights from overflowing.
    """
    maxima = (
        days.filter("precip >= 0")
        .groupBy("ghcn_id", F.year("obs_date"))
        .agg(F.max("precip").alias("wettest"), F.count("*").alias("day_count"))
        .filter(F.col("day_count") >= min_days)
        .groupBy("ghcn_id")
        .agg(
            F.count("*").cast("int").alias("year_count"),
            F.min("wettest").alias("least"),
            F.sort_array(F.collect_list("wettest")).alias("maxima"),
        )
        .filter(
            (F.col("year_count") >= min_years)
            & (F.array_max("maxima") > F.col("least"))
        )
        .withColumn("mean_excess", _mean_over_excesses(lambda excess: excess))
    )

    def bisect_scale(lower: Column, step: Column) -> Column:
        midpoint = lower + F.col("mean_excess") / F.pow(2, step)
        weighted_mean = _mean_over_excesses(
            lambda x: x * F.exp(-x / midpoint)
        ) / _mean_over_excesses(lambda x: F.exp(-x / midpoint))
        return F.when(
            midpoint <= F.col("mean_excess") - weighted_mean, midpoint
        ).otherwise(lower)

    scale = F.col("scale_mm")
    location = F.col("location_mm")
    fitted = maxima.withColumn(
        "scale_mm",
        F.aggregate(
            F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)), F.lit(0.0), bisect_scale
        ),
    ).withColumn(
        "location_mm",
        F.col("least")
        - scale * F.log(_mean_over_excesses(lambda x: F.exp(-x / scale))),
    )
    levels = (
        (location - scale * math.log(-math.log(1 - 1 / years))).alias(f"level_{years}y")
        for years in periods
    )
    return fitted.select("ghcn_id", "year_count", location, scale, *levels)


def _mean_over_excesses(func: Callable[[Column], Column]) -> Column:
    """Return the mean of ``func(x - min(maxima))`` over a station's annual maxima."""
    total = F.aggregate(
        "maxima", F.lit(0.0), lambda acc, x: acc + func(x - F.col("least"))
    )
    return total / F.col("year_count")
