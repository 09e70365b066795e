"""Next-day forecasts for daily stations, using one network-wide model per target.

Features come from a station's recent history and never include its id, so the models also apply to
stations not seen in training. All features use only days before the forecast date.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from stationlake.functions.measures import WET_DAY_MM, is_plausible
from stationlake.schemas import DAY_KEY
from stationlake.session import materialize

# Day-to-day changes beyond this many degrees are mostly errors and must not distort the fit.
_MAX_CHANGE = 10.0

# Window sizes, in reported days, of the rolling means that yesterday's high is compared with.
_ROLLING_WINDOW_SIZES = (2, 7, 21)


def forecast_highs(days: DataFrame, test_from: datetime.date) -> DataFrame:
    """Train on the days before ``test_from`` and forecast daily highs from that date on.

    A linear regression predicts the change from yesterday's high, using yesterday's deviations
    from the station's rolling means as features.
    """
    valid_days = days.filter(is_plausible("tmax")).withColumns(
        {
            "spread": F.when(
                is_plausible("tmin"), F.col("tmax") - F.col("tmin")
            ).otherwise(0.0),
            "day_count": F.row_number().over(_station_date_window()),
        }
    )
    valid_days = valid_days.withColumns(
        {
            f"{name}_so_far": F.sum(name).over(_station_date_window())
            for name in ("tmax", "spread")
        }
    )
    lag_features = {
        "previous_tmax": _lag_one_day("tmax"),
        "clear_sky": _lag_one_day("spread") - _trailing_mean("spread", 7),
        **{
            f"mean_of_{size}": _trailing_mean("tmax", size)
            for size in _ROLLING_WINDOW_SIZES
        },
    }
    previous_tmax = F.col("previous_tmax")
    anomalies = [
        previous_tmax - F.col(f"mean_of_{size}") for size in _ROLLING_WINDOW_SIZES
    ]
    features = [
        *map(_clip, (*anomalies, F.col("clear_sky"))),
        anomalies[1] - _clip(anomalies[1]),
    ]
    examples = valid_days.withColumns(lag_features).select(
        *DAY_KEY,
        previous_tmax,
        F.col("tmax").alias("actual_tmax"),
        _assemble_features(features),
        _clip(F.col("tmax") - previous_tmax).alias("label"),
    )
    training, held_out = _train_test_split(examples, test_from)
    change = F.lit(0.0)
    if not training.isEmpty():
        change = _linear_predictor(
            LinearRegression(solver="normal", regParam=1e-3).fit(training)
        )
    forecast = (F.col("previous_tmax") + change).alias("predicted_tmax")
    return held_out.select(*DAY_KEY, "previous_tmax", "actual_tmax", forecast)


def forecast_wet_days(days: DataFrame, test_from: datetime.date) -> DataFrame:
    """Train on the days before ``test_from`` and forecast wet-day probability from that date on.

    A logistic regression combines whether it rained yesterday with the station's wet-day rate.
    """
    precip_days = days.filter("precip IS NOT NULL").select(
        *DAY_KEY, "precip", (F.col("precip") >= WET_DAY_MM).cast("double").alias("wet")
    )
    was_wet = _lag_one_day("wet")
    had_precip = (_lag_one_day("precip") > 0).cast("double")
    # Smooth the rate with a prior of 5 wet days in 20 for stations with little history.
    history_window = _station_date_window().rowsBetween(Window.unboundedPreceding, -1)
    wet_rate = (F.sum("wet").over(history_window) + 5) / (
        F.count("wet").over(history_window) + 20
    )
    examples = precip_days.select(
        *DAY_KEY,
        _assemble_features([was_wet, had_precip, wet_rate, had_precip * wet_rate]),
        F.when(was_wet.isNotNull(), F.col("wet")).alias("label"),
    )
    training, held_out = _train_test_split(examples, test_from)
    probability = F.lit(0.5)
    if not training.isEmpty():
        model = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4).fit(
            training
        )
        probability = 1 / (1 + F.exp(-_linear_predictor(model)))
    return held_out.select(
        *DAY_KEY,
        (F.col("label") == 1).alias("was_wet"),
        probability.alias("wet_probability"),
    )


def _station_date_window() -> WindowSpec:
    return Window.partitionBy("ghcn_id").orderBy("obs_date")


def _lag_one_day(name: str) -> Column:
    is_next_day = (
        F.datediff("obs_date", F.lag("obs_date").over(_station_date_window())) == 1
    )
    return F.when(is_next_day, F.lag(name).over(_station_date_window()))


def _trailing_mean(name: str, window_size: int) -> Column:
    """Return the mean of the preceding ``window_size`` rows.

    Uses running totals because a sliding window frame is re-aggregated for every row.
    """
    window_sum, count = (
        F.lag(total).over(_station_date_window())
        - F.lag(total, window_size + 1, 0).over(_station_date_window())
        for total in (f"{name}_so_far", "day_count")
    )
    return window_sum / count


def _clip(change: Column) -> Column:
    limit = F.signum(change) * _MAX_CHANGE
    return F.when(F.abs(change) > _MAX_CHANGE, limit).otherwise(change)


def _assemble_features(values: Sequence[Column]) -> Column:
    return F.array(*(F.coalesce(value, F.lit(0.0)) for value in values)).alias("inputs")


def _train_test_split(
    examples: DataFrame, test_from: datetime.date
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples.filter("label IS NOT NULL"), "examples")
    is_training = F.col("obs_date") < F.lit(test_from)
    features = array_to_vector("inputs").alias("features")
    return examples.filter(is_training).select("label", features), examples.filter(
        ~is_training
    )


def _linear_predictor(model) -> Column:
    """Return the model's linear predictor as a native expression, so scoring stays in codegen."""
    terms = (F.col("inputs")[i] * float(w) for i, w in enumerate(model.coefficients))
    return sum(terms, F.lit(float(model.intercept)))
