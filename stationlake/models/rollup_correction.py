"""Bias correction of highs rolled up from sub-daily readings, calibrated on the daily record."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.measures import is_plausible
from stationlake.operators.columns import unpivot_cases
from stationlake.operators.daily import with_local_date
from stationlake.operators.quality import SPIKE_DEGREES
from stationlake.operators.timeline import TimeBoundaries, with_adjacent
from stationlake.operators.versions import transform_timelines
from stationlake.schemas import STATION_DAY_KEY
from stationlake.session import materialize

# Number of training days at which a station's offset and the network offset have equal weight.
_PRIOR_DAYS = 5


def predict_corrected_highs(
    reading_versions: DataFrame,
    stations: DataFrame,
    linked_days: DataFrame,
    test_from: datetime.date,
) -> DataFrame:
    """Train on the days before ``test_from`` and estimate daily highs from that date on.

    The model corrects three sources of roll-up error. Spikes are filtered out. Stations that report
    the high a day late use the previous day's maximum. Peaks missed between readings are covered
    by an additive offset: the station's median residual, shrunk towards the network median when
    the station has few training days.
    """
    actual = linked_days.select(*STATION_DAY_KEY, F.col("tmax").alias("actual_tmax"))
    examples = _daily_maxima(reading_versions, stations).join(
        actual, list(STATION_DAY_KEY)
    )
    examples = materialize(
        examples.filter(is_plausible("rollup_tmax", "actual_tmax")), "examples"
    )
    is_training = F.col("obs_date") < F.lit(test_from)
    training = examples.filter(is_training)

    residual = F.col("actual_tmax") - F.col("same_day")
    network_offset = training.agg(F.percentile_approx(residual, 0.5)).first()[0] or 0.0
    baseline = F.when(F.col("files_late"), F.col("day_before")).otherwise(
        F.col("same_day")
    )
    station_weight = F.col("day_count") / (F.col("day_count") + _PRIOR_DAYS)
    offset = network_offset + F.coalesce(
        station_weight * (F.col("offset") - network_offset), F.lit(0.0)
    )
    held_out = examples.filter(~is_training)
    return held_out.join(_fit_station_biases(training), "station_id", "left").select(
        *STATION_DAY_KEY,
        "rollup_tmax",
        "actual_tmax",
        (baseline + offset).alias("predicted_tmax"),
    )


def _daily_maxima(reading_versions: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each local day's raw maximum and the despiked same-day and previous-day maxima."""

    def with_adjacent_temps(
        readings: DataFrame, boundaries: TimeBoundaries
    ) -> DataFrame:
        temperatures = readings.filter("air_temp IS NOT NULL")
        return with_adjacent(
            temperatures, ["station_id"], "date_time", ["air_temp"], boundaries
        )

    adjacent_max = F.greatest("previous.air_temp", "next.air_temp")
    is_spike = F.col("air_temp") - adjacent_max > SPIKE_DEGREES
    despiked_temp = F.when(
        is_plausible("air_temp") & ~is_spike.eqNullSafe(True), F.col("air_temp")
    )
    station_window = Window.partitionBy("station_id").orderBy(F.unix_date("obs_date"))
    previous_day = station_window.rangeBetween(-1, -1)
    return (
        with_local_date(
            transform_timelines(reading_versions, with_adjacent_temps), stations
        )
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.max("air_temp").alias("rollup_tmax"),
            F.coalesce(F.max(despiked_temp), F.max("air_temp")).alias("same_day"),
        )
        .withColumn(
            "day_before", F.coalesce(F.max("same_day").over(previous_day), "same_day")
        )
    )


def _fit_station_biases(training: DataFrame) -> DataFrame:
    """Estimate each station's reporting lag (``files_late``) and median ``offset`` at that lag."""
    residuals = {
        reports_late: {"shortfall": F.col("actual_tmax") - F.col(baseline)}
        for reports_late, baseline in ((False, "same_day"), (True, "day_before"))
    }
    quartiles = F.percentile("shortfall", [0.25, 0.5, 0.75])
    fits = (
        training.select("station_id", unpivot_cases("files_late", residuals))
        .groupBy("station_id", "files_late")
        .agg(
            (quartiles[2] - quartiles[0]).alias("scatter"),
            quartiles[1].alias("offset"),
            F.count("*").alias("day_count"),
        )
        .filter(F.col("day_count") >= _PRIOR_DAYS)
    )
    # Late reporting is rare, so penalise it to require a clearly better fit.
    loss = F.when(F.col("files_late"), 2 * F.col("scatter")).otherwise(F.col("scatter"))
    best_fit = F.min(
        F.struct(loss.alias("misfit"), "files_late", "offset", "day_count")
    )
    return (
        fits.groupBy("station_id")
        .agg(best_fit.alias("best"))
        .select("station_id", "best.*")
    )
