"""Scoring each station day for a thermometer that is dead, stuck, drifting or misplaced."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from stationlake.functions.measures import METRES_PER_FOOT, is_plausible
from stationlake.functions.times import (
    MICROS_PER_HOUR,
    local_date,
    time_bucket,
    time_bucket_start,
)
from stationlake.models.kriging import SpatialModel
from stationlake.operators.joins import fan_out_join
from stationlake.operators.nearest import find_station_neighbors
from stationlake.operators.quality import SPIKE_DEGREES
from stationlake.operators.stations import get_common_zones, get_station_zones
from stationlake.schemas import STATION_DAY_KEY
from stationlake.session import materialize

# Each symptom with the least spread assumed for it among healthy stations, in its own unit.
SYMPTOM_SCALES = {
    "dead_share": 0.08,
    "flat_share": 0.08,
    "drift_degrees": 0.3,
    "offset_degrees": 1.0,
    "warmest_solar_hour": 1.0,
}

# A day is compared with other stations only if its readings span this many hours.
_MIN_HOURS_PER_DAY = 17
_IQR_PER_STDDEV = 1.349


def compute_fault_scores(
    readings: DataFrame, stations: DataFrame, alarm: float = 5.0
) -> DataFrame:
    """Score every station day by how far its :func:`symptoms` lie from those of healthy stations.

    Most days at most stations are sound, so healthy behaviour is learnt as the median and quartile
    spread of each symptom over the network. Scores count such standard deviations, and are null
    where there is no evidence. ``likely_fault`` names the highest one if it reaches ``alarm``.
    """
    observed = materialize(compute_symptoms(readings, stations), "symptoms")
    quartiles = observed.agg(
        *(
            F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name)
            for name in SYMPTOM_SCALES
        )
    ).first()

    def deviation(name: str, period: int | None = None) -> Column:
        lower, usual, upper = quartiles[name] or (0.0, 0.0, 0.0)
        off = F.col(name) - usual
        if period:
            off = F.pmod(off + period / 2, F.lit(period)) - period / 2
        return off / max((upper - lower) / _IQR_PER_STDDEV, SYMPTOM_SCALES[name])

    flatness = deviation("flat_share")
    scores = {
        "dead": F.greatest(deviation("dead_share"), F.lit(0.0)),
        "stuck": F.when(flatness < 0, 0.0).otherwise(flatness),
        "drift": F.abs(deviation("drift_degrees")),
        "misplaced": F.greatest(
            F.abs(deviation("offset_degrees")),
            F.abs(deviation("warmest_solar_hour", period=24)),
        ),
    }
    verdicts = (
        F.struct(F.col(f"{fault}_score").alias("score"), F.lit(fault).alias("fault"))
        for fault in scores
    )
    worst = F.greatest(*verdicts)
    scored = observed.withColumns(
        {f"{fault}_score": score for fault, score in scores.items()}
    )
    return scored.withColumns(
        {
            "fault_score": F.coalesce(worst["score"], F.lit(0.0)),
            "likely_fault": F.when(worst["score"] >= alarm, worst["fault"]),
        }
    )


def compute_symptoms(
    readings: DataFrame,
    stations: DataFrame,
    neighbor_count: int = 6,
    radius_km: float = 100,
) -> DataFrame:
    """Signs of a faulty thermometer for each station and local day (UTC day without a zone).

    - ``dead_share``: how many of the readings have no temperature or an impossible one.
    - ``flat_share``: how often the temperature stayed exactly as in the reported hour before.
    - ``offset_degrees``: the last week's difference from the neighbours, allowing for height.
    - ``drift_degrees``: how far that difference has crept one way over two stretches of ten days.
      A move or a repair changes it in only one of them, and is no drift.
    - ``warmest_solar_hour``: when the last week's days peaked, by the sun at the listed longitude.
    """
    days = materialize(_compute_daily_features(readings, stations), "day-shapes")
    levels = days.filter("level IS NOT NULL").select(*STATION_DAY_KEY, "level")
    comparable = stations.join(
        levels.select("station_id").distinct(), "station_id", "left_semi"
    )
    pairs = find_station_neighbors(comparable, "station_id", neighbor_count, radius_km)
    theirs = levels.withColumnRenamed("station_id", "neighbor_id")
    surroundings = (
        fan_out_join(theirs, materialize(pairs, "pairs"), "neighbor_id", "obs_date")
        .groupBy(*STATION_DAY_KEY)
        .agg(F.when(F.count("*") >= 3, F.median("level")).alias("level_around"))
    )
    in_order = Window.partitionBy("station_id").orderBy("day_number")
    last_week = in_order.rangeBetween(-6, 0)
    offset, earlier, earliest = (
        _rolling_median(F.col("residual"), in_order.rangeBetween(-6 - ago, -ago))
        for ago in (0, 10, 20)
    )
    late, early = offset - earlier, earlier - earliest
    drift = (F.signum(late) + F.signum(early)) * F.least(F.abs(late), F.abs(early))
    peak = F.atan2(F.sum("sine").over(last_week), F.sum("cosine").over(last_week))
    return (
        days.join(surroundings, list(STATION_DAY_KEY), "left")
        .withColumn("day_number", F.unix_date("obs_date"))
        .withColumn("residual", F.col("level") - F.col("level_around"))
        .select(
            *STATION_DAY_KEY,
            "dead_share",
            "flat_share",
            drift.alias("drift_degrees"),
            offset.alias("offset_degrees"),
            F.pmod(peak * 12 / math.pi, F.lit(24)).alias("warmest_solar_hour"),
        )
    )


def _rolling_median(value: Column, frame: WindowSpec) -> Column:
    """The median of three or more values in a sliding frame, which ``median`` does not accept."""
    values = F.sort_array(F.collect_list(value).over(frame))
    return F.when(F.size(values) >= 3, F.get(values, (F.size(values) / 2).cast("int")))


def _compute_daily_features(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Each day's dead and flat shares and, if full and lively, its sea-level mean and wave."""
    sound = F.when(is_plausible("air_temp"), F.col("air_temp"))
    hours = readings.groupBy(
        "station_id", time_bucket("date_time", MICROS_PER_HOUR).alias("hour")
    ).agg(
        F.min(sound).alias("temp"),
        (F.min(sound) == F.max(sound)).alias("constant"),
        F.count("*").alias("readings"),
        F.count(sound).alias("sound_readings"),
    )
    in_order = Window.partitionBy("station_id").orderBy("hour")
    temp = F.col("temp")
    before, after = (
        F.expr(f"{way}(temp) IGNORE NULLS").over(in_order) for way in ("lag", "lead")
    )
    is_spike = F.least(F.abs(temp - before), F.abs(temp - after)) > SPIKE_DEGREES
    hours = hours.select(
        "station_id",
        "hour",
        "readings",
        "sound_readings",
        ((temp == before) & F.col("constant")).cast("double").alias("flat"),
        F.when(is_spike, (before + after) / 2).otherwise(temp).alias("temp"),
    )
    sites = stations.select("station_id", "longitude", "elevation_ft")
    hours = hours.join(sites, "station_id", "left").join(
        get_station_zones(stations), "station_id", "left"
    )
    zone = F.coalesce("local_timezone", F.lit("UTC"))
    common = get_common_zones(stations, "local_timezone")
    obs_date = local_date(
        time_bucket_start(F.col("hour"), MICROS_PER_HOUR), zone, common
    )
    sun = F.radians(15 * F.pmod("hour", F.lit(24)) + F.col("longitude"))
    at_sea_level = temp - SpatialModel.lapse_rate * METRES_PER_FOOT * F.col(
        "elevation_ft"
    )
    heard = F.when(temp.isNotNull(), F.col("hour"))
    telling = (F.max(heard) - F.min(heard) >= _MIN_HOURS_PER_DAY) & (
        F.avg("flat") < 0.3
    )
    return hours.groupBy("station_id", obs_date.alias("obs_date")).agg(
        (1 - F.sum("sound_readings") / F.sum("readings")).alias("dead_share"),
        # Two imagined changes keep a chance repeat among very few readings from looking stuck.
        (F.sum("flat") / (F.count("flat") + 2)).alias("flat_share"),
        F.when(telling, F.avg(at_sea_level)).alias("level"),
        F.when(telling, F.covar_pop(temp, F.sin(sun))).alias("sine"),
        F.when(telling, F.covar_pop(temp, F.cos(sun))).alias("cosine"),
    )
