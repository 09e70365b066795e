"""Cluster daily stations into climate zones by temperature, seasonality and precipitation."""

from __future__ import annotations

import itertools

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import is_plausible, mean_temperature
from stationlake.session import materialize

CLIMATE_FEATURES = ("mean_temp", "temp_range", "mean_precip")

# A feature whose standard deviation is below this varies only by floating-point noise.
_CONSTANT_FEATURE_TOLERANCE = 1e-9
_MAX_STARTS = 20


def compute_climate_features(days: DataFrame) -> DataFrame:
    """Compute the three features for each station with valid days in all twelve calendar months."""
    months = (
        days.filter(is_plausible("tmin", "tmax") & (F.col("precip") >= 0))
        .groupBy("ghcn_id", F.month("obs_date"))
        .agg(F.avg(mean_temperature()).alias("temp"), F.avg("precip").alias("precip"))
    )
    stations = months.groupBy("ghcn_id").agg(
        F.avg("temp").alias("mean_temp"),
        (F.max("temp") - F.min("temp")).alias("temp_range"),
        F.avg("precip").alias("mean_precip"),
        F.count("*").alias("month_count"),
    )
    return stations.filter("month_count = 12").drop("month_count")


def climate_zones(days: DataFrame, zones: int = 6, seed: int = 1) -> DataFrame:
    """Cluster the standardised features with k-means. Zones are numbered coldest to warmest."""
    features = materialize(compute_climate_features(days), "climate-traits")
    summary = features.agg(
        F.count_distinct(*(F.round(name, 9) for name in CLIMATE_FEATURES)).alias(
            "distinct"
        ),
        *(
            F.array(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in CLIMATE_FEATURES
        ),
    ).first()
    zones = min(zones, summary["distinct"])
    if zones < 2:
        return features.withColumn("zone_number", F.lit(1))

    standardised = (
        (
            (F.col(name) - mean) / stddev
            if stddev > _CONSTANT_FEATURE_TOLERANCE
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(CLIMATE_FEATURES, summary[1:])
    )
    points = features.withColumn("features", array_to_vector(F.array(*standardised)))
    # K-means occasionally produces an empty cluster, so retry with a different seed.
    for attempt_seed in itertools.islice(itertools.count(seed), _MAX_STARTS):
        model = KMeans(k=zones, seed=attempt_seed, maxIter=300, tol=1e-4).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == zones:
            break
    else:
        raise ValueError(f"No start of k-means filled {zones} zones; ask for fewer.")
    centroids = model.clusterCenters()
    coldest_first = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    zone_number = F.array_position(F.lit(coldest_first), F.col("prediction")).cast(
        "int"
    )
    return model.transform(points).select(
        *features.columns, zone_number.alias("zone_number")
    )
