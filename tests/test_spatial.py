"""Tests comparing nearest-neighbour search and site grouping with brute-force results."""

import numpy as np
import pandas as pd
import pytest

from stationlake.operators.nearest import find_nearest
from stationlake.operators.sites import connected_components, group_stations_by_site
from tests.support import table, collect_sorted_tuples


def generate_clustered_points(count: int, spread_degrees: float) -> pd.DataFrame:
    """Generate point clusters near the North Pole, on the antimeridian and at mid-latitude.

    About a third of the points form a dense hotspot within the mid-latitude cluster.
    """
    rng = np.random.default_rng(1)
    centres = np.array(
        [[90 - 3 * spread_degrees, 0], [-17, 180], [40, -105], [40, -105]]
    )
    cluster_ids = rng.choice(4, count, p=[0.2, 0.2, 0.25, 0.35])
    spread = np.where(
        cluster_ids == 3, rng.choice([0, 1e-5, 1e-3], count), spread_degrees
    )
    latitude, longitude = (
        centres[cluster_ids] + rng.normal(size=(count, 2)) * spread[:, None]
    ).T
    longitude = np.where(cluster_ids == 0, rng.uniform(0, 360, count), longitude)
    return pd.DataFrame(
        {
            "id": [f"P{i:04d}" for i in range(count)],
            "latitude": latitude.clip(-90, 90),
            "longitude": (longitude + 180) % 360 - 180,
        }
    )


def compute_pairwise_distances(points: pd.DataFrame) -> np.ndarray:
    lat, lon = np.radians(points[["latitude", "longitude"]].to_numpy().T)
    unit_xyz = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return (
        2 * 6371 * np.arcsin(np.linalg.norm(unit_xyz[:, None] - unit_xyz, axis=2) / 2)
    )


@pytest.mark.parametrize("crowd", [8, 1000])
def test_find_nearest_is_exact_with_and_without_splitting_dense_cells(spark, crowd):
    points = generate_clustered_points(600, spread_degrees=0.6)
    expected = []
    for origin, distances in enumerate(compute_pairwise_distances(points)):
        ranked = np.argsort(np.round(distances * 1000), kind="stable")
        nearest = [
            target for target in ranked if target != origin and distances[target] <= 25
        ][:4]
        expected += [
            (points.id[origin], rank, points.id[t]) for rank, t in enumerate(nearest, 1)
        ]

    points_df = spark.createDataFrame(points)
    origins, targets = (
        points_df.withColumnRenamed("id", role) for role in ("origin", "target")
    )
    result = find_nearest(
        origins, targets, count=4, radius_km=25, exclude_self=True, crowd=crowd
    )
    assert collect_sorted_tuples(result, "origin", "place", "target") == expected


def test_sites_match_connected_components_of_nearby_stations(spark):
    points = generate_clustered_points(600, spread_degrees=0.03)
    adjacency = compute_pairwise_distances(points) <= 1
    labels = np.arange(len(points))
    while (
        labels != (next_labels := np.where(adjacency, labels, len(points)).min(axis=1))
    ).any():
        labels = next_labels

    stations = spark.createDataFrame(points).withColumnRenamed("id", "ghcn_id")
    empty_tables = (table(spark, name, []) for name in ("synoptic_meta", "crosswalk"))
    groups = group_stations_by_site(next(empty_tables), stations, next(empty_tables))
    expected = zip(points.id, "ghcnd:" + points.id[labels], np.bincount(labels)[labels])
    assert collect_sorted_tuples(groups, "source_id", "group_id", "group_size") == list(
        expected
    )


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = spark.range(999).selectExpr("'c' || id AS node", "'c' || (id + 1) AS other")
    star = spark.range(500).selectExpr("'s' || id AS node", "'s' AS other")
    components = connected_components(chain.union(star)).selectExpr(
        "left(node, 1) AS kind", "component"
    )
    sizes = components.groupBy("kind", "component").count()
    assert collect_sorted_tuples(sizes, "kind", "count") == [("c", 1000), ("s", 501)]
