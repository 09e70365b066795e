"""An exact nearest-neighbour join on the sphere that scales linearly even in dense clusters.

Points are indexed in a grid of cubic cells over Earth-centred coordinates, and each origin searches
only the cells within its radius. Dense cells are recursively subdivided. At each level, cells
beyond an upper bound on the distance to the origin's k-th nearest target are pruned, so the origin
is compared with the targets of only a few small cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.geo import cartesian_km, great_circle_km, has_coordinates
from stationlake.operators.joins import LOW_SALT_COUNT, explode_range, lookup_join
from stationlake.session import materialize

# A cell with more than MAX_POINTS_PER_CELL targets is split into _SPLIT_FACTOR parts per axis.
MAX_POINTS_PER_CELL = 128
_SPLIT_FACTOR = 4

# Distances are ranked in whole metres, which sets the search tolerance and the finest resolution.
_KM_PER_METRE = 0.001
_AXES = ("x", "y", "z")


def find_nearest(
    origins: DataFrame,
    targets: DataFrame,
    count: int,
    radius_km: float,
    exclude_self: bool = False,
    crowd: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Find the ``count`` nearest targets within ``radius_km`` of each origin.

    Each table needs an ID column (``origin`` or ``target``), ``latitude`` and ``longitude``; other
    columns pass through. The result adds ``distance_km`` and ``place``, a 1-based rank by distance
    in whole metres, with ties broken by target ID.
    """
    pairs = find_candidate_pairs(
        origins, targets, count + exclude_self, radius_km, crowd=crowd
    )
    if exclude_self:
        pairs = pairs.filter("origin <> target")
    distance_m = F.floor(F.col("distance_km") * 1000 + 0.5)
    distance_window = Window.partitionBy("origin").orderBy(distance_m, "target")
    ranked_df = pairs.withColumn("place", F.row_number().over(distance_window))
    return ranked_df.filter(F.col("place") <= count)


def find_candidate_pairs(
    origins: DataFrame,
    targets: DataFrame,
    needed: int,
    radius_km: float,
    per: Sequence[str] = (),
    crowd: int = MAX_POINTS_PER_CELL,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return a small superset of each origin's ``needed`` nearest targets within the radius.

    With ``per``, targets are grouped by those columns and the guarantee holds for each group. The
    ``within`` columns must exist in both tables and act as additional equi-join keys.
    """
    grid = _Grid(2 * (radius_km + _KM_PER_METRE), within)
    # Among co-located targets, only the first `needed` by ID can ever be selected.
    location_window = Window.partitionBy(
        "latitude", "longitude", *per, *within
    ).orderBy("target")
    targets = materialize(
        _with_cartesian_coordinates(targets)
        .withColumn("place", F.row_number().over(location_window))
        .filter(F.col("place") <= needed)
        .drop("place")
        .withColumnsRenamed(
            {"latitude": "target_latitude", "longitude": "target_longitude"}
        ),
        "targets",
    )
    search_cells = grid.cubes_in_reach(_with_cartesian_coordinates(origins), radius_km)
    depth = _compute_grid_depth(
        grid.memberships(targets, grid.finest_level), per, crowd
    )
    indexed_targets = grid.memberships(targets, depth)
    join_keys = ["cube"]
    if depth:
        search_cells = _refine_search_cells(
            search_cells, indexed_targets, per, depth, needed, radius_km, crowd
        )
        join_keys += per
    indexed_targets = indexed_targets.drop("level", "parent", *_AXES, *within)
    pairs = lookup_join(
        search_cells.drop(*_AXES),
        indexed_targets,
        join_keys,
        ["origin"],
        salts=LOW_SALT_COUNT,
    )
    distance = great_circle_km(
        "latitude", "longitude", "target_latitude", "target_longitude"
    )
    return (
        pairs.drop("cube")
        .filter(distance <= radius_km)
        .withColumn("distance_km", distance)
    )


def find_station_neighbors(
    stations: DataFrame, id_col: str, count: int, radius_km: float
) -> DataFrame:
    """Find each station's nearest neighbours as ``id_col``, ``neighbor_id`` and ``distance_km``."""
    points = stations.select(id_col, "latitude", "longitude")
    origins, targets = (
        points.withColumnRenamed(id_col, alias) for alias in ("origin", "target")
    )
    return find_nearest(origins, targets, count, radius_km, exclude_self=True).select(
        F.col("origin").alias(id_col),
        F.col("target").alias("neighbor_id"),
        "distance_km",
    )


class _Grid:
    """A hierarchical grid with level-0 cells of size ``side_km``, partitioned by ``within``."""

    def __init__(self, side_km: float, within: Sequence[str] = ()):
        self.within = within
        self.side_km = side_km
        self.finest_level = max(
            0, math.ceil(math.log(side_km / _KM_PER_METRE, _SPLIT_FACTOR))
        )

    def cubes_in_reach(self, points: DataFrame, radius_km: float) -> DataFrame:
        """Return a row per point and level-0 ``cube`` its search box overlaps (at most eight)."""
        for axis in _AXES:
            min_index, max_index = (
                F.floor((F.col(axis) + sign * radius_km) / self.side_km)
                for sign in (-1, 1)
            )
            points = points.withColumn(
                f"cube_{axis}", explode_range(min_index, max_index)
            )
        index_cols = [f"cube_{axis}" for axis in _AXES]
        cell_id = F.concat_ws(" ", F.lit(0), *index_cols, *self.within)
        return points.withColumn("cube", cell_id).drop(*index_cols)

    def memberships(self, points: DataFrame, depth: int) -> DataFrame:
        """Return a row per point and level up to ``depth``, with its ``cube`` and ``parent``."""
        level = F.col("level")
        return points.withColumn(
            "level", explode_range(F.lit(0), F.lit(depth))
        ).withColumns(
            {
                "cube": self._cube(level),
                "parent": F.when(level > 0, self._cube(level - 1)),
            }
        )

    def _cube(self, level: Column) -> Column:
        # Scaling by a power of two is exact, so a child cell is always contained in its parent.
        indices = (
            F.floor(F.col(axis) / self.side_km * F.pow(_SPLIT_FACTOR, level))
            for axis in _AXES
        )
        return F.concat_ws(" ", level, *indices, *self.within)


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    coordinates = dict(zip(_AXES, cartesian_km("latitude", "longitude")))
    return points.filter(has_coordinates()).withColumns(coordinates)


def _compute_grid_depth(
    indexed_targets: DataFrame, per: Sequence[str], crowd: int
) -> int:
    """Return the depth at which no cell exceeds ``crowd`` targets, capped at the finest level."""
    parent_counts = (
        indexed_targets.filter("level > 0").groupBy("level", "parent", *per).count()
    )
    return (
        parent_counts.filter(F.col("count") > crowd).agg(F.max("level")).first()[0] or 0
    )


def _refine_search_cells(
    search_cells: DataFrame,
    indexed_targets: DataFrame,
    per: Sequence[str],
    depth: int,
    needed: int,
    radius_km: float,
    crowd: int,
) -> DataFrame:
    """Refine each origin's level-0 cells to the leaf cells that may contain its nearest targets."""
    bbox_aggs = [F.min(axis).alias(f"min_{axis}") for axis in _AXES]
    bbox_aggs += [F.max(axis).alias(f"max_{axis}") for axis in _AXES]
    cells = indexed_targets.groupBy("cube", "parent", *per).agg(
        F.count("*").alias("size"), *bbox_aggs
    )
    cells = materialize(cells, "cubes")
    dense_cells = cells.filter(F.col("size") > crowd).select(
        F.col("cube").alias("parent"), *per
    )
    child_cells = cells.join(dense_cells, ["parent", *per], "left_semi")
    leaf_cells = cells.filter(F.col("size") <= crowd).withColumn(
        "parent", F.col("cube")
    )
    cell_tree = materialize(child_cells.unionByName(leaf_cells), "cube-parts")

    output_cols = [*search_cells.columns, *per]
    root_cells = cells.filter("parent IS NULL").drop("parent")
    candidate_cells = lookup_join(
        search_cells, root_cells, ["cube"], ["origin"], salts=LOW_SALT_COUNT
    )
    for _ in range(depth):
        nearby_cells = _prune_distant_cells(
            candidate_cells, per, needed, radius_km
        ).select(*output_cols)
        parent_cells = nearby_cells.withColumnRenamed("cube", "parent")
        candidate_cells = lookup_join(
            parent_cells, cell_tree, ["parent", *per], ["origin"], salts=LOW_SALT_COUNT
        )
    return _prune_distant_cells(candidate_cells, per, needed, radius_km).select(
        *output_cols
    )


def _prune_distant_cells(
    candidate_cells: DataFrame, per: Sequence[str], needed: int, radius_km: float
) -> DataFrame:
    """Drop cells beyond the radius or the distance guaranteed to contain ``needed`` targets."""
    offsets = [
        (F.col(f"min_{a}") - F.col(a), F.col(a) - F.col(f"max_{a}")) for a in _AXES
    ]
    min_distance = F.sqrt(
        sum(F.greatest(below, above, F.lit(0.0)) ** 2 for below, above in offsets)
    )
    max_distance = F.sqrt(sum(F.least(below, above) ** 2 for below, above in offsets))
    origin_window = Window.partitionBy("origin", *per)
    has_enough_targets = F.sum("size").over(origin_window.orderBy("far")) >= needed
    return (
        candidate_cells.withColumns({"near": min_distance, "far": max_distance})
        .filter(F.col("near") <= radius_km)
        .withColumn(
            "sure_within", F.when(has_enough_targets, F.col("far")).otherwise(radius_km)
        )
        .withColumn("sure_within", F.min("sure_within").over(origin_window))
        .filter(F.col("near") <= F.col("sure_within") + 1.5 * _KM_PER_METRE)
    )
