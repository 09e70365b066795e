"""Interpolation of daily highs to a regular grid by elevation-adjusted local ordinary kriging."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.geo import EARTH_RADIUS_KM, cartesian_km, has_coordinates
from stationlake.functions.measures import is_plausible
from stationlake.operators.joins import explode_range, fan_out_join, lookup_join
from stationlake.operators.nearest import find_nearest
from stationlake.operators.nesting import pack_by_month
from stationlake.session import materialize, run_concurrently

_DISTANCE_BINS = 20
_MIN_PAIRS = 10

# Stations are averaged within cubic cells of this size, which bounds the inputs per node.
_CELL_KM = 10
_AXES = ("x", "y", "z")

# Neighbouring nodes use mostly the same cells, so each tile of nodes shares one copy of the highs.
_TILE_DEGREES = 2
_NODES_PER_TILE = 16
_NODE_KEYS = ("grid_lat", "grid_lon")
_TILE_KEYS = ("tile_lat", "tile_lon", "tile_part")


@dataclass(frozen=True)
class SpatialModel:
    """Spatial model of daily highs: a lapse rate in degrees per metre and an exponential variogram.

    The defaults (a standard atmosphere and a broad variogram) are the fallback when a network has
    too few neighbouring stations for a fit, in which case ``is_fitted`` is false.
    """

    lapse_rate: float = -0.0065
    nugget: float = 1.0
    sill: float = 4.0
    range_km: float = 150.0
    is_fitted: bool = False

    def semivariance(self, distance_km: np.ndarray) -> np.ndarray:
        """Return half the expected squared difference between two sites ``distance_km`` apart."""
        return self.nugget + self.sill * (1 - np.exp(-distance_km / self.range_km))


def kriged_highs(
    days: DataFrame,
    stations: DataFrame,
    spacing_degrees: float = 0.5,
    station_count: int = 8,
    radius_km: float = 150,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Estimate the daily high and its standard error at every grid node near a station.

    A node gets an estimate whenever a station within the radius reported, using the
    ``station_count`` nearest reporting stations. Stations in the same 10 km cell count as one.
    Node elevation is interpolated from nearby stations, unless ``nodes`` replaces the grid with
    explicit locations (``latitude``, ``longitude`` and ``elevation``). A missing station elevation
    is imputed from the nearest station that has one. ``model_fitted`` is false if the network was
    too small to fit a model.
    """
    days = days.where(is_plausible("tmax"))
    highs = materialize(pack_by_month(days, "ghcn_id", "tmax"), "highs")
    sites = (
        stations.where(has_coordinates())
        .join(highs.select("ghcn_id").distinct(), "ghcn_id", "left_semi")
        .selectExpr(
            "ghcn_id AS target",
            "latitude",
            "longitude",
            "elevation AS target_elevation",
        )
    )
    sites = materialize(sites, "sites")
    sites_with_elevation = sites.where("target_elevation IS NOT NULL")
    model, site_cells = run_concurrently(
        days.sparkSession,
        lambda: _fit_spatial_model(
            highs, sites_with_elevation, station_count, radius_km
        ),
        lambda: materialize(
            _assign_cells(sites, sites_with_elevation, 2 * radius_km), "placed-sites"
        ),
    )
    cells = site_cells.groupBy("cell").agg(
        *(F.avg(name).alias(name) for name in (*_AXES, "height"))
    )
    # Pad the radius: a station can be up to a cell diagonal closer to a node than its cell centroid.
    search_radius_km = radius_km + _CELL_KM * math.sqrt(3)
    nodes = (
        _build_grid_nodes(site_cells, spacing_degrees, radius_km)
        if nodes is None
        else nodes
    )
    node_cells = materialize(
        _assign_tiles(_find_nearby_cells(nodes, cells, search_radius_km)), "support"
    )

    site_highs = lookup_join(highs, site_cells, ["ghcn_id"], ["month_start"])
    lapse_correction = -model.lapse_rate * F.coalesce("height", F.lit(0.0))
    sea_level_highs = F.array(
        *(F.avg(F.col("tmax")[day] + lapse_correction) for day in range(31))
    )
    cell_highs = site_highs.groupBy("cell", "month_start").agg(
        sea_level_highs.alias("tmax")
    )
    tile_cells = node_cells.select(*_TILE_KEYS, "cell").distinct()
    tile_highs = fan_out_join(
        cell_highs, materialize(tile_cells, "tile-cells"), "cell", "month_start"
    )
    return (
        tile_highs.select(
            *_TILE_KEYS, "cell", F.unix_date("month_start").alias("month"), "tmax"
        )
        .groupBy(*_TILE_KEYS)
        .cogroup(node_cells.groupBy(*_TILE_KEYS))
        .applyInPandas(
            lambda cell_months, tile: _krige_tile(
                model, cell_months, tile, station_count
            ),
            "grid_lat double, grid_lon double, obs_date int, elevation double, station_count int, "
            "tmax double, standard_error double",
        )
        .withColumn("obs_date", F.date_from_unix_date("obs_date"))
        .withColumn("model_fitted", F.lit(model.is_fitted))
    )


def _assign_cells(
    sites: DataFrame, sites_with_elevation: DataFrame, radius_km: float
) -> DataFrame:
    """Add each station's Cartesian position, ``cell`` and elevation (imputed if missing)."""
    missing_elevation = sites.where("target_elevation IS NULL")
    missing_elevation = missing_elevation.selectExpr(
        "target AS origin", "latitude", "longitude"
    )
    imputed = find_nearest(
        missing_elevation, sites_with_elevation, 1, radius_km
    ).selectExpr("origin AS target", "target_elevation AS borrowed")
    position = cartesian_km("latitude", "longitude")
    return sites.join(imputed, "target", "left").select(
        F.col("target").alias("ghcn_id"),
        "latitude",
        "longitude",
        F.coalesce("target_elevation", "borrowed").alias("height"),
        *(value.alias(axis) for axis, value in zip(_AXES, position)),
        F.concat_ws(" ", *(F.floor(value / _CELL_KM) for value in position)).alias(
            "cell"
        ),
    )


def _build_grid_nodes(sites: DataFrame, spacing: float, radius_km: float) -> DataFrame:
    """Generate the grid nodes within ``radius_km`` of any station, row by row."""
    angular_radius = radius_km / EARTH_RADIUS_KM

    def explode_grid_indices(centre: str, degrees: Column | float) -> Column:
        low = (F.col(centre) - degrees) / spacing
        high = (F.col(centre) + degrees) / spacing
        return explode_range(F.ceil(low), F.floor(high))

    grid_rows = sites.withColumn(
        "row", explode_grid_indices("latitude", math.degrees(angular_radius))
    )
    site_lat = F.radians("latitude")
    row_lat = F.radians(F.col("row") * spacing)
    cosine = (math.cos(angular_radius) - F.sin(site_lat) * F.sin(row_lat)) / (
        F.cos(site_lat) * F.cos(row_lat)
    )
    half_width = F.degrees(F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0))))
    nodes = grid_rows.where(F.abs("row") * spacing <= 90).withColumn(
        "line", explode_grid_indices("longitude", half_width)
    )
    return nodes.select(
        F.round(F.col("row") * spacing, 6).alias("latitude"),
        F.round(F.pmod(F.col("line") * spacing + 180, F.lit(360)) - 180, 6).alias(
            "longitude"
        ),
        F.lit(None).cast("double").alias("elevation"),
    ).distinct()


def _find_nearby_cells(
    nodes: DataFrame, cells: DataFrame, radius_km: float
) -> DataFrame:
    """Pair each node with all cells within ``radius_km``, using a spatial join on a 3D grid.

    Missing node elevations are interpolated by inverse distance weighting.
    """
    position = cartesian_km("latitude", "longitude")
    origins = nodes.select("latitude", "longitude", "elevation")
    join_keys = {}
    for axis, value in zip(_AXES, position):
        low, high = (
            F.floor((value + sign * radius_km) / (2 * radius_km)) for sign in (-1, 1)
        )
        origins = origins.withColumn(f"cube_{axis}", explode_range(low, high))
        join_keys[f"cube_{axis}"] = F.floor(F.col(axis) / (2 * radius_km))
    distance = F.sqrt(
        sum((value - F.col(axis)) ** 2 for axis, value in zip(_AXES, position))
    )
    pairs = origins.join(cells.withColumns(join_keys), list(join_keys)).withColumn(
        "distance_km", distance
    )
    node_window = Window.partitionBy("latitude", "longitude")
    weight = F.when(F.col("height").isNotNull(), 1 / (F.col("distance_km") + 1) ** 2)
    idw_elevation = F.sum(weight * F.col("height")).over(node_window) / F.sum(
        weight
    ).over(node_window)
    return pairs.where(F.col("distance_km") <= radius_km).select(
        F.col("latitude").alias("grid_lat"),
        F.col("longitude").alias("grid_lon"),
        F.coalesce("elevation", idw_elevation).alias("elevation"),
        "cell",
        F.row_number().over(node_window.orderBy("distance_km", "cell")).alias("place"),
        "distance_km",
        F.array(*_AXES).alias("position"),
    )


def _assign_tiles(node_cells: DataFrame) -> DataFrame:
    """Assign each node to a latitude/longitude tile, splitting tiles that have many nodes."""
    tile_keys = {
        name: F.floor(F.col(axis) / _TILE_DEGREES)
        for name, axis in zip(_TILE_KEYS, _NODE_KEYS)
    }
    node_rank = F.dense_rank().over(Window.partitionBy(*tile_keys).orderBy(*_NODE_KEYS))
    return node_cells.withColumns(tile_keys).withColumn(
        "tile_part", F.ceil(node_rank / _NODES_PER_TILE)
    )


def _fit_spatial_model(
    highs: DataFrame, sites: DataFrame, neighbor_count: int, radius_km: float
) -> SpatialModel:
    """Fit the model to same-day differences between neighbours, aggregated by distance bin."""
    origins = sites.toDF("origin", "latitude", "longitude", "elevation")
    pairs = find_nearest(
        origins, sites, neighbor_count, radius_km, exclude_self=True
    ).selectExpr(
        "origin", "target", "distance_km", "elevation - target_elevation AS rise"
    )
    origin_highs = highs.selectExpr("ghcn_id AS origin", "month_start", "tmax AS own")
    target_highs = highs.selectExpr("ghcn_id AS target", "month_start", "tmax AS other")
    temp_diff = F.col("high") - F.get("other", "day")
    elevation_diff = F.col("rise")
    pair_stats = (
        fan_out_join(target_highs, materialize(pairs, "pairs"), "target", "month_start")
        .join(origin_highs, ["origin", "month_start"])
        .select("*", F.posexplode("own").alias("day", "high"))
        .groupBy(*pairs.columns)
        .agg(
            F.avg(temp_diff).alias("gap"), F.avg(temp_diff * temp_diff).alias("gap_gap")
        )
        .where("gap IS NOT NULL")
    )
    bins = pair_stats.groupBy(
        F.floor(F.sqrt(F.col("distance_km") / radius_km) * _DISTANCE_BINS)
    ).agg(
        F.count("*").alias("pairs"),
        F.avg("distance_km").alias("distance_km"),
        F.sum("gap_gap").alias("gap_gap"),
        F.sum(F.col("gap") * elevation_diff).alias("gap_rise"),
        F.sum(elevation_diff * elevation_diff).alias("rise_rise"),
    )
    return _fit_bins(pd.DataFrame(bins.collect(), columns=bins.columns), radius_km)


def _fit_bins(bins: pd.DataFrame, radius_km: float) -> SpatialModel:
    if bins["pairs"].sum() < _MIN_PAIRS:
        return SpatialModel()
    # To stabilise the fit on flat terrain, use the standard lapse rate as a prior, weighted as one
    # extra pair with a 100 m elevation difference.
    prior_weight = 100.0**2
    cross_product_sum = bins["gap_rise"].sum() + prior_weight * SpatialModel.lapse_rate
    lapse_rate = cross_product_sum / (bins["rise_rise"].sum() + prior_weight)
    squared_residuals = (
        bins["gap_gap"]
        - 2 * lapse_rate * bins["gap_rise"]
        + lapse_rate**2 * bins["rise_rise"]
    )
    observed = squared_residuals / bins["pairs"] / 2
    weights = bins["pairs"]
    candidates = []
    for range_km in radius_km * np.geomspace(0.05, 2, 12):
        for nugget_ratio in np.linspace(0.02, 0.98, 25):
            unit_model = SpatialModel(
                lapse_rate, nugget_ratio, 1 - nugget_ratio, range_km
            )
            curve = unit_model.semivariance(bins["distance_km"])
            scale = max(
                (weights * curve * observed).sum() / (weights * curve**2).sum(), 1e-6
            )
            loss = (weights * (scale * curve - observed) ** 2).sum()
            candidates.append(
                (loss, scale * nugget_ratio, scale * (1 - nugget_ratio), range_km)
            )
    return SpatialModel(lapse_rate, *min(candidates)[1:], is_fitted=True)


def _krige_tile(
    model: SpatialModel,
    cell_months: pd.DataFrame,
    tile: pd.DataFrame,
    neighbor_count: int,
) -> pd.DataFrame:
    """Estimate daily highs for each node in a tile from the cells within its search radius."""
    estimates = (
        _krige_node(
            model,
            cell_months.merge(neighbors[["cell", "place"]], on="cell"),
            neighbors,
            neighbor_count,
        )
        for _, neighbors in tile.groupby(list(_NODE_KEYS))
    )
    return pd.concat(estimates, ignore_index=True)


def _krige_node(
    model: SpatialModel,
    cell_months: pd.DataFrame,
    neighbors: pd.DataFrame,
    neighbor_count: int,
) -> pd.DataFrame:
    """Estimate a node's daily highs, solving weights once per set of nearest reporting cells."""
    neighbors = neighbors.sort_values("place")
    node = neighbors.iloc[0]
    k = min(neighbor_count, len(neighbors))
    days, cell_idx, highs = _find_nearest_observations(cell_months, k)
    _, unique_idx, inverse_idx = np.unique(
        cell_idx.view(f"V{cell_idx.itemsize * k}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    cell_idx = cell_idx[unique_idx]

    # The last row and column constrain the weights to sum to one. Unused slots get identity rows,
    # which force their weights to zero.
    positions = np.stack(neighbors["position"])
    pair_semivariance = model.semivariance(
        np.linalg.norm(positions[:, None] - positions, axis=2)
    )
    np.fill_diagonal(pair_semivariance, 0)
    lhs = np.ones((len(cell_idx), k + 1, k + 1))
    lhs[:, :k, :k] = pair_semivariance[cell_idx[:, :, None], cell_idx[:, None, :]]
    lhs[:, k, k] = 0
    is_used = np.column_stack([cell_idx >= 0, np.ones(len(cell_idx), bool)])
    lhs = np.where(is_used[:, :, None] & is_used[:, None, :], lhs, np.eye(k + 1))
    node_semivariance = model.semivariance(neighbors["distance_km"].to_numpy())[
        cell_idx
    ]
    rhs = is_used * np.column_stack([node_semivariance, np.ones(len(cell_idx))])
    weights = np.linalg.solve(lhs, rhs[..., None])[..., 0]
    lapse_correction = model.lapse_rate * np.nan_to_num(node["elevation"])
    return pd.DataFrame(
        {
            "grid_lat": node["grid_lat"],
            "grid_lon": node["grid_lon"],
            "obs_date": days,
            "elevation": node["elevation"],
            "station_count": (cell_idx >= 0).sum(axis=1)[inverse_idx],
            "tmax": (weights[inverse_idx, :k] * highs).sum(axis=1) + lapse_correction,
            "standard_error": np.sqrt((weights * rhs).sum(axis=1).clip(0))[inverse_idx],
        }
    )


def _find_nearest_observations(
    cell_months: pd.DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the observed days, each day's ``k`` nearest reporting cells, and their highs.

    Cell indices are padded with -1 on days when fewer than ``k`` cells reported.
    """
    cell_months = cell_months.sort_values("place")
    values = np.stack(cell_months["tmax"])
    row_idx, day_of_month = np.nonzero(~np.isnan(values))
    dates = cell_months["month"].to_numpy()[row_idx] + day_of_month
    order = np.argsort(dates, kind="stable")
    days, starts, day_idx = np.unique(
        dates[order], return_index=True, return_inverse=True
    )
    rank = np.arange(len(order)) - starts[day_idx]
    selected = order[rank < k]
    output_idx = (day_idx[rank < k], rank[rank < k])
    cell_idx = np.full((len(days), k), -1, np.int32)
    highs = np.zeros((len(days), k))
    cell_idx[output_idx] = cell_months["place"].to_numpy()[row_idx[selected]] - 1
    highs[output_idx] = values[row_idx[selected], day_of_month[selected]]
    return days, cell_idx, highs
