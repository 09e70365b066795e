"""Monthly temperature series per grid cell, combining stations with different periods of record."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import ZERO_CELSIUS_IN_KELVIN
from stationlake.operators.climate import (
    CELL_KEY,
    compute_monthly_means,
    with_grid_cells,
)
from stationlake.operators.joins import lookup_join

_MAX_SHARDS = 1024
_CELL_SCHEMA = "cell_lat int, cell_lon int"


def regional_series(
    days: DataFrame,
    stations: DataFrame,
    degrees: int = 5,
    stations_per_shard: int = 2000,
) -> DataFrame:
    """Fit each monthly mean as the cell's level for that month plus a per-station offset.

    A simple average would jump whenever a warm or cold station opens or closes. The fit minimises
    the squared residuals plus an L2 penalty on the offsets. Eliminating the offsets leaves one
    linear equation per month, to which each station contributes an additive term. A cell's stations
    can therefore be aggregated in shards, and the size of the final system depends on the number
    of months rather than the number of stations.
    """
    station_cells = with_grid_cells(stations.select("ghcn_id"), stations, degrees)
    shard_count = F.least(F.ceil(F.count("*") / stations_per_shard), F.lit(_MAX_SHARDS))
    cells = station_cells.groupBy(*CELL_KEY).agg(shard_count.alias("shard_count"))
    means = with_grid_cells(compute_monthly_means(days), stations, degrees)
    sharded = lookup_join(means, cells, CELL_KEY, ["ghcn_id"]).select(
        *CELL_KEY,
        F.pmod(F.xxhash64("ghcn_id"), "shard_count").alias("shard"),
        "ghcn_id",
        F.unix_date("month_start").alias("month"),
        "mean_temp",
    )
    equations = sharded.groupBy(*CELL_KEY, "shard").applyInPandas(
        _build_shard_equations,
        f"{_CELL_SCHEMA}, months array<int>, terms array<double>",
    )
    levels = equations.groupBy(*CELL_KEY).applyInPandas(
        _solve_cell_equations,
        f"{_CELL_SCHEMA}, month int, station_count long, level double",
    )
    return levels.select(
        *CELL_KEY,
        F.date_from_unix_date("month").alias("month_start"),
        "station_count",
        (F.col("level") + ZERO_CELSIUS_IN_KELVIN).alias("level_kelvin"),
    )


def _build_shard_equations(key: tuple, means: pd.DataFrame) -> pd.DataFrame:
    """Build a shard's partial normal equations: coefficients, target and count for each month."""
    months, month_idx = np.unique(means["month"], return_inverse=True)
    station_idx, station_ids = pd.factorize(means["ghcn_id"])
    indicator, values = np.zeros((2, len(months), len(station_ids)))
    indicator[month_idx, station_idx] = 1
    values[month_idx, station_idx] = means["mean_temp"]
    counts = indicator.sum(axis=1)
    weights = indicator / (indicator.sum(axis=0) + 1)
    coefficients = np.diag(counts) - weights @ indicator.T
    targets = values.sum(axis=1) - weights @ values.sum(axis=0)
    terms = np.column_stack([coefficients, targets, counts])
    return pd.DataFrame([(*key[:2], months, terms.ravel())])


def _solve_cell_equations(
    key: tuple, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Sum a cell's partial equations batch by batch, then solve for the monthly levels."""
    total = pd.DataFrame(dtype=float)
    for shards in batches:
        for months, terms in zip(shards["months"], shards["terms"]):
            names = [*months, "target", "count"]
            partial = pd.DataFrame(
                terms.reshape(len(months), -1), index=months, columns=names
            )
            total = total.add(partial, fill_value=0).fillna(0)
    levels = np.linalg.solve(total[total.index], total["target"])
    yield pd.DataFrame(
        {
            **dict(zip(CELL_KEY, key)),
            "month": total.index,
            "station_count": total["count"].astype("int64"),
            "level": levels,
        }
    )
