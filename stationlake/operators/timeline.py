"""Ordered window operations that scale to time series of any length.

A window over a whole series would sort it in one task. Given the time boundaries ``cuts``, each
series is split into slices that are sorted independently, and only one or two rows per slice go
through a series-wide window. Without ``cuts``, every series must fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.skew import get_shuffle_partitions

# Ascending timestamps, in microseconds since the Unix epoch.
TimeBoundaries = Sequence[float]

# Slices are hash-partitioned, so several per task are needed to balance the load.
_SLICES_PER_TASK = 8


def compute_time_boundaries(rows: DataFrame, time: str) -> TimeBoundaries:
    """Compute time quantiles that split the rows into similarly sized slices, even for bursty data."""
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    probabilities = [index / num_slices for index in range(1, num_slices)]
    micros = rows.select(F.unix_micros(time).alias("micros"))
    return sorted(set(micros.approxQuantile("micros", probabilities, 1 / num_slices)))


def _with_time_slices(rows: DataFrame, time: str, cuts: TimeBoundaries) -> DataFrame:
    splits = [-math.inf, *cuts, math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="micros", outputCol="time_slice")
    return bucketizer.transform(rows.withColumn("micros", F.unix_micros(time))).drop(
        "micros"
    )


def with_adjacent(
    rows: DataFrame,
    series: Sequence[str],
    time: str,
    values: Sequence[str],
    cuts: TimeBoundaries,
) -> DataFrame:
    """Add the structs ``previous`` and ``next`` with the time and values of the adjacent rows."""
    row = F.struct(time, *values)

    def build_lag_lead(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(time)
        return {"previous": F.lag(row).over(window), "next": F.lead(row).over(window)}

    if not cuts:
        return rows.withColumns(build_lag_lead(*series))
    slices = _with_time_slices(rows, time, cuts).withColumns(
        build_lag_lead(*series, "time_slice")
    )
    is_boundary = F.col("previous").isNull() | F.col("next").isNull()
    boundary_rows = slices.filter(is_boundary).withColumns(
        {
            side: F.coalesce(side, cross_slice_row)
            for side, cross_slice_row in build_lag_lead(*series).items()
        }
    )
    return slices.filter(~is_boundary).unionByName(boundary_rows).drop("time_slice")


def with_running_totals(
    rows: DataFrame,
    series: Sequence[str],
    time: str,
    amounts: Mapping[str, Column],
    cuts: TimeBoundaries,
    newest_first: bool = False,
) -> DataFrame:
    """Add the running total of each non-null amount, up to and including the row's timestamp."""
    sort_order = F.desc if newest_first else F.asc
    if not cuts:
        cumulative_window = Window.partitionBy(*series).orderBy(sort_order(time))
        return rows.withColumns(
            {name: F.sum(amounts[name]).over(cumulative_window) for name in amounts}
        )

    slice_key = [*series, "time_slice"]
    slices = _with_time_slices(rows, time, cuts).withColumns(dict(amounts))
    preceding_slices_window = (
        Window.partitionBy(*series)
        .orderBy(sort_order("time_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = (
        F.sum(name).over(preceding_slices_window).alias(name) for name in amounts
    )
    slice_offsets = (
        slices.groupBy(*slice_key)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(*slice_key, F.struct(*prefix_sums).alias("carried"))
    )
    slice_window = Window.partitionBy(*slice_key).orderBy(sort_order(time))
    totals = {
        name: F.sum(name).over(slice_window)
        + F.coalesce(F.col("carried")[name], F.lit(0))
        for name in amounts
    }
    # Use a sort-merge join: the window needs this shuffle anyway, and the offsets grow with the data.
    joined = slices.join(slice_offsets.hint("merge"), slice_key)
    return joined.withColumns(totals).drop("time_slice", "carried")
