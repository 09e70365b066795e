"""Breakpoint detection and pairwise homogenization of monthly temperature series."""

from __future__ import annotations

import bisect
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.operators.climate import (
    compute_monthly_anomalies,
    compute_monthly_means,
)
from stationlake.operators.joins import LOW_SALT_COUNT, lookup_join
from stationlake.operators.nearest import find_station_neighbors
from stationlake.schemas import DAY_KEY
from stationlake.session import materialize

# A split must score above this, roughly the test's 95% critical value for a few hundred samples.
MIN_SCORE = 10

_MIN_VARIANCE = 1e-9

# A station's detected breakpoints, in months since year 0. Those below the minimum shift are
# retained with a shift of zero.
_STEPS_SCHEMA = "array<struct<month: int, shift: double, partner_count: int>>"


def temperature_breakpoints(days: DataFrame, min_months: int = 12) -> DataFrame:
    """Detect breakpoints in each station's monthly anomalies, e.g. a relocation or new instrument."""
    series = _collect_series(
        compute_monthly_anomalies(compute_monthly_means(days)), "anomaly"
    )
    return _with_breakpoints(series, min_months).select("ghcn_id", F.inline("breaks"))


def homogenize(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Adjust daily temperatures to match each station's current site and instrument.

    ``adjustment`` is the sum of the :func:`detect_station_steps` shifts after the observation date.
    """
    steps = detect_station_steps(days, stations)
    step_lists = steps.groupBy("ghcn_id").agg(
        F.sort_array(F.collect_list(F.struct("break_month", "shift"))).alias("steps")
    )
    later_steps = F.filter(
        "steps", lambda step: step["break_month"] > F.col("obs_date")
    )
    adjustment = F.aggregate(
        later_steps, F.lit(0.0), lambda acc, step: acc + step["shift"]
    )
    adjusted = {
        f"adjusted_{name}": F.col(name) + F.col("adjustment")
        for name in ("tmin", "tmax")
    }
    return (
        days.where("tmin IS NOT NULL OR tmax IS NOT NULL")
        .join(step_lists, "ghcn_id", "left")
        .select(
            *DAY_KEY,
            "tmin",
            "tmax",
            F.coalesce(adjustment, F.lit(0.0)).alias("adjustment"),
        )
        .withColumns(adjusted)
    )


def detect_station_steps(
    days: DataFrame,
    stations: DataFrame,
    neighbor_count: int = 8,
    radius_km: float = 150,
    min_months: int = 6,
    min_shift: float = 0.3,
) -> DataFrame:
    """Detect non-climatic step changes in each station's record by pairwise comparison.

    Differencing two neighbours removes their shared weather, so any remaining step comes from one
    of them. It is attributed to the station that shows it against most of its neighbours (after
    Menne and Williams 2009, J. Climate 22). Each iteration accepts all well-supported breakpoints
    and re-estimates every shift between its adjacent breakpoints. Adjusted neighbours are better
    references, so iteration continues until no station gains a breakpoint. Termination is
    guaranteed because breakpoints are at least ``min_months`` apart.
    """
    month = F.year("month_start") * 12 + F.month("month_start") - 1
    points = F.sort_array(F.collect_list(F.struct(month.alias("month"), "mean_temp")))
    records = compute_monthly_means(days).groupBy("ghcn_id")
    records = records.agg(
        points["month"].alias("months"), points["mean_temp"].alias("means")
    )
    records = materialize(
        records.where(F.size("months") >= 2 * min_months), "monthly-means"
    )
    eligible_stations = stations.join(records, "ghcn_id", "left_semi")
    pairs = materialize(
        find_station_neighbors(eligible_stations, "ghcn_id", neighbor_count, radius_km),
        "pairs",
    )

    @F.pandas_udf(_STEPS_SCHEMA)
    def revise_steps_udf(groups: pd.Series) -> pd.Series:
        return groups.map(
            lambda group: revise_steps(group[0], group[1:], min_months, min_shift)
        )

    record = F.struct("months", "means", "steps")
    records = records.withColumn("steps", F.array().cast(_STEPS_SCHEMA))
    while True:
        lookup = records.select(
            F.col("ghcn_id").alias("neighbor_id"), record.alias("record")
        )
        neighbors = lookup_join(
            pairs, lookup, ["neighbor_id"], ["ghcn_id"], salts=LOW_SALT_COUNT
        )
        neighbors = neighbors.groupBy("ghcn_id").agg(
            F.collect_list("record").alias("partners")
        )
        group = F.concat(F.array(record), F.sort_array("partners"))
        records = records.join(neighbors, "ghcn_id").withColumns(
            {"known": F.size("steps"), "steps": revise_steps_udf(group)}
        )
        records = materialize(records.drop("partners"), "steps")
        if records.where("size(steps) > known").isEmpty():
            break
    steps = records.select("ghcn_id", F.inline("steps")).where("shift <> 0")
    break_month = F.expr("make_date(month div 12, month % 12 + 1, 1)").alias(
        "break_month"
    )
    return steps.select(
        "ghcn_id", break_month, F.round("shift", 2).alias("shift"), "partner_count"
    )


def revise_steps(
    station: dict, neighbors: list[dict], min_months: int, min_shift: float
) -> list[dict]:
    """Run one iteration for a station. Each record holds ``months``, ``means`` and ``steps``."""
    comparisons = [_PairwiseComparison.of(station, neighbor) for neighbor in neighbors]
    support = {step["month"]: step["partner_count"] for step in station["steps"]}
    steps = _estimate_shifts(support, comparisons, min_shift)
    votes = [
        (month, np.sign(shift), score)
        for comparison in comparisons
        for month, shift, score in comparison.breaks(steps, min_months)
        if abs(shift) >= min_shift
    ]
    candidates = []
    for month, sign in {vote[:2] for vote in votes}:
        vote_count = sum(
            abs(vote_month - month) <= 1 and vote_sign == sign
            for vote_month, vote_sign, _ in votes
        )
        eligible_count = sum(
            comparison.could_see(month, min_months) for comparison in comparisons
        )
        if vote_count >= 2 and 2 * vote_count > eligible_count:
            score = sum(vote[2] for vote in votes if vote[:2] == (month, sign))
            candidates.append((vote_count, score, month))
    for vote_count, _, month in sorted(candidates, reverse=True):
        if all(abs(month - break_month) >= min_months for break_month in support):
            support[month] = vote_count
    return _estimate_shifts(support, comparisons, min_shift)


def _estimate_shifts(
    support: dict[int, int], comparisons: list[_PairwiseComparison], min_shift: float
) -> list[dict]:
    """Estimate each breakpoint's shift from adjacent segments, zeroing those below ``min_shift``."""
    active_breaks, shifts = sorted(support), {}
    while active_breaks:
        shifts = {}
        for month in active_breaks:
            estimates, weights = np.transpose(
                [pair.shift_at(month, active_breaks) for pair in comparisons]
            )
            shifts[month] = (
                estimates @ weights / weights.sum() if weights.any() else 0.0
            )
        smallest_break = min(active_breaks, key=lambda month: abs(shifts[month]))
        if abs(shifts[smallest_break]) >= min_shift:
            break
        active_breaks.remove(smallest_break)
        del shifts[smallest_break]
    return [
        {"month": month, "shift": shifts.get(month, 0.0), "partner_count": count}
        for month, count in sorted(support.items())
    ]


@dataclass(frozen=True)
class _PairwiseComparison:
    """A station's unadjusted difference series against a neighbour, and that neighbour's steps."""

    months: np.ndarray
    differences: np.ndarray
    their_steps: list[dict]

    @classmethod
    def of(cls, station: dict, neighbor: dict) -> _PairwiseComparison:
        months, station_idx, neighbor_idx = np.intersect1d(
            station["months"], neighbor["months"], return_indices=True
        )
        differences = np.take(station["means"], station_idx) - np.take(
            neighbor["means"], neighbor_idx
        )
        return cls(
            months, differences, [step for step in neighbor["steps"] if step["shift"]]
        )

    def could_see(self, month: int, min_months: int) -> bool:
        return (
            min_months
            <= np.searchsorted(self.months, month)
            <= len(self.months) - min_months
        )

    def breaks(
        self, station_steps: list[dict], min_months: int
    ) -> list[tuple[int, float, float]]:
        """Return the month, shift and score of breakpoints left after adjusting both stations."""
        values = self.differences.copy()
        for sign, steps in ((1, station_steps), (-1, self.their_steps)):
            for step in steps:
                values[self.months < step["month"]] += sign * step["shift"]
        splits = sorted(
            segment_series(values, min_months, MIN_SCORE),
            key=lambda split: split["place"],
        )
        segments = np.split(values, [split["place"] for split in splits])
        return [
            (
                int(self.months[split["place"]]),
                after.mean() - before.mean(),
                split["score"],
            )
            for split, before, after in zip(splits, segments, segments[1:])
        ]

    def shift_at(self, month: int, station_breaks: list[int]) -> tuple[float, float]:
        """Return the shift at ``month`` and its precision, segmenting at both stations' breaks."""
        boundaries = sorted(
            [*station_breaks, *(step["month"] for step in self.their_steps)]
        )
        segments = np.split(self.differences, np.searchsorted(self.months, boundaries))
        index = bisect.bisect_left(boundaries, month)
        before, after = segments[index : index + 2]
        if not len(before) or not len(after):
            return 0.0, 0.0
        sum_of_squares = sum(
            len(segment) * segment.var() for segment in segments if len(segment)
        )
        # Add a pseudo-observation with a one-degree residual so short overlaps aren't overweighted.
        variance = (sum_of_squares + 1) / (len(self.differences) + 1)
        return after.mean() - before.mean(), 1 / (
            variance * (1 / len(before) + 1 / len(after))
        )


def _collect_series(monthly: DataFrame, value_column: str) -> DataFrame:
    """Return one row per station, with a chronological ``series`` map from month to value."""
    points = F.sort_array(F.collect_list(F.struct("month_start", value_column)))
    return monthly.groupBy("ghcn_id").agg(F.map_from_entries(points).alias("series"))


def _with_breakpoints(df: DataFrame, min_months: int) -> DataFrame:
    """Filter to rows whose ``series`` is long enough to split, and add a ``breaks`` column."""

    @F.pandas_udf("array<struct<place: int, shift: double, score: double>>")
    def segment_series_udf(values: pd.Series) -> pd.Series:
        return values.map(lambda series: segment_series(series, min_months, MIN_SCORE))

    def to_breakpoint(split: Column) -> Column:
        month = F.get(F.map_keys("series"), split["place"]).alias("break_month")
        return F.struct(
            month, split["shift"].alias("shift"), split["score"].alias("score")
        )

    # Mark the UDF as nondeterministic so that Spark doesn't evaluate it again inside a filter.
    return (
        df.where(F.size("series") >= 2 * min_months)
        .withColumn(
            "splits", segment_series_udf.asNondeterministic()(F.map_values("series"))
        )
        .withColumn("breaks", F.transform("splits", to_breakpoint))
    )


def segment_series(values: np.ndarray, min_length: int, min_score: float) -> list[dict]:
    """Run binary segmentation with the standard normal homogeneity test (Alexandersson 1986)."""
    splits, pending = [], [(0, len(values))]
    while pending:
        start, end = pending.pop()
        segment, length = values[start:end], end - start
        if (
            length < 2 * min_length
            or (variance := segment.var(ddof=1)) <= _MIN_VARIANCE
        ):
            continue
        left_sizes = np.arange(min_length, length - min_length + 1)
        cusum = np.cumsum(segment - segment.mean())[left_sizes - 1]
        shifts = -cusum * (1 / left_sizes + 1 / (length - left_sizes))
        scores = -cusum * shifts / variance
        best = np.argmax(scores >= scores.max() * (1 - 1e-12))
        if scores[best] > min_score:
            split_index = start + int(left_sizes[best])
            splits.append(
                {"place": split_index, "shift": shifts[best], "score": scores[best]}
            )
            pending += [(start, split_index), (split_index, end)]
    return splits
