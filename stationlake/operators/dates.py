"""Build literal date-range filters from a DataFrame's dates for Parquet predicate pushdown."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from stationlake.functions.times import MICROS_PER_DAY, time_bucket_start

# Inclusive (start, end) range, in days since the Unix epoch.
DateRange = tuple[int, int]

_MAX_DATE_RANGES = 16


def collect_date_ranges(df: DataFrame, date_col: str = "obs_date") -> list[DateRange]:
    """Return up to ``_MAX_DATE_RANGES`` ranges covering a column's dates, split at the largest gaps.

    This collects the distinct dates to the driver, which is at most one value per calendar day.
    """
    epoch_days = sorted(df.agg(F.collect_set(F.unix_date(date_col))).first()[0])
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in itertools.pairwise(epoch_days)
        if next_day > prev_day + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DATE_RANGES - 1]
    bounds = [
        *epoch_days[:1],
        *itertools.chain(*sorted(largest_gaps)),
        *epoch_days[-1:],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def pad_date_ranges(
    date_ranges: Sequence[DateRange], padding_days: int
) -> list[DateRange]:
    """Extend each date range by ``padding_days`` on both sides."""
    return [(start - padding_days, end + padding_days) for start, end in date_ranges]


def within(df: DataFrame, col_name: str, date_ranges: Sequence[DateRange]) -> DataFrame:
    """Filter to rows whose date (UTC date for timestamps) falls in any of the date ranges."""

    def get_day_start(epoch_day: int) -> Column:
        if isinstance(df.schema[col_name].dataType, DateType):
            return F.date_from_unix_date(F.lit(epoch_day))
        return time_bucket_start(F.lit(epoch_day), MICROS_PER_DAY)

    in_range = F.lit(False)
    for start, end in date_ranges:
        in_range |= (F.col(col_name) >= get_day_start(start)) & (
            F.col(col_name) < get_day_start(end + 1)
        )
    return df.filter(in_range)
