"""Unit constants, valid ranges and numeric helpers for weather measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lowest and highest air temperatures on record, in whole degrees Celsius.
MIN_PLAUSIBLE_TEMP_C = -89
MAX_PLAUSIBLE_TEMP_C = 57

# Minimum precipitation for a wet day, in millimetres.
WET_DAY_MM = 1

METRES_PER_FOOT = 0.3048
ZERO_CELSIUS_IN_KELVIN = 273.15


def nan_to_null(value: Column) -> Column:
    """Normalize NaN to null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_plausible(*temperature_columns: str) -> Column:
    """Return whether all given temperature columns are non-null and within the plausible range."""
    all_in_range, *conditions = (
        F.col(name).between(MIN_PLAUSIBLE_TEMP_C, MAX_PLAUSIBLE_TEMP_C)
        for name in temperature_columns
    )
    for condition in conditions:
        all_in_range &= condition
    return all_in_range


def mean_temperature() -> Column:
    """Return the conventional daily mean temperature: the average of ``tmin`` and ``tmax``."""
    return (F.col("tmin") + F.col("tmax")) / 2


def rounded_sum(amount: Column | str) -> Column:
    """Sum values and round off floating-point error, so the result is independent of row order."""
    return _round_to_decimals(F.sum(amount), 9)


def round_for_comparison(value: Column | str) -> Column:
    """Round to six decimals, the precision at which computed values are compared."""
    return _round_to_decimals(F.col(value) if isinstance(value, str) else value, 6)


def _round_to_decimals(value: Column, decimals: int) -> Column:
    # Spark's round() converts every double via a decimal string, which is many times slower.
    return F.rint(value * 10.0**decimals) / 10.0**decimals + 0.0
