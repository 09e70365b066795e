"""Column expressions for timestamps, dates and time zones."""

from __future__ import annotations

import zoneinfo
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of a Spark timestamp.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Accepted formats for user-supplied dates: yyyy-M-d, yyyy/M/d and yyyyMMdd.
_INPUT_DATE_PATTERN = r"\A(?!0000)\d{4}(-\d\d?-\d\d?|/\d\d?/\d\d?|\d{4})\z"


@cache
def _get_timezone_names() -> str:
    return f" {' '.join(sorted(zoneinfo.available_timezones()))} "


def is_zone(name: Column) -> Column:
    """Return whether ``name`` is an IANA zone Spark supports. Offsets like ``+02:00`` are not."""
    space = F.lit(" ")
    is_iana_zone = F.lit(_get_timezone_names()).contains(F.concat(space, name, space))
    is_supported = local_midnight(F.lit("2000-01-01").cast("date"), name).isNotNull()
    return is_iana_zone & is_supported


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from 1970."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(width_micros)), F.lit(width_micros)
    )


def time_bucket_start(bucket: Column, width_micros: int) -> Column:
    """Return the start timestamp of a bucket indexed by :func:`time_bucket`."""
    return F.timestamp_micros(bucket * width_micros)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def local_date(
    timestamp: Column | str, zone: Column, common_zones: Sequence[str] = ()
) -> Column:
    """Return the calendar date of a timestamp in ``zone``; see :func:`to_local_timestamp`."""
    # Floating-point division is exact here, as midnights fall on whole seconds.
    seconds = F.unix_seconds(_convert_from_utc(timestamp, zone, common_zones))
    return F.date_from_unix_date(
        F.floor(seconds / (MICROS_PER_DAY // MICROS_PER_SECOND)).cast("int")
    )


def to_local_timestamp(
    timestamp: Column | str, zone: Column, common_zones: Sequence[str] = ()
) -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``timestamp_ntz``.

    The result is built from epoch microseconds, because a cast would use the session time zone and
    be an hour off during that zone's DST overlap. Passing ``common_zones`` doesn't affect the
    result, but is about twenty times faster for those zones: Spark resolves a literal zone once,
    and any other zone for every row.
    """
    micros = F.unix_micros(_convert_from_utc(timestamp, zone, common_zones))
    return F.timestamp_add(
        "MICROSECOND", micros, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )


def _convert_from_utc(
    timestamp: Column | str, zone: Column, common_zones: Sequence[str]
) -> Column:
    literal_zone_cases = (
        F.when(zone == name, F.from_utc_timestamp(timestamp, name))
        for name in common_zones
    )
    return F.coalesce(*literal_zone_cases, F.from_utc_timestamp(timestamp, zone))


def local_midnight(day: Column, zone: Column) -> Column:
    """Return the timestamp at which ``day`` starts in ``zone``, or null if the zone is unknown."""
    zero = F.lit(0)
    return F.try_make_timestamp(
        F.year(day), F.month(day), F.day(day), zero, zero, zero, zone
    )


def parse_ymd(text: Column) -> Column:
    """Trim and parse a user-supplied year-month-day date, returning null if invalid."""
    trimmed = F.trim(text)
    normalized = F.regexp_replace(
        F.translate(trimmed, "/", "-"), r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"
    )
    return F.when(trimmed.rlike(_INPUT_DATE_PATTERN), normalized.try_cast("date"))


def range_bounds(dates: Column) -> tuple[Column, Column]:
    """Return the earliest date in an array and the day after the latest."""
    return F.array_min(dates), F.date_add(F.array_max(dates), 1)


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return F.trunc(day, "month")


def common_day_of_year(day: Column | str) -> Column:
    """Return the day of year (1 to 365) on a non-leap calendar; 29 February maps to the 28th."""
    day_of_year = F.dayofyear(day)
    is_leap_year = F.dayofyear(F.make_date(F.year(day), F.lit(12), F.lit(31))) == 366
    return day_of_year - (is_leap_year & (day_of_year >= 60)).cast("int")
