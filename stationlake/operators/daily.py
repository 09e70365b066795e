"""The unified daily record: readings rolled up to local days and merged with the daily feed.

Station inputs must contain only current versions (see ``versions.get_latest_versions``).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import round_for_comparison, rounded_sum
from stationlake.functions.times import local_date, utc_date
from stationlake.functions.units import Mappings
from stationlake.operators.columns import (
    column,
    get_other_columns,
    select_existing_columns,
    union_by_name,
)
from stationlake.operators.joins import fan_out_join, lookup_join, prefilter
from stationlake.operators.skew import count_rows_by_key
from stationlake.operators.stations import get_common_zones, get_station_zones
from stationlake.operators.versions import get_current_records
from stationlake.schemas import (
    CORE_ELEMENTS,
    DAY_KEY,
    PROVENANCE,
    READING_KEY,
    STATION_DAY_KEY,
)
from stationlake.session import materialize, run_concurrently

FEEDS = ("ghcnd", "synoptic")
SOURCE_COLUMNS = tuple(f"{name}_source" for name in CORE_ELEMENTS)


def with_local_date(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``obs_date``, the station's local date. Drop stations without a valid time zone."""
    return _with_obs_date(
        lookup_join(
            readings, get_station_zones(stations), ["station_id"], ["date_time"]
        ),
        stations,
    )


def _with_obs_date(readings_with_tz: DataFrame, stations: DataFrame) -> DataFrame:
    common_zones = get_common_zones(stations, "local_timezone")
    return readings_with_tz.withColumn(
        "obs_date", local_date("date_time", F.col("local_timezone"), common_zones)
    )


def compute_reading_spans(readings: DataFrame) -> DataFrame:
    """Return each station's ``row_count`` and the UTC dates of its first and last readings."""
    first_date = utc_date(F.min("date_time"))
    last_date = utc_date(F.max("date_time"))
    return count_rows_by_key(
        readings,
        "station_id",
        first_date.alias("first_date"),
        last_date.alias("last_date"),
    )


def summarize_days(dated_readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate tmin, tmax, precip, reading count and ``extra_aggs`` by station and ``obs_date``."""
    return dated_readings.groupBy(*STATION_DAY_KEY).agg(
        F.min("air_temp").alias("tmin"),
        F.max("air_temp").alias("tmax"),
        rounded_sum("precip_increment").alias("precip"),
        F.count("*").alias("reading_count"),
        *extra_aggs,
    )


def daily_rollup(
    reading_versions: DataFrame,
    stations: DataFrame,
    mappings: Mappings | None = None,
    units: Mapping[str, str] | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Aggregate current readings by station and local date. Measures with no values stay null.

    :param mappings: Mappings for readings that use other column names or the given ``units``.
    :param counts: Precomputed ``row_count`` of readings per station, if available.
    """
    if mappings:
        reading_versions = mappings.apply(reading_versions, units or {})
    readings_with_tz = get_current_records(
        reading_versions, READING_KEY, get_station_zones(stations), counts
    )
    return summarize_days(_with_obs_date(readings_with_tz, stations))


def linked_days(day_versions: DataFrame, links: DataFrame) -> DataFrame:
    """Join the daily feed's current records to the ``station_id`` of every linked station.

    Versions are deduplicated before the join so that revisions do not fan out to every station.
    """
    filtered_versions = prefilter(day_versions, links.select("ghcn_id").distinct())
    return fan_out_join(
        get_current_records(filtered_versions, DAY_KEY), links, "ghcn_id", "obs_date"
    )


def both_series(
    reading_versions: DataFrame,
    stations: DataFrame,
    day_versions: DataFrame,
    links: DataFrame,
    reading_counts: DataFrame | None = None,
) -> list[DataFrame]:
    """Build :func:`daily_rollup` and :func:`linked_days`, running their skew checks concurrently."""
    return run_concurrently(
        links.sparkSession,
        partial(daily_rollup, reading_versions, stations, counts=reading_counts),
        partial(linked_days, day_versions, links),
    )


def merge_daily(
    rollup_df: DataFrame, linked_df: DataFrame, prefer: str = "ghcnd"
) -> DataFrame:
    """Full outer join the two series and coalesce each element, taking the ``prefer`` feed first.

    The daily feed is the default because it is quality-assured. ``<element>_source`` records each
    value's source feed. Either series may lack core elements; the daily feed's additional elements
    pass through unchanged.
    """
    if prefer not in FEEDS:
        raise ValueError(f"prefer must be one of {FEEDS}, not {prefer!r}.")
    (fallback,) = set(FEEDS) - {prefer}
    core_cols = (*STATION_DAY_KEY, *CORE_ELEMENTS)
    extra_cols = get_other_columns(linked_df, (*core_cols, "ghcn_id", *PROVENANCE))
    joined_df = _label_feed_columns(
        select_existing_columns(rollup_df, core_cols), "synoptic"
    ).join(_label_feed_columns(linked_df, "ghcnd"), list(STATION_DAY_KEY), "full")
    value_exprs, source_exprs = [], []
    for name, source_col in zip(CORE_ELEMENTS, SOURCE_COLUMNS):
        preferred_value = F.col(f"{name}_{prefer}")
        fallback_value = F.col(f"{name}_{fallback}")
        value_exprs.append(F.coalesce(preferred_value, fallback_value).alias(name))
        source_feed = F.when(preferred_value.isNotNull(), prefer).when(
            fallback_value.isNotNull(), fallback
        )
        source_exprs.append(source_feed.alias(source_col))
    return joined_df.select(
        *STATION_DAY_KEY, *value_exprs, *source_exprs, *map(column, extra_cols)
    )


def _label_feed_columns(df: DataFrame, feed: str) -> DataFrame:
    missing_cols = {
        name: F.lit(None).cast("double")
        for name in set(CORE_ELEMENTS) - set(df.columns)
    }
    rename_map = {name: f"{name}_{feed}" for name in CORE_ELEMENTS}
    return df.withColumns(missing_cols).withColumnsRenamed(rename_map)


def unify_daily(
    reading_versions: DataFrame,
    stations: DataFrame,
    day_versions: DataFrame,
    links: DataFrame,
    prefer: str = "ghcnd",
    reading_counts: DataFrame | None = None,
) -> DataFrame:
    """Build the unified daily record for every station with a roll-up or linked daily records.

    :param reading_counts: Precomputed ``row_count`` of readings per station, if available.
    """
    flagged_links = mark_daily_only(links, stations)
    series = both_series(
        reading_versions, stations, day_versions, flagged_links, reading_counts
    )
    return unify(*series, prefer)


def mark_daily_only(links: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``daily_only``, flagging links whose station is not in the sub-daily station table.

    Links that already have the column are returned unchanged, so several steps can reuse them.
    """
    if "daily_only" in links.columns:
        return links
    subdaily_stations = stations.select("station_id", F.lit(False).alias("daily_only"))
    flagged_links = links.join(subdaily_stations, "station_id", "left").fillna(
        {"daily_only": True}
    )
    return materialize(flagged_links, "links")


def unify(
    rollup_df: DataFrame, linked_df: DataFrame, prefer: str = "ghcnd"
) -> DataFrame:
    """Merge the two series, setting non-core elements to null except for ``daily_only`` stations."""
    merged_df = merge_daily(rollup_df, linked_df, prefer)
    core_cols = (*STATION_DAY_KEY, *CORE_ELEMENTS)
    extra_cols = get_other_columns(
        merged_df, (*core_cols, *SOURCE_COLUMNS, "daily_only")
    )
    masked_cols = (
        F.when(F.col("daily_only"), column(name)).alias(name) for name in extra_cols
    )
    return merged_df.select(*core_cols, *masked_cols)


def diff_days(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return inserted, updated and removed daily records, with prior values in ``old_<element>``."""
    elements = get_other_columns(new_df, STATION_DAY_KEY)
    old_values_df = union_by_name(old_df, new_df.limit(0)).select(
        *STATION_DAY_KEY,
        F.lit(True).alias("was_there"),
        *(column(name).alias(f"old_{name}") for name in elements),
    )
    has_changed = F.lit(False)
    for name in elements:
        has_changed |= ~round_for_comparison(column(name)).eqNullSafe(
            round_for_comparison(column(f"old_{name}"))
        )
    change_kind = (
        F.when(F.col("was_there").isNull(), "inserted")
        .when(F.col("is_there").isNull(), "removed")
        .when(has_changed, "updated")
    )
    joined_df = new_df.withColumn("is_there", F.lit(True)).join(
        old_values_df, list(STATION_DAY_KEY), "full"
    )
    changes = joined_df.withColumn("change_kind", change_kind).filter(
        "change_kind IS NOT NULL"
    )
    return changes.drop("was_there", "is_there")
