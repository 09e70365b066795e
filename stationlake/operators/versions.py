"""Deduplication and change history for readings, days and stations, ordered by arrival time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.measures import METRES_PER_FOOT
from stationlake.operators.columns import (
    column,
    unpivot_cases,
    get_other_columns,
    union_by_name,
)
from stationlake.operators.skew import (
    find_hot_keys,
    get_key_skew_from_counts,
    estimate_key_skew,
    get_rows_per_task,
    split_by_key_values,
    repartition_for_row_count,
)
from stationlake.operators.timeline import (
    TimeBoundaries,
    compute_time_boundaries,
    with_adjacent,
    with_running_totals,
)
from stationlake.schemas import DAILY_ELEMENTS, DAY_KEY, LINE_ORDER, READING_KEY


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Return the latest version of each key, nulls included, optionally limited to ``value_cols``.

    Versions are ordered by ``received_at``, then by file name and line number if present; tied
    rows must be exact duplicates. Using an aggregate reduces heavily duplicated keys before the
    shuffle. With a single ordering column each value is aggregated separately, which keeps the
    aggregate hash-based and lets Spark prune unused measures from the scan.
    """
    order_cols = get_version_order(df)
    value_cols = value_cols or get_other_columns(df, keys)
    if not value_cols:
        return df.select(*keys).distinct()
    grouped = df.groupBy(*keys)
    if len(order_cols) == 1:
        return grouped.agg(
            *(F.max_by(column(name), order_cols[0]).alias(name) for name in value_cols)
        )
    latest = F.max_by(F.struct(*map(column, value_cols)), F.struct(*order_cols))
    return grouped.agg(latest.alias("last")).select(*keys, "last.*")


def iter_current_parts(
    versions: DataFrame,
    keys: Sequence[str],
    stations: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield the latest observations, split by key skew, as ``(df, hot_keys)`` pairs.

    Each non-skewed station is shuffled to one partition and sorted by time, so downstream windows,
    aggregates and joins need no further shuffle. The few hot stations, whether skewed by reporting
    rate or by duplicates, are pre-aggregated and distributed across all partitions instead.

    :param keys: The station id, then the time column and any others that identify an observation.
    :param stations: A table of any size, with one row per station, to inner-join.
    :param counts: The ``row_count`` per id in ``versions`` or a superset of it. Avoids the scan
        otherwise needed to detect skew.
    """
    station_col = keys[0]
    rows_per_task = get_rows_per_task(versions.sparkSession)
    if counts is None:
        hot_keys, regular_count = estimate_key_skew(
            versions, station_col, max_rows=rows_per_task
        )
    else:
        hot_keys, regular_count = get_key_skew_from_counts(
            counts, station_col, rows_per_task
        )
    regular_df, skewed_df = split_by_key_values(versions, station_col, hot_keys)
    latest_df = _deduplicate_by_station(regular_df, keys, regular_count)
    yield (latest_df if stations is None else latest_df.join(stations, station_col)), []
    if hot_keys:
        latest_df = get_latest_versions(skewed_df, keys)
        if stations is not None:
            latest_df = latest_df.join(
                F.broadcast(stations.filter(F.col(station_col).isin(hot_keys))),
                station_col,
            )
        yield latest_df, hot_keys


def get_current_records(
    versions: DataFrame,
    keys: Sequence[str],
    stations: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Union the results of :func:`iter_current_parts` into one DataFrame."""
    return union_by_name(
        *(df for df, _ in iter_current_parts(versions, keys, stations, counts))
    )


def get_current_days(day_versions: DataFrame) -> DataFrame:
    """Return the latest version of each daily record, partitioned by station and sorted by date.

    A station has at most one record per date, so only duplicates can cause skew. Once deduplicated,
    hot stations go through the same shuffle as the rest. Keeping them separate would make the next
    window reshuffle the whole table into partitions that are not sized by row count.
    """
    hot_keys, row_count = estimate_key_skew(day_versions, "ghcn_id")
    df, skewed_df = split_by_key_values(day_versions, "ghcn_id", hot_keys)
    if hot_keys:
        deduplicated_df = get_latest_versions(skewed_df, DAY_KEY)
        df = union_by_name(df, deduplicated_df)
        row_count = row_count + deduplicated_df.count()
    return _deduplicate_by_station(df, DAY_KEY, row_count)


def _deduplicate_by_station(
    versions: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    station_col, *other_keys = keys
    df = repartition_for_row_count(versions, [station_col], row_count)
    window = Window.partitionBy(station_col).orderBy(
        *other_keys, *get_version_order(versions)
    )
    observation_key = (
        F.struct(*other_keys) if len(other_keys) > 1 else F.col(other_keys[0])
    )
    is_superseded = F.lead(observation_key).over(window).eqNullSafe(observation_key)
    return (
        df.withColumn("superseded", is_superseded)
        .filter("NOT superseded")
        .drop("superseded")
    )


def transform_timelines(
    reading_versions: DataFrame,
    transform: Callable[[DataFrame, TimeBoundaries], DataFrame],
) -> DataFrame:
    """Apply an order-dependent transform to the latest readings, bucketing hot stations by time."""
    results = []
    for readings, hot_keys in iter_current_parts(reading_versions, READING_KEY):
        _, skewed_df = split_by_key_values(reading_versions, "station_id", hot_keys)
        results.append(
            transform(
                readings,
                compute_time_boundaries(skewed_df, "date_time") if hot_keys else (),
            )
        )
    return union_by_name(*results)


def get_version_order(df: DataFrame) -> list[str]:
    order_cols = [name for name in LINE_ORDER if name in df.columns]
    if not order_cols:
        raise ValueError(f"Versions need one of the columns {LINE_ORDER}.")
    return order_cols


def find_daily_revisions(day_versions: DataFrame) -> DataFrame:
    """Return one row for each daily value that a later version supplied, withdrew or revised."""
    versions = day_versions.select(*DAY_KEY, "received_at", *DAILY_ELEMENTS)
    hot_keys = find_hot_keys(versions, "ghcn_id")
    regular_df, skewed_df = split_by_key_values(versions, "ghcn_id", hot_keys)
    window_args = (DAY_KEY, "received_at", DAILY_ELEMENTS)
    adjacent_df = with_adjacent(regular_df, *window_args, cuts=())
    if hot_keys:
        boundaries = compute_time_boundaries(skewed_df, "received_at")
        adjacent_df = adjacent_df.unionByName(
            with_adjacent(skewed_df.distinct(), *window_args, boundaries)
        )
    comparisons = {
        name: {"old_value": F.col("previous")[name], "new_value": F.col(name)}
        for name in DAILY_ELEMENTS
    }
    old, new = F.col("old_value"), F.col("new_value")
    change_kind = (
        F.when(old.isNull(), "supplied")
        .when(new.isNull(), "withdrawn")
        .otherwise("revised")
    )
    return (
        adjacent_df.filter("previous IS NOT NULL")
        .select(*DAY_KEY, "received_at", unpivot_cases("element", comparisons))
        .filter(~old.eqNullSafe(new))
        .select(
            *DAY_KEY,
            "element",
            "received_at",
            old,
            new,
            change_kind.alias("change_kind"),
        )
    )


def build_station_history(
    synoptic_snapshots: DataFrame, ghcnd_snapshots: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history with version numbers from snapshots of both station tables."""
    station_key = ("feed", "source_id")
    attributes = (
        "site_name",
        "latitude",
        "longitude",
        "elevation_m",
        "state_code",
        "local_timezone",
    )
    synoptic = synoptic_snapshots.withColumns(
        {
            "feed": F.lit("synoptic"),
            "source_id": F.col("station_id"),
            "site_name": F.col("station_name"),
            "elevation_m": F.col("elevation_ft") * METRES_PER_FOOT,
        }
    )
    ghcnd = ghcnd_snapshots.withColumn("feed", F.lit("ghcnd")).withColumnsRenamed(
        {"ghcn_id": "source_id", "ghcn_name": "site_name", "elevation": "elevation_m"}
    )
    snapshots = union_by_name(synoptic, ghcnd).select(
        *station_key,
        F.col("received_at").alias("valid_from"),
        F.struct(*attributes).alias("site"),
    )
    boundaries = (
        compute_time_boundaries(snapshots, "valid_from")
        if find_hot_keys(snapshots, "source_id")
        else ()
    )
    changes = with_adjacent(
        snapshots.distinct(), station_key, "valid_from", ["site"], boundaries
    ).filter(~F.col("site").eqNullSafe(F.col("previous.site")))
    periods = with_adjacent(changes, station_key, "valid_from", [], boundaries)
    increments = {"version_number": F.lit(1)}
    return with_running_totals(
        periods, station_key, "valid_from", increments, boundaries
    ).select(
        *station_key,
        F.col("version_number").cast("int"),
        "site.*",
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
    )
