"""Conversions between flat observation tables and one row per station with an ``obs`` array.

Each nested array must fit in a single task, so nesting is the last step before returning a result.
Every job in the library works on the flat form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.times import month_start
from stationlake.operators.columns import column


def nest(
    df: DataFrame,
    group_keys: Sequence[str],
    fields: Sequence[str],
    order_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Group by ``group_keys`` and collect ``fields`` into ``obs``, sorted by ``order_cols``.

    Null keys form a group. Ties are broken by the fields, so the result is deterministic.
    """
    struct_fields = list(dict.fromkeys([*order_cols, *fields]))
    obs = F.sort_array(
        F.collect_list(F.struct(*map(column, struct_fields))), asc=not descending
    )
    if struct_fields != list(fields):
        obs = F.transform(
            obs, lambda row: F.struct(*(row[name].alias(name) for name in fields))
        )
    return df.groupBy(*group_keys).agg(obs.alias("obs"))


def pack_by_month(days: DataFrame, station_col: str, *element_cols: str) -> DataFrame:
    """Pack current daily records into a row per station and month, with an array per element.

    Each array has 31 entries, with nulls for missing days. Joining on months instead of days
    shuffles about a thirtieth as many rows.
    """
    array_aggs = []
    for name in element_cols:
        # Adding zero normalizes -0.0 to 0.0, so that equal months are byte-identical.
        day_values_sql = ", ".join(
            f"max(IF(day = {day}, {name}, NULL)) + 0" for day in range(1, 32)
        )
        array_aggs.append(F.expr(f"array({day_values_sql})").alias(name))
    return (
        days.withColumn("day", F.day("obs_date"))
        .groupBy(station_col, month_start("obs_date").alias("month_start"))
        .agg(F.count("*").cast("int").alias("day_count"), *array_aggs)
    )


def project_observations(nested_df: DataFrame, id_col: str) -> DataFrame:
    """Select the ID and nested observations of each station row."""
    return nested_df.select(id_col, "obs")


def project_stations(nested_df: DataFrame) -> DataFrame:
    """Return the station rows without their observations."""
    return nested_df.drop("obs")


def unnest(nested_df: DataFrame) -> DataFrame:
    """Explode ``obs`` into one row per observation, dropping rows where it is null or empty."""
    return nested_df.select("*", F.inline("obs")).drop("obs")
