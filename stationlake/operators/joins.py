"""Skew-resistant joins between observations and smaller tables.

Station tables, crosswalks and request lists grow with the network, so their size is checked
before broadcasting. A plain join is enough when the calendar bounds the number of rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.operators.columns import column
from stationlake.operators.skew import (
    find_hot_keys,
    get_shuffle_partitions,
    split_by_key_values,
)

# Observations outnumber stations about 1000:1, so a station table can be replicated many times.
# For similarly sized tables, use a few salts and let adaptive query execution (AQE) split further.
ROWS_PER_STATION = 1000
HIGH_SALT_COUNT = 32
LOW_SALT_COUNT = 4

# The Bloom filter stores a few keys per 64-bit cell. With many more, false positives dominate.
_BLOOM_KEYS_PER_CELL = 6
_BLOOM_MAX_KEYS_PER_CELL = 24
_BLOOM_BYTES_PER_CELL = 16


def can_broadcast(df: DataFrame) -> bool:
    """Whether the table's size statistics are within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    salts: int = HIGH_SALT_COUNT,
) -> DataFrame:
    """Join ``df`` to a smaller ``lookup_df`` (inner, left, semi or anti).

    The lookup is broadcast if it fits. Otherwise it is replicated for every salt, and ``df`` is
    salted by a hash of ``salt_cols``. The salt also prevents a downstream aggregation from reusing
    this shuffle's partitioning, which lets AQE split skewed partitions further.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str] | str,
    salt_cols: Sequence[str],
    how: str = "inner",
    salts: int | None = None,
) -> DataFrame:
    """Join ``df`` to a similarly sized ``lookup_df`` (inner, left, semi or anti).

    The lookup is broadcast if it fits. Otherwise only rows whose first join key is hot or null are
    salted: lookup rows are replicated, and ``df`` rows are hashed by ``salt_cols`` into ``salts``
    buckets, which defaults to the number of shuffle partitions.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    needs_salt = F.col(join_keys[0]).isNull() | F.col(join_keys[0]).isin(
        find_hot_keys(df, join_keys[0])
    )
    salt_count = F.when(
        needs_salt, salts or get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), salt_count).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def fan_out_join(
    df: DataFrame, mapping_df: DataFrame, station_col: str, period_col: str
) -> DataFrame:
    """Join ``df``, with one row per station and calendar period, to ``mapping_df`` on station.

    Rows of stations that are hot keys in ``mapping_df`` are repartitioned by station and period
    first, so that a single task does not produce a station's entire fan-out.
    """
    hot_keys = find_hot_keys(mapping_df, station_col, weight=ROWS_PER_STATION)
    if not hot_keys:
        return df.join(mapping_df, station_col)
    regular_df, hot_df = split_by_key_values(df, station_col, hot_keys)
    regular_mapping_df, hot_mapping_df = split_by_key_values(
        mapping_df, station_col, hot_keys
    )
    repartitioned_df = hot_df.repartition(
        get_shuffle_partitions(df.sparkSession), station_col, period_col
    )
    hot_joined_df = lookup_join(
        repartitioned_df, hot_mapping_df, [station_col], [period_col]
    )
    return regular_df.join(regular_mapping_df, station_col).unionByName(hot_joined_df)


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows with no match in ``keys_df`` at scan time, without shuffling ``df``.

    This is a best-effort optimization ahead of an exact join. If ``keys_df`` is too large to
    broadcast, a Bloom filter is broadcast instead. If that is also too large, no rows are dropped.
    """
    return split_by_prefilter(df, keys_df)[0]


def split_by_prefilter(df: DataFrame, keys_df: DataFrame) -> list[DataFrame]:
    """Split ``df`` into the rows that :func:`prefilter` keeps and the rows it drops."""
    if can_broadcast(keys_df):
        splits = (
            df.join(F.broadcast(keys_df), keys_df.columns, how)
            for how in ("semi", "anti")
        )
        return [split_df.select(*map(column, df.columns)) for split_df in splits]
    max_cells = _get_broadcast_threshold(keys_df) // _BLOOM_BYTES_PER_CELL
    if max_cells < 1 or keys_df.count() > max_cells * _BLOOM_MAX_KEYS_PER_CELL:
        return [df, df.limit(0)]
    return split_by_bloom(df, keys_df, max_cells)


def split_by_bloom(
    df: DataFrame, keys_df: DataFrame, max_cells: int
) -> list[DataFrame]:
    """Split ``df`` into possible matches and non-matches using a Bloom filter of ``keys_df``."""
    key_cols = [
        F.col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns
    ]
    cell_index = F.pmod(
        F.xxhash64(*key_cols),
        F.lit(min(max_cells, keys_df.count() // _BLOOM_KEYS_PER_CELL + 1)),
    )
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.hash(*key_cols, F.lit(seed)).bitwiseAND(63),
        )
        for seed in range(3)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = keys_df.groupBy(cell_index.alias("bloom_cell")).agg(
        F.bit_or(bitmask).alias("bloom_bits")
    )
    joined_df = df.join(
        F.broadcast(bloom_df), cell_index == F.col("bloom_cell"), "left"
    )
    may_match = F.col("bloom_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return [
        joined_df.filter(predicate).drop(*bloom_df.columns)
        for predicate in (may_match, ~may_match)
    ]


def explode_range(start: Column, end: Column) -> Column:
    """Explode an inclusive range of numbers or dates. Produces no rows if ``start > end``."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))
