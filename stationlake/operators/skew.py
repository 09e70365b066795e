"""Data skew utilities: size shuffle partitions by row count and detect hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.session import materialize

# Session config key and default for the minimum row count at which a hot key is worth splitting.
MIN_HOT_KEY_ROWS_CONF = "stationlake.skew.minBusyRows"
_DEFAULT_MIN_HOT_KEY_ROWS = "100000"

# Session config key and default for the target number of rows a task sorts after a shuffle.
ROWS_PER_TASK_CONF = "stationlake.shuffle.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = "500000"

# Expected number of sampled rows for the smallest hot key. Determines the sampling fraction.
_SAMPLED_ROWS = 1000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the session's target number of rows for a task to sort after a shuffle."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, _DEFAULT_ROWS_PER_TASK))


def repartition_for_row_count(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by ``keys``, sized for ``row_count`` rows and rounded up to full task waves.

    Spark would size partitions by compressed bytes, but observations expand 20x in memory.
    """
    spark = df.sparkSession
    num_tasks = row_count / get_rows_per_task(spark)
    if num_tasks <= 1:
        return df.repartition(*keys)
    num_cores = spark.sparkContext.defaultParallelism
    return df.repartition(num_cores * math.ceil(num_tasks / num_cores), *keys)


def find_hot_keys(df: DataFrame, key: str, weight: int = 1) -> list:
    """Return the values of ``key`` that would each fill over half of an average shuffle partition.

    There are therefore at most twice as many hot keys as partitions, regardless of table size.
    This triggers a Spark job over the key column. The hot keys affect only the execution plan,
    never the query result.

    :param weight: The number of rows of work that each input row represents.
    """
    return estimate_key_skew(df, key, weight)[0]


def estimate_key_skew(
    df: DataFrame, key: str, weight: int = 1, max_rows: float = math.inf
) -> tuple[list, float]:
    """Return the hot keys (see :func:`find_hot_keys`) and estimated remaining row count in one job.

    :param max_rows: Keys with more rows are also hot, however small their share of the table. The
        limit on the number of hot keys still applies, and the largest are kept.
    """
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    min_rows = (
        int(df.sparkSession.conf.get(MIN_HOT_KEY_ROWS_CONF, _DEFAULT_MIN_HOT_KEY_ROWS))
        / weight
    )
    fraction = min(1.0, _SAMPLED_ROWS / min_rows)
    sample = df.select(key).sample(fraction, seed=0)
    top_counts = (
        sample.rollup(key).count().orderBy(F.desc("count")).take(max_hot_keys + 1)
    )
    total = top_counts[0]["count"] if top_counts else 0
    threshold = max(min(total / max_hot_keys, fraction * max_rows), fraction * min_rows)
    hot_key_counts = [
        (value, count)
        for value, count in top_counts
        if value is not None and count > threshold
    ]
    remaining_count = total - sum(count for _, count in hot_key_counts)
    return sorted(value for value, _ in hot_key_counts), remaining_count / fraction


def count_rows_by_key(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Compute ``row_count`` and ``extra_aggs`` per key, materialized so steps can share one scan."""
    return materialize(
        df.groupBy(key).agg(F.count("*").alias("row_count"), *extra_aggs), "key-counts"
    )


def get_key_skew_from_counts(
    counts: DataFrame, key: str, max_rows: float = math.inf
) -> tuple[list, int]:
    """Like :func:`estimate_key_skew`, but reuse :func:`count_rows_by_key` output to avoid a rescan."""
    max_hot_keys = 2 * get_shuffle_partitions(counts.sparkSession)
    min_rows = int(
        counts.sparkSession.conf.get(MIN_HOT_KEY_ROWS_CONF, _DEFAULT_MIN_HOT_KEY_ROWS)
    )
    rollup_counts = counts.rollup(key).agg(F.sum("row_count").alias("row_count"))
    top_counts = rollup_counts.orderBy(F.desc("row_count")).take(max_hot_keys + 1)
    total = top_counts[0].row_count if top_counts else 0
    threshold = max(min(total / max_hot_keys, max_rows), min_rows)
    hot_key_counts = {
        value: count
        for value, count in top_counts
        if value is not None and count > threshold
    }
    return sorted(hot_key_counts), total - sum(hot_key_counts.values())


def split_by_key_values(
    df: DataFrame, key: str, values: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is null or not in ``values``, and rows that match."""
    if not values:
        return df, df.limit(0)
    is_match = F.col(key).isin(list(values))
    return df.filter(~is_match | F.col(key).isNull()), df.filter(is_match)
