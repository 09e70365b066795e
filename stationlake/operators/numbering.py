"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.session import materialize

# monotonically_increasing_id() puts the row index in the lower 33 bits and the partition ID above.
_COUNT_BITS = 33


def with_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based global row numbers. Only per-partition row counts are collected to the driver."""
    sorted_df = df.orderBy(*order_cols).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    sorted_df = materialize(sorted_df, "sorted")
    partition_id = F.shiftright(output_col, _COUNT_BITS).cast("int")
    counts_by_partition = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_counts = (
        counts_by_partition.get(i, 0)
        for i in range(max(counts_by_partition, default=0))
    )
    partition_offsets = F.lit(list(itertools.accumulate(ordered_counts, initial=1)))
    return sorted_df.withColumn(
        output_col,
        F.get(partition_offsets, partition_id) + F.col(output_col) % (1 << _COUNT_BITS),
    )
