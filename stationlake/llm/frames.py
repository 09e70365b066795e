"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.tokens import CHUNK_BYTES, iter_chunk_slices
from stationlake.operators.joins import can_broadcast, split_by_bloom

MAX_CLASSES = 1000

# Caps the Bloom filter size at 64 MB.
_MAX_BLOOM_CELLS = 1 << 22

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and a task holds several off-heap copies of each batch. The kernels
    process smaller chunks anyway. The setting is read at execution time, so it is not restored.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name).cast("string")), F.lit(""))


def null_safe_key(value: Column) -> Column:
    """Build a null-safe join key, where null matches only null."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def pack_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``temp_columns``, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"), *(v.alias(k) for k, v in temp_columns.items())
    )


def unpack_row(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Undo :func:`pack_row` and add ``results``, replacing any columns with the same names."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): value.alias(name) for name, value in results.items()}
    return df.select(*columns.values())


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``kernel`` as a scalar Arrow UDF. Only the ``text`` column is sent to Python."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(text)


def split_batches(
    batches: Iterator[pa.RecordBatch], text_column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks that each contain a bounded amount of text."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch[text_column]):
            yield batch[chunk]


def collect_training_sample(df: DataFrame, max_rows: int, max_chars: int) -> pa.Table:
    """Collect a stratified sample of distinct ``text`` and ``label`` pairs for model training.

    ``max_rows`` and ``max_chars`` are split equally across labels so rare classes are represented.
    Rows are sampled by text hash, so the result is independent of input order and partitioning.
    """
    df = df.filter(F.col("label").isNotNull()).withColumn("draw", F.xxhash64("text"))
    label_counts = (
        df.groupBy("label").agg(F.approx_count_distinct("draw")).take(MAX_CLASSES + 1)
    )
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"The labels have more than {MAX_CLASSES} different values.")
    row_quota, char_quota = (
        max(1, limit // max(1, len(label_counts))) for limit in (max_rows, max_chars)
    )
    fraction = F.when(F.lit(False), 0.0)
    for label, count in label_counts:
        fraction = fraction.when(
            F.col("label") == label, (1.2 * row_quota + 20) / max(1, count)
        )
    candidates = df.filter(F.pmod("draw", F.lit(1 << 48)) < fraction * (1 << 48))
    candidates = candidates.filter(F.length("text") <= char_quota).distinct()
    cumulative_window = Window.partitionBy("label").orderBy("draw")
    within_quota = (F.count("*").over(cumulative_window) <= row_quota) & (
        F.sum(F.length("text")).over(cumulative_window) <= char_quota
    )
    sample = candidates.withColumn("fits", within_quota).filter("fits").toArrow()
    return sample.sort_by([("draw", "ascending"), ("label", "ascending")]).select(
        ["text", "label"]
    )


def sparse_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a wide ``df`` to a materialized ``lookup`` that few rows match (inner, left or anti).

    If the lookup is too large to broadcast, a size-capped Bloom filter on the first join key
    selects candidate rows, and only those are shuffled for the exact join.
    """
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    candidates, unmatched = split_by_bloom(df, lookup.select(keys[0]), _MAX_BLOOM_CELLS)
    joined = candidates.join(lookup, list(keys), how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def exclude_ids(df: DataFrame, id_column: str, excluded_ids: DataFrame) -> DataFrame:
    """Drop rows whose id is in ``excluded_ids``, a materialized single-column DataFrame."""
    keyed = pack_row(df, id=quoted_col(id_column))
    return unpack_row(
        sparse_join(keyed, excluded_ids.toDF("id"), ["id"], "left_anti"), {}
    )
