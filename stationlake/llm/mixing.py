"""Mix sources to target weights by Poisson resampling, using only native Spark expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.frames import quoted_col, null_safe_key, pack_row, unpack_row
from stationlake.operators.joins import skew_join, explode_range
from stationlake.operators.skew import get_shuffle_partitions
from stationlake.session import materialize

# Approximate limit on copies of a document per task; larger counts are split across tasks first.
_COPIES_PER_TASK = 256

# At or above this mean, CDF inversion starts near the mean because P(X = 0) would underflow.
_LARGE_MEAN = 400


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    total_chars: float | None = None,
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return each ``source`` with its size in ``chars``, target ``share`` and sampling ``rate``.

    :param weights: The relative amount of text to sample from each source. Unlisted sources and
        sources without any text get a share of zero; the remaining shares sum to one.
    :param temperature: If ``weights`` is omitted, a source's weight is
        ``chars ** (1 / temperature)``: 1 preserves the proportions, and higher values flatten them.
    :param total_chars: The expected size of the mixture. Defaults to the size of the input.
    """
    values_to_check = [*(weights or {}).values(), total_chars or 0]
    if temperature <= 0 or not all(0 <= value < math.inf for value in values_to_check):
        raise ValueError(
            "The temperature must be positive, and weights and sizes not negative."
        )
    sizes_df = docs.groupBy(
        quoted_col(source_column).cast("string").alias("source")
    ).agg(F.coalesce(F.sum(F.length(quoted_col(text_column))), F.lit(0)).alias("chars"))
    weight = F.when(F.col("chars") == 0, 0.0)
    for source, source_weight in (weights or {}).items():
        weight = weight.when(F.col("source").eqNullSafe(source), float(source_weight))
    weight = weight.otherwise(
        F.pow("chars", 1 / temperature) if weights is None else 0.0
    )
    sizes_df = materialize(
        sizes_df.withColumn("weight", weight).hint("rebalance"), "source-sizes"
    )
    total_weight, input_chars = sizes_df.agg(F.sum("weight"), F.sum("chars")).first()
    share = F.col("weight") / (total_weight or 1.0)
    target_chars = float((input_chars or 0) if total_chars is None else total_chars)
    rate = share * target_chars / F.greatest("chars", F.lit(1))
    return sizes_df.select("source", "chars", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    total_chars: float | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Poisson-resample each document at its source's rate and return the rows in random order.

    See :func:`compute_sampling_rates` for the targets. Adds ``rate``, a zero-based ``copy`` index
    and a ``shuffle_key`` in [0, 1) by which the result is globally sorted, overwriting columns of
    the same names. All random values are hashes of the seed and the id, so reruns and task retries
    produce the same rows, and duplicate ids get the same values. If the id is null, the text is
    hashed instead.

    A null source is treated as its own source. Null and empty texts do not count towards the size
    but are sampled at their source's rate. An empty input produces an empty result.
    """
    rates_df = compute_sampling_rates(
        docs, weights, temperature, total_chars, source_column, text_column
    )
    sampling_key = F.coalesce(
        quoted_col(id_column).cast("string"), F.md5(quoted_col(text_column)), F.lit("")
    )
    packed_df = pack_row(
        docs, identity=sampling_key, source=null_safe_key(quoted_col(source_column))
    )
    lookup_df = rates_df.select(null_safe_key(F.col("source")).alias("source"), "rate")
    packed_df = skew_join(packed_df, lookup_df, "source", ["identity"])
    packed_df = packed_df.withColumn("draw", uniform_draw(F.lit(seed), "identity"))
    packed_df = packed_df.withColumn(
        "copies", poisson_quantile(F.col("draw"), F.col("rate"))
    )
    replicated_df = _replicate(packed_df, rates_df.agg(F.max("rate")).first()[0] or 0.0)
    replicated_df = replicated_df.select(
        "row",
        "rate",
        "copy",
        uniform_draw(F.lit(seed), "identity", "copy").alias("shuffle_key"),
    )
    # Keys are uniform, so equal-width ranges balance partitions without a sampling pass.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned_df = replicated_df.repartitionById(
        num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
    )
    output_columns = {name: F.col(name) for name in ("rate", "copy", "shuffle_key")}
    return unpack_row(partitioned_df, output_columns).sortWithinPartitions(
        "shuffle_key"
    )


def uniform_draw(*columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) from the first 52 bits of the MD5 digest of ``columns``."""
    hex_prefix = F.substring(F.md5(F.concat_ws(":", *columns)), 1, 13)
    return F.conv(hex_prefix, 16, 10).cast("long") / float(1 << 52)


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    The sum covers ten standard deviations on either side of the mean; the remaining tail mass is
    below the resolution of :func:`uniform_draw`. For a large mean, the first term is computed with
    Stirling's series.
    """
    half_width = 10 * F.sqrt(mean)
    low = (
        F.when(mean >= _LARGE_MEAN, F.floor(mean - half_width))
        .otherwise(0)
        .cast("long")
    )
    log_factorial = (
        low * F.log(low)
        - low
        + F.log(2 * math.pi * low) / 2
        + 1 / (12 * low)
        - low**-3 / 360
    )
    first_term = F.exp(
        F.when(low > 0, low * F.log(mean) - log_factorial).otherwise(0.0) - mean
    )

    def make_state(count: Column, term: Column, total: Column) -> Column:
        return F.struct(count.alias("count"), term.alias("term"), total.alias("total"))

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        term = acc["term"] * mean / count
        return F.when(acc["total"] > probability, acc).otherwise(
            make_state(count, term, acc["total"] + term)
        )

    counts = F.sequence(low + 1, F.ceil(mean + half_width) + 12)
    return F.aggregate(
        counts,
        make_state(low, first_term, first_term),
        accumulate_cdf,
        lambda acc: acc["count"],
    )


def _replicate(df: DataFrame, max_rate: float) -> DataFrame:
    """Explode to one row per ``copy``, splitting heavily upsampled rows across tasks."""
    last_copy = F.col("copies") - 1
    copy_index = explode_range(F.lit(0), last_copy)
    if max_rate <= _COPIES_PER_TASK:
        return df.withColumn("copy", copy_index)
    is_high_rate = F.col("rate") > _COPIES_PER_TASK
    chunk_starts = F.explode(
        F.when(last_copy >= 0, F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_TASK)))
    )
    chunks_df = df.filter(is_high_rate).withColumn("start", chunk_starts)
    chunks_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), "identity", "start"
    )
    chunk_copy_index = explode_range(
        F.col("start"), F.least(last_copy, F.col("start") + _COPIES_PER_TASK - 1)
    )
    low_rate_df = df.filter(~is_high_rate).withColumn("copy", copy_index)
    return low_rate_df.unionByName(
        chunks_df.withColumn("copy", chunk_copy_index).drop("start")
    )
