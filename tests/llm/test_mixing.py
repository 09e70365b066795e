import hashlib
import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stationlake.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpus import preserves_conflicting_columns, add_conflicting_columns
from tests.support import get_physical_plan, collect_records, collect_sorted_tuples

SCHEMA = "doc_id long, source string, text string"


def quantile(probability, mean):
    cdf = 0.0
    for count in itertools.count():
        cdf += (
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            if mean
            else 1
        )
        if cdf > probability:
            return count


def hash_to_uniform(doc_id):
    return int(hashlib.md5(f"0:{doc_id}".encode()).hexdigest()[:13], 16) / 2**52


def test_poisson_quantile_matches_direct_summation(spark):
    cases = list(
        itertools.product(
            [1e-9, 0.1, 0.5, 0.93, 0.999999], [0.0, 0.01, 1.0, 399.0, 5000.0]
        )
    )
    df = spark.createDataFrame(cases, "draw double, mean double")
    actual = collect_records(
        df.select(poisson_quantile(F.col("draw"), F.col("mean")).alias("count"))
    )
    assert [row["count"] for row in actual] == [quantile(*case) for case in cases]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_samples_by_weight_and_sorts_globally_by_shuffle_key(request, session):
    rows = [
        (n, "web" if n < 1600 else "books" if n < 1900 else "spam", "x" * 10)
        for n in range(2000)
    ]
    docs = request.getfixturevalue(session).createDataFrame(rows, SCHEMA)
    mixed_df = mix_sources(docs, {"web": 1, "books": 3, "absent": 5})
    assert not any(
        operator in get_physical_plan(mixed_df)
        for operator in ("EvalPython", "InArrow", "InPandas")
    )
    actual = collect_records(mixed_df)
    rates = {"web": 0.25 * 2000 / 1600, "books": 0.75 * 2000 / 300, "spam": 0}
    expected = [
        (n, copy)
        for n, source, _ in rows
        for copy in range(quantile(hash_to_uniform(n), rates[source]))
    ]
    assert sorted((row["doc_id"], row["copy"]) for row in actual) == expected
    assert [row["shuffle_key"] for row in actual] == sorted(
        row["shuffle_key"] for row in actual
    )
    assert Counter(row["source"] for row in actual[:500])["books"] == pytest.approx(
        375, abs=40
    )


def test_temperature_flattens_source_distribution(spark):
    docs = spark.createDataFrame(
        [(1, "a", "x" * 900), (2, None, "x" * 100), (3, "c", None)], SCHEMA
    )
    assert collect_sorted_tuples(compute_sampling_rates(docs), "source", "share") == [
        (None, 0.25),
        ("a", 0.75),
        ("c", 0.0),
    ]


def test_tiny_source_is_fully_upsampled(spark):
    docs = spark.createDataFrame([(1, "tiny", "x"), (2, "large", "x" * 1000)], SCHEMA)
    actual = collect_sorted_tuples(
        mix_sources(docs, {"tiny": 1, "large": 1}, total_chars=6000), "doc_id", "copy"
    )
    expected_counts = {
        1: quantile(hash_to_uniform(1), 3000),
        2: quantile(hash_to_uniform(2), 3),
    }
    assert actual == [
        (n, copy) for n, count in expected_counts.items() for copy in range(count)
    ]


def test_samples_rows_with_nulls_duplicates_and_long_text(spark):
    rows = [
        (1, None, "a"),
        (1, None, "a"),
        (None, None, "b"),
        (2, None, None),
        (3, None, "x" * 10**6),
    ]
    docs = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "*", "'old' AS copy"
    )
    actual = collect_records(mix_sources(docs, total_chars=8 * (10**6 + 3)))
    counts = Counter(row["doc_id"] for row in actual)
    assert counts[1] == 2 * quantile(hash_to_uniform(1), 8)
    assert set(counts) == {1, 2, 3, None}
    assert preserves_conflicting_columns(actual) and all(
        isinstance(row["copy"], int) for row in actual
    )


def test_accepts_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(spark.createDataFrame([], SCHEMA), {"web": -1})
