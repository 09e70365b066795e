import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stationlake.llm import tokens
from stationlake.llm.frames import (
    ARROW_BATCH_BYTES_CONF,
    sparse_join,
    collect_training_sample,
    configure_arrow_batch_size,
)
from tests.support import collect_sorted_tuples

TEXT_BATCH_STRATEGY = st.lists(
    st.none() | st.text("aB é\t\n\x0b\x1c\xa0,9Ж—", max_size=20), max_size=6
)


def to_token_lists(tokenized: tokens.Tokens) -> list[list[str]]:
    flat_tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        flat_tokens[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


@given(TEXT_BATCH_STRATEGY)
def test_splits_only_on_ascii_whitespace(texts):
    actual = to_token_lists(
        tokens.split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    )
    assert actual == [re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts]


@given(TEXT_BATCH_STRATEGY)
def test_word_tokens_are_alphanumeric_runs(texts):
    actual = to_token_lists(
        tokens.tokenize_words(pa.array(["skipped", *texts], pa.string())[1:])
    )
    assert actual == [re.findall(r"\w+", (text or "").lower()) for text in texts]


def test_mapped_punctuation_and_han_characters_are_separate_tokens():
    assert to_token_lists(
        tokens.tokenize_words(pa.array(["Hi!天气"]), {".": ".!"})
    ) == [["hi", ".", "天", "气"]]


def test_chunk_slices_cover_batch_in_order():
    texts = pa.array(["x" * size for size in (10, 3_000_000, 0, 700_000, 700_000)])
    chunks = list(tokens.iter_chunk_slices(texts))
    assert len(chunks) > 1
    assert [i for chunk in chunks for i in range(chunk.start, chunk.stop)] == list(
        range(5)
    )


@pytest.mark.parametrize(("chosen", "most_rows"), [(None, 5), ("32m", 20)])
def test_arrow_batch_limit_preserves_rows_and_respects_user_config(
    spark, chosen, most_rows
):
    session = spark.newSession()
    if chosen:
        session.conf.set(ARROW_BATCH_BYTES_CONF, chosen)
    configure_arrow_batch_size(session)
    texts_df = session.range(0, 20, 1, 1).selectExpr("repeat('x', 1000000) AS text")
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"rows": [len(batch)]}) for batch in batches),
        "rows long",
    )
    assert collect_sorted_tuples(
        batch_sizes_df.selectExpr("max(rows)", "sum(rows)")
    ) == [(most_rows, 20)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_sparse_join_matches_regular_join(spark_at_scale, how):
    df = spark_at_scale.range(3000).selectExpr(
        "nullif(id % 1500, 7) AS id", "id AS serial"
    )
    lookup_df = spark_at_scale.range(0, 2000, 7).selectExpr("id", "-id AS found")
    assert collect_sorted_tuples(
        sparse_join(df, lookup_df, ["id"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "id", how))


def test_training_sample_is_bounded_and_preserves_rare_labels(spark):
    df = spark.range(5000).selectExpr("concat('text ', id) AS text", "id < 5 AS label")
    sample = collect_training_sample(df, max_rows=100, max_chars=10_000)
    assert sample["label"].to_pylist().count(True) == 5
    assert 40 < len(sample) <= 55
    assert sample == collect_training_sample(
        df.repartition(3), max_rows=100, max_chars=10_000
    )
    assert (
        sum(map(len, collect_training_sample(df, 100, 120)["text"].to_pylist())) <= 120
    )
