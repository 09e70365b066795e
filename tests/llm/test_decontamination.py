"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math

import numpy as np
import pytest

from stationlake.llm.decontamination import (
    build_bm25_postings,
    drop_contaminated,
    find_contamination,
    split_questions_and_answers,
)
from stationlake.llm.wand import InvertedIndex
from tests.llm.corpus import (
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    create_texts_df,
    add_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, question string, answer string"
QUESTIONS = [generate_text(1000 + i, 12 + 3 * i) for i in range(30)]
ANSWERS = [generate_text(2000 + i, 2 + i // 2, "bb") for i in range(30)]


def create_items_df(spark):
    return spark.createDataFrame(list(zip(range(30), QUESTIONS, ANSWERS)), ITEMS_SCHEMA)


@pytest.mark.parametrize("threshold", [0.05, 0.8, 2.0, 99.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    weights = rng.random((60, 700)) ** 6 * (
        rng.random((60, 700)) < rng.random((60, 1)) ** 2
    )
    weights[:, 0] = 0.01
    query_term_mask = rng.random((50, 60)) < rng.random((50, 1))
    term_ids, entry_ids = np.nonzero(weights)
    index = InvertedIndex(term_ids, entry_ids, weights[term_ids, entry_ids])
    query_ids, matched_ids, scores = index.search(
        *np.nonzero(query_term_mask), threshold
    )
    expected_scores = query_term_mask @ weights
    assert sorted(zip(query_ids, matched_ids)) == sorted(
        zip(*np.nonzero(expected_scores >= threshold))
    )
    assert np.allclose(scores, expected_scores[query_ids, matched_ids])


def test_posting_weights_match_bm25(spark):
    entries = spark.createDataFrame(
        [(0, 0, [7, 7, 8]), (1, 0, [8])], "item long, part int, words array<long>"
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare = math.log(2) * 2 / (2 + length_norm)
    common = math.log(1.2) / (1 + length_norm)
    actual = [row[-1] for row in collect_sorted_tuples(build_bm25_postings(entries))]
    assert actual == pytest.approx(
        [rare / (rare + common), common / (rare + common), 1]
    )


@pytest.mark.parametrize("shard_words", [10**6, 800])
def test_detects_items_at_any_offset_without_false_positives(spark, shard_words):
    contaminated_texts = [
        f"{generate_text(n, n)} {QUESTIONS[n % 30]} {ANSWERS[n % 30]} {generate_text(-n, n % 50)}"
        for n in range(300)
    ]
    docs = create_texts_df(
        spark, contaminated_texts + [generate_text(n, 400) for n in range(100)]
    )
    matches = find_contamination(docs, create_items_df(spark), shard_words=shard_words)
    actual = collect_sorted_tuples(
        matches, "doc_id", "item_id", "question_overlap", "answer_overlap"
    )
    assert actual == [(n, n % 30, 1.0, 1.0) for n in range(300)]


def test_verification_distinguishes_questions_answers_and_shared_vocabulary(spark):
    texts = [
        QUESTIONS[20].upper().replace(" ", ",\n"),
        ANSWERS[20],
        replace_random_words(QUESTIONS[20], 4, 0),
        " ".join(sorted(f"{QUESTIONS[20]} {ANSWERS[20]}".split())),
        ANSWERS[0],
    ]
    matches = find_contamination(create_texts_df(spark, texts), create_items_df(spark))
    actual = collect_sorted_tuples(
        matches, "doc_id", "question_overlap", "answer_overlap"
    )
    assert actual == [
        (0, 1.0, 0.0),
        (1, 0.0, 1.0),
        (2, pytest.approx(0.9, abs=0.06), 0.0),
    ]


def test_handles_nulls_duplicates_and_match_at_end_of_long_text(spark):
    items = [
        (1, QUESTIONS[5], None),
        (1, QUESTIONS[5], None),
        (None, None, None),
        (3, "ka", ""),
    ]
    items = add_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA))
    long_text = generate_text(7, 200_000)
    rows = [
        (1, f"{long_text} {QUESTIONS[5]}"),
        (2, long_text),
        (3, None),
        (4, ""),
        (4, ""),
        (None, "ka"),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert (
        collect_sorted_tuples(
            find_contamination(docs, items), "doc_id", "answer_overlap"
        )
        == [(1, None)] * 2
    )
    clean_rows = collect_records(drop_contaminated(docs, items))
    assert sorted(row["doc_id"] or 0 for row in clean_rows) == [
        0,
        2,
        3,
        4,
        4,
    ] and preserves_conflicting_columns(clean_rows)


def test_empty_inputs_return_no_contamination(spark):
    assert find_contamination(
        create_texts_df(spark, []), create_items_df(spark)
    ).isEmpty()
    assert find_contamination(
        create_texts_df(spark, QUESTIONS), spark.createDataFrame([], ITEMS_SCHEMA)
    ).isEmpty()


def test_split_uses_last_quarter_of_text_as_answer(spark):
    items = split_questions_and_answers(
        create_texts_df(spark, ["a b\nc d e", "a", None])
    )
    assert collect_sorted_tuples(items, "question", "answer") == [
        ("", ""),
        ("a", ""),
        ("a b c d", "e"),
    ]
