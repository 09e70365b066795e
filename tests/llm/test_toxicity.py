"""Tests for toxicity scoring. All insults and threats are synthetic."""

import itertools
import random

import pyarrow as pa
import pytest

from stationlake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from stationlake.llm.transducers import Transducer
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    create_texts_df,
    add_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"


def predict_scores(*texts):
    return ToxicityModel().predict(pa.array(texts)).field("score").to_pylist()


def enumerate_paths(transducer, symbols):
    paths = [((), 1.0, transducer.start)]
    for symbol in symbols:
        paths = [
            ((*outputs, output_symbol), weight * arc_weight, next_state)
            for outputs, weight, state in paths
            for output_symbol, arc_weight, next_state in transducer.arcs(state, symbol)
        ]
    return [
        (outputs, weight * transducer.final(state)) for outputs, weight, state in paths
    ]


def generate_random_transducer(rng):
    arcs = {
        key: [
            (rng.randrange(2), rng.random(), rng.randrange(3))
            for _ in range(rng.randint(1, 2))
        ]
        for key in itertools.product(range(3), range(2))
    }
    return Transducer(
        0, lambda state, symbol: arcs[state, symbol], lambda state: state / 2
    )


def test_composed_transducer_weights_match_sequential_application():
    rng = random.Random(0)
    first = generate_random_transducer(rng)
    second = generate_random_transducer(rng)
    composed = first.then(second).acceptor(range(2))
    for symbols in itertools.product(range(2), repeat=4):
        expected = sum(
            a * b
            for intermediate, a in enumerate_paths(first, symbols)
            for _, b in enumerate_paths(second, intermediate)
        )
        assert composed.weigh(symbols) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("toxic", "harmless"),
    [
        ("You are an idiot.", "You are not an idiot."),
        ("You're such a moron", "You aren't a moron"),
        ("I said you are an idiot.", "She said you are an idiot."),
        ("Go away. You are stupid!", "The note read “Go away. You are stupid!”"),
        ("I will kill you.", "I will never hurt you."),
        ("I'm going to hurt you", "This will kill the process."),
        ("You should die", "I won't hurt you"),
        ("You are trash.", "Please take out the trash."),
        ("No, you are an idiot", "Thank you. Trash goes outside."),
        ("He said hello but you are a loser", "He said that you are a loser"),
    ],
)
def test_toxicity_depends_on_clause_context(toxic, harmless):
    toxic_score, harmless_score = predict_scores(toxic, harmless)
    assert toxic_score >= 0.5 > harmless_score


def test_learns_insults_in_another_language_from_labels(spark):
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(500):
        words = generate_text(doc_id, 80, "bb").split() + ["trash"] * (doc_id % 2)
        for _ in range(3 * (doc_id % 5 == 0)):
            words.insert(
                rng.randrange(80), "grolb" + rng.choice("abcdefghijklmnopqrstuvwxyz")
            )
        texts.append(" ".join(words))
        labels.append((doc_id, int(doc_id % 5 == 0)))
    docs = create_texts_df(spark, texts)
    train_labels_df = spark.createDataFrame(
        [*labels[:300], *labels[:9], (301, None), (None, 1)], LABELS_SCHEMA
    )
    model = train_toxicity_model(docs, train_labels_df)
    assert (
        collect_sorted_tuples(score_toxicity(docs, model), "doc_id", "predicted")[300:]
        == labels[300:]
    )


def test_scores_edge_case_rows_and_long_text_without_truncation(spark):
    long_text = generate_text(0, 200_000)
    docs = add_conflicting_columns(
        create_texts_df(
            spark, [None, "", long_text, f"{long_text}. I will kill you."] * 2
        )
    )
    rows = collect_records(score_toxicity(docs.selectExpr("*", "'old' AS score")))
    assert [(row["predicted"], row["n_clauses"]) for row in rows] == [
        (0, 0),
        (0, 0),
        (0, 0),
        (1, 1),
    ] * 2
    assert all(0 < row["score"] < 1 for row in rows) and preserves_conflicting_columns(
        rows
    )


def test_falls_back_to_default_model_when_a_class_is_missing(spark):
    for texts, labels in (([], []), (["hello"], [(0, 0)])):
        docs = create_texts_df(spark, texts)
        model = train_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
        assert model == ToxicityModel()
        assert score_toxicity(docs, model).count() == len(texts)
