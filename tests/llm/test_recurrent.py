"""Check gradients from backpropagation through time against finite differences."""

import numpy as np
import pytest

from stationlake.llm import language, main_text
from stationlake.llm.recurrent import PackedSequences, lstm_forward


def assert_gradients(weights, loss_fn, gradients):
    rng = np.random.default_rng(1)
    for name, values in weights.items():
        perturbation = 1e-6 * rng.normal(size=values.shape)
        loss_diff = loss_fn(weights | {name: values + perturbation}) - loss_fn(
            weights | {name: values - perturbation}
        )
        assert (gradients[name] * perturbation).sum() == pytest.approx(
            loss_diff / 2, rel=1e-4
        ), name


def to_float64(weights):
    return {name: values.astype(np.float64) for name, values in weights.items()}


def test_gru_gradients():
    rng = np.random.default_rng(0)
    weights = to_float64(language.init_weights(rng, units=5, languages=3))
    windows = rng.integers(ord("a"), ord("h"), (9, 4))
    labels = np.array([0, 2, 1, 2])

    def compute_loss(params):
        probabilities, _ = language.predict_positions(params, windows)
        return -np.log(probabilities[:, labels, np.arange(4)]).mean()

    assert_gradients(
        weights, compute_loss, language.compute_gradients(weights, windows, labels)
    )


def test_lstm_gradients_with_variable_length_sequences():
    rng = np.random.default_rng(0)
    weights = to_float64(main_text.starting_weights(rng, inputs=6, size=5, units=3))
    vectors = rng.normal(size=(11, 6))
    labels = rng.integers(2, size=11)
    sequences = PackedSequences(np.array([3, 0, 7, 1]))

    def compute_loss(params):
        states = lstm_forward(
            params["lstm"], np.maximum(vectors @ params["embedding"], 0), sequences
        )
        logits = (states @ params["output"]).sum(axis=(0, 2))
        return (np.logaddexp(0, logits) - labels * logits).mean()

    assert_gradients(
        weights,
        compute_loss,
        main_text.loss_gradients(weights, vectors, sequences, labels),
    )


def test_lstm_is_bidirectional_and_isolates_packed_sequences():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(4, 2, 8, 3)) / 3
    vectors = rng.normal(size=(9, 4))
    batch_states = lstm_forward(weights, vectors, PackedSequences(np.array([3, 6])))
    assert np.allclose(
        batch_states[:, :3],
        lstm_forward(weights, vectors[:3], PackedSequences(np.array([3]))),
    )
    vectors[5] += 1
    changed = ~np.isclose(
        lstm_forward(weights, vectors, PackedSequences(np.array([3, 6]))), batch_states
    )
    assert [np.flatnonzero(mask).tolist() for mask in changed.any(axis=2)] == [
        [5, 6, 7, 8],
        [3, 4, 5],
    ]
