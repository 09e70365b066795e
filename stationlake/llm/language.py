"""Language identification using a bidirectional GRU over UTF-8 bytes.

The network classifies each byte from its context within a fixed-size window. A document's
probabilities are the mean over its letter bytes (based on Kocmi and Bojar, EACL 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.frames import (
    quoted_col,
    apply_text_kernel,
    text_or_empty,
    collect_training_sample,
)
from stationlake.llm.recurrent import (
    Weights,
    gru_backward,
    gru_forward,
    minimize_with_adam,
    random_weights,
)
from stationlake.llm.tokens import enumerate_groups, to_utf8_buffer

UNDETERMINED = "und"

WINDOW_BYTES = 64
EXCERPT_CHARS = 400
_WINDOWS_PER_PASS = 384
_WINDOWS_PER_STEP = 64

# Bytes that contribute to predictions and the loss: ASCII letters and all non-ASCII bytes.
_LETTER_BYTE_MASK = np.array(
    [code > 127 or chr(code).isalpha() for code in range(256)], np.float32
)


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights and the language label of each output class."""

    languages: list[str]
    weights: Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities of shape ``(text, language)``, mean-pooled over letter bytes."""
        data, offsets = to_utf8_buffer(texts)
        doc_indices, window_indices = enumerate_groups(
            -(-np.diff(offsets) // WINDOW_BYTES)
        )
        starts = offsets[doc_indices] + window_indices * WINDOW_BYTES
        ends = offsets[doc_indices + 1]
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(doc_indices), _WINDOWS_PER_PASS):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_PASS)
            windows = _extract_windows(data, starts[batch], ends[batch])
            probs, _ = predict_positions(self.weights, windows)
            np.add.at(
                prob_sums,
                doc_indices[batch],
                (probs * _LETTER_BYTE_MASK[windows][:, None]).sum(axis=0).T,
            )
        return prob_sums / np.maximum(prob_sums.sum(axis=1, keepdims=True), 1e-9)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probs = self.probabilities(texts)[has_letters]
            predictions[has_letters], scores[has_letters] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    max_examples: int = 16_000,
    units: int = 16,
    steps: int = 400,
) -> LanguageModel:
    """Train the network by backpropagation through time. Only the two named columns are read.

    Rows with no language label or no letters are ignored, and duplicate texts count once. A model
    trained on no rows has no languages and always predicts ``und``.

    :param max_examples: Maximum sample size, split equally across languages. Each sampled text
        contributes one excerpt of at most ``EXCERPT_CHARS``, taken at a pseudorandom offset.
    :param units: Hidden state size per direction. Increase it and ``steps`` for many languages.
    """
    examples = docs.select(
        text_or_empty(text_column).alias("text"),
        quoted_col(language_column).cast("string").alias("label"),
    )
    num_starts = F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))
    start = F.pmod(F.xxhash64("text"), num_starts).cast("int") + 1
    excerpts = examples.withColumn("text", F.substring("text", start, EXCERPT_CHARS))
    sample = collect_training_sample(
        excerpts, max_examples, max_examples * EXCERPT_CHARS
    )
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL"))
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(0)
    weights = init_weights(rng, units, len(languages))
    if len(languages) > 1:
        _fit(weights, sample["text"].combine_chunks(), labels, steps, rng)
    return LanguageModel(languages.tolist(), weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, without a shuffle.

    Texts are never truncated. Null texts and texts with no letters get ``und`` and a score of 0.
    Ties go to the language that sorts first. Existing columns with the output names are replaced.
    """
    result = apply_text_kernel(
        model.predict, "lang_pred string, score double", text_or_empty(text_column)
    )
    return docs.withColumns(
        {"lang_pred": result["lang_pred"], "score": result["score"]}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows where a known language scores at least ``min_score``. Columns are unchanged."""
    result = apply_text_kernel(
        model.predict, "lang_pred string, score double", text_or_empty(text_column)
    )
    return docs.filter(
        (result["lang_pred"] != UNDETERMINED) & (result["score"] >= min_score)
    )


def init_weights(rng: np.random.Generator, units: int, languages: int) -> Weights:
    """Initialize the network weights. Each direction has its own 256 rows of byte embeddings."""
    input_weights = random_weights(rng, 3, 2 * 256, units)
    # Bias the update gates toward retaining the hidden state from the start of training.
    input_weights[1] += 0.7
    return {
        "inputs": input_weights,
        "recurrent": random_weights(rng, 3, 2, units, units) / 2,
        "output": random_weights(rng, 2, units, languages),
    }


def predict_positions(
    weights: Weights, windows: np.ndarray, tape: list | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-byte probabilities of shape ``(position, language, window)`` and hidden states."""
    states = gru_forward(
        weights["inputs"], weights["recurrent"], _encode_bidirectional(windows), tape
    )
    direction_logits = weights["output"].swapaxes(-1, -2) @ states.swapaxes(-1, -2)
    logits = direction_logits[:, 0] + direction_logits[::-1, 1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True), states


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss over the letter bytes of labeled windows."""
    tape = []
    logit_grads, states = predict_positions(weights, windows, tape)
    logit_grads[:, labels, np.arange(len(labels))] -= 1
    logit_grads *= _LETTER_BYTE_MASK[windows][:, None] / max(
        1.0, _LETTER_BYTE_MASK[windows].sum()
    )
    logit_grads = np.stack([logit_grads, logit_grads[::-1]], axis=1).swapaxes(-1, -2)
    state_grads = logit_grads @ weights["output"].swapaxes(-1, -2)
    input_grads, recurrent_grads = gru_backward(
        weights["inputs"],
        weights["recurrent"],
        _encode_bidirectional(windows),
        tape,
        state_grads,
    )
    output_grads = (states.swapaxes(-1, -2) @ logit_grads).sum(axis=0)
    return {"inputs": input_grads, "recurrent": recurrent_grads, "output": output_grads}


def _fit(
    weights: Weights,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train on class-balanced random windows, augmented by truncation and uppercasing."""
    data, offsets = to_utf8_buffer(pa.concat_arrays([texts, pc.utf8_upper(texts)]))
    sampling_probs = 1 / np.bincount(labels)[labels]
    sampling_probs /= sampling_probs.sum()

    def compute_batch_gradients() -> Weights:
        batch_indices = rng.choice(len(labels), _WINDOWS_PER_STEP, p=sampling_probs)
        augmented_indices = batch_indices + len(labels) * (
            rng.random(len(batch_indices)) < 0.1
        )
        text_starts = offsets[augmented_indices]
        text_ends = offsets[augmented_indices + 1]
        sizes = np.minimum(
            rng.integers(4, 3 * WINDOW_BYTES, len(batch_indices)), WINDOW_BYTES
        )
        starts = rng.integers(
            text_starts, np.maximum(text_starts, text_ends - sizes) + 1
        )
        windows = _extract_windows(data, starts, np.minimum(text_ends, starts + sizes))
        return compute_gradients(weights, windows, labels[batch_indices])

    minimize_with_adam(weights, compute_batch_gradients, steps, rate=0.03)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract bytes of shape ``(position, window)`` at ``starts``, space-padded from ``ends``."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), ord(" ")
    ).astype(np.intp)


def _encode_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + 256], axis=1)
