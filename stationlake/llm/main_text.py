"""Main-text extraction with a bidirectional LSTM that labels a page's sequence of text blocks.

Each block is encoded as a feature vector of its tag path, hashed words and a few numeric features.
The network processes the whole page in both directions, so every prediction uses all other blocks
as context (based on Leonhardt, Anand and Khosla, WWW 2020).
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.frames import (
    apply_text_kernel,
    text_or_empty,
    collect_training_sample,
)
from stationlake.llm.html_blocks import Block, extract_text_blocks
from stationlake.llm.page_examples import SyntheticPageGenerator, Example, self_labelled
from stationlake.llm.recurrent import (
    PackedSequences,
    Weights,
    lstm_backward,
    lstm_forward,
    minimize_with_adam,
    random_weights,
)
from stationlake.llm.tokens import enumerate_groups, lengths_to_offsets, tokenize_words

WORD_BUCKETS = 64
MAX_PATH_NAMES = 256
_NUM_NUMERIC_FEATURES = 7
_BLOCKS_PER_CHUNK = 4096
_PAGES_PER_STEP = 24

# Training crops longer pages to a random window of this many blocks; inference uses the full page.
_TRAINING_BLOCKS = 96


@dataclass(frozen=True)
class BlockLabeller:
    """Trained network weights and a mapping from tag and class names to path feature indices."""

    path_inputs: dict[str, int]
    weights: Weights

    def extract(self, pages: pa.Array) -> pa.Array:
        """Return the blocks classified as main text for each page, joined by spaces."""
        parsed_pages = [extract_text_blocks(page) for page in pages.to_pylist()]
        sequences = PackedSequences(
            np.array([len(blocks) for blocks in parsed_pages], np.int64)
        )
        embeddings = [
            _embed(self.weights, chunk)
            for chunk in vectorize_blocks(parsed_pages, self.path_inputs)
        ]
        states = lstm_forward(
            self.weights["lstm"], np.concatenate(embeddings), sequences
        )
        is_main = iter((_logits(self.weights, states) > 0).tolist())
        main_texts = (
            [block.text for block in blocks if next(is_main)] for blocks in parsed_pages
        )
        return pa.array(map(" ".join, main_texts), pa.string())


def train_block_labeller(
    pages: DataFrame,
    html_column: str = "html",
    max_examples: int = 400,
    max_chars: int = 8_000_000,
    composed_examples: int = 1500,
    steps: int = 500,
) -> BlockLabeller:
    """Train the network on a sample of unlabelled pages; see :mod:`page_examples` for labelling.

    If no page is usable, e.g. the table is empty, training uses synthetic pages only.

    :param max_examples: Limits the size of the page sample, together with ``max_chars``.
    """
    html_df = pages.select(
        text_or_empty(html_column).alias("text"), F.lit(0).alias("label")
    )
    sample = collect_training_sample(html_df, max_examples, max_chars)[
        "text"
    ].to_pylist()
    real_examples = list(filter(None, map(self_labelled, sample)))
    generator = SyntheticPageGenerator(
        [
            block.text
            for example in real_examples
            for block in itertools.compress(*example)
        ]
    )
    return fit_block_labeller(
        real_examples + [generator.example() for _ in range(composed_examples)], steps
    )


def fit_block_labeller(examples: list[Example], steps: int = 500) -> BlockLabeller:
    """Fit the network to pages with labelled blocks using backpropagation through time."""
    pages = [blocks for blocks, _ in examples]
    page_counts = Counter(
        name for page in pages for name in set().union(*(b.path for b in page))
    )
    frequent_names = sorted(
        (name for name in page_counts if page_counts[name] > 2),
        key=lambda name: (-page_counts[name], name),
    )
    path_inputs = {
        name: index for index, name in enumerate(frequent_names[:MAX_PATH_NAMES])
    }
    features = np.concatenate(list(vectorize_blocks(pages, path_inputs)))
    labels = np.array(
        [label for _, page_labels in examples for label in page_labels], np.float32
    )
    lengths = np.array([len(page) for page in pages])
    rng = np.random.default_rng(0)
    weights = starting_weights(rng, features.shape[1])

    def compute_batch_gradients() -> Weights:
        page_indices = rng.integers(len(pages), size=_PAGES_PER_STEP)
        window_sizes = np.minimum(lengths[page_indices], _TRAINING_BLOCKS)
        starts = lengths_to_offsets(lengths)[page_indices] + rng.integers(
            lengths[page_indices] - window_sizes + 1
        )
        window_ids, positions = enumerate_groups(window_sizes)
        batch = features[starts[window_ids] + positions]
        # Shuffle word features among half of the blocks to avoid overfitting to article text.
        shuffle_indices = np.flatnonzero(rng.random(len(batch)) < 0.5)
        batch[shuffle_indices, :WORD_BUCKETS] = batch[
            rng.permutation(shuffle_indices), :WORD_BUCKETS
        ]
        return loss_gradients(
            weights,
            batch,
            PackedSequences(window_sizes),
            labels[starts[window_ids] + positions],
        )

    minimize_with_adam(weights, compute_batch_gradients, steps, rate=0.01)
    return BlockLabeller(path_inputs, weights)


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html_column: str = "html"
) -> DataFrame:
    """Add each page's main text as ``text`` and its length as ``n_chars``, without a shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with a single space. Pages are processed in full, regardless of length or malformed markup. A
    null page, or one without an article, yields an empty string. Duplicate rows get identical
    results, and existing columns with the output names are overwritten.
    """
    text = apply_text_kernel(labeller.extract, "string", text_or_empty(html_column))
    return pages.withColumns({"text": text, "n_chars": F.length(text).cast("long")})


def vectorize_blocks(
    pages: list[list[Block]], path_inputs: dict[str, int]
) -> Iterator[np.ndarray]:
    """Yield the hashed-word, numeric and tag-path features of every block in bounded chunks."""
    num_features = WORD_BUCKETS + _NUM_NUMERIC_FEATURES + len(path_inputs)
    yield np.zeros((0, num_features), np.float32)
    blocks_with_features = itertools.chain.from_iterable(
        zip(page, _extract_numeric_features(page)) for page in pages
    )
    for chunk in itertools.batched(blocks_with_features, _BLOCKS_PER_CHUNK):
        blocks, numeric_features = zip(*chunk)
        tokens = tokenize_words(
            pa.array([block.text for block in blocks], pa.large_string())
        )
        buckets = (tokens.vocabulary_hashes() % WORD_BUCKETS).astype(np.int64)[
            tokens.codes
        ]
        flat_indices = (
            np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, tokens.lengths) + buckets
        )
        counts = np.bincount(
            flat_indices, minlength=len(blocks) * WORD_BUCKETS
        ).reshape(len(blocks), -1)
        path_to_id = {}
        path_ids = [
            path_to_id.setdefault(block.path, len(path_to_id)) for block in blocks
        ]
        path_features = np.zeros((len(path_to_id), len(path_inputs)), np.float32)
        for path, path_id in path_to_id.items():
            path_features[
                path_id, [path_inputs[name] for name in path if name in path_inputs]
            ] = 1
        feature_groups = [
            counts / (tokens.lengths[:, None] + 2),
            numeric_features,
            path_features[path_ids],
        ]
        yield np.concatenate(feature_groups, axis=1, dtype=np.float32)


def starting_weights(
    rng: np.random.Generator, inputs: int, size: int = 32, units: int = 16
) -> Weights:
    """Initialize the weights of a network with ``size``-dimensional block embeddings."""
    lstm = random_weights(rng, 4, 2, size + units + 1, units) / 2
    # Use a positive forget-gate bias so that context is retained from the first training step.
    lstm[1, :, -1] = 0.5
    embedding = random_weights(rng, inputs, size)
    output = random_weights(rng, 2, units, 1)
    return {"embedding": embedding, "lstm": lstm, "output": output}


def loss_gradients(
    weights: Weights,
    features: np.ndarray,
    sequences: PackedSequences,
    labels: np.ndarray,
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over a batch of labelled blocks."""
    tape, embeddings = [], _embed(weights, features)
    states = lstm_forward(weights["lstm"], embeddings, sequences, tape)
    logit_grads = (
        (0.5 + 0.5 * np.tanh(_logits(weights, states) / 2) - labels) / len(labels)
    )[:, None]
    state_grads = logit_grads * weights["output"].swapaxes(-1, -2)
    lstm_grad, embedding_grads = lstm_backward(
        weights["lstm"], sequences, tape, state_grads
    )
    return {
        "embedding": features.T @ (embedding_grads * (embeddings > 0)),
        "lstm": lstm_grad,
        "output": states.swapaxes(-1, -2) @ logit_grads,
    }


def _embed(weights: Weights, features: np.ndarray) -> np.ndarray:
    return np.maximum(features @ weights["embedding"], 0)


def _logits(weights: Weights, states: np.ndarray) -> np.ndarray:
    return (states @ weights["output"]).sum(axis=(0, 2))


def _extract_numeric_features(page: list[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's bias, length, link density, end punctuation and container features."""
    page_chars = sum(len(block.text) for block in page)
    containers = [None, *(block.container for block in page), None]
    for block, prev_container, next_container in zip(page, containers, containers[2:]):
        yield (
            1.0,
            min(math.log(len(block.text)), 7) / 4,
            min(block.link_chars / len(block.text), 1),
            block.text[-1] in ".!?",
            min(block.container.chars / page_chars, 1),
            block.container is prev_container,
            block.container is next_container,
        )
