"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar is defined in :mod:`abuse_grammar`. Training on labelled documents extends its lexicon
with insulting words and stems in any language, and calibrates the mapping from clause weights to a
probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm import abuse_grammar as grammar
from stationlake.llm.frames import (
    quoted_col,
    apply_text_kernel,
    sparse_join,
    text_or_empty,
    collect_training_sample,
)
from stationlake.llm.tokens import (
    iter_chunk_slices,
    hash_ngrams,
    sorted_distinct,
    tokenize_words,
)
from stationlake.llm.transducers import Acceptor
from stationlake.session import materialize

_STEM_LENGTHS = range(4, 9)

# Minimum log-likelihood ratio for learning a word or stem, set well above chance for a large
# vocabulary. Its class is determined by its frequency ratio between toxic and clean documents.
_MIN_EVIDENCE = 11.0
_MIN_RATIOS = {grammar.MILD_INSULT: 8, grammar.INSULT: 40, grammar.GRAVE_INSULT: 200}

# Coefficients before calibration: the intercept, then those for log1p of the total clause weight,
# the weight per hundred words and the maximum clause weight.
_PRIOR = (-4.0, 1.5, 1.0, 1.5)
_PRIOR_STRENGTH = 0.3

# Smoothing term added to every text's length, so one word can't inflate a short text's density.
_PADDING_WORDS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A clause grammar with its word classes and coefficients. Defaults to the built-in lexicon."""

    classes: dict[str, int] = field(default_factory=grammar.word_classes)
    stems: dict[str, int] = field(default_factory=dict)
    coefficients: tuple[float, ...] = _PRIOR
    clauses: Acceptor = field(default_factory=grammar.clause_grammar)

    def classify(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's class, falling back to that of its longest known stem."""
        symbols = np.full(len(vocabulary), grammar.OTHER, np.int8)
        lengths = sorted(set(map(len, self.stems)))
        stem_lookups = [
            (pc.utf8_slice_codeunits(vocabulary, 0, size), self.stems)
            for size in lengths
        ]
        for terms, lexicon in [*stem_lookups, (vocabulary, self.classes)]:
            indices = (
                pc.index_in(terms, pa.array(lexicon, terms.type))
                .fill_null(-1)
                .to_numpy()
            )
            symbols[indices >= 0] = np.array([*lexicon.values()])[indices[indices >= 0]]
        return symbols

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the clause-weight feature matrix and the number of matched clauses per text."""
        normalized = pc.replace_substring_regex(texts, "[“”„«»]", '"')
        tokens = tokenize_words(normalized, grammar.PUNCTUATION_MARKS)
        symbols = self.classify(tokens.vocabulary)[tokens.codes]
        boundaries = np.flatnonzero(symbols == grammar.CLAUSE_END) + 1
        boundaries = sorted_distinct(np.concatenate([boundaries, tokens.offsets]))
        # Skip clauses without a violent or insulting word, since they have no accepting path.
        triggers = np.flatnonzero(symbols >= grammar.VIOLENCE)
        candidates = sorted_distinct(np.searchsorted(boundaries, triggers, "right") - 1)
        starts = boundaries[candidates]
        ends = boundaries[candidates + 1]
        text_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
        in_quotes = _starts_in_quotes(symbols, starts, tokens.offsets, text_indices)
        weights = np.array(
            [
                self.clauses.weigh(
                    [grammar.QUOTE] * is_quoted + symbols[start:end].tolist()
                )
                for start, end, is_quoted in zip(
                    starts.tolist(), ends.tolist(), in_quotes.tolist()
                )
            ]
        )
        total_weight = np.bincount(text_indices, weights, len(texts))
        max_weight = np.zeros(len(texts))
        np.maximum.at(max_weight, text_indices, weights)
        density = 100 * total_weight / (tokens.lengths + _PADDING_WORDS)
        features = np.column_stack(
            [np.ones(len(texts)), *np.log1p([total_weight, density, max_weight])]
        )
        return features, np.bincount(text_indices[weights > 0], minlength=len(texts))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's toxicity probability and number of matched clauses."""
        features, match_counts = self.features(texts)
        columns = [
            pa.array(_logistic(features @ self.coefficients)),
            pa.array(match_counts, pa.int32()),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "n_clauses"])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 8000,
    max_chars: int = 20_000_000,
) -> ToxicityModel:
    """Extend and calibrate the built-in grammar on the documents labelled 1 (toxic) or 0.

    Null labels and ids are dropped, and texts are deduplicated. Returns the built-in model unless
    both labels are present.

    :param max_examples: Limits the sample size, together with ``max_chars``. Half is allocated to
        each label. Labels are sampled before the join, so only sampled texts are shuffled.
    """
    label = F.col("label")
    labels = labels.select(
        quoted_col(id_column), quoted_col(label_column).cast("int") == 1
    ).toDF("id", "label")
    num_toxic, num_clean = labels.agg(F.count_if(label), F.count_if(~label)).first()
    sample_rate = (
        max_examples
        / 2
        / F.when(label, max(num_toxic, 1)).when(~label, max(num_clean, 1))
    )
    sampled_labels = labels.filter(
        F.pmod(F.xxhash64("id", "label"), F.lit(1 << 48)) < sample_rate * (1 << 48)
    )
    examples = docs.select(
        quoted_col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    examples = sparse_join(
        examples, materialize(sampled_labels, "labels"), ["id"], "inner"
    ).drop("id")
    sample = collect_training_sample(
        materialize(examples, "labelled-texts"), max_examples, max_chars
    )
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()
    model = _learn_lexicon(_count_word_contexts(texts, is_toxic))
    features = np.concatenate(
        [model.features(texts[chunk])[0] for chunk in iter_chunk_slices(texts)]
    )
    # The sample is roughly balanced, so reweight it to match the true class proportions.
    toxic_rate = num_toxic / (num_toxic + num_clean)
    sample_weights = np.where(
        is_toxic, toxic_rate / is_toxic.mean(), (1 - toxic_rate) / (1 - is_toxic.mean())
    )
    return replace(model, coefficients=_calibrate(features, is_toxic, sample_weights))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None = None, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` and ``n_clauses`` to every row, without a shuffle.

    ``predicted`` is 1 when the score is at least 0.5. Long texts are not truncated. Null and empty
    texts match no clauses and get the lowest score, and identical texts get identical scores.
    Existing columns with the same names as the outputs are overwritten.
    """
    predict = (model or ToxicityModel()).predict
    result = apply_text_kernel(
        predict, "score double, n_clauses int", text_or_empty(text_column)
    )
    predicted = (result["score"] >= 0.5).cast("int")
    return docs.withColumns(
        {
            "score": result["score"],
            "predicted": predicted,
            "n_clauses": result["n_clauses"],
        }
    )


def _starts_in_quotes(
    symbols: np.ndarray,
    starts: np.ndarray,
    offsets: np.ndarray,
    text_indices: np.ndarray,
) -> np.ndarray:
    """Flag clauses that start inside a quotation that opens and closes within the same text."""
    quotes = np.flatnonzero(symbols == grammar.QUOTE)
    first_quote, next_quote, quotes_end = np.searchsorted(
        quotes, [offsets[text_indices], starts, offsets[text_indices + 1]]
    )
    return ((next_quote - first_quote) % 2 == 1) & (next_quote < quotes_end)


def _count_word_contexts(texts: pa.Array, is_toxic: np.ndarray) -> pa.Table:
    """Count the occurrences of each ``word`` in ``toxic`` and ``clean`` texts.

    Occurrences are deduplicated by trigram context and label, so near-duplicate texts do not
    inflate the counts.
    """
    word_chunks, contexts, labels = [], [], []
    for chunk in iter_chunk_slices(texts):
        tokens = tokenize_words(texts[chunk])
        hashes = tokens.vocabulary_hashes()[tokens.codes]
        labels.append(np.repeat(is_toxic[chunk], tokens.lengths))
        contexts.append(hash_ngrams(hashes, np.arange(len(hashes)) - 1, 3) + labels[-1])
        word_chunks.append(
            pa.DictionaryArray.from_arrays(tokens.codes, tokens.vocabulary)
        )
    words = pa.chunked_array(word_chunks).combine_chunks()
    _, first_indices = np.unique(np.concatenate(contexts), return_index=True)
    codes = words.indices.to_numpy()[first_indices]
    toxic_mask = np.concatenate(labels)[first_indices]
    vocab_size = len(words.dictionary)
    counts = (
        np.bincount(codes[mask], minlength=vocab_size)
        for mask in (toxic_mask, ~toxic_mask)
    )
    return pa.table([words.dictionary, *counts], ["word", "toxic", "clean"])


def _learn_lexicon(word_counts: pa.Table) -> ToxicityModel:
    """Learn words and stems overrepresented in toxic texts, and unflag insults that are not."""
    totals = [word_counts[label].to_numpy().sum() + 1 for label in ("toxic", "clean")]
    base_rate = totals[0] / sum(totals)

    def assign_severity(
        terms: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> dict[str, int]:
        toxic_rate = np.clip(
            toxic_counts / np.maximum(toxic_counts + clean_counts, 1), 1e-9, 1 - 1e-9
        )
        llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        ratio = toxic_counts / (clean_counts + 0.5) * (1 - base_rate) / base_rate
        return {
            word: symbol
            for symbol, min_ratio in _MIN_RATIOS.items()
            for word in terms.filter(
                (llr >= _MIN_EVIDENCE) & (ratio >= min_ratio)
            ).to_pylist()
        }

    stems = {}
    for length in _STEM_LENGTHS:
        eligible = word_counts.filter(
            pc.greater_equal(pc.utf8_length(word_counts["word"]), length)
        )
        eligible = eligible.append_column(
            "stem", pc.utf8_slice_codeunits(eligible["word"], 0, length)
        )
        stem_counts = eligible.group_by("stem").aggregate(
            [("toxic", "sum"), ("toxic", "max"), ("clean", "sum")]
        )
        # Exclude each stem's most frequent word, so a single word cannot qualify the whole stem.
        remaining_counts = (
            stem_counts["toxic_sum"].to_numpy() - stem_counts["toxic_max"].to_numpy()
        )
        stems |= assign_severity(
            stem_counts["stem"], remaining_counts, stem_counts["clean_sum"].to_numpy()
        )

    toxic_counts = word_counts["toxic"].to_numpy()
    clean_counts = word_counts["clean"].to_numpy()
    is_insult = (
        ToxicityModel(stems=stems).classify(word_counts["word"]) >= grammar.MILD_INSULT
    )
    is_neutral = (toxic_counts + 2) * (1 - base_rate) < clean_counts * base_rate * 2
    false_positives = word_counts["word"].filter(is_insult & is_neutral).to_pylist()
    classes = grammar.word_classes()
    structural = {
        word: symbol for word, symbol in classes.items() if symbol < grammar.MILD_INSULT
    }
    classes |= dict.fromkeys(false_positives, grammar.OTHER) | assign_severity(
        word_counts["word"], toxic_counts, clean_counts
    )
    return ToxicityModel(classes | structural, stems)


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the prior.

    Feature coefficients are constrained to be non-negative, so more abuse never lowers a score.
    """
    prior = np.array(_PRIOR)
    coefficients = prior.copy()
    is_free = np.ones(len(prior), bool)
    for _ in range(100):
        probs = _logistic(features @ coefficients)
        gradient = features.T @ (
            sample_weights * (probs - is_toxic)
        ) + _PRIOR_STRENGTH * (coefficients - prior)
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        hessian += _PRIOR_STRENGTH * np.eye(len(prior))
        is_free[1:] = (coefficients[1:] > 0) | (gradient[1:] < 0)
        step = np.linalg.solve(hessian[np.ix_(is_free, is_free)], gradient[is_free])
        coefficients[is_free] -= step / max(1.0, 2 * np.abs(step).max())
        coefficients[1:] = np.maximum(coefficients[1:], 0)
    return tuple(coefficients.tolist())


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
