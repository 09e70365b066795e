"""Detect test-set contamination in training documents using BM25 retrieval and n-gram overlap.

Test questions and answers are indexed, and every passage of every document is run as a query
against that index. Each retrieved item is then verified by n-gram overlap with the full document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.frames import (
    split_batches,
    quoted_col,
    apply_text_kernel,
    text_or_empty,
    exclude_ids,
)
from stationlake.llm.tokens import (
    enumerate_groups,
    find_in_sorted,
    mix64,
    lengths_to_offsets,
    hash_ngrams,
    sorted_distinct,
    tokenize_words,
)
from stationlake.llm.wand import InvertedIndex
from stationlake.operators.joins import skew_join
from stationlake.session import materialize

# Questions and answers longer than ENTRY_WORDS are split into several index entries. Passages
# overlap by one entry length, so a quoted entry always falls entirely within some passage.
ENTRY_WORDS = 32
PASSAGE_WORDS = 160
_STRIDE = PASSAGE_WORDS - ENTRY_WORDS

# Standard BM25 parameters.
K1, B = 1.2, 0.75

# A term is a stop word if it occurs in more than both this fraction and this number of entries.
_STOP_SHARE, _STOP_ENTRIES = 0.02, 4


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for flagging a document as containing a test item.

    :param score: Minimum BM25 score to retrieve an entry, relative to its score against itself.
    :param overlap: Minimum fraction of a question's or an answer's words that must be covered.
    :param run_words: N-gram size. A word is covered if it is in an n-gram shared with the document.
    :param min_words: Minimum number of covered words; shorter matches may be coincidental.
    """

    score: float = 0.4
    overlap: float = 0.5
    run_words: int = 5
    min_words: int = 8


def split_questions_and_answers(
    items: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Split each text into a question and an answer, where the answer is the last 25% of words."""
    words = F.split(F.trim(text_or_empty(text_column)), r"\s+")
    split_at = F.size(words) - F.floor(F.size(words) / 4).cast("int")
    question = F.slice(words, 1, split_at)
    answer = F.slice(words, split_at + 1, F.size(words))
    return items.withColumns(
        {"question": F.array_join(question, " "), "answer": F.array_join(answer, " ")}
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Match documents to test ``items`` (item_id, question, answer), returning one row per match.

    Each row has the best relative ``bm25`` score, ``question_overlap`` and ``answer_overlap`` (null
    if the item has no answer). Matching ignores case and punctuation, and documents are never
    truncated. Null and empty texts never match. Duplicate documents or items produce duplicate
    rows, and null ids are preserved. Other columns are not read, and documents are not shuffled.

    :param shard_words: Approximate number of words per broadcast index shard, at about 60 bytes
        per word. The documents are scanned once per shard.
    """
    if thresholds.score <= 0 or min(thresholds.run_words, thresholds.min_words) < 1:
        raise ValueError(
            "The score threshold and the numbers of words must be positive."
        )
    hashed_fields = [
        apply_text_kernel(_hash_words, "array<long>", text_or_empty(name))
        for name in ("question", "answer")
    ]
    items = items.select(F.monotonically_increasing_id(), "item_id", *hashed_fields)
    items = materialize(
        items.toDF("item", "item_id", "question", "answer"), "test-items"
    )
    postings = materialize(
        build_bm25_postings(_entries(items, thresholds.min_words)), "postings"
    )
    total_words = (
        items.agg(F.sum(F.size("question") + F.size("answer"))).first()[0] or 0
    )
    num_shards = total_words // shard_words + 1
    texts = docs.select(
        quoted_col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )

    results = []
    for shard_id in range(num_shards):
        in_shard = F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard_id
        index = _IndexShard(
            items.where(in_shard).toArrow(),
            postings.where(in_shard).toArrow(),
            thresholds,
        )
        # Pickle the index with its code, like a UDF, so executors don't need this package.
        index_broadcast = docs.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(index)
        )
        matches = _search_shard(
            texts, index_broadcast, items.schema["item_id"].dataType.simpleString()
        )
        if num_shards > 1:
            matches = materialize(matches, "contamination")
            index_broadcast.destroy()
        results.append(matches)
    return reduce(DataFrame.union, results).withColumnRenamed("id", id_column)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, leaving other rows unchanged.

    Rows are dropped by id: all rows sharing a flagged id are removed, and null ids are kept.
    """
    matches = find_contamination(docs, items, thresholds, id_column, text_column)
    ids = materialize(
        matches.select(quoted_col(id_column).alias("id")).distinct(), "contaminated"
    )
    return exclude_ids(docs, id_column, ids)


def build_bm25_postings(entries: DataFrame) -> DataFrame:
    """Compute the BM25 ``weight`` of each ``term`` in each entry ``(item, part, words)``.

    Weights are normalized to sum to one per entry. Stop words are not indexed unless they account
    for more than half of the entry's score.
    """
    num_entries, mean_length = entries.agg(F.count("*"), F.avg(F.size("words"))).first()
    terms = entries.select(
        "item",
        "part",
        F.size("words").alias("length"),
        F.explode("words").alias("term"),
    )
    terms = materialize(
        terms.groupBy(terms.columns).agg(F.count("*").alias("tf")), "term-counts"
    )
    doc_freqs = materialize(
        terms.groupBy("term").agg(F.count("*").alias("df")), "term-spread"
    )
    tf, df = F.col("tf"), F.col("df")
    idf = F.log(1 + (num_entries - df + 0.5) / (df + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") / (mean_length or 1))
    weighted = skew_join(terms, doc_freqs, "term", ["item", "part"]).withColumn(
        "weight", idf * tf * (K1 + 1) / (tf + length_norm)
    )

    def normalize(weight: Column) -> Column:
        return weight / F.sum("weight").over(entry_window)

    entry_window = Window.partitionBy("item", "part")
    is_stop_word = df > max(_STOP_SHARE * num_entries, _STOP_ENTRIES)
    keep_stop_words = (
        normalize(F.sum(F.when(is_stop_word, F.col("weight"))).over(entry_window)) > 0.5
    )
    postings = weighted.withColumn("is_kept", ~is_stop_word | keep_stop_words).where(
        "is_kept"
    )
    return postings.select(
        "item", "part", "term", normalize(F.col("weight")).alias("weight")
    )


def _entries(items: DataFrame, min_words: int) -> DataFrame:
    """Split each item's question and answer into evenly sized index entries.

    The two are concatenated first if either is shorter than ``min_words``.
    """
    index_separately = F.least(F.size("question"), F.size("answer")) >= min_words
    combined = F.array(F.concat("question", "answer"))
    fields = F.when(index_separately, F.array("question", "answer")).otherwise(combined)
    fields = F.filter(fields, lambda field: F.size(field) >= min_words)

    def split_field(field: Column) -> Column:
        num_parts = F.ceil(F.size(field) / ENTRY_WORDS)

        def offset(part_index: Column) -> Column:
            return (part_index * F.size(field) / num_parts).cast("int")

        part_indices = F.sequence(F.lit(0), num_parts - 1)
        return F.transform(
            part_indices,
            lambda i: F.slice(field, offset(i) + 1, offset(i + 1) - offset(i)),
        )

    exploded = F.posexplode(F.flatten(F.transform(fields, split_field)))
    return items.select("item", exploded.alias("part", "words"))


def _hash_words(texts: pa.Array) -> pa.Array:
    tokens = tokenize_words(texts)
    hashes = tokens.vocabulary_hashes().view(np.int64)[tokens.codes]
    return pa.ListArray.from_arrays(tokens.offsets.astype(np.int32), hashes)


def _search_shard(texts: DataFrame, shard: Broadcast, item_id_type: str) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(cloudpickle.loads(shard.value).matches, split_batches(batches))

    key_schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, item_id {item_id_type}"
    )
    metric_schema = "bm25 double, question_overlap double, answer_overlap double"
    return texts.mapInArrow(search_partition, f"{key_schema}, {metric_schema}")


class _IndexShard:
    """One shard of the test items, with their word hashes and inverted index."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, thresholds: ContaminationThresholds
    ):
        items = items.sort_by("item")
        self._thresholds = thresholds
        self._ids = items["item_id"].combine_chunks()
        self._fields = [
            (
                field.flatten().to_numpy().view(np.uint64),
                lengths_to_offsets(field.value_lengths()),
            )
            for field in (
                items["question"].combine_chunks(),
                items["answer"].combine_chunks(),
            )
        ]
        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        keys, entries = np.unique(
            item_indices << 32 | postings["part"].to_numpy(), return_inverse=True
        )
        self._entry_items = keys >> 32
        terms = postings["term"].to_numpy()
        weights = postings["weight"].to_numpy()
        self._index = InvertedIndex(terms, entries, weights)

    def matches(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the batch's retrieved (document, item) pairs that pass the overlap check."""
        tokens = tokenize_words(batch["text"])
        vocabulary = tokens.vocabulary_hashes()
        term_ids = find_in_sorted(self._index.terms, vocabulary.view(np.int64))[
            tokens.codes
        ]
        docs, items, scores = self._retrieve(term_ids, tokens.offsets)
        hashes = vocabulary[tokens.codes]
        covered_counts, overlaps = [], []
        for field in self._fields:
            covered_counts.append(
                self._cover(hashes, tokens.offsets, docs, items, *field)
            )
            lengths = np.diff(field[1])[items]
            overlaps.append(
                np.where(
                    lengths > 0, covered_counts[-1] / np.maximum(lengths, 1), np.nan
                )
            )
        is_match = np.fmax(*overlaps) >= self._thresholds.overlap
        is_match &= sum(covered_counts) >= self._thresholds.min_words
        metrics = (
            pa.array(values[is_match], from_pandas=True)
            for values in (scores, *overlaps)
        )
        columns = [
            batch["id"].take(docs[is_match]),
            self._ids.take(items[is_match]),
            *metrics,
        ]
        names = ["id", "item_id", "bm25", "question_overlap", "answer_overlap"]
        return pa.record_batch(columns, names)

    def _retrieve(
        self, term_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Query with each passage; return candidate (document, item) pairs and their top scores."""
        passage_counts = np.maximum(1, -(-(np.diff(offsets) - ENTRY_WORDS) // _STRIDE))
        indexed_tokens = np.flatnonzero(term_ids >= 0)
        docs = np.searchsorted(offsets, indexed_tokens, "right") - 1
        positions = indexed_tokens - offsets[docs]
        # A word belongs to the last passage starting at or before it, and often the previous one.
        local_passages = np.stack([positions, positions - ENTRY_WORDS]) // _STRIDE
        passages = lengths_to_offsets(passage_counts)[docs] + np.clip(
            local_passages, 0, passage_counts[docs] - 1
        )
        passage_terms = sorted_distinct(
            (passages << 32 | term_ids[indexed_tokens]).ravel()
        )
        passages, entries, scores = self._index.search(
            passage_terms >> 32, passage_terms & 0xFFFFFFFF, self._thresholds.score
        )
        candidates = (
            enumerate_groups(passage_counts)[0][passages] << 32
            | self._entry_items[entries]
        )
        candidates, candidate_indices = np.unique(candidates, return_inverse=True)
        best_scores = np.zeros(len(candidates))
        np.maximum.at(best_scores, candidate_indices, scores)
        return candidates >> 32, candidates & 0xFFFFFFFF, np.minimum(best_scores, 1)

    def _cover(
        self,
        doc_hashes: np.ndarray,
        doc_offsets: np.ndarray,
        docs: np.ndarray,
        items: np.ndarray,
        field_hashes: np.ndarray,
        field_offsets: np.ndarray,
    ) -> np.ndarray:
        """For each (document, item) pair, count the field's words covered by shared n-grams.

        A field shorter than the n-gram size must match in full.
        """
        lengths = np.diff(field_offsets)[items]
        ngram_sizes = np.minimum(lengths, self._thresholds.run_words)
        covered_counts = np.zeros(len(items), np.int64)
        for n in sorted_distinct(ngram_sizes[ngram_sizes > 0]).tolist():
            selected_pairs = np.flatnonzero(ngram_sizes == n)
            selected_docs = sorted_distinct(docs[selected_pairs])
            doc_indices, positions = enumerate_groups(
                np.maximum(np.diff(doc_offsets)[selected_docs] - n + 1, 0)
            )
            doc_ngrams = hash_ngrams(
                doc_hashes, doc_offsets[selected_docs][doc_indices] + positions, n
            )
            doc_ngrams += mix64(selected_docs.astype(np.uint64))[doc_indices]
            pairs, positions = enumerate_groups(lengths[selected_pairs] - n + 1)
            pairs = selected_pairs[pairs]
            field_ngrams = hash_ngrams(
                field_hashes, field_offsets[items[pairs]] + positions, n
            )
            is_match = (
                find_in_sorted(
                    np.sort(doc_ngrams),
                    field_ngrams + mix64(docs[pairs].astype(np.uint64)),
                )
                >= 0
            )
            covered_words = (pairs << 32 | positions)[is_match, None] + np.arange(n)
            covered_counts += np.bincount(
                sorted_distinct(covered_words.ravel()) >> 32, minlength=len(items)
            )
        return covered_counts
