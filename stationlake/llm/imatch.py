"""I-Match document fingerprints with randomized lexicons.

Each text is reduced to its distinct terms with mid-range inverse document frequency (IDF), which
are sorted and hashed (Chowdhury et al., TOIS 2002). Repeating this with random subsets of the
lexicon makes the fingerprint robust to edits (Kolcz et al., KDD 2004). Here the subsets shrink
geometrically, so the number of hashes two texts share also estimates their similarity.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.frames import (
    split_batches,
    pack_row,
    apply_text_kernel,
    text_or_empty,
    unpack_row,
)
from stationlake.llm.tokens import (
    find_in_sorted,
    mix64,
    lengths_to_offsets,
    sorted_distinct,
    tokenize_words,
)
from stationlake.operators.joins import skew_join
from stationlake.session import materialize

# The first subset is the full lexicon, and the size halves every ``SUBSETS_PER_HALVING`` subsets.
SUBSETS = 48
SUBSETS_PER_HALVING = 4

# Texts with fewer lexicon terms are fingerprinted from all their terms to avoid false matches.
MIN_TERMS = 5

_SEEDS = mix64(np.arange(1, SUBSETS + 1, dtype=np.uint64))
_TERMS_PER_FLUSH = 2_000_000


class Lexicon:
    """The corpus terms whose IDF, ``ln(N / df)``, is between ``min_idf`` and ``max_idf``.

    Terms are lowercased alphanumeric tokens, counted over all rows including duplicates. Null texts
    are treated as empty. Regardless of corpus size, the lexicon has at most ``exp(max_idf)`` times
    as many terms as the average document.

    :param max_broadcast_terms: Largest lexicon to broadcast, at 8 bytes per term. A larger lexicon
        is joined to the document terms instead, with the same result.
    """

    def __init__(
        self,
        docs: DataFrame,
        text_column: str = "text",
        min_idf: float = math.log(20),
        max_idf: float = math.log(20_000),
        max_broadcast_terms: int = 4_000_000,
    ):
        if min_idf > max_idf:
            raise ValueError("The band of inverse document frequencies is empty.")
        texts = docs.select(text_or_empty(text_column).alias("text"))
        doc_freqs = texts.mapInArrow(_count_terms, "term long, docs long")
        doc_freqs = doc_freqs.groupBy("term").agg(F.sum("docs").alias("docs"))
        idf = F.log(texts.count() / F.col("docs"))
        self.terms = materialize(
            doc_freqs.filter(idf.between(min_idf, max_idf)), "lexicon"
        )
        self._shared = None
        if self.terms.count() <= max_broadcast_terms:
            terms = self.terms.select("term").toArrow()["term"].to_numpy()
            self._shared = docs.sparkSession.sparkContext.broadcast(np.sort(terms))

    def fingerprint(
        self,
        docs: DataFrame,
        text_column: str = "text",
        output_column: str = "fingerprint",
    ) -> DataFrame:
        """Add each full text's fingerprint as ``output_column``, replacing any column of that name.

        A fingerprint is a colon-separated list of hex hashes, one per subset, left empty where the
        subset has none of the text's terms. The first hash is the classic I-Match signature.
        Identical texts share a fingerprint, as do all texts that are null or have no terms.
        """
        if (lexicon_broadcast := self._shared) is None:
            return self._fingerprint_by_join(docs, text_column, output_column)

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            vocabulary, doc_indices, codes = _extract_distinct_terms(texts)
            in_lexicon = (find_in_sorted(lexicon_broadcast.value, vocabulary) >= 0)[
                codes
            ]
            has_few_terms = (
                np.bincount(doc_indices[in_lexicon], minlength=len(texts)) < MIN_TERMS
            )
            term_mask = in_lexicon | has_few_terms[doc_indices]
            lengths = np.bincount(doc_indices[term_mask], minlength=len(texts))
            return _hash_subsets(
                vocabulary, codes[term_mask], lengths_to_offsets(lengths)
            )

        return docs.withColumn(
            output_column,
            apply_text_kernel(fingerprint_batch, "string", text_or_empty(text_column)),
        )

    def _fingerprint_by_join(
        self, docs: DataFrame, text_column: str, output_column: str
    ) -> DataFrame:
        terms = apply_text_kernel(
            _build_term_lists, "array<long>", text_or_empty(text_column)
        )
        keyed = materialize(
            pack_row(docs, key=F.monotonically_increasing_id(), terms=terms), "terms"
        )
        exploded = keyed.select("key", F.explode("terms").alias("term"))
        matched = skew_join(exploded, self.terms.select("term"), "term", ["key"])
        matched = matched.groupBy("key").agg(
            F.sort_array(F.collect_list("term")).alias("known")
        )
        keyed = keyed.join(matched.filter(F.size("known") >= MIN_TERMS), "key", "left")
        fingerprint = F.arrow_udf(_hash_term_lists, "string")(
            F.coalesce("known", "terms")
        )
        return unpack_row(keyed, {output_column: fingerprint})


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints.

    Regardless of length, texts with similarity ``J`` match on about ``SUBSETS_PER_HALVING`` times
    ``-log2(1 - J)`` non-empty subsets. Returns 1 for equal fingerprints and null if either is null.
    """
    matches = F.zip_with(
        F.split(left, ":"), F.split(right, ":"), lambda a, b: (a == b) & (a != "")
    )
    halvings = (
        F.size(F.filter(matches, lambda is_match: is_match)) / SUBSETS_PER_HALVING
    )
    return F.when(left == right, 1.0).when(left != right, 1 - F.pow(0.5, halvings))


def in_subset(terms: np.ndarray, subset: int) -> np.ndarray:
    """Return a boolean mask of the term hashes that belong to the given lexicon subset."""
    fraction = 0.5 ** (subset / SUBSETS_PER_HALVING)
    return mix64(terms.view(np.uint64) + _SEEDS[subset]) >> 32 < int(fraction * 2**32)


def _extract_distinct_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's sorted term hashes and sorted, distinct (text index, term index) pairs."""
    tokens = tokenize_words(texts)
    vocabulary, ranks = np.unique(
        tokens.vocabulary_hashes().view(np.int64), return_inverse=True
    )
    doc_indices = np.repeat(np.arange(len(texts)), tokens.lengths)
    pairs = sorted_distinct(doc_indices << 32 | ranks[tokens.codes])
    return vocabulary, pairs >> 32, pairs & 0xFFFFFFFF


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute document frequencies, pre-aggregating within the partition before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("term", use_threads=False)
        sums = grouped.aggregate([("docs", "sum")])
        return pa.table({"term": sums["term"], "docs": sums["docs_sum"]})

    buffer = []
    for batch in split_batches(batches):
        vocabulary, _, codes = _extract_distinct_terms(batch["text"])
        counts = np.bincount(codes, minlength=len(vocabulary))
        buffer.append(pa.table({"term": vocabulary, "docs": counts}).filter(counts > 0))
        if sum(map(len, buffer)) > _TERMS_PER_FLUSH:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > _TERMS_PER_FLUSH // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def _hash_subsets(
    vocabulary: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Compute fingerprints from sorted terms ``vocabulary[codes]``, split per text by offsets."""
    terms, subset_hashes = vocabulary[codes], []
    for subset in range(SUBSETS):
        term_indices = np.flatnonzero(in_subset(vocabulary, subset).take(codes))
        term_bytes = terms[term_indices].tobytes()
        byte_ranges = itertools.pairwise(
            (np.searchsorted(term_indices, offsets) * terms.itemsize).tolist()
        )
        subset_hashes.append(
            [
                xxhash.xxh3_64_hexdigest(term_bytes[a:b]) if a < b else ""
                for a, b in byte_ranges
            ]
        )
    return pa.array(map(":".join, zip(*subset_hashes)), pa.string())


def _build_term_lists(texts: pa.Array) -> pa.Array:
    vocabulary, doc_indices, codes = _extract_distinct_terms(texts)
    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), vocabulary[codes])


def _hash_term_lists(lists: pa.Array) -> pa.Array:
    vocabulary, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    return _hash_subsets(
        vocabulary, codes, lengths_to_offsets(lists.value_lengths().to_numpy())
    )
