import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stationlake.llm import imatch
from tests.llm.corpus import (
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    create_texts_df,
    add_conflicting_columns,
)
from tests.support import collect_records

TEXTS = [f"The {generate_text(seed, 200)}" for seed in range(60)]
TEXTS += [
    None,
    "",
    "?!",
    "only two",
    "other words",
    TEXTS[0],
    generate_text(99, 150_000),
]
IDF_BOUNDS = {"min_idf": 1.0, "max_idf": 3.6}


def brute_force_imatch(texts):
    term_sets = [set(re.findall(r"\w+", (text or "").lower())) for text in texts]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    for terms in term_sets:
        lexicon_terms = [
            term
            for term in terms
            if IDF_BOUNDS["min_idf"]
            <= math.log(len(term_sets) / doc_freqs[term])
            <= IDF_BOUNDS["max_idf"]
        ]
        selected_terms = (
            lexicon_terms if len(lexicon_terms) >= imatch.MIN_TERMS else terms
        )
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(term.encode()) for term in selected_terms],
            np.uint64,
        )
        hashes = np.sort(hashes.view(np.int64))
        subsets = (hashes[imatch.in_subset(hashes, n)] for n in range(imatch.SUBSETS))
        yield ":".join(
            xxhash.xxh3_64_hexdigest(subset) if len(subset) else ""
            for subset in subsets
        )


@pytest.mark.parametrize("max_broadcast_terms", [10**6, 0])
def test_fingerprints_match_brute_force(spark, max_broadcast_terms):
    docs = add_conflicting_columns(create_texts_df(spark, TEXTS)).selectExpr(
        "*", "'old' AS fingerprint"
    )
    lexicon = imatch.Lexicon(
        docs, max_broadcast_terms=max_broadcast_terms, **IDF_BOUNDS
    )
    rows = collect_records(lexicon.fingerprint(docs).orderBy("doc_id"))
    assert [row["fingerprint"] for row in rows] == list(brute_force_imatch(TEXTS))
    assert preserves_conflicting_columns(rows)


def test_similarity_ignores_terms_outside_idf_bounds_and_decreases_with_edits(spark):
    lexicon = imatch.Lexicon(create_texts_df(spark, TEXTS), **IDF_BOUNDS)
    pairs = [
        (num_edits, text, replace_random_words(text, num_edits, 0))
        for text in TEXTS[:60]
        for num_edits in (20, 100, 201)
    ]
    pairs += [
        (0, text, " ".join(text.upper().split()[::-1]) + ", the unheardof")
        for text in TEXTS[:60]
    ]
    pairs_df = spark.createDataFrame(pairs, "edits int, text string, other string")
    pairs_df = lexicon.fingerprint(lexicon.fingerprint(pairs_df), "other", "other")
    similarity = imatch.estimate_jaccard(F.col("fingerprint"), F.col("other"))
    mean_similarity = dict(pairs_df.groupBy("edits").agg(F.avg(similarity)).collect())
    assert (mean_similarity[0], mean_similarity[201]) == (1, 0)
    assert (mean_similarity[20], mean_similarity[100]) == pytest.approx(
        (0.9, 0.5), abs=0.1
    )


def test_empty_input_returns_empty_lexicon(spark):
    lexicon = imatch.Lexicon(create_texts_df(spark, []))
    assert (
        lexicon.terms.isEmpty()
        and lexicon.fingerprint(create_texts_df(spark, [])).isEmpty()
    )
