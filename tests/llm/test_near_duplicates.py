import itertools
import random

import numpy as np
import pytest

from stationlake.llm import superminhash
from stationlake.llm.components import find_connected_components
from stationlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    create_texts_df,
    add_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples


def brute_force_duplicate_groups(texts, shingle_size, threshold_pct):
    shingles = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    groups = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= threshold_pct * len(
            shingles[i] | shingles[j]
        ):
            min_group, max_group = sorted((groups[i], groups[j]))
            groups = [min_group if group == max_group else group for group in groups]
    return [(n, len(shingles[n]), group, n == group) for n, group in enumerate(groups)]


def build_edge_case_corpus():
    """Build variants around the similarity threshold, an edit chain and texts sharing a passage."""
    base_text = generate_text(0, 150)
    shared_passage = generate_text(1, 90)
    texts = [replace_random_words(base_text, seed % 7, seed) for seed in range(120)]
    edit_chain = [generate_text(2, 100)]
    for seed in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, 1000 + seed))
    overlapping_texts = [
        f"{shared_passage} {generate_text(10 + seed, 2 + seed % 30)}"
        for seed in range(60)
    ]
    texts += (
        edit_chain
        + overlapping_texts
        + [replace_random_words(text, 1, 2000) for text in overlapping_texts[::3]]
    )
    texts += [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        base_text.upper(),
        generate_text(3, 50),
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_early_stopping_signature_matches_full_permutations():
    rng = np.random.default_rng(0)
    sets = [
        rng.integers(2**63, size=size).astype(np.uint64) for size in (1, 2, 0, 40, 1500)
    ]
    for elements, signature in zip(sets, superminhash.compute_signatures(sets)):
        expected = np.full(superminhash.SIGNATURE_LENGTH, np.iinfo(np.uint64).max)
        slots = np.tile(np.arange(superminhash.SIGNATURE_LENGTH), (len(elements), 1))
        row_idx = range(len(elements))
        for rank in range(superminhash.SIGNATURE_LENGTH):
            swap_idx, values = superminhash.shuffle_step(elements, rank)
            slots[row_idx, rank], slots[row_idx, swap_idx] = (
                slots[row_idx, swap_idx],
                slots[row_idx, rank],
            )
            np.minimum.at(expected, slots[:, rank], values)
        assert (signature == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = (
        np.random.default_rng(0).integers(2**63, size=(600, 40)).astype(np.uint64)
    )
    left_signatures, right_signatures = (
        superminhash.compute_signatures(list(subsets))
        for subsets in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / superminhash.SIGNATURE_LENGTH


def test_groups_match_brute_force(spark):
    texts = build_edge_case_corpus()
    assert collect_sorted_tuples(
        find_near_duplicate_groups(create_texts_df(spark, texts))
    ) == brute_force_duplicate_groups(texts, 5, 80)


def test_groups_match_brute_force_with_pruned_buckets_and_small_blocks(spark_at_scale):
    texts = build_edge_case_corpus()
    docs = create_texts_df(spark_at_scale, texts)
    groups = find_near_duplicate_groups(docs, 3, 0.85, crowd=6, block_load=5000)
    assert collect_sorted_tuples(groups) == brute_force_duplicate_groups(texts, 3, 85)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", (20, 17, 100, 84))
    ]
    groups = find_near_duplicate_groups(create_texts_df(spark, texts), 1, 0.85)
    assert collect_sorted_tuples(groups, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_connected_components_merge_across_small_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -2)]
    )
    edges_df = spark.createDataFrame(edges, "node long, other long").repartition(4)
    roots = dict(
        collect_sorted_tuples(find_connected_components(edges_df, links_per_task=80))
    )
    assert len(roots) == 253 and len(set(roots.values())) == 3
    assert all(roots[src] == roots[dst] for src, dst in edges)


def test_deduplicates_edge_case_rows_and_long_texts(spark):
    prefix = generate_text(5, 3000)
    long_text = generate_text(6, 200_000)
    rows = [
        (1, f"{prefix} {long_text}"),
        (2, long_text),
        (3, prefix),
        (4, "a b"),
        (4, "A b"),
        (5, "a b"),
    ]
    rows += [
        (None, "a b"),
        (6, None),
        (7, None),
        (3, prefix),
        (8, replace_random_words(prefix, 3, 0)),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    deduplicated = collect_records(drop_near_duplicates(docs))
    assert sorted(row["doc_id"] or 0 for row in deduplicated) == [
        0,
        1,
        3,
        3,
        4,
        4,
        6,
        7,
    ]
    assert (
        preserves_conflicting_columns(deduplicated)
        and list(deduplicated[0]) == docs.columns
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_texts_df(spark, [])).isEmpty()
