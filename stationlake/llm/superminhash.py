"""Shingling, SuperMinHash signatures and LSH banding for a batch of texts.

In SuperMinHash (Ertl, arXiv:1706.05698), every element generates a candidate ``rank + fraction``
for each signature slot, where the ranks are a random permutation of the slots. An element that is
the minimum in one slot is thus unlikely to be the minimum in another, which lowers the variance of
the similarity estimate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationlake.llm.tokens import (
    enumerate_groups,
    mix64,
    hash_ngrams,
    sorted_distinct,
    split_on_whitespace,
)

SIGNATURE_LENGTH = 192

_EMPTY_SLOT = np.iinfo(np.uint64).max
_RANK_SEEDS = mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64))


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than
    ``shingle_size`` produces one shingle, and a text with no words produces none.
    """
    tokens = split_on_whitespace(pc.ascii_lower(texts))
    lengths = tokens.lengths
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    text_indices, positions = enumerate_groups(counts)
    hashes = tokens.vocabulary_hashes()[tokens.codes]
    ngram_sizes = np.minimum(lengths, shingle_size)[text_indices]
    shingles = hash_ngrams(
        hashes, tokens.offsets[text_indices] + positions, ngram_sizes
    )
    return [
        sorted_distinct(part) for part in np.split(shingles, np.cumsum(counts))[:-1]
    ]


def compute_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Compute a signature of ``SIGNATURE_LENGTH`` values for each set.

    Each value stores the rank in its upper 32 bits and the fraction in its lower 32 bits.

    All elements advance their Fisher-Yates shuffles in lockstep. A set stops as soon as all its
    slots are filled, since a higher rank cannot lower a minimum, so a large set needs only one step.
    """
    signatures = np.full((len(sets), SIGNATURE_LENGTH), _EMPTY_SLOT)
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    sizes = np.array([len(members) for members in sets], np.int64)
    set_indices, has_empty_slots = np.repeat(np.arange(len(sets)), sizes), sizes > 0

    def update_slots(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.minimum.at(
            signatures.reshape(-1), set_indices * SIGNATURE_LENGTH + slots, values
        )
        has_empty_slots[has_empty_slots] = (
            signatures[has_empty_slots].max(axis=1) == _EMPTY_SLOT
        )
        return has_empty_slots[set_indices]

    swap_indices, values = shuffle_step(elements, 0)
    active = update_slots(swap_indices, values)
    elements, set_indices = elements[active], set_indices[active]
    # Only elements that are still active need their permutations materialized.
    permutations = np.tile(np.arange(SIGNATURE_LENGTH, dtype=np.uint8), len(elements))
    starts = np.arange(len(elements)) * SIGNATURE_LENGTH
    permutations[starts + swap_indices[active]] = 0
    rank = 1
    while len(elements):
        swap_indices, values = shuffle_step(elements, rank)
        active = update_slots(permutations[starts + swap_indices], values)
        permutations[starts + swap_indices] = permutations[starts + rank]
        elements, set_indices, starts, rank = (
            elements[active],
            set_indices[active],
            starts[active],
            rank + 1,
        )
    return signatures


def shuffle_step(elements: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's swap index and candidate value for Fisher-Yates step ``rank``."""
    bits = mix64(elements + _RANK_SEEDS[rank])
    swap_indices = rank + (
        ((bits >> 32) * np.uint64(SIGNATURE_LENGTH - rank)) >> 32
    ).astype(np.int64)
    return swap_indices, (bits & np.uint64(0xFFFFFFFF)) | np.uint64(rank << 32)


def choose_band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the largest band width that meets ``max_miss_rate`` for pairs at the threshold."""
    widths = range(1, SIGNATURE_LENGTH + 1)
    return max(
        (
            n
            for n in widths
            if (1 - threshold**n) ** (SIGNATURE_LENGTH // n) <= max_miss_rate
        ),
        default=1,
    )


def compute_band_keys(signatures: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each band of ``band_width`` slots to an LSH bucket key, indexed by ``(set, band)``.

    Each band has its own seed, so different bands do not share buckets.
    """
    num_bands = SIGNATURE_LENGTH // band_width
    keys = _RANK_SEEDS[:num_bands]
    for slot in range(band_width):
        keys = mix64(keys + signatures[:, slot : num_bands * band_width : band_width])
    return keys.view(np.int64)
