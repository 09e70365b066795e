"""An inverted index searched by block-max WAND (Ding and Suel, SIGIR 2011).

A batch of queries traverses the posting lists in lockstep, so each step of the algorithm is one
vectorized operation over the cursors of all queries.
"""

from __future__ import annotations

import numpy as np

from stationlake.llm.tokens import enumerate_groups, lengths_to_offsets

POSTINGS_PER_BLOCK = 16

# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_SCORE_TOLERANCE = 1e-7


class InvertedIndex:
    """Index of ``(term, entry, weight)`` postings, scored by summing weights over query terms."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        order = np.lexsort((entries, terms))
        self.terms, lengths = np.unique(terms, return_counts=True)
        self._entries = entries[order].astype(np.int64)
        self._weights = weights[order]
        self._offsets = lengths_to_offsets(lengths)
        self._past_end = int(entries.max(initial=0)) + 1
        list_ids, positions = enumerate_groups(lengths)
        self._keys = list_ids * self._past_end + self._entries
        self._list_max = np.maximum.reduceat(self._weights, self._offsets[:-1])
        is_block_start = positions % POSTINGS_PER_BLOCK == 0
        self._blocks = np.cumsum(is_block_start) - 1
        self._block_max = np.maximum.reduceat(
            self._weights, np.flatnonzero(is_block_start)
        )
        self._block_last = np.maximum.reduceat(
            self._entries, np.flatnonzero(is_block_start)
        )

    def search(
        self, queries: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return every ``(query, entry, score)`` that reaches a positive score ``threshold``.

        :param queries: Query ids, aligned with ``list_ids`` (indices into ``terms``). The pairs
            must be distinct.
        """
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        cursors = self._offsets[list_ids]
        while len(queries):
            order = np.argsort(queries * self._past_end + self._entries[cursors])
            queries = queries[order]
            list_ids = list_ids[order]
            cursors = cursors[order]
            current_entries = self._entries[cursors]
            starts, lead_counts, ends = self._pivots(
                queries, list_ids, current_entries, threshold
            )
            if not len(starts):
                break
            pivots = current_entries[starts + lead_counts - 1]
            group_ids, ranks = enumerate_groups(lead_counts)
            leading = starts[group_ids] + ranks
            group_offsets = lengths_to_offsets(lead_counts)[:-1]

            # Block maxima at the pivot give a tighter upper bound on its score than list maxima.
            positions, has_more = self._seek(list_ids[leading], pivots[group_ids])
            blocks = self._blocks[positions]
            upper_bounds = np.add.reduceat(
                self._block_max[blocks] * has_more, group_offsets
            )
            is_candidate = upper_bounds >= threshold - _SCORE_TOLERANCE
            is_scored = (
                is_candidate[group_ids]
                & has_more
                & (self._entries[positions] == pivots[group_ids])
            )
            scores = np.bincount(
                group_ids[is_scored], self._weights[positions[is_scored]], len(starts)
            )
            is_hit = scores >= threshold
            hits.append((queries[starts[is_hit]], pivots[is_hit], scores[is_hit]))

            # If the pivot is pruned, skip to the nearest block end or the next cursor's entry.
            block_ends = np.where(
                has_more, self._block_last[blocks] + 1, self._past_end
            )
            next_entries = current_entries.take(starts + lead_counts, mode="clip")
            next_entries = np.where(
                starts + lead_counts < ends, next_entries, self._past_end
            )
            skip_targets = np.minimum(
                np.minimum.reduceat(block_ends, group_offsets), next_entries
            )
            targets = np.where(is_candidate, pivots + 1, skip_targets)
            is_active = np.zeros(len(queries), bool)
            active_groups, ranks = enumerate_groups(ends - starts)
            is_active[starts[active_groups] + ranks] = True
            cursors[leading], is_active[leading] = self._seek(
                list_ids[leading], targets[group_ids]
            )
            queries = queries[is_active]
            list_ids = list_ids[is_active]
            cursors = cursors[is_active]
        return tuple(map(np.concatenate, zip(*hits)))

    def _pivots(
        self,
        queries: np.ndarray,
        list_ids: np.ndarray,
        current_entries: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, leading cursor count and end of each query that can still match.

        The pivot is the first entry at which the cumulative list maxima reach the threshold, and
        the leading cursors are those at or before it.
        """
        starts = np.flatnonzero(np.diff(queries, prepend=-1))
        ends = np.append(starts[1:], len(queries))
        prefix_sums = np.concatenate([[0], np.cumsum(self._list_max[list_ids])])
        pivot_indices = np.maximum(
            np.searchsorted(
                prefix_sums, prefix_sums[starts] + threshold - _SCORE_TOLERANCE
            )
            - 1,
            starts,
        )
        has_pivot = pivot_indices < ends
        starts = starts[has_pivot]
        ends = ends[has_pivot]
        keys = queries * self._past_end + current_entries
        return (
            starts,
            np.searchsorted(keys, keys[pivot_indices[has_pivot]], "right") - starts,
            ends,
        )

    def _seek(
        self, list_ids: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Locate each list's first posting at or after its target, and flag whether it exists."""
        positions = np.searchsorted(self._keys, list_ids * self._past_end + targets)
        return (
            np.minimum(positions, len(self._keys) - 1),
            positions < self._offsets[list_ids + 1],
        )
