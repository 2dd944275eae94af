"""T-occurrence search over one shard of an inverted index, using DivideSkip.

Finds the sets that appear in at least T of a query's posting lists. DivideSkip separates out the
longest lists, merges the short ones with a heap that skips sets unable to reach the threshold, and
probes the long lists for each candidate by binary search (Li, Lu and Lu, "Efficient merging and
filtering algorithms for approximate string searches", 2008).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from forecourt.llm.support.arrays import (
    expand_ranges,
    counts_to_offsets,
    counts_to_group_ids,
    run_start_mask,
)
from forecourt.llm.support.hashing import mix64

# Coefficient from the paper that controls the fraction of T allocated to the long lists.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Posting lists over sets with zero-based ids.

    All shingles of a shared passage have the same posting list, so identical lists are
    deduplicated. During a search, each list is weighted by the number of query tokens that map to it.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray) -> None:
        """Index sets given their concatenated distinct ``tokens`` and the set ``sizes``."""
        self.n_sets = len(sizes)
        order = np.argsort(tokens, kind="stable")
        postings = counts_to_group_ids(sizes)[order]
        list_starts = np.flatnonzero(run_start_mask(tokens[order]))
        self._tokens = tokens[order[list_starts]]

        list_hashes = np.add.reduceat(mix64(postings + 1), list_starts)
        _, unique_indices, self._list_of_token = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        self._lengths = np.diff(list_starts, append=len(postings))[unique_indices]
        self._offsets = counts_to_offsets(self._lengths)
        postings = postings[expand_ranges(list_starts[unique_indices], self._lengths)]
        self._members = postings.tolist()
        self._entries = counts_to_group_ids(self._lengths) * self.n_sets + postings

    def search(
        self, query: np.ndarray, threshold: int, eligible: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for eligible sets with at least ``threshold`` query tokens.

        Set ids are yielded in ascending order. The caller may clear ``eligible`` flags between yields.
        """
        list_ids, weights = self._lists_of(query)
        if weights.sum() < threshold:
            return
        long_list_budget = threshold / (
            _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        n_long = np.searchsorted(
            np.cumsum(weights), min(long_list_budget, threshold - 1), "right"
        )
        long_list_keys = list_ids[:n_long] * self.n_sets
        long_weights = weights[:n_long]
        min_overlap = threshold - int(long_weights.sum())

        for set_id, overlap in self._merge_skip(
            list_ids[n_long:], weights[n_long:], min_overlap, eligible
        ):
            probes = long_list_keys + set_id
            entries = self._entries.take(
                np.searchsorted(self._entries, probes), mode="clip"
            )
            overlap += int(long_weights[entries == probes].sum())
            if overlap >= threshold:
                yield set_id, overlap

    def _lists_of(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and weights of the query's posting lists, longest list first."""
        positions = np.searchsorted(self._tokens, query).clip(max=len(self._tokens) - 1)
        matched_positions = positions[self._tokens[positions] == query]
        list_ids, weights = np.unique(
            self._list_of_token[matched_positions], return_counts=True
        )
        order = np.argsort(-self._lengths[list_ids])
        return list_ids[order], weights[order]

    def _merge_skip(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        min_overlap: int,
        eligible: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        postings = self._members
        bounds = zip(
            self._offsets[list_ids].tolist(),
            self._offsets[list_ids + 1].tolist(),
            strict=True,
        )
        heap = [
            (postings[cursor], cursor, end, weight)
            for (cursor, end), weight in zip(bounds, weights.tolist(), strict=True)
        ]
        heapify(heap)
        while heap:
            min_id, popped, total_weight = heap[0][0], [], 0
            while heap and heap[0][0] == min_id:
                popped.append(heappop(heap))
                total_weight += popped[-1][3]
            if total_weight >= min_overlap:
                if eligible[min_id]:
                    yield min_id, total_weight
                target_id = min_id + 1
            else:
                # Skip to the list head where the cumulative weight reaches min_overlap;
                # no smaller set id can appear in enough lists.
                while heap and total_weight + heap[0][3] < min_overlap:
                    popped.append(heappop(heap))
                    total_weight += popped[-1][3]
                if not heap:
                    return
                target_id = heap[0][0]

            remaining_eligible = eligible[target_id:]
            if not remaining_eligible.any():
                return
            target_id += int(remaining_eligible.argmax())
            for _, cursor, end, weight in popped:
                cursor = bisect_left(postings, target_id, cursor, end)
                if cursor < end:
                    heappush(heap, (postings[cursor], cursor, end, weight))
