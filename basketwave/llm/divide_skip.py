"""T-occurrence search over the inverted index of one block of sets, using DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from basketwave.llm.tasks import find_run_starts

# Coefficient from the paper that controls how many long posting lists are probed instead of merged.
_MU = 0.0085
_SKIP_STRIDE = 128
_PROBE_BATCH_SIZE = 4096


def compute_min_overlap(size, threshold_pct: int):
    """Return the minimum overlap with a set of ``size`` elements needed for ``threshold_pct`` percent similarity."""
    return -(-threshold_pct * size // 100)


class InvertedIndex:
    """Maps each element to a sorted posting list of set ids. Sets are sorted arrays, identified by input position."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(members) for members in sets])
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        set_ids = np.repeat(np.arange(len(sets)), self._sizes)[order]
        self._starts = find_run_starts(elements[order])
        self._elements = elements[order[self._starts]]
        self._owners = set_ids.tolist()
        # Combine list id and set id into one sorted composite key so that binary searches can be vectorized.
        list_ids = np.repeat(
            np.arange(len(self._starts)), np.diff(self._starts, append=len(order))
        )
        self._keys = list_ids * len(sets) + set_ids

    def similar(
        self, query: np.ndarray, threshold_pct: int, num_sets: int
    ) -> np.ndarray:
        """Return the set ids below ``num_sets`` with at least ``threshold_pct`` Jaccard similarity to ``query``."""
        list_ids = np.searchsorted(self._elements, query)
        list_ids = list_ids[self._elements.take(list_ids, mode="clip") == query]
        starts = self._starts[list_ids]
        stops = np.searchsorted(self._keys, list_ids * len(self._sizes) + num_sets)
        length_order = np.argsort(stops - starts)[np.count_nonzero(stops == starts) :]
        min_overlap = compute_min_overlap(len(query), threshold_pct)
        if len(length_order) < min_overlap:
            return np.empty(0, np.int64)

        num_long = min(
            min_overlap - 1,
            int(min_overlap / (_MU * math.log2((stops - starts).max()) + 1)),
        )
        short_idx, long_idx = np.split(length_order, [len(length_order) - num_long])
        match_counts = self._merge_skip(
            starts[short_idx].tolist(),
            stops[short_idx].tolist(),
            min_overlap - num_long,
        )
        candidates = np.fromiter(match_counts, np.int64, len(match_counts))
        required_overlap = -(
            -threshold_pct
            * (len(query) + self._sizes[candidates])
            // (100 + threshold_pct)
        )
        matches_needed = required_overlap - np.fromiter(
            match_counts.values(), np.int64, len(match_counts)
        )
        order = np.argsort(candidates)
        return self._probe(list_ids[long_idx], candidates[order], matches_needed[order])

    def _merge_skip(
        self, starts: list[int], stops: list[int], min_count: int
    ) -> dict[int, int]:
        """Return occurrence counts for the sets that appear in at least ``min_count`` of the given posting lists.

        No set id below the ``min_count``-th smallest list head can qualify, so all lists skip to it. The next
        ``_SKIP_STRIDE`` set ids are then counted in one batch, which reduces heap operations on dense lists.
        """
        postings, match_counts = self._owners, {}
        heap = [(postings[start], start, stop) for start, stop in zip(starts, stops)]
        heapify(heap)
        while len(heap) >= min_count:
            popped = [heappop(heap) for _ in range(min_count)]
            pivot_id = popped[-1][0]
            while heap and heap[0][0] < pivot_id + _SKIP_STRIDE:
                popped.append(heappop(heap))
            batch_ids = []
            for _, start, stop in popped:
                start = bisect_left(postings, pivot_id, start, stop)
                batch_stop = bisect_left(postings, pivot_id + _SKIP_STRIDE, start, stop)
                batch_ids += postings[start:batch_stop]
                if batch_stop < stop:
                    heappush(heap, (postings[batch_stop], batch_stop, stop))
            match_counts.update(
                (set_id, count)
                for set_id, count in Counter(batch_ids).items()
                if count >= min_count
            )
        return match_counts

    def _probe(
        self, list_ids: np.ndarray, candidates: np.ndarray, matches_needed: np.ndarray
    ) -> np.ndarray:
        """Return the candidates found in at least ``matches_needed`` of the lists, pruning infeasible ones early."""
        while True:
            is_feasible = matches_needed <= len(list_ids)
            candidates = candidates[is_feasible]
            matches_needed = matches_needed[is_feasible]
            if not len(candidates) or matches_needed.max() <= 0:
                return candidates
            batch_list_ids, list_ids = np.split(
                list_ids, [max(8, _PROBE_BATCH_SIZE // len(candidates))]
            )
            probe_keys = batch_list_ids[:, None] * len(self._sizes) + candidates
            is_match = (
                self._keys.take(np.searchsorted(self._keys, probe_keys), mode="clip")
                == probe_keys
            )
            matches_needed = matches_needed - is_match.sum(axis=0)
