"""Find repeated token sequences using a suffix array built by prefix doubling (Manber and Myers, 1993)."""

import numpy as np

from basketwave.llm.tasks import find_run_starts


def sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens and return their offsets and dense ranks. Equal prefixes tie."""
    sort_keys, prefix_length = tokens, 1
    while True:
        suffixes = np.argsort(sort_keys)
        is_run_start = np.zeros(len(tokens), np.int64)
        is_run_start[find_run_starts(sort_keys[suffixes])] = 1
        ranks = np.cumsum(is_run_start)
        if prefix_length >= depth:
            return suffixes, ranks
        step = min(prefix_length, depth - prefix_length)
        rank_by_offset = np.zeros(len(tokens) + step, np.int64)
        rank_by_offset[suffixes] = ranks
        sort_keys = rank_by_offset[:-step] * (len(tokens) + 1) + rank_by_offset[step:]
        prefix_length += step


def count_pages_per_run(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct n-gram of ``length`` tokens, return one start offset and the number of pages containing it.

    ``page_ids`` holds each token's page number, in ascending order. N-grams that cross a page boundary
    are excluded. A longer repeat appears as a chain of overlapping n-grams.
    """
    suffixes, ranks = sort_suffixes(tokens, length)
    is_within_page = (
        np.append(page_ids, np.full(length, -1))[suffixes + length - 1]
        == page_ids[suffixes]
    )
    suffixes = suffixes[is_within_page]
    ranks = ranks[is_within_page]
    page_count = page_ids.max(initial=0) + 1
    rank_page_keys = np.sort(ranks * page_count + page_ids[suffixes])
    ranks_per_page = rank_page_keys[find_run_starts(rank_page_keys)] // page_count
    return suffixes[find_run_starts(ranks)], np.diff(
        find_run_starts(ranks_per_page), append=len(ranks_per_page)
    )
