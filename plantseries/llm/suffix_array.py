"""Find token n-grams shared across pages using a suffix array."""

from __future__ import annotations

import numpy as np

from plantseries.llm.batches import (
    counts_to_offsets,
    counts_to_parent_indices,
    find_run_boundaries,
)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first ``depth`` tokens, and the boundaries of each run of ties.

    Uses prefix doubling (Manber and Myers, 1993). Sorting stops at ``depth`` tokens, which is enough to determine
    whether a repeat meets the minimum length. Ties are ordered by position.
    """
    keys, prefix_length = tokens, 1
    while True:
        order = np.argsort(keys)
        bounds = find_run_boundaries(keys[order])
        run_ids = counts_to_parent_indices(np.diff(bounds))
        if prefix_length >= depth or len(bounds) > len(tokens):
            return (
                np.sort(run_ids * len(tokens) + order) - run_ids * len(tokens),
                bounds,
            )
        step = min(prefix_length, depth - prefix_length)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[order] = run_ids + 1
        keys = ranks[:-step] * len(bounds) + ranks[step:]
        prefix_length = prefix_length + step


def count_pages_per_ngram(
    tokens: np.ndarray, page_lengths: np.ndarray, ngram_size: int
) -> np.ndarray:
    """For each position in the concatenated pages, count the pages containing the n-gram that starts there.

    Unique text has a count of 1. N-grams never cross page boundaries, and each page counts once no matter how often
    it contains the n-gram.
    """
    page_indices = counts_to_parent_indices(page_lengths)
    fits_in_page = (
        np.arange(len(tokens)) + ngram_size
        <= counts_to_offsets(page_lengths)[1:][page_indices]
    )
    order, bounds = build_suffix_array(tokens, ngram_size)
    ngram_ids = counts_to_parent_indices(np.diff(bounds))[fits_in_page[order]]
    order = order[fits_in_page[order]]

    page_counts = np.ones(len(tokens), np.int64)
    page_counts[order] = np.bincount(
        ngram_ids[find_run_boundaries(ngram_ids, page_indices[order])[:-1]]
    )[ngram_ids]
    return page_counts


def max_over_covering_ngrams(ngram_values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the maximum value of the n-grams covering each token, given values indexed by n-gram start position."""
    rolling_max = ngram_values.copy()
    for shift in range(1, ngram_size):
        np.maximum(rolling_max[shift:], ngram_values[:-shift], out=rolling_max[shift:])
    return rolling_max
