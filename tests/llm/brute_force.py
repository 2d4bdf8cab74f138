"""Brute-force reference implementations of computations shared by several operators."""

from __future__ import annotations

import numpy as np


def compute_hierarchical_priors(
    keys: list[tuple], probs: np.ndarray
) -> list[np.ndarray]:
    """Compute each row's leave-one-out prior, first globally and then for each successively longer key prefix."""
    n_rows, n_classes = probs.shape
    priors = [(probs.sum(axis=0) - probs + 1 / n_classes) / n_rows]
    for depth in range(1, len(keys[0]) + 1):
        group, parent = (
            np.array([[a[:n] == b[:n] for b in keys] for a in keys], float)
            for n in (depth, depth - 1)
        )
        n_groups, n_parents = (
            len({key[:n] for key in keys}) for n in (depth, depth - 1)
        )
        sizes = group.sum(axis=1, keepdims=True)
        parent_sizes = parent.sum(axis=1, keepdims=True)
        means = group @ probs / sizes
        parent_means = parent @ probs / parent_sizes

        within_var = ((probs - means) ** 2).sum() / (n_rows - n_groups)
        excess_sum_squares = ((means - parent_means) ** 2).sum() - (
            n_groups - n_parents
        ) * within_var
        between_var = excess_sum_squares / (n_rows - (sizes / parent_sizes).sum())
        prior_strength = max(within_var / between_var, 1) if between_var > 0 else 1e9
        priors.append(
            (group @ probs - probs + prior_strength * priors[-1])
            / (sizes - 1 + prior_strength)
        )
    return priors


def normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
