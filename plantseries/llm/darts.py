"""Weighted sets of word shingles and their DartMinHash signatures.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from plantseries.llm.batches import expand_counts, find_run_boundaries
from plantseries.llm.words import NON_SPACE, HashedWords, combine_hashes, derive_hash

# Bit layout of a 64-bit dart hash: height within the cell, signature coordinate, and time within the cell.
_HEIGHT_BITS = 12
_COORDINATE_BITS = 12
_TIME_BITS = 40
MAX_COORDINATES = 1 << _COORDINATE_BITS
_NO_DART = np.iinfo(np.uint64).max
# Inverse CDF lookup table for the Poisson distribution with mean 1, indexed by a 16-bit integer.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


@dataclass(frozen=True)
class WeightedSets:
    """A batch of ``count`` non-empty weighted sets.

    ``elements`` and their positive ``weights`` are parallel arrays, sorted by the set index in ``owners``.
    """

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_shingles(cls, texts: Sequence[str], n: int) -> WeightedSets:
        """Build each text's set of ``n``-word shingles, weighted by frequency. Shorter texts produce one shingle."""
        words = HashedWords(texts, NON_SPACE)
        set_indices, positions = expand_counts(np.maximum(words.counts - n + 1, 1))
        padded = np.zeros(len(words.hashes) + n * len(texts), np.uint64)
        padded[np.arange(len(words.hashes)) + n * words.owners] = words.hashes
        window_hashes = combine_hashes(
            [padded[shift : len(padded) - n + 1 + shift] for shift in range(n)]
        )
        shingles = window_hashes[
            words.offsets[set_indices] + n * set_indices + positions
        ]
        for start, end in pairwise(find_run_boundaries(set_indices)):
            shingles[start:end].sort()
        bounds = find_run_boundaries(set_indices, shingles)
        return cls(
            len(texts), set_indices[bounds[:-1]], shingles[bounds[:-1]], np.diff(bounds)
        )

    @property
    def totals(self) -> np.ndarray:
        """The total weight of each set."""
        return np.bincount(self.owners, self.weights, self.count)

    def regions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the weights into unit-height regions and return each region's set index, hash and fill fraction.

        For integer weights, the weighted Jaccard similarity of two sets equals the Jaccard similarity of their regions.
        """
        element_indices, levels = expand_counts(np.ceil(self.weights).astype(np.int64))
        return (
            self.owners[element_indices],
            derive_hash(self.elements[element_indices], levels),
            np.minimum(self.weights[element_indices] - levels, 1),
        )


def compute_dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute a DartMinHash signature of length ``num_hashes`` for each set.

    Two signatures match at a coordinate with probability equal to their sets' weighted Jaccard similarity.

    Each region generates darts from a Poisson process in time, seeded only by the region's hash. A dart hits a set if
    its height is below its element's weight. Each dart maps to one coordinate, which keeps the earliest hit. Sets with
    a larger total weight need fewer time steps, so the cost is O(set size + ``num_hashes`` log ``num_hashes``) rather
    than the product of the two terms.
    """
    set_indices, region_hashes, fill_fractions = sets.regions()
    signatures = np.full((sets.count, num_hashes), _NO_DART, np.uint64)
    step_counts = np.ceil(num_hashes * (math.log(num_hashes) + 1) / sets.totals).astype(
        np.int64
    )
    elapsed_steps = np.zeros(sets.count, np.int64)
    while len(set_indices):
        region_indices, time_steps = expand_counts(step_counts[set_indices])
        time_steps += elapsed_steps[set_indices][region_indices]
        cell_hashes = derive_hash(region_hashes[region_indices], time_steps)
        cell_indices, dart_indices = expand_counts(
            _POISSON_LOOKUP[cell_hashes.view(np.int64) & 0xFFFF]
        )
        darts = derive_hash(cell_hashes[cell_indices], dart_indices).view(np.int64)
        region_indices = region_indices[cell_indices]

        heights = (darts >> (_TIME_BITS + _COORDINATE_BITS)) & ((1 << _HEIGHT_BITS) - 1)
        coordinates = (
            ((darts >> _TIME_BITS) & (MAX_COORDINATES - 1)) * num_hashes
        ) >> _COORDINATE_BITS
        times = (
            time_steps[cell_indices] << _TIME_BITS | darts & ((1 << _TIME_BITS) - 1)
        ).view(np.uint64)
        times[heights >= (fill_fractions * (1 << _HEIGHT_BITS))[region_indices]] = (
            _NO_DART
        )
        np.minimum.at(
            signatures.ravel(),
            (set_indices * num_hashes)[region_indices] + coordinates,
            times,
        )

        elapsed_steps += step_counts
        step_counts = (step_counts + 2) // 3
        is_incomplete = (signatures == _NO_DART).any(axis=1)[set_indices]
        set_indices = set_indices[is_incomplete]
        region_hashes = region_hashes[is_incomplete]
        fill_fractions = fill_fractions[is_incomplete]
    return signatures


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each band together with its index."""
    bands = signatures.reshape(len(signatures), num_bands, -1)
    return derive_hash(combine_hashes(np.moveaxis(bands, 2, 0)), np.arange(num_bands))
