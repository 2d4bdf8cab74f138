"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from plantseries.llm.batches import (
    expand_counts,
    counts_to_offsets,
    counts_to_parent_indices,
)

_BMP_SIZE = 1 << 16
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _build_alphabet(is_word_char: Callable[[str], bool]) -> np.ndarray:
    characters = map(chr, range(_BMP_SIZE))
    return np.array(
        [max(ord(c.lower()[0]), 1) if is_word_char(c) else 0 for c in characters],
        np.uint32,
    )


# An alphabet is a lookup table that maps word characters to lowercase and separators to zero.
NON_SPACE = _build_alphabet(lambda character: not character.isspace())
ALPHANUMERIC = _build_alphabet(
    lambda character: unicodedata.category(character)[0] in "LMN"
)
LETTERS = _build_alphabet(lambda character: unicodedata.category(character)[0] in "LM")

# Unicode character name prefixes of scripts written without spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "KHMER", "LAO", "MYANMAR", "THAI")
_IS_UNSPACED = np.array(
    [
        unicodedata.name(chr(code), "").startswith(_UNSPACED_SCRIPTS)
        for code in range(_BMP_SIZE)
    ]
)
_IDEOGRAPHIC_PLANES = (2, 3)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(_MIX_MULTIPLIERS[0])
    values ^= values >> np.uint64(27)
    values *= np.uint64(_MIX_MULTIPLIERS[1])
    values ^= values >> np.uint64(31)
    return values


def derive_hash(hashes: np.ndarray, index: np.ndarray | int) -> np.ndarray:
    """Return the value at zero-based ``index`` in the sequence of independent hashes seeded by each input hash."""
    return mix64(
        hashes + np.atleast_1d(index + 1).astype(np.uint64) * np.uint64(_GOLDEN_GAMMA)
    )


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine several hash columns into one hash per row. Column order matters."""
    combined = np.zeros_like(columns[0], np.uint64)
    for column in columns:
        combined *= np.uint64(_GOLDEN_GAMMA)
        combined += column
    return mix64(combined)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Join texts with a space before, between and after them, and return the code points and separator positions."""
    joined = " ".join(["", *texts, ""])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), counts_to_offsets(
        [len(text) + 1 for text in texts]
    )


def normalize_characters(code_points: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Map code points through ``alphabet``. The rare non-BMP code points always count as word characters."""
    return np.where(
        code_points < _BMP_SIZE, alphabet.take(code_points, mode="clip"), code_points
    )


class HashedWords:
    """Lowercased word hashes for a batch of texts. Text ``i`` has ``counts[i]`` ``hashes``, starting at ``offsets[i]``.

    With ``split_unspaced``, each character of a script written without spaces is treated as a separate word.
    """

    def __init__(
        self, texts: Sequence[str], alphabet: np.ndarray, split_unspaced: bool = False
    ):
        code_points, self._spaces = to_code_points(texts)
        normalized = normalize_characters(code_points, alphabet)
        in_word = normalized != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        if split_unspaced and code_points.max() >= _IS_UNSPACED.argmax():
            is_unspaced = _IS_UNSPACED.take(code_points, mode="clip") | np.isin(
                code_points >> 16, _IDEOGRAPHIC_PLANES
            )
            split_points = (
                np.flatnonzero(
                    (is_unspaced[1:] | is_unspaced[:-1]) & in_word[1:] & in_word[:-1]
                )
                + 1
            )
            boundaries = np.sort(
                np.concatenate((boundaries, split_points, split_points))
            )
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.offsets = np.searchsorted(self._starts, self._spaces)
        self.counts = np.diff(self.offsets)

        # Compute polynomial hashes over the whole array, then divide out each word's position with a modular inverse.
        powers = np.full(len(normalized), _GOLDEN_GAMMA, np.uint64).cumprod()
        sums = np.add.reduceat(normalized * powers, self._starts)
        inverse = np.uint64(pow(_GOLDEN_GAMMA, -len(normalized), 1 << 64))
        self.hashes = mix64(sums * powers[len(normalized) - self._starts] * inverse)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return counts_to_parent_indices(self.counts)

    def spans(
        self, text_index: int, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of words ``[start, end)``, relative to their text."""
        text_offset = self._spaces[text_index] + 1
        return (
            self._starts[start:end] - text_offset,
            self._ends[start:end] - text_offset,
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of every word n-gram within a text."""
        text_indices, positions = expand_counts(np.maximum(self.counts - n + 1, 0))
        starts = self.offsets[text_indices] + positions
        n_windows = max(len(self.hashes) - n + 1, 0)
        return (
            text_indices,
            starts,
            combine_hashes(
                [self.hashes[shift : shift + n_windows] for shift in range(n)]
            )[starts],
        )
