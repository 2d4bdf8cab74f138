"""Tokenize texts without normalization, detect recurring phrases, and match them with an Aho-Corasick automaton."""

from __future__ import annotations

from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantseries.llm.batches import (
    expand_counts,
    counts_to_parent_indices,
    find_run_boundaries,
)
from plantseries.llm.words import mix64

_SPACE = ord(" ")
# Any odd number works as the base of a polynomial hash modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


class WordStream:
    """A batch of texts split on ASCII whitespace and stored as one byte ``stream`` with a space after each word.

    Word ``k`` starts at byte ``starts[k]``. Text ``i`` has ``counts[i]`` words, starting at word ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array):
        padded_texts = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        text_starts = np.frombuffer(
            padded_texts.buffers()[1], np.int32, len(padded_texts) + 1
        )
        raw_bytes = np.frombuffer(
            padded_texts.buffers()[2] or b"", np.uint8, text_starts[-1]
        )
        in_word = (raw_bytes != _SPACE) & (
            (raw_bytes < ord("\t")) | (raw_bytes > ord("\r"))
        )
        word_ends = np.flatnonzero(in_word[:-1] > in_word[1:]) + 1
        delimited_bytes = raw_bytes.copy()
        delimited_bytes[word_ends], in_word[word_ends] = _SPACE, True
        self.stream = delimited_bytes[in_word]
        self.starts = np.concatenate(([0], np.flatnonzero(self.stream == _SPACE) + 1))
        self.offsets = np.searchsorted(word_ends, text_starts)
        self.counts = np.diff(self.offsets)

    def spell(self, span_starts: np.ndarray, span_ends: np.ndarray) -> list[bytes]:
        """Return the words in each ``[start, end)`` span of word indices, joined by single spaces."""
        stream = self.stream.tobytes()
        byte_starts = self.starts[span_starts]
        byte_stops = self.starts[span_ends]
        return [
            stream[start:stop]
            for start, stop in zip(
                byte_starts.tolist(), np.maximum(byte_stops - 1, byte_starts).tolist()
            )
        ]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``length`` words within a text."""
        text_indices, positions = expand_counts(np.maximum(self.counts - length + 1, 0))
        return text_indices, self.offsets[text_indices] + positions

    def run_hashes(self, length: int) -> np.ndarray:
        """Return a rolling hash of every sequence of ``length`` consecutive words in the stream."""
        return _rolling_hashes(
            _polynomial_hashes(self.stream, self.starts[:-1], self.starts[1:]), length
        )

    def codes(self) -> np.ndarray:
        """Return a bit-mixed dictionary code for each word. Codes are equal if and only if the words are."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.stream)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers)
        return mix64(
            words.dictionary_encode().indices.to_numpy().astype(np.uint64)
            + np.uint64(1)
        )


def split_anchored_passages(
    words: WordStream, window_size: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Split texts into overlapping passages so that each window is in one passage and equal windows share an anchor.

    A window's anchor is the minimum hash of its n-grams of ``anchor_words`` words (Schleimer et al., "Winnowing",
    2003), so adjacent windows usually share it. Returns each passage's text index, anchor, start word index and
    exclusive end word index.
    """
    text_indices, window_starts = words.windows(window_size)
    min_hashes = words.run_hashes(anchor_words)
    span = 1
    ngrams_per_window = window_size - anchor_words + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    anchors = min_hashes[window_starts]
    # Cap the passage length, because the anchor never changes in periodic text.
    _, run_positions = expand_counts(
        np.diff(find_run_boundaries(text_indices, anchors))
    )
    first_windows = np.flatnonzero(run_positions % ngrams_per_window == 0)
    passage_ends = (
        window_starts[first_windows]
        + np.diff(first_windows, append=len(window_starts))
        + window_size
        - 1
    )
    return (
        text_indices[first_windows],
        anchors[first_windows].view(np.int64),
        window_starts[first_windows],
        passage_ends,
    )


def find_recurring_phrases(
    words: WordStream,
    window_size: int,
    earliest_docs: np.ndarray,
    latest_docs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find phrases that occur in multiple documents, given the earliest and latest document of each passage.

    A phrase is a maximal chain of recurring windows that always occur together, so every occurrence of such a window
    is inside an occurrence of its phrase. Returns each phrase's start word index, exclusive end word index and
    earliest document.
    """
    passage_indices, window_starts = words.windows(window_size)
    hashes = _rolling_hashes(words.codes(), window_size)[window_starts]
    order = np.lexsort((earliest_docs[passage_indices], hashes))
    group_bounds = find_run_boundaries(hashes[order])
    group_sizes = np.diff(group_bounds)
    group_starts = group_bounds[:-1]
    group_ids = np.full(len(words.starts), -1)
    group_ids[window_starts[order]] = counts_to_parent_indices(group_sizes)

    next_group_ids = group_ids[window_starts[order] + 1]
    successor = np.minimum.reduceat(next_group_ids, group_starts)
    is_chained = (
        (successor >= 0)
        & (successor == np.maximum.reduceat(next_group_ids, group_starts))
        & (group_sizes[successor] == group_sizes)
    )
    source_docs = earliest_docs[passage_indices[order[group_starts]]]
    recurring_groups = np.flatnonzero(
        source_docs
        < np.maximum.reduceat(latest_docs[passage_indices[order]], group_starts)
    )

    positions = np.sort(window_starts[order[group_starts[recurring_groups]]])
    is_phrase_end = ~is_chained[group_ids[positions]]
    is_phrase_start = np.roll(is_phrase_end, 1)
    return (
        positions[is_phrase_start],
        positions[is_phrase_end] + window_size,
        source_docs[group_ids[positions[is_phrase_start]]],
    )


class PhraseAutomaton:
    """An Aho-Corasick automaton over distinct phrases that matches whole words only."""

    def __init__(self, phrases: list[bytes]):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_index, phrase in enumerate(phrases):
            # Latin-1 maps each byte to one character, so match positions are byte offsets.
            self._automaton.add_word(f" {phrase.decode('latin-1')} ", phrase_index)
        self._automaton.make_automaton()

    def find(self, words: WordStream) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and exclusive end word index of every match, including overlapping matches."""
        matches = (
            self._automaton.iter(f" {words.stream.tobytes().decode('latin-1')}")
            if len(self._automaton)
            else ()
        )
        byte_stops, phrase_indices = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        return phrase_indices, np.searchsorted(words.starts, byte_stops)


def _rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    starts = np.arange(max(len(hashes) - length + 1, 0))
    return _polynomial_hashes(hashes, starts, starts + length)


def _polynomial_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each ``[start, end)`` slice using polynomial prefix sums, rescaled to be independent of its position."""
    powers = np.full(len(values) + 1, _HASH_BASE, np.uint64).cumprod()
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    inverse = np.uint64(pow(_HASH_BASE, -len(values), 1 << 64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse
    )
