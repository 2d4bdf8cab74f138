"""A unigram subword model, with likelihoods marginalized over all segmentations of a word.

See Kudo, "Subword Regularization" (2018).
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from plantseries.llm.batches import expand_counts

_WORD_START = "▁"


class PieceVocabulary:
    """Subword pieces as bytes, with their ``probabilities``. The last probability is for the end-of-text token.

    Words are encoded with a leading space. Every single byte is a fallback piece, so any word can be segmented.
    Pieces with a space in any other position can never match and are dropped.
    """

    def __init__(self, weights: Mapping[bytes, float], end_probability: float = 1e-3):
        fallback = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(weights.values(), default=1.0)
        )
        usable = fallback | {
            piece: weight
            for piece, weight in weights.items()
            if piece and b" " not in piece[1:]
        }
        self.pieces = list(usable)
        normalized_weights = np.array(list(usable.values())) / sum(usable.values())
        self.probabilities = np.append(
            normalized_weights * (1 - end_probability), end_probability
        )

        # Build a trie. Transition i, keyed by (node, byte), leads to node i + 1; node 0 is the root.
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(self.pieces))

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceVocabulary:
        """Load a vocabulary from the pieces and scores of a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank the pieces,
        so they are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = [
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        scores = np.array([model.get_score(i) for i in ids])
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights: Counter[bytes] = Counter()
        for i, weight in zip(
            ids, 1 / ranks if np.all(scores == np.rint(scores)) else np.exp(scores)
        ):
            weights[model.id_to_piece(i).replace(_WORD_START, " ").encode()] += weight
        return cls(weights)

    def matches(self, data: np.ndarray) -> np.ndarray:
        """Return the matching piece ids, indexed by ``[length - 1, start position]``, with -1 for no match."""
        by_length = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            nodes = (
                self._steps.get_indexer(nodes << 8 | data[starts + len(by_length)]) + 1
            )
            by_length.append(np.full(len(data), -1, np.int32))
            by_length[-1][starts] = self._piece_at[nodes]
            can_extend = (nodes > 0) & (starts + len(by_length) < len(data))
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return np.array(by_length)


class Lattice:
    """The segmentation lattice of one or more words without spaces, weighted by piece log probabilities.

    The forward and backward passes are vectorized across words and advance one byte at a time. Long words are split
    into blocks, also vectorized: each is reduced to a small transition matrix, and the matrices are chained.
    The result is exact.
    """

    def __init__(
        self,
        words: Sequence[str],
        vocabulary: PieceVocabulary,
        log_probabilities: np.ndarray,
        block_bytes: int = 256,
    ):
        data = np.frombuffer(" ".join(["", *words]).encode(), np.uint8)
        lengths = np.diff(np.flatnonzero(data == ord(" ")), append=len(data))
        self._owners, offsets = expand_counts(lengths)
        self._pieces = vocabulary.matches(data)
        self._log_probabilities = log_probabilities
        # Each word has one node before each byte, plus a final node after the last byte.
        self._nodes = np.arange(len(data)) + self._owners
        self._first_nodes = self._nodes[offsets == 0]
        self._last_nodes = self._first_nodes + lengths

        self._reach = len(self._pieces)
        self._width = max(block_bytes, self._reach + 1)
        self._places = offsets % self._width
        self._in_block = offsets < (lengths - lengths % self._width)[self._owners]
        self._blocks = np.flatnonzero(self._in_block & (self._places == 0))
        self._crossings = self._cross_blocks()

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's log likelihood, marginalized over its segmentations."""
        return self._forward()[self._last_nodes]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting each word by its entry in ``word_counts``."""
        forward = self._forward()
        backward = self._certain_at(self._last_nodes)
        log_scale = np.log(word_counts) - forward[self._last_nodes]
        counts = np.zeros(len(self._log_probabilities))

        def run_backward_pass(positions: np.ndarray) -> None:
            for starts in self._columns(positions)[::-1]:
                backward[self._nodes[starts]] = -np.inf
                for mask, piece_ids, length in self._edges(starts):
                    pos = starts[mask]
                    sources = self._nodes[pos]
                    suffix_logp = (
                        self._log_probabilities[piece_ids] + backward[sources + length]
                    )
                    backward[sources] = np.logaddexp(backward[sources], suffix_logp)
                    np.add.at(
                        counts,
                        piece_ids,
                        np.exp(
                            forward[sources]
                            + suffix_logp
                            + log_scale[self._owners[pos]]
                        ),
                    )

        run_backward_pass(np.flatnonzero(~self._in_block))
        for entries, matrix, exits in reversed(self._crossings):
            backward[entries] = np.logaddexp.reduce(matrix + backward[exits], axis=1)
        run_backward_pass(np.flatnonzero(self._in_block))
        return counts

    def _forward(self) -> np.ndarray:
        forward = self._certain_at(self._first_nodes)
        for entries, matrix, exits in self._crossings:
            forward[exits] = np.logaddexp(
                forward[exits],
                np.logaddexp.reduce(forward[entries, None] + matrix, axis=0),
            )
        for offset, starts in enumerate(self._columns(np.arange(len(self._nodes)))):
            for mask, piece_ids, length in self._edges(starts):
                # Edges that leave a block are already included in its transition matrix.
                if offset + length < self._width:
                    sources = self._nodes[starts[mask]]
                    prefix_logp = forward[sources] + self._log_probabilities[piece_ids]
                    forward[sources + length] = np.logaddexp(
                        forward[sources + length], prefix_logp
                    )
        return forward

    def _cross_blocks(self) -> list[tuple[slice, np.ndarray, slice]]:
        """Return each block's entry nodes, matrix of entry-to-exit log probabilities, and exit nodes."""
        if not len(self._blocks):
            return []
        max_length, width = self._reach, self._width
        log_identity = np.where(np.eye(max_length, dtype=bool), 0.0, -np.inf)
        window = deque(np.tile(row, (len(self._blocks), 1)) for row in log_identity)
        for offset in range(width):
            current = window.popleft()
            window.append(np.full_like(current, -np.inf))
            for mask, piece_ids, length in self._edges(self._blocks + offset):
                target = window[length - 1]
                target[mask] = np.logaddexp(
                    target[mask],
                    current[mask] + self._log_probabilities[piece_ids, None],
                )
        return [
            (
                slice(node, node + max_length),
                matrix,
                slice(node + width, node + width + max_length),
            )
            for node, matrix in zip(self._nodes[self._blocks], np.stack(window, axis=2))
        ]

    def _certain_at(self, nodes: np.ndarray) -> np.ndarray:
        node_logp = np.full(self._last_nodes[-1] + 1 + self._reach, -np.inf)
        node_logp[nodes] = 0
        return node_logp

    def _columns(self, positions: np.ndarray) -> list[np.ndarray]:
        """Group ``positions`` by offset within their word or block, in ascending offset order."""
        offsets = self._places[positions]
        return np.split(
            positions[np.argsort(offsets, kind="stable")],
            np.cumsum(np.bincount(offsets))[:-1],
        )

    def _edges(self, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """Return the outgoing edges grouped by length, as (mask over ``starts``, piece ids, length) tuples."""
        piece_ids = self._pieces[:, starts]
        found = piece_ids >= 0
        return [
            (found[row], piece_ids[row][found[row]], row + 1)
            for row in np.flatnonzero(found.any(axis=1))
        ]
