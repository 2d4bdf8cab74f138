"""Byte-level byte-pair encoding and decoding with an existing vocabulary."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from plantseries.llm.batches import (
    Columns,
    to_list_array,
    map_column,
    counts_to_offsets,
    find_run_boundaries,
)
from plantseries.llm.corpus import null_to_empty

# Byte-level pre-tokenization pattern that splits text into words. Merges never cross word boundaries.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NO_MERGE = np.iinfo(np.int32).max
# Scanning for the lowest rank is quadratic in a word's byte length, so longer words use a heap.
_SHORT_WORD_BYTES = 64
# Each distinct word is encoded once per chunk, so larger chunks are more efficient.
_CHUNK_BYTES = 2 << 20


class BytePairCodec:
    """BPE codec built from an id-to-bytes vocabulary, merges in rank order, and special tokens that are never split."""

    def __init__(
        self,
        vocab: Mapping[int, bytes],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        token_to_id = {token: token_id for token_id, token in vocab.items()}
        id_to_bytes = {
            **vocab,
            **{token_id: text.encode() for text, token_id in special_tokens.items()},
        }
        self._size = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._size + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(
            [
                token_to_id[left] * self._size + token_to_id[right]
                for left, right in merges
            ],
            dtype=np.int64,
        )
        self._merged = np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        )
        self._special = dict(special_tokens)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._word_pattern = regex.compile(_WORD_PATTERN)
        self._disputed, self._spelled_out_pattern = _reconcile_unicode_classes()

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a byte-level BPE model in the JSON format of the ``tokenizers`` library."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        added_tokens = spec.get("added_tokens", [])
        unsupported_options = [
            spec.get("normalizer"),
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported_options += map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        unsupported_options += [
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ]
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE model.")

        # The file stores printable bytes as is and maps the rest to code points starting at 256.
        unprintable_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        code_point_to_byte = dict(enumerate(unprintable_bytes, start=256))

        def to_bytes(token: str) -> bytes:
            return token.translate(code_point_to_byte).encode("latin-1")

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {token_id: to_bytes(token) for token, token_id in model["vocab"].items()},
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {token["content"]: token["id"] for token in added_tokens},
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words: list[str] = []
        word_offsets = [0]
        for text, has_unicode_mismatch in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, self._disputed).to_pylist(),
        ):
            pattern = (
                self._spelled_out_pattern
                if has_unicode_mismatch
                else self._word_pattern
            )
            for index, segment in enumerate(self._special_pattern.split(text)):
                words += [segment] if index % 2 else pattern.findall(segment)
            word_offsets.append(len(words))
        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        ids_per_word = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[word_offsets]
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < self._size), flat_ids, self._size)
        )
        offsets = counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(to_list_array(token_bytes, offsets), pa.scalar(b""))
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in a shared buffer: write each word's ids over its leading bytes, then drop unused slots."""
        lengths = pc.binary_length(words).to_numpy()
        offsets = counts_to_offsets(lengths)
        tokens = self._byte_ids[
            np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        ]
        token_counts = np.zeros(len(words), np.int64)
        is_output = np.zeros(len(tokens), bool)

        def write_ids(word_indices: np.ndarray, ids: np.ndarray) -> None:
            positions = offsets[word_indices, None] + np.arange(ids.shape[1])
            tokens[positions], is_output[positions], token_counts[word_indices] = (
                ids,
                True,
                ids.shape[1],
            )

        is_special = pc.is_in(
            words, pa.array(list(self._special), pa.string())
        ).to_numpy(zero_copy_only=False)
        for index in np.flatnonzero(is_special):
            write_ids(
                np.array([index]), np.array([[self._special[words[index].as_py()]]])
            )
        lengths = np.where(is_special, 0, lengths)
        for index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            write_ids(
                np.array([index]),
                np.array(
                    [self._merge_long(tokens[offsets[index] : offsets[index + 1]])]
                ),
            )
        for word_indices, ids in self._merge_short(tokens, offsets, lengths):
            write_ids(word_indices, ids)
        return to_list_array(tokens[is_output], counts_to_offsets(token_counts))

    def _merge_short(
        self, byte_ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorized BPE merges to all short words, yielding word indices and token ids as words finish.

        Each word has a row in ``tokens`` and a row in ``ranks``, which holds the merge ranks of its adjacent pairs.
        Each iteration merges the lowest-ranked pair in every row and recomputes the two neighbouring ranks. The rows
        are then one token shorter, and words of that byte length are added to the batch.
        """
        max_width = lengths[lengths <= _SHORT_WORD_BYTES].max(initial=1)
        word_indices = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = byte_ids[offsets[new_indices, None] + np.arange(width)]
            word_indices = np.concatenate((word_indices, new_indices))
            tokens = np.concatenate((tokens, new_tokens))
            if width == 1:
                break
            ranks = np.concatenate(
                (ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:]))
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_indices)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            yield word_indices[~can_merge], tokens[~can_merge]

            keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            word_indices = word_indices[can_merge]
            merge_pos = merge_pos[can_merge]
            tokens = tokens[keep_mask].reshape(len(word_indices), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(word_indices), width - 2)
            tokens[np.arange(len(word_indices)), merge_pos] = self._merged[
                min_ranks[can_merge]
            ]
            for neighbour_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero(
                    (neighbour_pos >= 0) & (neighbour_pos < width - 2)
                )
                cols = neighbour_pos[rows]
                ranks[rows, cols] = self._ranks(
                    tokens[rows, cols], tokens[rows, cols + 1]
                )
        yield word_indices, tokens

    def _merge_long(self, byte_ids: np.ndarray) -> list[int]:
        """Apply BPE merges to one long word using a heap and a linked list, in the same order as ``_merge_short``."""
        tokens, end = byte_ids.tolist(), len(byte_ids)
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self._merged[rank]), None
            ranks[pos] = ranks[right] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair_key = tokens[left] * self._size + tokens[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair_key)
                        if pair_key in self._pairs
                        else _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            (left.astype(np.int64) * self._size + right).ravel()
        )
        return (
            np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32).reshape(left.shape)
        )


@cache
def _reconcile_unicode_classes() -> tuple[str, regex.Pattern]:
    """Return a class of the characters ``regex`` and ``tokenizers`` classify differently, and a fallback word pattern.

    The two packages may be built against different Unicode versions. The fallback lists the ``tokenizers`` classes as
    explicit ranges, which are slow to match, so it is only used for texts that contain a mismatched character.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    mismatched_chars = {all_chars[-1]}
    pattern = _WORD_PATTERN
    for category in "LN":
        category_chars = normalizers.Replace(
            Regex(rf"\P{{{category}}}+"), ""
        ).normalize_str(all_chars)
        mismatched_chars |= set(category_chars) ^ set(
            regex.findall(rf"\p{{{category}}}", all_chars)
        )
        pattern = pattern.replace(
            rf"\p{{{category}}}", _build_character_class(category_chars)
        )
    return _build_character_class(mismatched_chars), regex.compile(
        pattern, regex.VERSION1
    )


def _build_character_class(characters: Iterable[str]) -> str:
    code_points = np.sort([ord(character) for character in characters])
    bounds = find_run_boundaries(code_points - np.arange(len(code_points)))
    return f"[{''.join(f'{chr(low)}-{chr(high)}' for low, high in zip(code_points[bounds[:-1]], code_points[bounds[1:] - 1]))}]"


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each document without a shuffle, returning ``doc_id`` and token ``ids``.

    No tokens are added, and there is no truncation or padding. Special token strings map to their ids. Rank ties
    merge the leftmost pair first. Null or empty text produces an empty list. Each input row produces one output row,
    regardless of its id, length or other columns.
    """
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    return map_column(
        texts,
        "text",
        lambda chunk: [codec.encode(chunk)],
        "ids array<int>",
        piece_size=_CHUNK_BYTES,
    )


def decode_documents(encoded_docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    ids_df = encoded_docs.select("doc_id", "ids")
    return map_column(
        ids_df, "ids", lambda chunk: [codec.decode(chunk)], "text string", keep=True
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents``, using one Python worker per task instead of two."""

    def encode_and_decode(chunk: pa.Array) -> Columns:
        ids = codec.encode(chunk)
        return ids, codec.decode(ids)

    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    return map_column(
        texts,
        "text",
        encode_and_decode,
        "ids array<int>, text string",
        piece_size=_CHUNK_BYTES,
    )
