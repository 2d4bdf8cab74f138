"""Benchmark decontamination: detect exact and near-duplicate copies of benchmark items in training documents.

Rare word n-grams from the items serve as seeds. A bounded-size Bloom filter selects candidate passages from the
corpus, a join on the seeds pairs those passages with items, and local alignment scores each pair. Only the candidate
passages are shuffled, and the benchmark can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.llm.batches import (
    Columns,
    map_batches,
    map_column,
    pieces,
    build_output_schema,
)
from plantseries.llm.corpus import (
    select_fingerprinted_texts,
    null_to_empty,
    exclude_documents,
)
from plantseries.llm.words import ALPHANUMERIC, HashedWords, combine_hashes, derive_hash
from plantseries.operators.joins import join_lookup, join_null_safe
from plantseries.session import repartition_for_parallelism
from plantseries.storage.scratch import materialize, materialize_with_metrics

MATCH, MISMATCH, GAP = 2, -1, -1
_WORD_SLOTS = 1 << 16
_FILTER_PROBES = 3
_FILTER_SLOTS_PER_SEED = 256
_FILTER_MAX_SLOTS = 1 << 26
_FILTER_BLOCK_SLOTS = 1 << 16


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for seed selection and leak detection.

    An n-gram of ``seed_words`` words is a seed if its probability under the corpus unigram model is at most
    ``max_seed_chance``. This depends only on word frequencies, so an item keeps its seeds however often it has leaked.
    The rarest n-gram in each window of ``sure_words`` words is also a seed, so no copy of that length is missed.

    An alignment is a leak if it scores at least as high as an exact match of ``min_similarity`` of the item's words.
    The required length is at least ``sure_words`` (or the whole item, if shorter) and is capped at ``enough_words``.

    Text shared by more than ``max_sharing_items`` distinct items, such as an instruction, is excluded from the seeds.
    Shared runs of ``sure_words`` words count towards neither the score nor the item's length. An item left with fewer
    words than that must match in full. So must an item shorter than a seed, which is searched for only if its unigram
    probability is at most ``max_short_chance``; ``find_unsearchable_items`` lists the items that are skipped.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-8
    min_similarity: float = 0.5
    sure_words: int = 8
    enough_words: int = 13
    max_sharing_items: int = 16
    max_short_chance: float = 1e-4

    def min_score(self, item_length: Column) -> Column:
        """Return the minimum alignment score that counts as a leak for an item of ``item_length`` words."""
        required_words = F.greatest(
            self.min_similarity * item_length, F.lit(self.sure_words)
        )
        return MATCH * F.least(required_words, item_length, F.lit(self.enough_words))


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and benchmark item that has leaked into it.

    ``items`` must have ``item_id`` and ``text`` columns. Words are case-insensitive alphanumeric runs, or single
    characters in scripts without spaces. ``score`` is the best alignment score, and ``similarity`` is its ratio to the
    score of an exact copy. The match spans ``[span_start, span_end)`` in zero-based code points. Ties go to the last
    match.

    Null and empty texts never match. Duplicate rows in either input produce one row. Null ids are treated as ordinary
    ids.
    """
    texts = select_fingerprinted_texts(docs)
    seeded_items, metrics = materialize_with_metrics(
        _with_seeds(items, _compute_word_log_probs(texts), rules).filter(
            "size(seeds) > 0"
        ),
        n_seeds=F.sum(F.size("seeds")),
        lengths=F.collect_set(F.least(F.size("item_words"), F.lit(rules.seed_words))),
    )
    seeds = seeded_items.select(
        "item_no",
        F.size("item_words").alias("length"),
        F.explode("seeds").alias("seed"),
    )
    seed_filter = _SeedBloomFilter.build(seeds, metrics["n_seeds"] or 0)
    passages = materialize(
        _extract_candidate_passages(texts, seed_filter, metrics["lengths"])
    )

    hits = passages.select("passage_no", F.explode("seeds").alias("seed"))
    pairs = (
        join_lookup(hits, seeds.drop("length"), ["seed"], split_by=["passage_no"])
        .drop("seed")
        .distinct()
    )
    candidates = join_lookup(
        pairs, seeded_items.drop("seeds"), ["item_no"], split_by=["passage_no"]
    )
    aligned = _align_pairs(
        repartition_for_parallelism(candidates, "passage_no").join(
            passages.drop("seeds"), "passage_no"
        )
    )

    similarity = (F.col("score") / (MATCH * F.col("length"))).alias("similarity")
    min_score = F.when(F.col("is_generic"), MATCH * F.col("length")).otherwise(
        rules.min_score(F.col("length"))
    )
    return (
        aligned.filter(F.col("score") >= min_score)
        .groupBy("doc_id", "fingerprint", "item_id")
        .agg(
            F.max(F.struct("score", similarity, "span_start", "span_end")).alias("best")
        )
        .select("doc_id", "fingerprint", "item_id", "best.*")
    )


def find_unsearchable_items(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the ids of items ``find_leaks`` cannot detect: those with no words, or only one or two common ones."""
    seeded_items = _with_seeds(
        items, _compute_word_log_probs(select_fingerprinted_texts(docs)), rules
    )
    return seeded_items.filter("size(seeds) = 0").select("item_id")


def flag_contamination(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return a ``contaminated`` flag, the number of leaked items and the most similar leak for each input row.

    Ties go to the higher score, then the higher ``item_id``. Clean rows have ``similarity`` 0 and a null ``item_id``.
    """
    best_leak = F.max(
        F.struct("similarity", "score", "item_id", "span_start", "span_end")
    ).alias("leak")
    keys = ["doc_id", "fingerprint"]
    leaks = (
        find_leaks(docs, items, rules)
        .groupBy(keys)
        .agg(F.count("*").alias("n_items"), best_leak)
    )
    return join_null_safe(
        select_fingerprinted_texts(docs).select(keys), leaks, keys, "left"
    ).select(
        "doc_id",
        F.isnotnull("leak").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("leak.similarity", F.lit(0.0)).alias("similarity"),
        "leak.item_id",
        "leak.span_start",
        "leak.span_end",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` detects a leak, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, items, rules))


def smith_waterman(
    item: np.ndarray, passage: np.ndarray, is_shared: Sequence[bool] = ()
) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and exclusive end position in ``passage``.

    Only one row of the DP matrix is kept in memory. Each cell is packed as ``score * width + start``, so taking maxima
    also propagates the start position. Matches on item words flagged in ``is_shared`` score zero.
    """
    width = len(passage) + 1
    zero_score_row = np.arange(width)
    gap_penalties = GAP * width * zero_score_row
    row, best = zero_score_row, zero_score_row.copy()
    for word, is_shared_word in zip_longest(item, is_shared):
        match_score = 0 if is_shared_word else MATCH * width
        cells = np.maximum(zero_score_row, row + GAP * width)
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, match_score, MISMATCH * width),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int(best.argmax())
    return *divmod(int(best[end]), width), end


class _SeedBloomFilter:
    """A Bloom filter of at most 64 MiB that also gives the context radius needed around each seed.

    Each slot stores the bit length of the word count of the longest item hashed to it. A saturated filter yields more
    or longer candidate passages, but never false negatives.
    """

    def __init__(self, slots: np.ndarray):
        self._slots = slots

    @classmethod
    def build(cls, seeds: DataFrame, n_seeds: int) -> _SeedBloomFilter:
        """Build the filter block by block on the executors, from rows of ``seed`` and item ``length``."""
        target_size = 1 << (n_seeds * _FILTER_SLOTS_PER_SEED).bit_length()
        size = min(max(target_size, _FILTER_BLOCK_SLOTS), _FILTER_MAX_SLOTS)

        def hash_to_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                bits = np.frexp(batch["length"].to_numpy())[1]
                for probe in range(_FILTER_PROBES):
                    slots = cls._slot(
                        batch["seed"].to_numpy().view(np.uint64), probe, size
                    )
                    yield *np.divmod(slots, _FILTER_BLOCK_SLOTS), bits

        def pack_block(entries: pa.Table) -> pa.Table:
            block = np.zeros(_FILTER_BLOCK_SLOTS, np.uint8)
            block[entries["slot"].to_numpy()] = entries["bits"].to_numpy()
            return pa.table({"block": entries["block"][:1], "slots": [block.tobytes()]})

        seed_slots = map_batches(
            seeds.select("seed", "length"),
            hash_to_slots,
            "block long, slot long, bits int",
        )
        entries = seed_slots.groupBy("block", "slot").agg(F.max("bits").alias("bits"))
        slots = np.zeros((size // _FILTER_BLOCK_SLOTS, _FILTER_BLOCK_SLOTS), np.uint8)
        for row in (
            entries.groupBy("block")
            .applyInArrow(pack_block, "block long, slots binary")
            .collect()
        ):
            slots[row.block] = np.frombuffer(row.slots, np.uint8)
        return cls(slots.ravel())

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of possible seeds and, for each, a radius in words of over twice its item's length."""
        hits = np.arange(len(ngrams))
        bits = np.full(len(ngrams), 255, np.uint8)
        for probe in range(_FILTER_PROBES):
            bits = np.minimum(
                bits, self._slots[self._slot(ngrams[hits], probe, len(self._slots))]
            )
            hits, bits = hits[bits > 0], bits[bits > 0]
        return hits, 2 << bits.astype(np.int64)

    @staticmethod
    def _slot(hashes: np.ndarray, probe: int, size: int) -> np.ndarray:
        return derive_hash(hashes, probe).view(np.int64) & (size - 1)


def _tokenize(texts: pa.Array) -> HashedWords:
    return HashedWords(texts.to_pylist(), ALPHANUMERIC, split_unspaced=True)


def _word_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_WORD_SLOTS - 1)


def _hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    n_ngrams = max(len(words) - n + 1, 0)
    return combine_hashes(
        [words.view(np.uint64)[shift : shift + n_ngrams] for shift in range(n)]
    ).view(np.int64)


def _compute_word_log_probs(texts: DataFrame) -> np.ndarray:
    """Return smoothed unigram log probabilities for the corpus, with words hashed into a fixed number of slots."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_WORD_SLOTS, np.int64)
        for chunk in pieces(batches, "text"):
            counts += np.bincount(
                _word_slots(_tokenize(chunk["text"]).hashes), minlength=_WORD_SLOTS
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(texts.select("text"), count_words, "slot long, n long")
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    smoothed = np.ones(_WORD_SLOTS)
    smoothed[totals["slot"].to_numpy()] += totals["n"].to_numpy()
    return np.log(smoothed / smoothed.sum())


def _with_seeds(items: DataFrame, log_probs: np.ndarray, rules: LeakRules) -> DataFrame:
    """Deduplicate the items and compute their ``item_words``, ``is_shared`` mask, ``seeds`` and ``is_generic`` flag."""

    def tokenize_items(texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        item_words = np.split(words.hashes.view(np.int64), words.offsets[1:-1])
        return item_words, [
            np.union1d(
                _hash_ngrams(item, rules.seed_words),
                _hash_ngrams(item, rules.sure_words),
            )
            for item in item_words
        ]

    def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            results = [
                _select_item_seeds(
                    words.values.to_numpy(), dict(shared_counts or ()), log_probs, rules
                )
                for words, shared_counts in zip(
                    batch["item_words"], batch["holders"].to_pylist()
                )
            ]
            yield *batch.select(keys).columns, *map(list, zip(*results))

    keys = ["item_no", "item_id", "item_words"]
    texts = items.select("item_id", null_to_empty("text").alias("text")).distinct()
    tokenized = map_column(
        texts, "text", tokenize_items, "item_words array<long>, ngrams array<long>"
    )
    indexed_items = materialize(
        tokenized.withColumn("item_no", F.monotonically_increasing_id())
    )
    item_ngrams = indexed_items.select(
        "item_no", F.xxhash64("item_words").alias("wording"), "ngrams"
    )
    item_ngrams = item_ngrams.select(
        "item_no", "wording", F.explode("ngrams").alias("ngram")
    )
    counts = item_ngrams.groupBy("ngram").agg(F.count_distinct("wording").alias("n"))
    shared = join_lookup(
        item_ngrams,
        counts.filter(F.col("n") > rules.max_sharing_items),
        ["ngram"],
        split_by=["item_no"],
    )
    shared_by_item = shared.groupBy("item_no").agg(
        F.map_from_entries(F.collect_list(F.struct("ngram", "n"))).alias("holders")
    )
    schema = build_output_schema(
        indexed_items,
        keys,
        "is_shared array<boolean>, seeds array<long>, is_generic boolean",
    )
    return map_batches(
        indexed_items.select(keys).join(shared_by_item, "item_no", "left"),
        select_seeds,
        schema,
    )


def _select_item_seeds(
    words: np.ndarray,
    shared_counts: dict[int, int],
    log_probs: np.ndarray,
    rules: LeakRules,
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return one item's shared-word mask, its seeds, and whether it is generic (must match in full).

    ``shared_counts`` maps each of the item's widely shared n-grams to the number of distinct items containing it.
    """
    is_shared = np.zeros(len(words), bool)
    word_log_probs = log_probs[_word_slots(words)]
    if len(words) < rules.seed_words:
        is_searchable = (
            len(words) and np.exp(word_log_probs.sum()) <= rules.max_short_chance
        )
        return (
            is_shared,
            _hash_ngrams(words, len(words)) if is_searchable else words[:0],
            True,
        )

    for start, run_hash in enumerate(_hash_ngrams(words, rules.sure_words).tolist()):
        is_shared[start : start + rules.sure_words] |= run_hash in shared_counts
    ngrams = _hash_ngrams(words, rules.seed_words)
    item_counts = np.array([shared_counts.get(ngram, 0) for ngram in ngrams.tolist()])
    ngram_log_probs = sliding_window_view(word_log_probs, rules.seed_words).sum(axis=1)
    if item_counts.all() or (is_shared.any() and (~is_shared).sum() < rules.sure_words):
        return (
            np.zeros_like(is_shared),
            ngrams[np.lexsort((ngram_log_probs, item_counts))[:1]],
            True,
        )

    ngram_log_probs[item_counts > 0] = np.inf
    is_seed = np.exp(ngram_log_probs) <= rules.max_seed_chance
    window_size = np.clip(
        rules.sure_words - rules.seed_words + 1, 1, len(ngram_log_probs)
    )
    rarest_offsets = sliding_window_view(ngram_log_probs, window_size).argmin(axis=1)
    is_seed[np.arange(len(rarest_offsets)) + rarest_offsets] = True
    return is_shared, np.unique(ngrams[is_seed & (item_counts == 0)]), False


def _extract_candidate_passages(
    texts: DataFrame, seed_filter: _SeedBloomFilter, seed_lengths: Sequence[int]
) -> DataFrame:
    """Extract the passages around Bloom filter hits.

    Hits in the same radius-wide bucket share a passage, which is at most three times the radius in length.
    """
    keys = ["doc_id", "fingerprint"]

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenized = (
            (chunk, _tokenize(chunk["text"])) for chunk in pieces(batches, "text")
        )
        for chunk, words, length in (
            (*pair, length) for pair in tokenized for length in seed_lengths
        ):
            row_indices, starts, ngrams = words.ngrams(length)
            hits_by_bucket: dict[tuple[int, int, int], list[int]] = {}
            for hit, radius in zip(*seed_filter.find(ngrams)):
                row = row_indices[hit]
                hits_by_bucket.setdefault(
                    (row, radius, (starts[hit] - words.offsets[row]) // radius), []
                ).append(hit)
            records = []
            for (row, radius, _), hits in hits_by_bucket.items():
                start = max(starts[hits[0]] - radius, words.offsets[row])
                end = min(starts[hits[-1]] + radius, words.offsets[row + 1])
                seeds = np.unique(ngrams[hits]).view(np.int64)
                records.append(
                    (
                        row,
                        seeds,
                        words.hashes[start:end].view(np.int64),
                        *words.spans(row, start, end),
                    )
                )
            if records:
                rows, *columns = map(list, zip(*records))
                yield *chunk.select(keys).take(rows).columns, *columns

    added_fields = (
        "seeds array<long>, words array<long>, starts array<long>, ends array<long>"
    )
    passages = map_batches(
        texts, extract_passages, build_output_schema(texts, keys, added_fields)
    )
    return passages.withColumn("passage_no", F.monotonically_increasing_id())


def _align_pairs(pairs: DataFrame) -> DataFrame:
    keys = ["doc_id", "fingerprint", "item_id", "is_generic"]
    array_cols = ["item_words", "is_shared", "words", "starts", "ends"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            results = np.zeros((4, batch.num_rows), np.int64)
            for row, arrays in enumerate(zip(*batch.select(array_cols).columns)):
                item, is_shared, passage, starts, ends = (
                    array.values.to_numpy(False) for array in arrays
                )
                (score, start, end), length = (
                    smith_waterman(item, passage, is_shared),
                    (~is_shared).sum(),
                )
                results[:, row] = (
                    (length, score, starts[start], ends[end - 1])
                    if score
                    else (length, 0, 0, 0)
                )
            yield *batch.select(keys).columns, *results

    added_fields = "length long, score long, span_start long, span_end long"
    return map_batches(
        pairs.select(*keys, *array_cols),
        align,
        build_output_schema(pairs, keys, added_fields),
    )
