"""Language-model scoring of documents: a subword lattice likelihood and a word unigram baseline.

No piece spans two words, so a document's lattice is the concatenation of its word lattices, and its marginal
probability is the product of theirs. Each distinct word in the corpus is therefore scored once. A bounded number of
the most frequent words are looked up map-side. The rest are joined, which keeps hot keys out of the join.
In both cases long words are keyed by their digest, so the lookup table is also bounded in bytes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from plantseries.llm.batches import (
    BATCH_BYTES,
    Columns,
    to_list_array,
    map_batches,
    map_column,
    counts_to_parent_indices,
    pieces,
)
from plantseries.llm.corpus import null_to_empty
from plantseries.llm.lattice import Lattice, PieceVocabulary
from plantseries.session import repartition_for_parallelism
from plantseries.storage.scratch import materialize

_SUM_COLUMNS = ("known", "log_count", "log_likelihood")
_WORD_CHUNK_SIZE = 2 << 20
_KEY_BYTES = 65


def score_documents(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    held_out: Column,
    adaptations: int = 1,
    prior_strength: float = 10_000.0,
    frequent_words: int = 1 << 18,
) -> DataFrame:
    """Score the full text of every row, training on the rows where ``held_out`` is false or null.

    Text is split on ASCII whitespace, with A to Z lowercased and one end token appended. The output includes:

    - ``n_tokens``: the token count, of which ``n_known`` occur among the ``train_tokens`` training tokens;
    - ``base_score``: the log10 probability under an add-one smoothed unigram model of the training tokens;
    - ``score``: the log10 probability under the subword model, marginalized over all segmentations;
    - ``perplexity``: the per-token perplexity derived from ``score``.

    The set of pieces is fixed. Their probabilities are initialized from the vocabulary and fitted to the training text
    in ``adaptations`` expectation-maximization (EM) iterations, with the vocabulary as a prior of ``prior_strength``
    pseudocounts. With zero iterations, its scores are used unchanged. At most ``frequent_words`` words are sent to
    every task, at under 100 bytes each; this limit does not affect results.

    Null or empty text is scored as just the end token. Every row is counted and scored, regardless of its id, length or
    other columns. With no training rows, all tokens are unknown and the vocabulary's original scores apply.
    """
    is_held_out = F.coalesce(held_out, F.lit(False))
    texts = docs.select(
        "doc_id", is_held_out.alias("held_out"), null_to_empty("text").alias("text")
    )
    n_end_tokens = texts.filter(~F.col("held_out")).count()
    words = materialize(repartition_for_parallelism(_count_words(texts), "word"))
    bands = _frequency_bands(words)
    n_train = n_end_tokens + sum(band.n_train for band in bands)
    n_distinct = bool(n_end_tokens) + sum(band.n_trained_words for band in bands)

    probabilities = vocabulary.probabilities
    for _ in range(adaptations):
        counts = (
            _expected_counts(words, vocabulary, np.log(probabilities))
            + prior_strength * vocabulary.probabilities
        )
        counts[-1] += n_end_tokens
        probabilities = counts / counts.sum()

    word_scores = materialize(_score_words(words, vocabulary, np.log(probabilities)))
    doc_totals = _sum_scores_per_text(
        texts, word_scores, _find_frequent_word_threshold(bands, frequent_words)
    )
    n_tokens = F.col("n_words") + 1
    base_score = (
        F.col("log_count")
        + math.log10(n_end_tokens + 1)
        - n_tokens * math.log10(n_train + n_distinct + 1)
    )
    score = F.col("log_likelihood") + math.log10(probabilities[-1])
    return doc_totals.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + min(n_end_tokens, 1)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def word_keys(words: pa.Array) -> pa.Array:
    """Return each word's join key: the word itself, or its space-prefixed SHA-256 digest if that is shorter.

    Words never contain spaces, so a digest key cannot collide with a word.
    """
    is_long = pc.greater(pc.binary_length(words), _KEY_BYTES)
    digests = [
        f" {hashlib.sha256(word.encode()).hexdigest()}"
        for word in words.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
        if digests
        else words
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each token's text index and dictionary code, along with the dictionary of distinct words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    return (
        counts_to_parent_indices(pc.list_value_length(token_lists).to_numpy())[is_word],
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in pieces(batches, "text", 2 * BATCH_BYTES):
            row_indices, codes, words = _tokenize(chunk["text"])
            is_train = ~chunk["held_out"].to_numpy(zero_copy_only=False)[row_indices]
            yield words, np.bincount(
                codes[is_train], minlength=len(words)
            ), np.bincount(codes, minlength=len(words))

    partial_counts = map_batches(
        texts.drop("doc_id"),
        count_partition_words,
        "word string, n_train long, n_all long",
    )
    return partial_counts.groupBy("word").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")
    )


def _frequency_bands(words: DataFrame) -> list[Row]:
    """Bucket words by the bit length of their count and return per-bucket totals, most frequent first."""
    totals = words.groupBy(F.length(F.bin("n_all")).alias("bits")).agg(
        F.count("*").alias("n_words"),
        F.count_if(F.col("n_train") > 0).alias("n_trained_words"),
        F.sum("n_train").alias("n_train"),
    )
    return sorted(totals.collect(), reverse=True)


def _find_frequent_word_threshold(bands: list[Row], word_budget: int) -> int:
    for band in bands:
        word_budget -= band.n_words
        if word_budget < 0:
            return 1 << band.bits
    return 1


def _expected_counts(
    words: DataFrame, vocabulary: PieceVocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(log_probabilities))
        for chunk in pieces(batches, "word", _WORD_CHUNK_SIZE):
            lattice = Lattice(chunk["word"].to_pylist(), vocabulary, log_probabilities)
            counts += lattice.expected_counts(chunk["n_train"].to_numpy())
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        words.filter("n_train > 0").drop("n_all"), run_e_step, "piece long, n double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["n"].to_numpy(), len(log_probabilities)
    )


def _score_words(
    words: DataFrame, vocabulary: PieceVocabulary, log_probabilities: np.ndarray
) -> DataFrame:
    def score_chunk(chunk: pa.Array) -> Columns:
        lattice = Lattice(chunk.to_pylist(), vocabulary, log_probabilities)
        return word_keys(chunk), lattice.log_likelihoods() / math.log(10)

    scored = map_column(
        words,
        "word",
        score_chunk,
        "key string, log_likelihood double",
        piece_size=_WORD_CHUNK_SIZE,
    )
    baseline_columns = {
        "known": (F.col("n_train") > 0).cast("double"),
        "log_count": F.log10(F.col("n_train") + 1),
    }
    return scored.withColumns(baseline_columns).drop("n_train")


def _sum_scores_per_text(
    texts: DataFrame, word_scores: DataFrame, frequency_threshold: int
) -> DataFrame:
    """Compute ``n_words`` for each text and sum each of ``_SUM_COLUMNS`` over its words."""
    is_frequent = F.col("n_all") >= frequency_threshold
    lookup = (
        word_scores.filter(is_frequent)
        .select("key", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )

    def sum_frequent_scores(chunk: pa.Array) -> Columns:
        row_indices, codes, words = _tokenize(chunk)
        keys = word_keys(words)
        positions = pc.index_in(keys, lookup["key"]).fill_null(-1).to_numpy()[codes]
        is_rare = positions < 0
        rare_keys = to_list_array(
            keys.take(codes[is_rare]),
            np.searchsorted(row_indices[is_rare], np.arange(len(chunk) + 1)),
        )
        matched_rows, positions = row_indices[~is_rare], positions[~is_rare]
        sums = [
            np.bincount(matched_rows, lookup[name].to_numpy()[positions], len(chunk))
            for name in _SUM_COLUMNS
        ]
        return np.bincount(row_indices, minlength=len(chunk)), rare_keys, *sums

    added_schema = "n_words long, rare_words array<string>, " + ", ".join(
        f"{name} double" for name in _SUM_COLUMNS
    )
    partial_sums = map_column(
        texts, "text", sum_frequent_scores, added_schema, piece_size=2 * BATCH_BYTES
    )
    partial_sums = materialize(
        partial_sums.withColumn("row_no", F.monotonically_increasing_id())
    )
    rare_sums = (
        partial_sums.select("row_no", F.explode("rare_words").alias("key"))
        .join(word_scores.filter(~is_frequent), "key")
        .groupBy("row_no")
        .agg(
            F.struct(*[F.sum(name).alias(name) for name in _SUM_COLUMNS]).alias("rest")
        )
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0.0))
        for name in _SUM_COLUMNS
    }
    return partial_sums.join(rare_sums, "row_no", "left").withColumns(totals)
