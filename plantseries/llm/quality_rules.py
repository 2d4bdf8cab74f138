"""Quality rules based on repetition counts and a hashed n-gram likelihood ratio, using only native Spark expressions.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023), with a
fixed threshold on the length-normalized score in place of resampling.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.llm.corpus import null_to_empty
from plantseries.llm.expressions import array_literal, let

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
_NGRAMS_PER_WORD = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. ``min_log_ratio`` is in nats per n-gram; 0 means both models fit equally well."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.3


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """The log ratio of each hash bucket's probability in trusted text to its probability in the raw corpus."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        trusted_docs: DataFrame,
        raw_docs: DataFrame,
        buckets: int = 8192,
        smoothing: float = 5.0,
    ) -> LikelihoodRatioModel:
        """Fit the model from n-gram counts over the ``text`` column of both DataFrames.

        Each word yields three features: the unigram, the bigram it starts, and its two-character suffix, which
        captures inflection, case and punctuation. Each feature type has ``buckets`` buckets, which bounds the model
        size. Raw counts are scaled to the trusted total before ``smoothing`` is added to both, so a bucket with
        few observations has a ratio near 1. If either DataFrame has no words, all ratios are 1.
        """
        tokenized_dfs = [
            docs.select(
                F.lit(is_trusted).alias("is_trusted"),
                F.explode(F.array(_tokenize(null_to_empty("text")))).alias("words"),
            )
            for docs, is_trusted in ((trusted_docs, True), (raw_docs, False))
        ]
        exploded_words = (
            tokenized_dfs[0]
            .union(tokenized_dfs[1])
            .select("*", F.posexplode("words").alias("place", "word"))
        )
        next_word = F.coalesce(F.get("words", F.col("place") + 1), F.lit(""))
        bucket_exprs = _ngram_buckets(
            F.col("word"), F.xxhash64("word"), F.xxhash64(next_word), buckets
        )
        counts = (
            exploded_words.select(
                "is_trusted", F.explode(F.array(*bucket_exprs)).alias("bucket")
            )
            .groupBy("bucket")
            .agg(
                F.count_if("is_trusted").alias("trusted"),
                F.count_if(~F.col("is_trusted")).alias("raw"),
            )
            .collect()
        )
        log_ratios = [0.0] * (_NGRAMS_PER_WORD * buckets)
        if raw_total := sum(row.raw for row in counts):
            scale = sum(row.trusted for row in counts) / raw_total
            for row in counts:
                log_ratios[row.bucket] = round(
                    math.log((row.trusted + smoothing) / (row.raw * scale + smoothing)),
                    5,
                )
        return cls(tuple(log_ratios))


def evaluate_quality(
    docs: DataFrame,
    model: LikelihoodRatioModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and flags for every document without a shuffle. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of characters in the set ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a 5-gram that occurs more than once;
    - ``base_failed``: whether there are too few words or too many repeated words;
    - ``log_ratio``: the mean log-likelihood ratio over the text's n-grams;
    - ``kept``: whether ``base_failed`` is false and ``log_ratio`` meets the threshold.

    A null or empty text scores zero on every metric and fails. Thresholds are inclusive. Each input row produces
    one output row, regardless of its id, length or other columns.
    """
    return _with_quality_metrics(docs, F.col("doc_id"), model, thresholds)


def filter_by_quality(
    docs: DataFrame,
    model: LikelihoodRatioModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, preserving all columns."""
    return (
        _with_quality_metrics(docs, F.struct("*").alias("row"), model, thresholds)
        .filter("kept")
        .select("row.*")
    )


def _with_quality_metrics(
    docs: DataFrame,
    passthrough_col: Column,
    model: LikelihoodRatioModel,
    thresholds: QualityThresholds,
) -> DataFrame:
    text = null_to_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))

    def build_metrics_struct(words: Column, hashes: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                lines, lambda values: F.size(values) - F.size(F.array_distinct(values))
            ),
            "n_repeat_words": _count_repeated_words(hashes),
        }
        count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        return F.struct(
            *count_cols, _mean_log_ratio(words, hashes, model).alias("log_ratio")
        )

    def compute_metrics(words: Column) -> Column:
        return let(
            _hash_words(words), lambda hashes: build_metrics_struct(words, hashes)
        )

    # The generator blocks predicate pushdown, so a later filter on ``kept`` does not recompute the metrics.
    metrics = docs.select(
        passthrough_col, F.inline(F.array(let(_tokenize(text), compute_metrics)))
    )
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    base_failed = (F.col("n_words") < thresholds.min_words) | is_repetitive
    passes_checks = ~base_failed & (F.col("log_ratio") >= thresholds.min_log_ratio)
    return metrics.select(
        *metrics.columns[:-1],
        base_failed.alias("base_failed"),
        passes_checks.alias("kept"),
        "log_ratio",
    )


def _tokenize(text: Column) -> Column:
    # Splitting on a single literal character is much faster than splitting on a regex.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _hash_words(words: Column) -> Column:
    """Return a 64-bit hash of each word, followed by an end-of-text sentinel hash."""
    return F.transform(
        F.concat(words, F.array(F.lit(""))), lambda word: F.xxhash64(word)
    )


def _ngram_buckets(
    word: Column, word_hash: Column, next_hash: Column, buckets: int
) -> list[Column]:
    hashes = (
        word_hash,
        word_hash.bitwiseXOR(F.shiftright(next_hash, 20)),
        F.xxhash64(F.substring(word, -2, 2)),
    )
    return [
        F.pmod(value, F.lit(buckets)) + feature_type * buckets
        for feature_type, value in enumerate(hashes)
    ]


def _mean_log_ratio(
    words: Column, hashes: Column, model: LikelihoodRatioModel
) -> Column:
    log_ratios = array_literal(model.log_ratios, "double")
    buckets = len(model.log_ratios) // _NGRAMS_PER_WORD

    def score_word(word: Column, index: Column) -> Column:
        first, *rest = (
            log_ratios[bucket]
            for bucket in _ngram_buckets(
                word, hashes[index], hashes[index + 1], buckets
            )
        )
        return sum(rest, first)

    total = F.aggregate(
        F.transform(words, score_word), F.lit(0.0), lambda acc, x: acc + x
    )
    return total / (
        _NGRAMS_PER_WORD * F.greatest(F.size(words), F.lit(1)).cast("double")
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by repeated windows, sorting the window hashes to find duplicates in O(n log n) time."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_windows, index - 1)
            next_entry = F.get(sorted_windows, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_windows(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeats,
            let(
                let(F.sort_array(indexed_windows), find_repeated_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    def hash_window(start: Column) -> Column:
        shifted_hashes = [
            F.shiftleft(hashes[start + offset], offset)
            for offset in range(1, _WINDOW_WORDS)
        ]
        return reduce(lambda acc, x: acc.bitwiseXOR(x), shifted_hashes, hashes[start])

    last_start = F.size(hashes) - 1 - _WINDOW_WORDS
    return F.when(
        last_start > 0,
        let(
            F.transform(F.sequence(F.lit(0), last_start), hash_window),
            count_from_windows,
        ),
    ).otherwise(0)
