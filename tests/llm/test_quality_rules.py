import math
import random
import re
from collections import Counter

import pytest
import xxhash

from plantseries.llm import queries, statements
from plantseries.llm.quality_rules import (
    LikelihoodRatioModel,
    QualityThresholds,
    evaluate_quality,
    filter_by_quality,
)
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    assert_native_plan,
    collect_by_id,
    documents,
    prose,
    run_sql,
    stored,
    with_conflicting_columns,
)

NEUTRAL_MODEL = LikelihoodRatioModel((0.0, 0.0, 0.0))


def brute_force_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0d]", line)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_query_matches_reference_sql_and_quality_labels(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir)
    assert_native_plan(result)
    table = result.toArrow()
    assert_same_rows(
        table.drop_columns(["kept", "log_ratio"]),
        run_sql(statements.REPETITION_COUNTS, data_dir),
    )
    rows = {row["doc_id"]: row for row in table.to_pylist() if not row["base_failed"]}
    labels = [
        label
        for label in stored(data_dir, "labels")
        if label["doc_id"] in rows and label["quality"] is not None
    ]
    assert sum(
        rows[label["doc_id"]]["kept"] == label["quality"] for label in labels
    ) >= 0.99 * len(labels)


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "b ",
        "a ",
        "b\n",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\xa0",
        "😀",
        "#",
        "<|>",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        prose(1, 60_000) + " " + prose(1, 20_000),
    ]
    result = collect_by_id(
        evaluate_quality(documents(spark, enumerate(texts)), NEUTRAL_MODEL)
    )
    assert [tuple(result[doc_id])[1:7] for doc_id in range(len(texts))] == [
        brute_force_quality_metrics(text) for text in texts
    ]


def hash_ngrams(text, n_buckets):
    def signed_hash(word):
        return int.from_bytes(xxhash.xxh64_digest(word.encode(), seed=42), signed=True)

    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    for word, next_word in zip(words, [*words[1:], ""]):
        hashes = (
            signed_hash(word),
            signed_hash(word) ^ signed_hash(next_word) >> 20,
            signed_hash(word[-2:]),
        )
        yield from (
            (feature_type, value % n_buckets)
            for feature_type, value in enumerate(hashes)
        )


def test_log_ratios_match_brute_force(spark):
    trusted = [prose(seed) for seed in range(10)]
    raw = (
        trusted
        + [prose(seed, 5 * seed, "bb") for seed in range(20)]
        + [None, "a", "a\t😀\n\nb ", prose(1).upper()]
    )
    trusted_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in hash_ngrams(text, 97))
        for texts in (trusted, raw)
    )
    scale = trusted_counts.total() / raw_counts.total()
    expected = []
    for text in raw:
        log_ratios = [
            math.log((trusted_counts[ngram] + 5) / (raw_counts[ngram] * scale + 5))
            for ngram in hash_ngrams(text, 97)
        ]
        expected.append(sum(log_ratios) / max(len(log_ratios), 1))

    docs = documents(spark, enumerate(raw))
    result = collect_by_id(
        evaluate_quality(
            docs,
            LikelihoodRatioModel.fit(
                documents(spark, enumerate(trusted)), docs, buckets=97
            ),
        )
    )
    assert [result[doc_id].log_ratio for doc_id in range(len(raw))] == pytest.approx(
        expected, abs=1e-5
    )


def test_unseen_corrupted_text_is_rejected_and_score_is_length_normalised(spark):
    # Deliberately corrupt the text with uppercase letters and exclamation marks.
    def make_corrupted_text(seed):
        return prose(seed).upper().replace(" ", "!! ")

    clean_rows = [(seed, prose(seed)) for seed in range(60)]
    raw_rows = clean_rows + [
        (seed, make_corrupted_text(seed)) for seed in range(60, 90)
    ]
    model = LikelihoodRatioModel.fit(
        documents(spark, clean_rows[:30]), documents(spark, raw_rows), buckets=512
    )
    held_out = [
        prose(100),
        make_corrupted_text(101),
        prose(102, 12_000),
        "ka " * 99 + "ka",
        "ka " * 999 + "ka",
    ]
    result = collect_by_id(
        evaluate_quality(documents(spark, enumerate(held_out)), model)
    )
    assert [result[doc_id].kept for doc_id in range(5)] == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert not result[1].base_failed
    assert result[3].log_ratio == pytest.approx(result[4].log_ratio, abs=0.02)


def test_thresholds_are_inclusive(spark):
    text_at_repetition_limit = (
        "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    )
    docs = documents(
        spark,
        enumerate(
            ["0 1 2 3 4 5 6 7 8 9", "0 1 2 3 4 5 6 7 8", text_at_repetition_limit]
        ),
    )
    result = collect_by_id(
        evaluate_quality(docs, NEUTRAL_MODEL, QualityThresholds(min_log_ratio=0.0))
    )
    assert [result[doc_id].kept for doc_id in range(3)] == [True, False, True]


def test_filter_returns_passing_edge_case_rows_unchanged(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(1, prose(1)), (1, prose(1)), (None, prose(2)), (1, None), (2, "")]
        )
    )
    filtered = filter_by_quality(docs, LikelihoodRatioModel.fit(docs, docs, buckets=64))
    assert filtered.columns == docs.columns
    assert filtered.collect() == docs.collect()[:3]


def test_fit_on_empty_table_returns_neutral_model(spark):
    empty_df = documents(spark, [])
    non_empty_df = documents(spark, [(1, prose(1))])
    assert (
        LikelihoodRatioModel.fit(empty_df, non_empty_df, buckets=1)
        == LikelihoodRatioModel.fit(non_empty_df, empty_df, buckets=1)
        == NEUTRAL_MODEL
    )
    assert evaluate_quality(empty_df, NEUTRAL_MODEL).count() == 0
