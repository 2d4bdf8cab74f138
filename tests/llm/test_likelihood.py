import math
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantseries.llm import queries, statements
from plantseries.llm.lattice import Lattice, PieceVocabulary
from plantseries.llm.likelihood import score_documents, word_keys
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    collect_by_id,
    documents,
    prose,
    run_sql,
    with_conflicting_columns,
)

VOCABULARY = PieceVocabulary(
    {
        b" ": 3,
        b" k": 2,
        b"ka": 5,
        b"a": 4,
        b"k": 1,
        b" ka": 6,
        b"lo": 5,
        b"kalo": 2,
        b"mi": 0.5,
    }
)
PIECE_PROBABILITIES = dict(zip(VOCABULARY.pieces, VOCABULARY.probabilities))


def iter_segmentations(data: bytes):
    if not data:
        yield []
    for end in range(1, min(len(data), 4) + 1):
        if data[:end] in PIECE_PROBABILITIES:
            yield from ([data[:end], *rest] for rest in iter_segmentations(data[end:]))


def chance_of(pieces):
    return math.prod(PIECE_PROBABILITIES[piece] for piece in pieces)


def compute_marginal_probability(word: str):
    return sum(map(chance_of, iter_segmentations(f" {word}".encode())))


def test_lattice_sums_over_all_segmentations():
    word_counts = {"kalo": 3, "k": 1, "kakalomi": 2, "é😀": 1, "▁": 5}
    lattice = Lattice(list(word_counts), VOCABULARY, np.log(VOCABULARY.probabilities))
    assert np.exp(lattice.log_likelihoods()) == pytest.approx(
        [compute_marginal_probability(word) for word in word_counts], rel=1e-9, abs=0
    )

    expected = Counter()
    for word, count in word_counts.items():
        for pieces in iter_segmentations(f" {word}".encode()):
            for piece in pieces:
                expected[piece] += (
                    count * chance_of(pieces) / compute_marginal_probability(word)
                )
    counts = lattice.expected_counts(np.array(list(word_counts.values())))
    assert counts[:-1] == pytest.approx(
        [expected[piece] for piece in VOCABULARY.pieces]
    )


@pytest.mark.parametrize(
    ("scores", "odds"),
    [((-0.5, -2.5), math.e**2), ((-1, -2), 2)],
    ids=["unigram", "ranked"],
)
def test_converts_sentencepiece_scores_to_probabilities(tmp_path, scores, odds):
    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        fields = bytes(
            [
                0x0A,
                len(piece.encode()),
                *piece.encode(),
                0x15,
                *struct.pack("<f", score),
                0x18,
                piece_type,
            ]
        )
        return bytes([0x0A, len(fields)]) + fields

    # A synthetic model in SentencePiece's protobuf format: the unknown piece and two normal pieces.
    (tmp_path / "tiny.model").write_bytes(
        encode_piece("<unk>", 0, 2)
        + encode_piece("▁ka", scores[0], 1)
        + encode_piece("lo", scores[1], 1)
    )
    vocabulary = PieceVocabulary.from_sentencepiece(str(tmp_path / "tiny.model"))
    piece_probs = dict(zip(vocabulary.pieces, vocabulary.probabilities))
    assert (
        piece_probs[b" ka"] / piece_probs[b"lo"],
        vocabulary.probabilities.sum(),
    ) == pytest.approx((odds, 1))


def test_very_long_word_does_not_underflow():
    (log_likelihood,) = Lattice(
        ["z" * 20_000], VOCABULARY, np.log(VOCABULARY.probabilities)
    ).log_likelihoods()
    assert log_likelihood == pytest.approx(
        math.log(PIECE_PROBABILITIES[b" "])
        + 20_000 * math.log(PIECE_PROBABILITIES[b"z"])
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 16])
def test_lattice_results_are_independent_of_block_size(block_bytes):
    words = ["".join(prose(length, 60).split())[:length] for length in range(1, 70)] + [
        "kalo" * 40,
        "é😀" * 9,
    ]
    log_probs = np.log(VOCABULARY.probabilities)
    counts = np.arange(1, len(words) + 1)
    single_block, multi_block = (
        Lattice(words, VOCABULARY, log_probs, size) for size in (1000, block_bytes)
    )
    assert multi_block.log_likelihoods() == pytest.approx(
        single_block.log_likelihoods(), rel=1e-12
    )
    assert multi_block.expected_counts(counts) == pytest.approx(
        single_block.expected_counts(counts), rel=1e-9
    )


def test_million_byte_word_is_scored_and_counted_without_truncation():
    lattice = Lattice(
        ["z" + "kalo" * 250_000], VOCABULARY, np.log(VOCABULARY.probabilities)
    )
    log_prob_per_repeat = math.log(sum(map(chance_of, iter_segmentations(b"kalo"))))
    assert lattice.log_likelihoods() == pytest.approx(
        [math.log(compute_marginal_probability("z")) + 250_000 * log_prob_per_repeat],
        rel=1e-9,
    )
    total_bytes = lattice.expected_counts(np.ones(1))[:-1] @ [
        len(piece) for piece in VOCABULARY.pieces
    ]
    assert total_bytes == pytest.approx(1_000_002)


def test_query_baseline_matches_reference_sql(spark, data_dir):
    result = queries.document_likelihoods(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns(["score", "perplexity"]),
        run_sql(statements.WORD_UNIGRAM_SCORES, data_dir),
    )
    assert np.isfinite(result["score"]).all() and max(result["score"].to_pylist()) < 0


@pytest.mark.parametrize("frequent_words", [0, 2, 1000])
def test_edge_case_scores_match_brute_force_for_any_frequent_word_limit(
    spark, frequent_words
):
    rows = [
        (1, "KAlo ka\tÉ"),
        (1, "KAlo ka\tÉ"),
        (None, "ka\xa0lo"),
        (2, None),
        (3, ""),
        (4, "ka lo " * 100_000),
    ]
    rows += [
        (5, f"{'z' * 70} {'z' * 70} {'z' * 69}y {'z' * 65}"),
        (7, f" ka new é\n{'z' * 70} {'z' * 71}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored = score_documents(
        docs,
        VOCABULARY,
        F.col("doc_id") == 7,
        adaptations=0,
        frequent_words=frequent_words,
    )
    result = scored.collect()
    assert len(result) == len(rows)

    tokens = {
        doc_id: [*re.findall(r"[^ \t\n]+", (text or "").replace("KA", "ka")), None]
        for doc_id, text in rows
    }
    train_counts = Counter(token for doc_id, _ in rows[:-1] for token in tokens[doc_id])
    for row in result:
        term_counts = Counter(tokens[row.doc_id])
        base_score = sum(
            n
            * math.log10(
                (train_counts[token] + 1)
                / (train_counts.total() + len(train_counts) + 1)
            )
            for token, n in term_counts.items()
        )
        score = sum(
            n * math.log10(compute_marginal_probability(token) if token else 1e-3)
            for token, n in term_counts.items()
        )
        n_known = sum(n for token, n in term_counts.items() if train_counts[token])
        assert row[1:5] == (
            row.doc_id == 7,
            term_counts.total(),
            n_known,
            train_counts.total(),
        )
        assert (row.base_score, row.score) == pytest.approx((base_score, score))


def test_word_keys_are_distinct_and_bounded_in_length():
    words = ["ka", "z" * 65, "z" * 66, "é" * 33, "z" * 1_000_000, "z" * 999_999 + "y"]
    keys = word_keys(pa.array(["skipped", *words, *words]).slice(1)).to_pylist()
    assert keys[:2] == words[:2] and keys[: len(words)] == keys[len(words) :]
    assert (len(set(keys)), max(len(key.encode()) for key in keys)) == (len(words), 65)


def test_adaptation_favours_in_domain_held_out_text(spark):
    docs = documents(
        spark,
        [*((seed, prose(seed)) for seed in range(40)), (40, prose(40, language="bb"))],
    )
    before, after = (
        collect_by_id(score_documents(docs, VOCABULARY, F.col("doc_id") >= 39, steps))
        for steps in (0, 1)
    )
    assert after[39].score > before[39].score
    assert after[39].perplexity < after[40].perplexity


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_documents(documents(spark, []), VOCABULARY, F.lit(False)).count() == 0
    (row,) = score_documents(
        documents(spark, [(1, "ka")]), VOCABULARY, F.lit(True)
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0)
    assert row.score == pytest.approx(
        math.log10(compute_marginal_probability("ka") * 1e-3)
    )
