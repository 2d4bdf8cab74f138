"""A document quality classifier that combines a text score with priors for the document's host and path."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.llm.batches import map_column, counts_to_parent_indices
from plantseries.llm.corpus import null_to_empty
from plantseries.llm.priors import softmax, with_group_priors
from plantseries.llm.words import NON_SPACE, HashedWords, to_code_points
from plantseries.storage.scratch import materialize

_WORD_BUCKETS = 256
# The first matching predicate determines a character's class.
_CHAR_CLASS_PREDICATES = (
    str.isupper,
    str.isalpha,
    str.isdigit,
    lambda character: character == "\n",
    str.isspace,
    lambda character: character in ".,;:",
    lambda character: character in "!?",
    lambda character: True,
)
_CHAR_CLASSES = np.array(
    [
        next(
            k for k, predicate in enumerate(_CHAR_CLASS_PREDICATES) if predicate(chr(c))
        )
        for c in range(1 << 16)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on hashed words, character-class bigrams, repetition ratios and text length."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        regularisation: float = 0.05,
    ) -> QualityModel:
        """Train on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

        Samples at most ``max_examples`` documents, taking those with the lowest id hashes. Each uses 1.3 kB during
        fitting. Rows with a null id or any other label are ignored, and an id with both labels is treated as bad.
        If several texts share an id, only one is used. With no examples, the model predicts 0.5 for every text.
        """
        valid_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("label"))
        )
        matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        texts = docs.select("doc_id", null_to_empty("text").alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        featurized = map_column(
            texts,
            "text",
            lambda batch: [list(_extract_features(batch))],
            "features array<float>",
        )
        examples = (
            featurized.groupBy("doc_id", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
        )
        examples = examples.sort_by("doc_id")

        n_features = _extract_features(pa.array([""])).shape[1]
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_features)
        )
        return cls(
            _fit_logistic_regression(
                features.astype(np.float64),
                examples["label"].to_numpy(),
                regularisation,
            )
        )

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds that each text is good."""
        return (_extract_features(texts) * self.weights).sum(axis=1)


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column | str,
    path: Column | str,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return each row's probability of being good as ``quality``, along with a ``kept`` flag.

    ``text_quality`` is the model's probability from the text alone. ``host_quality`` is the expected fraction of good
    documents on the row's ``host``, and ``path_quality`` is the same for its ``path`` on that host. Each is shrunk
    towards its parent level, so a sparse path falls back to its host, and a sparse host to the whole corpus. The
    posterior odds are the text's odds multiplied by the ratio of the path's odds to the corpus's odds.

    A text without words, including a null or empty one, has quality 0 and is not kept. The ``min_quality`` threshold
    is inclusive. Rows with a missing host or path are grouped together at that level. Each input row produces one
    output row, regardless of its id, length or other columns.
    """
    text = null_to_empty("text")
    texts = docs.select(
        "doc_id",
        null_to_empty(host).alias("host"),
        null_to_empty(path).alias("path"),
        text.rlike(r"(?U)\S").alias("has_words"),
        text.alias("text"),
    )
    scored_docs = map_column(
        texts, "text", lambda batch: [model.log_odds(batch)], "log_odds double"
    )
    scored_docs = materialize(
        scored_docs.withColumn("shares", _class_probabilities(F.col("log_odds")))
    )

    def to_log_odds(prior_col: str) -> Column:
        return F.log(F.col(prior_col)[1]) - F.log(F.col(prior_col)[0])

    posterior = _class_probabilities(
        F.col("log_odds") + to_log_odds("path_prior") - to_log_odds("global_prior")
    )[1]
    return with_group_priors(
        scored_docs, ["host", "path"], 2, ["doc_id", "log_odds"]
    ).select(
        "doc_id",
        F.when(F.col("has_words"), posterior).otherwise(0.0).alias("quality"),
        (F.col("has_words") & (posterior >= min_quality)).alias("kept"),
        F.col("shares")[1].alias("text_quality"),
        F.col("host_prior")[1].alias("host_quality"),
        F.col("path_prior")[1].alias("path_quality"),
    )


def _class_probabilities(log_odds: Column) -> Column:
    return softmax(F.array(F.lit(0.0), log_odds))


def _extract_features(batch: pa.Array) -> np.ndarray:
    texts = batch.to_pylist()

    def compute_sqrt_frequencies(
        text_indices: np.ndarray, buckets: np.ndarray, n_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_indices * n_buckets + buckets, minlength=len(texts) * n_buckets
        ).reshape(len(texts), n_buckets)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def compute_repetition_ratios(n: int) -> list[float]:
        text_indices, _, ngrams = words.ngrams(n)
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        sorted_ngrams = (np.sort(ngrams[start:end]) for start, end in pairwise(bounds))
        return [
            np.count_nonzero(hashes[1:] == hashes[:-1]) / max(len(hashes), 1)
            for hashes in sorted_ngrams
        ]

    words = HashedWords(texts, NON_SPACE)
    code_points, offsets = to_code_points(texts)
    char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
    n_classes = len(_CHAR_CLASS_PREDICATES)
    columns = [
        compute_sqrt_frequencies(
            words.owners,
            words.hashes.view(np.int64) & (_WORD_BUCKETS - 1),
            _WORD_BUCKETS,
        ),
        compute_sqrt_frequencies(
            counts_to_parent_indices(np.diff(offsets)),
            char_classes[:-1] * n_classes + char_classes[1:],
            n_classes**2,
        ),
        compute_repetition_ratios(1),
        compute_repetition_ratios(3),
        np.log1p(words.counts) / 10,
        np.ones(len(texts)),
    ]
    return np.column_stack(columns).astype(np.float32)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, regularisation: float
) -> np.ndarray:
    """Fit logistic regression weights using Newton's method with an L2 (ridge) penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (predicted - labels) + regularisation * weights
        scaled = features * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + regularisation * np.eye(len(weights)), gradient
        )
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
