"""Language identification that combines a character trigram model with the declared language and a host prior."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.llm.batches import Columns, map_batches, map_column, pieces
from plantseries.llm.corpus import (
    select_fingerprinted_texts,
    null_to_empty,
    exclude_documents,
)
from plantseries.llm.expressions import array_literal
from plantseries.llm.priors import softmax, with_group_priors
from plantseries.llm.words import LETTERS, to_code_points, normalize_characters
from plantseries.storage.scratch import materialize_with_metrics

UNDETERMINED = "und"
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Trigrams that are not centred on a letter go to an extra bucket with zero weight.
_IGNORED_BUCKET = _BUCKETS
# Each letter appears in three trigrams, so summing them overcounts the log-likelihood by a factor of three.
_OVERLAP = 3
_MAX_DECLARATION_RELIABILITY = 0.99


def language_code(tag: Column | str) -> Column:
    """Extract the lowercased primary language subtag from a tag such as ``en-GB``; empty if there is none."""
    return F.lower(F.regexp_extract(null_to_empty(tag), r"^\s*([A-Za-z]+)", 1))


def declared_language(html: Column | str) -> Column:
    """Extract the ``lang`` attribute of a page's ``html`` element; empty if there is none."""
    return F.regexp_extract(
        null_to_empty(html), r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""", 1
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log-likelihood ratios of hashed character trigrams against a uniform noise model."""

    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, label: Column | str = "lang", max_languages: int = 256
    ) -> LanguageProfiles:
        """Fit the profiles from the trigram counts of all documents that have a ``label``.

        The model uses 256 KiB per language. Raises ``ValueError`` if there are more than ``max_languages`` distinct
        labels. If no document is labelled, the model has a single uniform profile named ``und``.
        """
        labelled = docs.select(
            language_code(label).alias("label"), null_to_empty("text").alias("text")
        ).filter("label != ''")
        languages = sorted(
            row.label
            for row in labelled.select("label").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"The documents have more than {max_languages} language labels."
            )
        label_to_id = {
            language: label_id for label_id, language in enumerate(languages)
        }

        def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counts: dict[int, np.ndarray] = defaultdict(
                lambda: np.zeros(_BUCKETS, np.int64)
            )
            for chunk in pieces(batches, "text"):
                buckets, offsets = _hash_trigrams(chunk["text"])
                text_labels = np.array(
                    [label_to_id[name] for name in chunk["label"].to_pylist()], np.int32
                )
                trigram_labels = np.repeat(text_labels, np.diff(offsets))
                for label_id in np.unique(text_labels):
                    counts[label_id] += np.bincount(
                        buckets[trigram_labels == label_id], minlength=_BUCKETS
                    )[:_BUCKETS]
            for label_id, bucket_counts in counts.items():
                yield label_id * _BUCKETS + np.flatnonzero(
                    bucket_counts
                ), bucket_counts[bucket_counts > 0]

        totals = (
            map_batches(labelled, count_trigrams, "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        smoothed = np.full((max(len(languages), 1), _BUCKETS), 0.1)
        smoothed.ravel()[totals["cell"].to_numpy()] += totals["n"].to_numpy()
        weights = np.log(smoothed / smoothed.mean(axis=1, keepdims=True)).round(5)
        return cls(
            tuple(languages) or (UNDETERMINED,),
            np.pad(weights, [(0, 0), (0, 1)]).astype(np.float32),
        )

    def weigh(self, texts: pa.Array) -> Columns:
        """Return each text's letter count and its per-language log-likelihood ratios against the noise model."""
        buckets, offsets = _hash_trigrams(texts)
        scores = [
            np.add.reduceat(row.take(buckets), offsets[:-1], dtype=np.float64)
            for row in self.weights
        ]
        n_letters = np.add.reduceat(
            buckets != _IGNORED_BUCKET, offsets[:-1], dtype=np.int64
        )
        return n_letters, list(np.column_stack(scores) / _OVERLAP)


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    host: Column | str,
    declared: Column | str,
    accepted: Sequence[str] | None = None,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Return each row's most likely ``language``, its posterior probability as ``confidence``, and a ``kept`` flag.

    The posterior is proportional to the product of three factors:

    - the likelihood of the text, which alone determines ``text_language``;
    - the likelihood of the ``declared`` language. The reliability of declarations is estimated from their agreement
      with the texts across the dataset. Missing declarations and unknown languages are ignored;
    - a prior from the other texts on the same ``host``, smoothed towards the prior for its top-level domain, such as
      ``de``, which is in turn smoothed towards the global prior.

    The text likelihood therefore dominates for long texts, while short texts rely more on the other factors. A row is
    ``kept`` if its confidence is at least ``min_confidence`` and its language is in ``accepted`` (by default, any).

    A text that has no letters (including null and empty texts), or that fits the noise model better than any profile,
    is labelled ``und`` with confidence 0 and is not kept. Ties are broken alphabetically. Rows without a host form one
    group. Each input row produces exactly one output row, regardless of its id, length or other columns.
    """
    languages = array_literal(profiles.languages, "string")
    n_languages = len(profiles.languages)
    texts = select_fingerprinted_texts(
        docs,
        suffix=F.regexp_extract(
            F.lower(null_to_empty(host)), r"\.([a-z][a-z0-9-]*)\.?(:\d*)?$", 1
        ),
        host=F.lower(null_to_empty(host)),
        declared=(F.array_position(languages, language_code(declared)) - 1).cast("int"),
    )
    scored = map_column(
        texts, "text", profiles.weigh, "n_letters long, evidence array<double>"
    )
    is_identifiable = (F.col("n_letters") > 0) & (F.array_max("evidence") >= 0)
    agreement = F.when(is_identifiable, F.get("shares", F.col("declared")))
    scored = scored.withColumn("shares", softmax(F.col("evidence")))
    scored, metrics = materialize_with_metrics(
        scored, agreeing=F.sum(agreement), declaring=F.count(agreement)
    )
    reliability = min(
        ((metrics["agreeing"] or 0) + 1) / (metrics["declaring"] + 2),
        _MAX_DECLARATION_RELIABILITY,
    )
    declared_boost = max(
        math.log(reliability / (1 - reliability) * max(n_languages - 1, 1)), 0.0
    )

    def predict_language(scores_col: str) -> Column:
        top_language = F.element_at(
            languages, F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        )
        return F.when(is_identifiable, top_language).otherwise(UNDETERMINED)

    log_likelihoods = F.transform(
        "evidence",
        lambda score, index: score
        + F.when(index == F.col("declared"), declared_boost).otherwise(0.0),
    )
    with_posterior = with_group_priors(
        scored, ["suffix", "host"], n_languages, ["doc_id", "fingerprint"]
    ).withColumn(
        "posterior",
        softmax(
            F.zip_with(
                log_likelihoods, "host_prior", lambda score, prior: score + F.log(prior)
            )
        ),
    )
    predictions = with_posterior.select(
        "doc_id",
        "fingerprint",
        predict_language("posterior").alias("language"),
        F.when(is_identifiable, F.array_max("posterior"))
        .otherwise(0.0)
        .alias("confidence"),
        predict_language("evidence").alias("text_language"),
    )
    is_confident = (F.col("confidence") > 0) & (F.col("confidence") >= min_confidence)
    is_accepted = F.col("language").isin(
        *(profiles.languages if accepted is None else accepted)
    )
    return predictions.withColumn("kept", is_confident & is_accepted)


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    host: Column | str,
    declared: Column | str,
    accepted: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows that ``identify_languages`` marks as ``kept``, preserving all columns."""
    return exclude_documents(
        docs,
        identify_languages(docs, profiles, host, declared, accepted).filter("not kept"),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram hash buckets and each text's start offset into them.

    One trigram is centred on each character, and one on the space that follows each text.
    """
    code_points, offsets = to_code_points(texts.to_pylist())
    letters = np.append(normalize_characters(code_points, LETTERS), np.uint32(0))
    hashes = np.zeros(len(letters) - 2, np.uint32)
    for shift in range(3):
        hashes += letters[shift : shift + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    buckets = np.where(
        letters[1:-1] != 0,
        hashes >> np.uint32(32 - _BUCKET_BITS),
        np.uint32(_IGNORED_BUCKET),
    )
    return buckets.astype(np.int64), offsets
