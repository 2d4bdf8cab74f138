"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Tasks sum the vectors, then the outer products of the centred vectors. The partial sums are merged in a shuffle, so the
driver collects a single covariance matrix whose size depends only on the dimension. Its leading eigenvectors are
computed by contour integration, with one interval of the spectrum per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantseries.llm import feast
from plantseries.llm.batches import (
    Columns,
    to_list_array,
    expand_counts,
    map_batches,
    map_column,
    pieces,
)
from plantseries.storage.scratch import materialize_with_metrics

# A covariance matrix of this dimension takes 512 MiB.
MAX_DIMENSION = 8192


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` (cast to doubles) for non-null vectors whose entries are all finite."""
    vectors = embeddings.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )
    return vectors.filter(
        "forall(embedding, entry -> nvl(abs(entry) < double('inf'), false))"
    )


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``n`` distinct vectors with per-dimension ``sums``.

    The rows of ``components`` are unit eigenvectors of the covariance matrix, sorted by descending ``variances`` and
    signed so that the largest-magnitude entry is positive. ``trace`` is the total variance. ``identity_error`` is the
    maximum absolute difference between the identity and the whitened covariance, measured in a separate pass.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls, embeddings: DataFrame, n_components: int, slice_size: int = 16
    ) -> WhiteningModel:
        """Fit on the distinct valid vectors, so that duplicates cannot bias the components.

        The covariance is normalized by ``n``. Shorter vectors are zero-padded to the longest length. Zero-variance
        directions cannot be whitened, so there may be fewer than ``n_components`` components, and none for an empty
        table or a single vector. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace. Ids and
        other columns are ignored. Each task solves for about ``slice_size`` components.
        """
        if min(n_components, slice_size) < 1:
            raise ValueError(
                "The number of components and the slice size must be positive."
            )
        distinct_vectors = (
            filter_valid_vectors(embeddings).select("embedding").distinct()
        )
        length = F.size("embedding")
        vectors, metrics = materialize_with_metrics(
            distinct_vectors, n=F.count("*"), low=F.min(length), d=F.max(length)
        )
        n, dimension = metrics["n"], metrics["d"] or 0
        if dimension > MAX_DIMENSION:
            raise ValueError(
                f"Vectors may have up to {MAX_DIMENSION} entries, and one has {dimension}."
            )
        if not dimension:
            return cls(n, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        if metrics["low"] < dimension:
            padded = F.concat(
                "embedding", F.array_repeat(F.lit(0.0), dimension - length)
            ).alias("embedding")
            vectors, metrics = materialize_with_metrics(
                vectors.select(padded).distinct(), n=F.count("*")
            )
            n = metrics["n"]

        sums, covariance = _compute_moments(
            vectors, n, lambda chunk: _to_matrix(chunk, dimension)
        )
        variances, components = _compute_leading_eigenpairs(
            vectors.sparkSession, covariance, n_components, slice_size
        )
        model = cls(n, sums, components, variances, covariance.trace())
        if not len(variances):
            return model
        _, whitened_covariance = _compute_moments(vectors, n, model.project)
        return replace(
            model,
            identity_error=float(
                np.abs(whitened_covariance - np.eye(len(variances))).max()
            ),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.trace

    def project(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the whitened coordinates, one row per vector."""
        centred = _to_matrix(vectors, len(self.sums)) - self.sums / max(self.n, 1)
        return centred @ self.components.T / np.sqrt(self.variances)

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Add ``whitened`` coordinates to the output of ``filter_valid_vectors``, without a shuffle.

        Duplicate rows and null ids are preserved. Vectors are zero-padded or truncated to the fitted dimension.
        """

        def whiten(chunk: pa.ListArray) -> Columns:
            return [_matrix_to_list_array(self.project(chunk))]

        return map_column(
            filter_valid_vectors(embeddings),
            "embedding",
            whiten,
            "whitened array<double>",
            keep=True,
        )


def _to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    entries = vectors.flatten().to_numpy()
    if (lengths == dimension).all():
        return entries.reshape(len(vectors), dimension)
    matrix = np.zeros((len(vectors), dimension))
    rows, columns = expand_counts(lengths)
    in_bounds = columns < dimension
    matrix[rows[in_bounds], columns[in_bounds]] = entries[in_bounds]
    return matrix


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _compute_moments(
    vectors: DataFrame, n: int, transform: Callable[[pa.ListArray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sums and covariance of the transformed vectors, centring first to avoid catastrophic cancellation."""
    (sums,) = _sum_over_batches(
        vectors, lambda chunk: transform(chunk).sum(axis=0, keepdims=True)
    )

    def compute_scatter_matrix(chunk: pa.ListArray) -> np.ndarray:
        centred = transform(chunk) - sums / n
        return centred.T @ centred

    return sums, _sum_over_batches(vectors, compute_scatter_matrix) / n


def _sum_over_batches(
    vectors: DataFrame, compute_term: Callable[[pa.ListArray], np.ndarray]
) -> np.ndarray:
    """Sum the matrices from ``compute_term`` over all chunks, first within each task, then by row across tasks."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = sum(
            compute_term(chunk["embedding"]) for chunk in pieces(batches, "embedding")
        )
        if isinstance(total, np.ndarray):
            yield np.arange(len(total)), _matrix_to_list_array(total)

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, entries in zip(batch["row"].to_pylist(), batch["entries"]):
                totals[row] = totals.get(row, 0) + entries.values.to_numpy()
        yield list(totals), list(totals.values())

    schema = "row long, entries array<double>"
    merged = map_batches(
        map_batches(vectors, compute_partial_sums, schema).repartition("row"),
        merge_partial_sums,
        schema,
    )
    return np.stack(merged.toArrow().sort_by("row")["entries"].to_numpy())


def _compute_leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, n_components: int, slice_size: int
) -> tuple[np.ndarray, np.ndarray]:
    trace = covariance.trace()
    if not 0 < trace < np.inf:
        return np.zeros(0), np.zeros((0, len(covariance)))
    scaled = (covariance + covariance.T) / (2 * trace)
    intervals = feast.slice_spectrum(scaled, n_components, slice_size)

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for interval_index in batch["id"].to_pylist():
                eigenvalues, eigenvectors = feast.compute_eigenpairs(
                    scaled, intervals[interval_index]
                )
                yield eigenvalues, _matrix_to_list_array(eigenvectors)

    tasks = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpairs = map_batches(
        tasks, solve_intervals, "value double, vector array<double>"
    ).toArrow()
    leading = eigenpairs.sort_by([("value", "descending")]).slice(0, n_components)
    components = np.stack(leading["vector"].to_numpy())
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return leading["value"].to_numpy() * trace, components * signs
