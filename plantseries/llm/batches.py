"""Helpers for applying vectorized Arrow and NumPy functions to a DataFrame in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Sequence[pa.Array | np.ndarray | list]

# Intermediate arrays are many times larger than the input text. This chunk size keeps them in the CPU cache.
CHUNK_SIZE = 256 << 10
BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, where ``func`` yields sequences of columns in ``schema`` order.

    Spark's default batch size suits small rows, so this sets a per-batch byte limit if the session has none.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Columns],
    added_ddl: str,
    keep: bool = False,
    piece_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``func`` to a string or array ``column`` and append the result columns declared in ``added_ddl``.

    ``func`` must return one row per input row. The input column is dropped unless ``keep`` is set.
    """
    passthrough_cols = [name for name in df.columns if keep or name != column]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in pieces(batches, column, piece_size):
            yield [*chunk.select(passthrough_cols).columns, *func(chunk[column])]

    return map_batches(
        df, process_batches, build_output_schema(df, passthrough_cols, added_ddl)
    )


def build_output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], added_ddl: str
) -> StructType:
    """Return a schema with the ``passthrough_cols`` of ``df`` followed by the fields declared in ``added_ddl``."""
    return StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(added_ddl),
        ]
    )


def pieces(
    batches: Iterable[pa.RecordBatch], column: str, chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Slice batches by row into chunks of about ``chunk_size`` bytes (string column) or elements (array column)."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        # Add a fixed per-row overhead, since even an empty row can produce a full vector.
        row_sizes = length_func(values).fill_null(0).to_numpy() + 128
        for start, end in pairwise(
            find_run_boundaries(counts_to_offsets(row_sizes)[:-1] // chunk_size)
        ):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's parent index and its position within that run."""
    parent_indices = counts_to_parent_indices(counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - counts_to_offsets(counts)[parent_indices],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose rows are the slices of ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _to_arrow_array(
    column: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )
