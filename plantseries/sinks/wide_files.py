"""Read and write wide CSV files, plain or zipped: a ``timestamp`` column followed by one column per series.

Spark's CSV writer cannot produce a different header for each file, and Spark has no ZIP codec.
The data is therefore represented as one row per output column, with its values in arrays. The arrays are split
into blocks of CSV rows, ordered by Spark's external sort, and streamed to the file one block at a time.
Task memory scales with the number of columns in a file rather than the number of values.
"""

from __future__ import annotations

import csv
import io
import posixpath
import zipfile
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantseries.functions.times import to_micros
from plantseries.operators.layout import expand_runs
from plantseries.session import repartition_for_parallelism, min_tasks_for_input
from plantseries.storage.files import atomic_write, open_file, register_pickle_by_value
from plantseries.storage.paths import SharedPath

register_pickle_by_value(__name__)

TIME_HEADING = "timestamp"
_FIELDS_PER_BLOCK = 1 << 20
# Above this many fields, a CSV might exceed the 2 GiB limit for a ZIP member without ZIP64.
_PLAIN_ZIP_FIELDS = 1 << 25


def write_wide_files(
    columns: DataFrame,
    folder: str,
    file_fields: Sequence[str] = (),
    column_fields: Sequence[str] = (),
    interval: timedelta | None = None,
    block_fields: int = _FIELDS_PER_BLOCK,
) -> DataFrame:
    """Return a manifest that writes the wide files when evaluated. Materialize it once and reuse the result.

    Args:
        columns: one row per output column, with ``file_path`` (relative to ``folder``, ending in ``.csv``
            or ``.zip``), the sort key ``position``, the header ``column_name``, and equal-length arrays
            ``times`` and ``values``, which may be unsorted or null. With an ``interval``, an optional
            ``repeats`` array gives the run length of each value in rows.
        file_fields: file-level metadata columns to copy to the manifest.
        column_fields: column-level metadata columns to copy to the manifest's ``columns``.
        interval: if set, each file has one row per interval from ``window_start`` to ``window_end``.
            Otherwise it has one row per distinct timestamp across its columns.
        block_fields: approximate number of fields a task holds in memory at once. Does not affect the output.

    Returns:
        One row per file with ``file_path``, the file fields, ``n_rows``, ``size_bytes``, ``columns``
        in file order, and ``value_counts``, the number of non-empty values per column.
    """
    folder = str(SharedPath(columns.sparkSession, folder))
    step = to_micros(interval) if interval else None
    columns_df = columns.select(
        "file_path",
        "position",
        "times",
        "values",
        *(["repeats"] if step and "repeats" in columns.columns else []),
        F.struct("file_path", *file_fields).alias("file"),
        F.struct("column_name", *column_fields).alias("column"),
        F.unix_micros("window_start" if step else F.array_min("times")).alias("since"),
        (
            F.unix_micros("window_end")
            if step
            else F.unix_micros(F.array_max("times")) + 1
        ).alias("until"),
    )
    metadata_schema = columns_df.select(
        "file", F.array("column").alias("columns")
    ).schema.toNullable()
    schema = _extend_schema(
        metadata_schema, "value_counts array<bigint>, n_rows bigint, size_bytes bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, file_blocks in groupby(
            _iter_complete_blocks(batches), itemgetter(0)
        ):
            blocks = map(itemgetter(1), file_blocks)
            header = next(blocks)
            serializer = _CsvSerializer(header, step, block_fields)
            size = _write_file(
                f"{folder}/{file_path}",
                serializer.content(blocks),
                header["most_fields"][0].as_py(),
            )
            entry = {
                "file": header["file"][:1],
                "columns": pa.ListArray.from_arrays(
                    [0, len(header)], header["column"].combine_chunks()
                ),
                "value_counts": [serializer.value_counts],
                "n_rows": [serializer.n_rows],
                "size_bytes": [size],
            }
            yield from pa.table(entry).cast(arrow_schema).to_batches()

    manifest_df = _split_into_sorted_blocks(columns_df, step, block_fields).mapInArrow(
        write_files, schema
    )
    return manifest_df.select(
        "file.*", "n_rows", "size_bytes", "columns", "value_counts"
    )


def read_wide_files(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Add each file's content to its manifest row: ``headings``, ``times`` and ``values`` (one array per column)."""
    folder = str(SharedPath(manifest_df.sparkSession, folder))
    schema = _extend_schema(
        manifest_df.schema,
        "headings array<string>, times array<timestamp>, values array<array<double>>",
    )
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, file_path in enumerate(batch["file_path"].to_pylist()):
                with open_file(f"{folder}/{file_path}") as stream:
                    content = _parse_csv(_decompress(file_path, stream.read()))
                list_arrays = [
                    pa.ListArray.from_arrays([0, len(array)], array)
                    for array in content
                ]
                yield pa.RecordBatch.from_arrays(
                    batch.slice(row_idx, 1).columns + list_arrays, schema=arrow_schema
                )

    return repartition_for_parallelism(manifest_df, "file_path").mapInArrow(
        read_files, schema
    )


def read_wide_cells(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Read the manifest's files and unpivot them to one row per value cell.

    Each row has the file and column metadata, the parsed ``heading``, ``col_no`` and ``line_no`` (the timestamp
    column and the header row are 0), the row's ``bucket_ts``, and the ``value`` (null for an empty field).
    """
    content_df = read_wide_files(manifest_df.drop("value_counts"), folder)
    columns_df = content_df.selectExpr(
        "* except (columns, headings, values)",
        "posexplode(arrays_zip(columns, headings, values)) as (col_no, entry)",
    ).selectExpr(
        "* except (entry)",
        "entry.columns.*",
        "entry.headings as heading",
        "entry.values",
    )
    cells_df = columns_df.selectExpr(
        "* except (times, values)",
        "posexplode(arrays_zip(times, values)) as (line_no, cell)",
    )
    return cells_df.selectExpr(
        "* except (col_no, line_no, cell)",
        "col_no + 1 as col_no",
        "line_no + 1 as line_no",
        "cell.times as bucket_ts",
        "cell.values as value",
    )


def _extend_schema(schema: StructType, extra_fields_ddl: str) -> StructType:
    return StructType([*schema.fields, *StructType.fromDDL(extra_fields_ddl).fields])


def _split_into_sorted_blocks(
    columns_df: DataFrame, step: int | None, block_fields: int
) -> DataFrame:
    """Split each file's columns into a header block (-1) and time-range blocks, sorted by file, block and column."""
    file_window = Window.partitionBy("file_path").orderBy("position")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    since, until, n_columns = (
        agg.over(full_window) for agg in (F.min("since"), F.max("until"), F.count("*"))
    )
    n_values = F.sum(F.zeroifnull(F.array_size("times"))).over(full_window)
    max_rows = F.ceil((until - since) / step) if step else n_values
    n_blocks = F.greatest(
        F.ceil((max_rows * n_columns if step else n_values) / block_fields), F.lit(1)
    )
    # On a regular grid, the first two timestamps are enough to detect fractional seconds.
    first_two_times_sql = f"sequence(since, least(since + {step}L, until - 1), {step}L)"
    times_to_check_sql = (
        first_two_times_sql if step else "transform(times, t -> unix_micros(t))"
    )
    sized_df = repartition_for_parallelism(
        columns_df, "file_path", min_tasks=min_tasks_for_input(columns_df)
    ).withColumns(
        {
            "col_no": F.row_number().over(file_window) - 1,
            "since": since,
            "n_blocks": n_blocks,
            "block_length": F.ceil((until - since) / n_blocks),
            "most_fields": (max_rows + 1) * (n_columns + 1),
            "has_fractions": F.bool_or(
                F.expr(f"exists({times_to_check_sql}, t -> t % 1000000 != 0)")
            ).over(full_window),
        }
    )
    block_index_sql = "(unix_micros(cells[{}].times) - since) div block_length".format
    slice_sql = "slice(cells, cut + 1, nvl(get(cuts, n + 1), size(cells)) - cut)"
    blocks_sql = f"""
        inline(array_prepend(
            if(cells is null,
               array(struct(0L as block, times, values)),
               transform(cuts, (cut, n) -> struct(
                   {block_index_sql("cut")} as block, {slice_sql}.times as times, {slice_sql}.values as values))),
            struct(-1L as block, slice(times, 1, 0) as times, slice(values, 1, 0) as values)))"""
    passthrough_columns = (
        "file_path",
        "col_no",
        "since",
        "until",
        "most_fields",
        "has_fractions",
        "file",
        "column",
    )
    if "repeats" in columns_df.columns:
        # Runs can cross block boundaries, so only single-block files stay run-length encoded.
        is_split = F.col("n_blocks") > 1
        expanded = expand_runs(timedelta(microseconds=step)) | {"repeats": F.lit(None)}
        sized_df = sized_df.withColumns(
            {
                name: F.when(is_split, expr).otherwise(F.col(name))
                for name, expr in expanded.items()
            }
        )
        passthrough_columns += ("repeats",)
    is_block_start_sql = f"i = 0 or {block_index_sql('i')} > {block_index_sql('i - 1')}"
    return (
        sized_df.selectExpr(
            "*",
            "if(n_blocks > 1, sort_array(arrays_zip(times, values)), null) as cells",
        )
        .selectExpr(
            "*",
            f"filter(transform(cells, (cell, i) -> i), i -> {is_block_start_sql}) as cuts",
        )
        .selectExpr(*passthrough_columns, blocks_sql)
        .withColumns(
            {
                name: F.when(F.col("block") < 0, F.col(name))
                for name in ("file", "column")
            }
        )
        .sortWithinPartitions("file_path", "block", "col_no")
    )


def _iter_complete_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Table]]:
    """Yield each block's file path and rows, reassembling blocks that span Arrow batches."""

    def iter_fragments() -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            col_indices = batch["col_no"].to_numpy()
            boundaries = (
                np.flatnonzero(
                    (block_ids[1:] != block_ids[:-1]) | (col_indices[1:] == 0)
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries, len(block_ids)]):
                yield (
                    batch["file_path"][start].as_py(),
                    block_ids[start],
                ), batch.slice(start, end - start)

    for (file_path, _), fragments in groupby(iter_fragments(), itemgetter(0)):
        yield file_path, pa.Table.from_batches([fragment for _, fragment in fragments])


class _CsvSerializer:
    """Serialize one file's blocks to CSV while tracking the row count and per-column value counts."""

    def __init__(self, header: pa.Table, step: int | None, block_fields: int):
        self._headings = [
            TIME_HEADING,
            *pc.struct_field(header["column"], "column_name").to_pylist(),
        ]
        self._unit = "us" if header["has_fractions"][0].as_py() else "s"
        self._grid = (
            range(header["since"][0].as_py(), header["until"][0].as_py(), step)
            if step
            else None
        )
        self._height = max(block_fields // len(header), 1)
        self.value_counts = np.zeros(len(header), np.int64)
        self.n_rows = 0

    def content(self, blocks: Iterable[pa.Table]) -> Iterator[bytes]:
        """Yield the CSV header followed by the data rows in ascending timestamp order."""
        header = io.StringIO()
        csv.writer(header, lineterminator="\n").writerow(self._headings)
        yield header.getvalue().encode()
        for block in blocks:
            time_lists = block["times"].combine_chunks()
            times = time_lists.flatten().cast(pa.int64()).to_numpy()
            columns = block["col_no"].to_numpy()[
                pc.list_parent_indices(time_lists).to_numpy()
            ]
            values = (
                block["values"]
                .combine_chunks()
                .flatten()
                .to_numpy(zero_copy_only=False)
            )
            if "repeats" in block.column_names and len(
                repeats := block["repeats"].combine_chunks().flatten()
            ):
                run_ids = np.repeat(np.arange(len(repeats)), repeats.to_numpy())
                offsets = np.arange(len(run_ids)) - np.searchsorted(run_ids, run_ids)
                times = times[run_ids] + offsets * self._grid.step
                columns = columns[run_ids]
                values = values[run_ids]
            self.value_counts += np.bincount(
                columns[~np.isnan(values)], minlength=len(self.value_counts)
            )
            if self._grid is None:
                yield from self._lines(np.unique(times), times, columns, values)
            elif len(times):
                end_row = bisect_right(self._grid, times.max())
                yield from self._lines(
                    self._grid[self.n_rows : end_row], times, columns, values
                )
        if self._grid is not None:
            yield from self._lines(
                self._grid[self.n_rows :], *np.zeros((3, 0), np.int64)
            )

    def _lines(
        self,
        row_times: Sequence[int],
        times: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
    ) -> Iterator[bytes]:
        self.n_rows += len(row_times)
        options = arrow_csv.WriteOptions(include_header=False, quoting_style="none")
        sort_idx = times.argsort()
        for start_row in range(0, len(row_times), self._height):
            chunk_times = np.asarray(row_times[start_row : start_row + self._height])
            time_strings = (
                pa.array(chunk_times, pa.timestamp("us"))
                .cast(pa.timestamp(self._unit))
                .cast(pa.string())
            )
            chunk_idx = sort_idx[
                slice(
                    *np.searchsorted(
                        times, [chunk_times[0], chunk_times[-1] + 1], sorter=sort_idx
                    )
                )
            ]
            matrix = np.full((len(self.value_counts), len(chunk_times)), np.nan)
            matrix[
                columns[chunk_idx], np.searchsorted(chunk_times, times[chunk_idx])
            ] = values[chunk_idx]
            timestamps = pc.binary_join_element_wise(time_strings, "+00:00", "")
            arrays = [
                timestamps,
                *[pa.array(column, from_pandas=True) for column in matrix],
            ]
            buffer = io.BytesIO()
            arrow_csv.write_csv(
                pa.record_batch(arrays, names=self._headings), buffer, options
            )
            yield buffer.getvalue()


def _parse_csv(content: bytes) -> tuple[pa.Array, pa.Array, pa.Array]:
    column_names = next(
        csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8", newline=""))
    )[1:]
    # The header may contain duplicate names, so columns are read by position.
    types = {TIME_HEADING: pa.timestamp("us", "UTC")} | {
        str(i): pa.float64() for i in range(len(column_names))
    }
    n_header_lines = 1 + sum(name.count("\n") for name in column_names)
    table = arrow_csv.read_csv(
        pa.BufferReader(content.split(b"\n", n_header_lines)[-1]),
        arrow_csv.ReadOptions(
            column_names=list(types), use_threads=False, block_size=len(content)
        ),
        convert_options=arrow_csv.ConvertOptions(column_types=types),
    )
    flat_values = pa.concat_arrays(
        [chunk for column in table.columns[1:] for chunk in column.chunks]
    )
    values = pa.ListArray.from_arrays(
        np.arange(len(column_names) + 1, dtype=np.int32) * table.num_rows, flat_values
    )
    return (
        pa.array(column_names, pa.string()),
        table[TIME_HEADING].combine_chunks(),
        values,
    )


def _write_file(path: str, content: Iterable[bytes], n_fields: int) -> int:
    """Write a file, compressing it if the path ends in ``.zip``, and return its size in bytes."""
    with atomic_write(path) as stream:
        if not path.endswith(".zip"):
            return sum(map(stream.write, content))
        # ZipInfo defaults to a fixed timestamp, so restaging a file produces identical bytes.
        member = zipfile.ZipInfo(posixpath.basename(path).removesuffix(".zip") + ".csv")
        member.compress_type = zipfile.ZIP_DEFLATED
        use_zip64 = n_fields > _PLAIN_ZIP_FIELDS
        with zipfile.ZipFile(stream, "w") as archive, archive.open(
            member, "w", force_zip64=use_zip64
        ) as member_stream:
            member_stream.writelines(content)
        return stream.tell()


def _decompress(path: str, content: bytes) -> bytes:
    if not path.endswith(".zip"):
        return content
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        (member,) = archive.namelist()
        return archive.read(member)
