"""Export every sensor on every server to wide-format files, without a channel list or a ledger."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantseries.functions.names import safe_file_name
from plantseries.functions.times import (
    FILE_TIME_FORMAT,
    floor_div,
    format_utc,
    as_timestamp_column,
    to_micros,
    add_duration,
)
from plantseries.operators.grid import TimeGrid
from plantseries.operators.groups import with_row_number
from plantseries.operators.layout import cells_per_window
from plantseries.operators.summaries import time_weighted_runs
from plantseries.schemas import SERIES_KEY
from plantseries.session import repartition_for_parallelism
from plantseries.sinks.wide_files import write_wide_files
from plantseries.storage.scratch import materialize
from plantseries.storage.tables import SnapshotTable

MANIFEST_SCHEMA = """
    file_path string, server_name string, batch_no int, window_start timestamp, n_rows bigint, size_bytes bigint,
    columns array<struct<column_name: string>>, value_counts array<bigint>"""

_FILE_KEY = ("server_name", "batch_no", "window_start")


def write_server_files(
    signal: DataFrame,
    grid: TimeGrid,
    root: str,
    batch_size: int,
    file_span: timedelta,
    zipped: bool,
) -> DataFrame:
    """Write time-weighted averages to ``<root>/files``, one file per server, tag batch and window.

    Tags are batched in name order. Rerunning overwrites the files. Once they are written, the manifest
    is saved to ``<root>/manifest`` and returned.
    """
    tags = with_row_number(
        materialize(signal.select(*SERIES_KEY).distinct()),
        ["server_name"],
        ["tag_name"],
        "position",
    )
    window_starts = F.sequence(
        F.lit(to_micros(grid.start)),
        F.lit(to_micros(grid.end) - 1),
        F.lit(to_micros(file_span)),
    )
    stem = F.format_string(
        "%s_%02d_%s",
        "server_name",
        "batch_no",
        format_utc("window_start", FILE_TIME_FORMAT),
    )
    file_columns = (
        repartition_for_parallelism(tags, *SERIES_KEY)
        .withColumn(
            "window_start",
            F.explode(F.transform(window_starts, lambda t: F.timestamp_micros(t))),
        )
        .withColumn(
            "window_end",
            F.least(
                add_duration("window_start", file_span), as_timestamp_column(grid.end)
            ),
        )
        .withColumn(
            "batch_no", (floor_div(F.col("position") - 1, batch_size) + 1).cast("int")
        )
        .withColumn(
            "file_path",
            F.concat(
                safe_file_name(stem, F.struct(*_FILE_KEY)),
                F.lit(".zip" if zipped else ".csv"),
            ),
        )
    )
    runs = time_weighted_runs(signal, grid, file_span)
    windows = cells_per_window(
        runs, SERIES_KEY, file_span, grid.start, ["avg_value", "n_buckets"]
    )
    with_values = file_columns.join(
        windows, [*SERIES_KEY, "window_start"], "left"
    ).selectExpr(
        "*",
        "tag_name as column_name",
        "cells.bucket_ts as times",
        "cells.avg_value as values",
        "cells.n_buckets as repeats",
    )
    manifest = write_wide_files(
        with_values, f"{root}/files", _FILE_KEY, interval=grid.interval
    )
    return SnapshotTable(
        signal.sparkSession, f"{root}/manifest", MANIFEST_SCHEMA
    ).replace(manifest)
