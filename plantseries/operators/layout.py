"""Reshape long-format rows into wide format: fixed columns, or arrays used to build the columns of wide files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.functions.times import floor_timestamp, to_micros
from plantseries.operators.groups import hash_prefixed_keys


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Mapping[object, str],
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot ``value_col`` to one row per key. ``columns`` maps each label in ``pivot_col`` to an output column.

    This is equivalent to a full outer join of all the labelled series, but takes one shuffle regardless of their
    number. Each label may occur at most once per key. ``extra_aggs`` are additional aggregates computed per key.
    """
    pivot_aggs = [
        F.max(F.when(F.col(pivot_col) == label, F.col(value_col))).alias(name)
        for label, name in columns.items()
    ]
    return df.groupBy(*keys).agg(*pivot_aggs, *extra_aggs)


def cells_per_window(
    buckets: DataFrame,
    keys: Sequence[str],
    span: timedelta,
    origin: datetime | str,
    values: Sequence[str],
) -> DataFrame:
    """Collect buckets into a ``cells`` array per series and file window, bounded by one file's row count."""
    window_keys = [*keys, "window_start"]
    windows = (
        buckets.withColumn("window_start", floor_timestamp("bucket_ts", span, origin))
        .groupBy(*hash_prefixed_keys(window_keys))
        .agg(F.collect_list(F.struct("bucket_ts", *values)).alias("cells"))
        .select(*window_keys, "cells")
    )
    # Hint a sort-merge join: Spark estimates size from the samples and might broadcast the far more numerous buckets.
    return windows.hint("merge")


def expand_runs(interval: timedelta) -> dict[str, Column]:
    """Expand run-length encoded ``times`` and ``values`` to one entry per bucket, with run lengths from ``repeats``."""
    timestamps_expr = f"transform(sequence(0, n - 1), i -> timestamp_micros(unix_micros(ts) + i * {to_micros(interval)}L))"
    return {
        "times": F.expr(
            f"flatten(zip_with(times, repeats, (ts, n) -> {timestamps_expr}))"
        ),
        "values": F.flatten(
            F.zip_with("values", "repeats", lambda value, n: F.array_repeat(value, n))
        ),
    }
