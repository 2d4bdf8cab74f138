"""Sets of bucket timestamps, encoded as spans.

A span represents the timestamps in ``[span_start, span_end)``, in steps of one interval. Years of contiguous
history therefore fit in one row, and an unaligned timestamp gets its own span. Spans with different offsets
modulo the interval lie on different *grids*, and are never merged with or subtracted from each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantseries.functions.times import to_micros, add_duration

SPAN = ("span_start", "span_end")
SPAN_SCHEMA = "span_start timestamp, span_end timestamp"


def grid_offset(ts: Column | str, interval: timedelta) -> Column:
    """Identify the grid containing ``ts`` by its first timestamp at or after the epoch."""
    return F.timestamp_micros(F.pmod(F.unix_micros(ts), to_micros(interval)))


def times_to_spans(timestamps: Column, interval: timedelta) -> Column:
    """Encode an array of timestamps as a minimal array of spans."""
    next_timestamps = F.transform(timestamps, lambda ts: add_duration(ts, interval))

    def sort_by_grid(edges: Column) -> Column:
        return F.sort_array(
            F.transform(
                edges, lambda ts: F.struct(grid_offset(ts, interval), ts.alias("ts"))
            )
        )["ts"]

    starts = sort_by_grid(F.array_except(timestamps, next_timestamps))
    ends = sort_by_grid(F.array_except(next_timestamps, timestamps))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("span_start"), end.alias("span_end")),
    )


def spans_contain(spans: Column | str, ts: Column, interval: timedelta) -> Column:
    """Check whether any span in an array contains ``ts``. A null array yields false."""

    def contains_ts(span: Column) -> Column:
        start, end = (span[bound] for bound in SPAN)
        return (
            (ts >= start)
            & (ts < end)
            & (grid_offset(ts, interval) == grid_offset(start, interval))
        )

    return F.coalesce(F.exists(spans, contains_ts), F.lit(False))


def merge_spans(
    spans: DataFrame, keys: Sequence[str], interval: timedelta
) -> DataFrame:
    """Merge overlapping and adjacent spans into a minimal set per key."""
    return _sweep_edges(_edges(spans, keys, 1, 0), keys, interval)


def subtract_spans(
    spans: DataFrame, excluded: DataFrame, keys: Sequence[str], interval: timedelta
) -> DataFrame:
    """Subtract ``excluded`` from ``spans``, returning a minimal set per key. Either input may contain overlaps."""
    return _sweep_edges(
        _edges(spans, keys, 1, 0).union(_edges(excluded, keys, 0, 1)), keys, interval
    )


def _edges(
    spans: DataFrame, keys: Sequence[str], include_delta: int, exclude_delta: int
) -> DataFrame:
    stack_expr = f"stack(2, span_start, {include_delta}, {exclude_delta}, span_end, {-include_delta}, {-exclude_delta}) as (edge, adds, takes)"
    return spans.filter("span_start < span_end").selectExpr(*keys, stack_expr)


def _sweep_edges(
    edges: DataFrame, keys: Sequence[str], interval: timedelta
) -> DataFrame:
    """Run a sweep line over each grid in one shuffle, building spans from the edges where membership changes."""
    window = Window.partitionBy(*keys, "grid").orderBy("edge")
    is_member = (F.sum("adds").over(window) > 0) & (F.sum("takes").over(window) == 0)
    return (
        edges.withColumn("grid", grid_offset("edge", interval))
        .withColumn("is_member", is_member)
        .withColumn(
            "changes",
            F.col("is_member") != F.lag("is_member", default=False).over(window),
        )
        .filter("changes")
        .withColumn("span_end", F.lead("edge").over(window))
        .filter("is_member")
        .selectExpr(*keys, "edge as span_start", "span_end")
    )
