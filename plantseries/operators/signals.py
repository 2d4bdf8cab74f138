"""Operators for signals: time-ordered series of samples.

A *signal* is a DataFrame with key columns, ``ts``, ``sample_id`` and ``value``. Only ``value`` is nullable, and
null marks an unusable sample. These rows are kept because a bad sample ends the previous value's hold. Among
duplicates with the same series and timestamp, the lowest ``sample_id`` takes precedence.

The data can be heavily skewed towards one meter, so no window here spans all raw rows of a series.
Samples are sorted within time slices, and only boundary rows are compared across slices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plantseries.functions.numbers import finite
from plantseries.functions.times import (
    floor_timestamp,
    as_timestamp_column,
    to_micros,
    micros_between,
    add_duration,
)
from plantseries.operators.grid import TimeGrid, explode_steps
from plantseries.operators.groups import descending, hash_prefixed_keys
from plantseries.schemas import SERIES_KEY
from plantseries.session import limit_scan_tasks, slice_length

SIGNAL_SCHEMA = (
    "server_name string, tag_name string, ts timestamp, sample_id bigint, value double"
)
SLICE = "slice_start"
# Optional column of precomputed slice boundaries: the latest one at or before each sample. See ``SampleIndex``.
SLICE_BOUNDARY = "cut_ts"

# Column metadata that a source sets on ``sample_id`` to declare its rows unique by series and timestamp.
DEDUPLICATED_METADATA = {"without_repeats": True}


def usable_value() -> Column:
    """Return a raw sample's numeric value if it is flagged good and finite, otherwise null."""
    return F.when(F.col("is_good"), finite(F.col("value_num")))


def usable_text() -> Column:
    """Return a raw sample's text value if it is flagged good, otherwise null."""
    return F.when(F.col("is_good"), F.col("value_text"))


def to_signal(samples: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Convert raw samples to a numeric signal."""
    return samples.select(*keys, "ts", "sample_id", usable_value().alias("value"))


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series, for data already reduced to one row per slice or bucket."""
    return Window.partitionBy(*hash_prefixed_keys(keys))


def slice_window(keys: Sequence[str]) -> WindowSpec:
    """Return a per-slice window ordered by ``ts``. It adds no shuffle or sort after ``deduplicate_and_sort``."""
    return Window.partitionBy(SLICE, *keys).orderBy("ts")


def deduplicate_and_sort(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    precedence: Sequence[str] = ("sample_id",),
    slice_start: Column | None = None,
) -> DataFrame:
    """Keep the first row by ``precedence`` per series and timestamp, partitioned by slice and sorted by time.

    Adds ``slice_start`` and ``next_in_slice``, the timestamp of the next row in the slice. Uses a single shuffle
    with map-side deduplication, so a burst of resent samples cannot overload a slice.
    """
    if not _is_deduplicated(df):
        deduplicated = _deduplicate_timestamps(
            _with_slice(df, slice_start), keys, precedence
        )
        return deduplicated.withColumn(
            "next_in_slice", F.lead("ts").over(slice_window(keys))
        )
    # A union can retain the metadata but add a few duplicates. The row to keep sorts last, so only its next ts differs.
    next_ts = F.lead("ts").over(
        slice_window(keys).orderBy("ts", *map(F.desc, precedence))
    )
    sliced = _repartition_by_slice(df, keys, slice_start)
    return sliced.withColumn("next_in_slice", next_ts).filter(
        "next_in_slice is distinct from ts"
    )


def aggregate_by_timestamp(
    sliced: DataFrame, partition_cols: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by ``partition_cols`` (series keys and ``slice_start``) and ``ts``, without partitioning by ``ts``.

    A session window produces this plan: partial aggregation per timestamp, then a shuffle on the other keys only.
    Time offsets are doubled so that one-microsecond sessions never merge and each covers exactly one timestamp.
    """
    limit_scan_tasks(sliced.sparkSession)
    keys = [name for name in partition_cols if name != SLICE]
    # Spark treats these as new keys, so it cannot reuse an earlier join's partitioning with a hot series in one task.
    rekeyed = sliced.withColumns(
        {key: F.when(F.col("ts") >= F.col(SLICE), F.col(key)) for key in keys}
    )
    with_session_time = _drop_null_keys(rekeyed, keys).withColumn(
        "_clock", F.timestamp_micros(2 * micros_between(SLICE, "ts"))
    )
    grouped = with_session_time.groupBy(
        *partition_cols, F.session_window("_clock", "1 microsecond")
    )
    # Recover the timestamp from the session start to avoid shuffling it twice.
    ts = add_duration(SLICE, F.shiftright(F.unix_micros("session_window.start"), 1))
    return (
        grouped.agg(F.lit(None).alias("ts"), *aggregates)
        .withColumn("ts", ts)
        .drop("session_window")
    )


def with_next(
    ordered: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``next_ts``, and ``next_<column>`` for each column, to the output of ``deduplicate_and_sort``."""
    row = F.struct("ts", *columns)
    window = slice_window(keys)
    next_in_slice = F.lead(row).over(window)
    # Interior rows stay partitioned by slice. Boundary rows share a null key, linking each slice's last row to the next slice.
    partition_key = F.when(
        next_in_slice.isNotNull() & (F.row_number().over(window) > 1), F.col(SLICE)
    )
    next_across_slices = F.lead(row).over(series_window([*keys, "_lane"]).orderBy("ts"))
    return (
        ordered.withColumns({"_next": next_in_slice, "_lane": partition_key})
        .withColumn("_next", F.coalesce("_next", next_across_slices))
        .withColumns(
            {f"next_{name}": F.col(f"_next.{name}") for name in ("ts", *columns)}
        )
        .drop("_next", "_lane")
    )


def limit_hold(signal: DataFrame, max_hold: timedelta, start: datetime) -> DataFrame:
    """Return the signal from ``start`` onwards, with each value expiring after at most ``max_hold``.

    A dead sensor then appears as a coverage gap instead of a flat line, and the history lookback is bounded.
    """
    with_next_ts = with_next(
        deduplicate_and_sort(
            signal.filter(F.col("ts") >= as_timestamp_column(start - max_hold))
        ),
        SERIES_KEY,
    )
    expiry = add_duration("ts", max_hold)
    expires = F.isnull("next_ts") | (expiry < F.col("next_ts"))
    expiry_sample = F.when(
        expires, F.struct(expiry.alias("ts"), F.lit(None).alias("value"))
    )
    return with_next_ts.select(
        *SERIES_KEY,
        "sample_id",
        F.inline(F.array_compact(F.array(F.struct("ts", "value"), expiry_sample))),
    )


def earliest(column: Column | str) -> Column:
    """Aggregate to the value of ``column`` in a group's earliest sample, breaking ties by lowest ``sample_id``."""
    return F.min_by(column, F.struct("ts", "sample_id"))


def latest(column: Column | str) -> Column:
    """Aggregate to the value of ``column`` in a group's latest sample, breaking ties by lowest ``sample_id``."""
    return F.max_by(column, F.struct("ts", descending("sample_id")))


def time_rank(offset_micros: Column) -> Column:
    """Build a numeric sort key that orders samples by ``offset_micros``, then by ``sample_id``.

    Unlike a struct, a numeric key allows hash aggregation, which avoids a sort.
    """
    return offset_micros.cast("decimal(18, 0)") * F.expr(f"{2**64}BD") + F.col(
        "sample_id"
    )


def find_boundary_samples(
    signal: DataFrame,
    keys: Sequence[str],
    start: datetime | str,
    end: datetime | str | None = None,
) -> DataFrame:
    """Return each series' last sample before ``start`` and, if ``end`` is given, its first at or after ``end``.

    Bounds are timestamps or key column names. History is aggregated map-side, so raw rows are never shuffled.
    """
    is_before = F.col("ts") < as_timestamp_column(start)
    out_of_range = signal.filter(
        is_before
        if end is None
        else is_before | (F.col("ts") >= as_timestamp_column(end))
    )
    signed_micros = F.unix_micros("ts") * F.when(is_before, -1).otherwise(1)
    return (
        out_of_range.withColumns(
            {"_is_before": is_before, "_rank": time_rank(signed_micros)}
        )
        .groupBy(*keys, "_is_before")
        .agg(
            F.expr("if(_is_before, max(ts), min(ts)) as ts"),
            F.expr("min_by(sample_id, _rank) as sample_id"),
            F.expr("min_by(value, _rank) as value"),
        )
        .drop("_is_before")
    )


def trim_to_range(
    signal: DataFrame,
    keys: Sequence[str],
    start: datetime | str,
    end: datetime | str | None = None,
) -> DataFrame:
    """Return the samples in ``[start, end)`` plus each series' last earlier sample, which sets its initial value."""
    prior_samples = find_boundary_samples(signal, keys, start)
    in_range = signal.filter(F.col("ts") >= as_timestamp_column(start))
    if end is not None:
        in_range = in_range.filter(F.col("ts") < as_timestamp_column(end))
    return in_range.select(*prior_samples.columns).unionByName(prior_samples)


def align_signals(
    samples: DataFrame,
    keys: Sequence[str],
    signal_filters: Mapping[str, Column],
    markers: DataFrame | None = None,
) -> DataFrame:
    """Align each group's signals on a common set of timestamps, forward-filling their values.

    ``signal_filters`` maps each signal name to a predicate that selects its samples. The result has one
    row per group and sample timestamp, with each signal's value as of that timestamp, or null.
    ``markers`` adds rows at extra timestamps; its columns other than the keys and ``ts`` are passed through as flags.
    As in ``deduplicate_and_sort``, duplicates are merged map-side before the shuffle.
    """
    membership_flags = {
        f"_is_{name}": predicate for name, predicate in signal_filters.items()
    }
    flagged = samples.withColumns(membership_flags)
    # NaN marks an unusable sample, while null means the signal has no sample at this timestamp.
    value = F.coalesce("value", F.lit(math.nan))
    aggregates = [
        F.min_by(value, F.when(F.col(f"_is_{name}"), F.col("sample_id"))).alias(name)
        for name in signal_filters
    ]
    if markers is not None:
        flagged = flagged.unionByName(markers, allowMissingColumns=True)
        aggregates += [
            F.bool_or(flag).alias(flag) for flag in markers.drop(*keys, "ts").columns
        ]
    changes = aggregate_by_timestamp(
        _with_slice(flagged, None), [SLICE, *keys], aggregates
    )
    return _forward_fill_slices(changes, keys, list(signal_filters)).withColumns(
        {name: finite(F.col(name)) for name in signal_filters}
    )


def split_holds_by_bucket(
    ordered: DataFrame, keys: Sequence[str], grid: TimeGrid
) -> DataFrame:
    """Split the hold interval of each row from ``deduplicate_and_sort`` or ``align_signals`` at bucket boundaries.

    Each segment within the grid becomes a row with its ``bucket_ts`` and its ``duration`` in microseconds.
    """
    interval_micros = to_micros(grid.interval)
    hold_start = F.greatest("ts", as_timestamp_column(grid.start))
    clipped = with_next(ordered, keys).withColumns(
        {
            "_since": F.unix_micros(hold_start),
            "_until": F.unix_micros(F.least("next_ts", as_timestamp_column(grid.end))),
            "_first": F.unix_micros(
                floor_timestamp(hold_start, grid.interval, grid.start)
            ),
        }
    )
    return explode_steps(
        clipped.filter("_since < _until"),
        "_first",
        "_until - 1",
        interval_micros,
        "_bucket",
    ).selectExpr(
        *ordered.columns,
        "timestamp_micros(_bucket) as bucket_ts",
        f"least(_until, _bucket + {interval_micros}) - greatest(_since, _bucket) as duration",
    )


def _forward_fill_slices(
    sliced: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls per series. Rows stay partitioned by slice; only each slice's last values are shuffled."""
    partition_cols = [SLICE, *keys]
    closing_values = sliced.groupBy(*partition_cols).agg(
        *[
            F.max_by(name, F.when(F.isnotnull(name), F.col("ts"))).alias(name)
            for name in columns
        ]
    )
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = slice_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_non_null = {name: F.last(name, ignorenulls=True) for name in columns}
    opening_values = F.struct(
        *[
            value.over(prior_slices_window).alias(name)
            for name, value in last_non_null.items()
        ]
    ).alias("_opening")
    filled = {
        name: F.coalesce(value.over(running_window), F.col("_opening")[name])
        for name, value in last_non_null.items()
    }
    return (
        sliced.join(
            closing_values.select(*partition_cols, opening_values), partition_cols
        )
        .withColumns(filled)
        .drop("_opening")
    )


def _repartition_by_slice(
    df: DataFrame, keys: Sequence[str], slice_start: Column | None = None
) -> DataFrame:
    """Repartition by series and slice. After a join on the series keys, Spark would otherwise keep a series in one task."""
    return _drop_null_keys(_with_slice(df, slice_start), keys).repartition(SLICE, *keys)


def _deduplicate_timestamps(
    sliced: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    value_cols = [name for name in sliced.columns if name not in (SLICE, *keys, "ts")]
    sort_key = (
        F.struct(*precedence) if len(precedence) > 1 else F.col([*precedence, "ts"][0])
    )
    aggregates = [F.min_by(name, sort_key).alias(name) for name in value_cols]
    return aggregate_by_timestamp(sliced, [SLICE, *keys], aggregates).select(
        *sliced.columns
    )


def _with_slice(df: DataFrame, slice_start: Column | None) -> DataFrame:
    default_start = floor_timestamp("ts", slice_length(df.sparkSession))
    return df.withColumn(SLICE, default_start if slice_start is None else slice_start)


def _drop_null_keys(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with null keys. A later join would otherwise filter only one branch, preventing exchange reuse."""
    return sliced.filter(" and ".join(f"{name} is not null" for name in (SLICE, *keys)))


def _is_deduplicated(df: DataFrame) -> bool:
    return any(field.metadata == DEDUPLICATED_METADATA for field in df.schema)
