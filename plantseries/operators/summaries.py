"""Time-weighted and event-weighted interval statistics for signals.

Raw samples are shuffled once, by series and time slice, and each slice is aggregated to one row.
For time weighting, a second shuffle co-locates a series' slice rows with its last sample before the
range, to account for the gaps between them. Given a ``Workload``, only hot series go through the
first shuffle, and all other samples go directly to the second.
Buckets without samples are generated last and are never shuffled or aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plantseries.functions.times import (
    EPOCH,
    floor_timestamp,
    as_timestamp_column,
    to_micros,
    micros_between,
    add_duration,
)
from plantseries.operators import moments
from plantseries.operators.catalog import (
    get_last_point_samples_before,
    get_signal_for_points,
)
from plantseries.operators.grid import TimeGrid, explode_steps
from plantseries.operators.joins import join_lookup
from plantseries.operators.moments import COMMON_ANCHOR, PartialSummary
from plantseries.operators.retrieval import interpolated_values
from plantseries.operators.signals import (
    SLICE_BOUNDARY,
    SLICE,
    series_window,
    deduplicate_and_sort,
    find_boundary_samples,
    align_signals,
    trim_to_range,
    slice_window,
)
from plantseries.operators.workload import Workload
from plantseries.schemas import SERIES_KEY
from plantseries.session import slice_length, repartition_for_parallelism

STATISTICS = ("avg_value", "min_value", "max_value", "std_value")


class Weighting(StrEnum):
    """How samples are weighted: by hold duration, or equally per event."""

    TIME = "time"
    EVENT = "event"


def time_weighted(
    signal: DataFrame,
    grid: TimeGrid,
    keys: Sequence[str] = SERIES_KEY,
    *,
    linear: str | None = None,
    keep_empty: bool = False,
    history: DataFrame | None = None,
    workload: Workload | None = None,
    with_closing: bool = False,
) -> DataFrame:
    """Compute time-weighted statistics per series and bucket.

    A usable value is held until the next sample, or indefinitely if there is none. Time before the first
    sample and after an unusable one is uncovered. The last sample before the range is carried forward.

    Args:
        linear: name of a boolean column, constant per series. Where true, values are linearly
            interpolated to the next sample, if that sample is usable, instead of being held.
        keep_empty: also return buckets with no coverage, with null statistics.
        history: a signal that is cheaper to scan for the nearest samples outside the range.
        workload: workload estimate for the samples in the range. If given, cold series are shuffled only once.
        with_closing: add a ``closing`` column. In the range's last bucket, it contains the ``ts``, ``sample_id``
            and ``value`` of the sample in effect at the end of the range.

    Returns:
        The keys, the grid's bound columns, ``bucket_ts``, the four ``STATISTICS`` (with population standard
        deviation), ``coverage`` as a fraction of the bucket, ``n_samples`` and ``event_avg`` over the
        bucket's usable samples, and the ``moments`` columns, with ``weight`` in microseconds.
    """
    keys = [*keys, *grid.bound_columns, *([linear] if linear else [])]
    looks_ahead = keep_empty or linear is not None
    nonempty_buckets = _summarize_nonempty_buckets(
        signal, grid, keys, linear, history, looks_ahead, workload
    )
    buckets = _fill_buckets(
        nonempty_buckets, grid, keys, linear, keep_empty, with_closing
    )
    return _with_time_statistics(buckets, grid.interval)


def time_weighted_runs(
    signal: DataFrame,
    grid: TimeGrid,
    span: timedelta,
    keys: Sequence[str] = SERIES_KEY,
    *,
    history: DataFrame | None = None,
    workload: Workload | None = None,
) -> DataFrame:
    """Compute run-length encoded time-weighted ``STATISTICS``: a row covers ``n_buckets`` buckets from ``bucket_ts``.

    Consecutive forward-filled buckets form one run, so the row count scales with the samples rather than the
    grid. Runs are split at every multiple of ``span`` from the grid's start.
    """
    keys = [*keys, *grid.bound_columns]
    interval_micros = to_micros(grid.interval)
    span_micros = to_micros(span)
    hold_end = "least(next_t, grid_end)"
    runs = (
        _summarize_nonempty_buckets(
            signal, grid, keys, None, history, looks_ahead=False, workload=workload
        )
        .withColumns(_grid_bounds(grid))
        .selectExpr("*", "explode(array(false, true)) as is_held")
        .filter("if(is_held, last_value is not null, weight > 0)")
        .selectExpr(
            "*",
            f"greatest(if(is_held, bucket + {interval_micros}, bucket), grid_start) as since",
            f"least(if(is_held, null, bucket + {interval_micros}), {hold_end} - pmod({hold_end} - grid_start, {interval_micros})) as until",
        )
    )
    split_runs = explode_steps(
        runs,
        f"since - pmod(since - grid_start, {span_micros})",
        "until - 1",
        span_micros,
        "span_start",
    )
    first_bucket = f"greatest(since, span_start + pmod(grid_start - span_start, {interval_micros}))"
    return split_runs.selectExpr(
        *keys,
        f"timestamp_micros({first_bucket}) as bucket_ts",
        f"int((least(until, span_start + {span_micros}) - {first_bucket} + {interval_micros - 1}) div {interval_micros}) as n_buckets",
        "if(is_held, last_value, mean) as avg_value",
        "if(is_held, last_value, low) as min_value",
        "if(is_held, last_value, high) as max_value",
        "if(is_held, 0D, sqrt(variance)) as std_value",
    ).filter("n_buckets > 0")


def time_weighted_per_channel(
    signal: DataFrame, channels: DataFrame, grid: TimeGrid
) -> DataFrame:
    """Run ``time_weighted`` on a fixed grid for channels from ``with_catalog_points``, and join the channel columns."""
    in_range = get_signal_for_points(signal.filter(grid.contains("ts")), channels)
    per_point = time_weighted(
        in_range,
        grid,
        ["point_id"],
        history=get_last_point_samples_before(signal, channels, grid.start),
    )
    return per_point.join(channels, "point_id")


def event_weighted(
    signal: DataFrame,
    interval: timedelta,
    keys: Sequence[str] = SERIES_KEY,
    origin: datetime | str = EPOCH,
) -> DataFrame:
    """Compute statistics that weight usable samples equally, for buckets that contain at least one.

    Returns the keys, ``bucket_ts``, ``n_samples`` and the four ``STATISTICS``. Uses the sample standard
    deviation, which is null for a single value. ``origin`` is a timestamp or a key column name.
    """
    ordered = slice_by_bucket(signal, keys, origin, interval).filter(
        "value is not null"
    )
    bucket = floor_timestamp(SLICE, interval, origin)
    summaries = ordered.groupBy(SLICE, *keys).agg(
        *moments.merge_summaries(PartialSummary.level("value", "1L"))
    )
    summaries = summaries.withColumn("bucket_ts", bucket)
    if _slices_split_buckets(signal, interval):
        summaries = moments.merge(summaries, [*keys, "bucket_ts"])
    return summaries.selectExpr(
        *keys,
        "bucket_ts",
        "weight as n_samples",
        "mean as avg_value",
        "low as min_value",
        "high as max_value",
        "sqrt(try_divide(variance * weight, weight - 1)) as std_value",
    )


def compute_summaries(
    signal: DataFrame,
    grid: TimeGrid,
    weighting: Weighting = Weighting.TIME,
    keys: Sequence[str] = SERIES_KEY,
    *,
    stamp_end: bool = False,
    history: DataFrame | None = None,
) -> DataFrame:
    """Compute time- or event-weighted ``STATISTICS`` for each bucket with data, labeled by its start or end time."""
    if weighting == Weighting.TIME:
        buckets = time_weighted(signal, grid, keys, history=history)
    else:
        in_range = signal.filter(grid.contains("ts"))
        buckets = event_weighted(
            in_range, grid.interval, [*keys, *grid.bound_columns], grid.start
        )
    label_ts = (
        add_duration("bucket_ts", grid.interval) if stamp_end else F.col("bucket_ts")
    )
    return buckets.select(
        *keys, *grid.bound_columns, label_ts.alias("bucket_ts"), *STATISTICS
    )


def range_summary(signal: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return one ``time_weighted`` row per series for the whole range, including series with no coverage."""
    return time_weighted(signal, TimeGrid.single(start, end), keep_empty=True)


def compute_filtered_summaries(
    signal: DataFrame,
    grid: TimeGrid,
    condition: Column,
    weighting: Weighting = Weighting.TIME,
    *,
    stamp_end: bool = False,
) -> DataFrame:
    """Run ``time_weighted`` or ``event_weighted`` on the samples whose ``value`` satisfies ``condition``.

    A rejected sample still ends the previous value's hold, and is not replaced by a later duplicate of its timestamp.
    """
    masked = signal.withColumn("value", F.when(condition, F.col("value")))
    if weighting == Weighting.TIME:
        buckets = time_weighted(masked, grid)
    else:
        buckets = event_weighted(
            masked.filter(grid.contains("ts")), grid.interval, origin=grid.start
        )
    return (
        buckets.withColumn("bucket_ts", add_duration("bucket_ts", grid.interval))
        if stamp_end
        else buckets
    )


def compute_sampled_filtered_summaries(
    signal: DataFrame, grid: TimeGrid, condition: Column, sample_interval: timedelta
) -> DataFrame:
    """Resample the held ``value`` every ``sample_interval`` and summarize the values that satisfy ``condition``."""
    filtered = interpolated_values(
        signal, TimeGrid(grid.start, grid.end, sample_interval)
    ).filter(condition)
    bucket = floor_timestamp("grid_ts", grid.interval, grid.start).alias("bucket_ts")
    return filtered.groupBy(*SERIES_KEY, bucket).agg(
        F.count("*").alias("n_passing"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def roll_up_summaries(
    summaries: DataFrame, grid: TimeGrid, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Roll up ``time_weighted`` output into the coarser buckets of ``grid`` without rereading samples."""
    rebucketed = summaries.withColumn(
        "bucket_ts", floor_timestamp("bucket_ts", grid.interval, grid.start)
    )
    # Partition by series: its buckets share keys and often values, so they compress far better together.
    merged = moments.merge(rebucketed, [*keys, "bucket_ts"], partition_by=keys)
    return _with_time_statistics(merged, grid.interval)


def compute_window_means(
    signal: DataFrame, windows: DataFrame, length: timedelta
) -> DataFrame:
    """Compute time-weighted ``avg_value`` over ``[ts, ts + length)`` per distinct series and ``ts`` in ``windows``.

    Windows may be unaligned and may overlap. Time is divided into aligned cells of ``length``, so each
    window is a suffix of one cell plus a prefix of the next. Running sums within the cells then give
    every mean, avoiding a range join of each sample to every window that covers it.
    """
    end = add_duration("ts", length)
    series_bounds = windows.groupBy(*SERIES_KEY).agg(
        F.min("ts").alias("since"), F.max(end).alias("until")
    )
    trimmed = trim_to_range(
        join_lookup(signal, series_bounds, SERIES_KEY),
        series_bounds.columns,
        "since",
        "until",
    ).drop("since", "until")
    boundaries = windows.select(
        *SERIES_KEY,
        F.posexplode(F.array("ts", floor_timestamp(end, length), end)).alias(
            "cut", "ts"
        ),
    )
    markers = boundaries.selectExpr(
        *SERIES_KEY, "ts", "cut = 0 as opens", "cut = 2 as closes"
    )
    events = align_signals(
        trimmed, SERIES_KEY, {"held": F.lit(True)}, markers
    ).withColumn("cell", floor_timestamp("ts", length))

    cell_window = series_window([*SERIES_KEY, "cell"])
    duration = micros_between(
        "ts",
        F.coalesce(
            F.lead("ts").over(cell_window.orderBy("ts")), add_duration("cell", length)
        ),
    )
    segments = events.withColumns(
        {
            "area": F.col("held") * duration,
            "covered": F.when(F.isnotnull("held"), duration),
        }
    )

    def build_partial_sums(window_start: Column, frame: WindowSpec) -> Column:
        sums = [F.sum(name).over(frame).alias(name) for name in ("area", "covered")]
        return F.struct(window_start.alias("ts"), *sums)

    suffix_frame = cell_window.orderBy(F.desc("ts")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_frame = cell_window.orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    partial_sums = F.array(
        build_partial_sums(F.when(F.col("opens"), F.col("ts")), suffix_frame),
        build_partial_sums(
            F.when(F.col("closes"), add_duration("ts", -length)), prefix_frame
        ),
    )
    return (
        segments.withColumn("shares", partial_sums)
        .select(*SERIES_KEY, F.inline("shares"))
        .filter("ts is not null")
        .groupBy(*SERIES_KEY, "ts")
        .agg(F.expr("try_divide(sum(area), sum(covered)) as avg_value"))
    )


def slice_by_bucket(
    signal: DataFrame, keys: Sequence[str], origin: datetime | str, interval: timedelta
) -> DataFrame:
    """Deduplicate and sort samples in bucket-aligned slices, anchoring each slice at its first non-null value.

    Precomputed slice boundaries are used if present, so only the buckets of hot series are split, into balanced
    parts. Otherwise slices have a fixed duration. Neither approach requires counting rows.
    """
    ordered = deduplicate_and_sort(
        signal, keys, slice_start=_slice_start(signal, origin, interval)
    )
    return ordered.withColumn(
        COMMON_ANCHOR, F.first("value", ignorenulls=True).over(slice_window(keys))
    )


def _slice_start(
    signal: DataFrame, origin: datetime | str, interval: timedelta
) -> Column:
    offset_in_bucket = F.pmod(
        micros_between(as_timestamp_column(origin), "ts"), to_micros(interval)
    )
    if SLICE_BOUNDARY in signal.columns:
        return F.greatest(add_duration("ts", -offset_in_bucket), SLICE_BOUNDARY)
    return add_duration(
        "ts", -(offset_in_bucket % to_micros(slice_length(signal.sparkSession)))
    )


def _slices_split_buckets(signal: DataFrame, interval: timedelta) -> bool:
    return SLICE_BOUNDARY in signal.columns or interval > slice_length(
        signal.sparkSession
    )


def _with_time_statistics(buckets: DataFrame, interval: timedelta) -> DataFrame:
    return buckets.selectExpr(
        "*",
        "mean as avg_value",
        "low as min_value",
        "high as max_value",
        "sqrt(variance) as std_value",
        f"weight / {to_micros(interval)} as coverage",
    )


def _grid_bounds(grid: TimeGrid) -> dict[str, Column]:
    return {
        "grid_start": F.unix_micros(as_timestamp_column(grid.start)),
        "grid_end": F.unix_micros(as_timestamp_column(grid.end)),
    }


def _summarize_nonempty_buckets(
    signal: DataFrame,
    grid: TimeGrid,
    keys: Sequence[str],
    linear: str | None,
    history: DataFrame | None,
    looks_ahead: bool,
    workload: Workload | None = None,
) -> DataFrame:
    """Summarize by bucket the samples in the range, the last one before it and, if ``looks_ahead``, the first after it."""
    boundary_samples = find_boundary_samples(
        signal if history is None else history,
        keys,
        grid.start,
        grid.end if looks_ahead else None,
    )
    in_range = signal.filter(grid.contains("ts"))
    if workload is None:
        slices = _summarize_slices(in_range, grid, keys, linear)
        slices = repartition_for_parallelism(
            slices.unionByName(
                _as_slices(boundary_samples, keys), allowMissingColumns=True
            ),
            *keys,
        )
    else:
        slices = _summarize_slices_by_workload(
            in_range, boundary_samples, grid, keys, linear, workload
        )
    return _merge_slices_into_buckets(
        slices, grid, keys, linear, _slices_split_buckets(signal, grid.interval)
    )


def _summarize_slices_by_workload(
    in_range: DataFrame,
    boundary_samples: DataFrame,
    grid: TimeGrid,
    keys: Sequence[str],
    linear: str | None,
    workload: Workload,
) -> DataFrame:
    """Return slice summaries partitioned by series, aggregating hot series before that shuffle and cold series after.

    Both paths sum the same values in the same order, so floating-point results are identical for any workload.
    """
    cold_samples, hot_samples = workload.split(
        in_range.filter(" and ".join(f"{key} is not null" for key in keys))
    )
    preaggregated = _as_slices(boundary_samples, keys)
    if hot_samples is not None:
        preaggregated = preaggregated.unionByName(
            _summarize_slices(hot_samples, grid, keys, linear).drop(SLICE),
            allowMissingColumns=True,
        )
    aliases = {
        name: f"ready_{name}" for name in preaggregated.columns if name not in keys
    }
    preaggregated = preaggregated.withColumn(
        "ts", F.timestamp_micros("first_t")
    ).withColumnsRenamed(aliases)
    is_raw_sample = F.isnull(aliases["first_t"])

    window = series_window(keys).orderBy("ts", "sample_id")
    has_next_in_slice = F.lead(SLICE).over(window) == F.col(SLICE)
    ordered = (
        repartition_for_parallelism(
            cold_samples.unionByName(preaggregated, allowMissingColumns=True),
            *keys,
            min_tasks=workload.n_tasks,
        )
        .withColumn("_earlier_ts", F.lag("ts").over(window))
        .filter("_earlier_ts is distinct from ts")
        .withColumn(
            SLICE,
            F.when(
                is_raw_sample, _slice_start(in_range, grid.start, grid.interval)
            ).otherwise(F.col("ts")),
        )
        .withColumns(
            {
                "next_in_slice": F.when(has_next_in_slice, F.lead("ts").over(window)),
                "next_value": F.when(has_next_in_slice, F.lead("value").over(window)),
            }
        )
        .withColumn(
            COMMON_ANCHOR,
            F.first("value", ignorenulls=True).over(
                series_window([*keys, SLICE]).orderBy("ts")
            ),
        )
    )
    slices = _aggregate_slices(
        ordered, keys, linear, *[F.max(name).alias(name) for name in aliases.values()]
    )
    return slices.withColumns(
        {
            name: F.when(is_raw_sample, F.col(name)).otherwise(F.col(aliases[name]))
            for name in aliases
        }
    )


def _summarize_slices(
    signal: DataFrame, grid: TimeGrid, keys: Sequence[str], linear: str | None
) -> DataFrame:
    """Return one row per series and slice, with its first and last sample and statistics for the time between them."""
    ordered = slice_by_bucket(signal, keys, grid.start, grid.interval)
    return _aggregate_slices(
        ordered.withColumn("next_value", F.lead("value").over(slice_window(keys))),
        keys,
        linear,
    )


def _aggregate_slices(
    ordered: DataFrame,
    keys: Sequence[str],
    linear: str | None,
    *extra_aggregates: Column,
) -> DataFrame:
    with_micros = ordered.selectExpr(
        "*", "unix_micros(ts) as t", "unix_micros(next_in_slice) as next_t"
    )
    segments = with_micros.selectExpr(
        "*", *_summarize_segment("", "next_", "t", "next_t", linear).columns()
    )
    return segments.groupBy(SLICE, *keys).agg(
        *moments.merge_summaries(PartialSummary()),
        F.expr("min(t) as first_t"),
        F.expr("min_by(value, t) as first_value"),
        F.expr("max(t) as last_t"),
        F.expr("max_by(value, t) as last_value"),
        F.expr("max_by(sample_id, t) as last_id"),
        F.expr("count(value) as n_samples"),
        F.expr("sum(value) as value_sum"),
        *extra_aggregates,
    )


def _as_slices(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    return samples.selectExpr(
        *keys,
        "unix_micros(ts) as first_t",
        "value as first_value",
        "unix_micros(ts) as last_t",
        "value as last_value",
        "sample_id as last_id",
        "0L as weight",
    )


def _merge_slices_into_buckets(
    slices: DataFrame,
    grid: TimeGrid,
    keys: Sequence[str],
    linear: str | None,
    buckets_are_split: bool,
) -> DataFrame:
    """Return one row per series and non-empty bucket, with its statistics and the endpoints of its trailing segment.

    Each slice adds a head segment from the previous sample or the bucket's start, whichever is later. A bucket's
    last slice also adds a tail segment up to the bucket's end. Expects ``slices`` to be partitioned by series.
    """
    window = series_window(keys).orderBy("first_t")
    with_neighbors = slices.withColumns(
        {
            "bucket": F.unix_micros(
                floor_timestamp(
                    F.timestamp_micros("first_t"), grid.interval, grid.start
                )
            ),
            "prior_t": F.lag("last_t").over(window),
            "prior_value": F.lag("last_value").over(window),
            "next_t": F.lead("first_t").over(window),
            "next_value": F.lead("first_value").over(window),
        }
    )
    bucket_end = f"(bucket + {to_micros(grid.interval)})"
    head = _summarize_segment(
        "prior_", "first_", "greatest(prior_t, bucket)", "first_t", linear
    )
    tail = _summarize_segment(
        "last_",
        "next_",
        "last_t",
        f"if(next_t < {bucket_end}, last_t, {bucket_end})",
        linear,
    )
    with_segments = with_neighbors.selectExpr(
        "*", *head.columns("head_"), *tail.columns("tail_")
    )
    partials = (
        PartialSummary.stored("head_"),
        PartialSummary(),
        PartialSummary.stored("tail_"),
    )
    anchor = F.coalesce("anchor", "tail_anchor", "head_mean")
    trailing_cols = ("last_t", "last_id", "last_value", "next_t", "next_value")

    if not buckets_are_split:
        merged = moments.merge_summaries(*partials, across_rows=False)
        anchored = with_segments.withColumn(COMMON_ANCHOR, anchor)
        return anchored.select(
            *keys,
            "bucket",
            *merged,
            "n_samples",
            "value_sum",
            "prior_t",
            *trailing_cols,
        )
    return (
        with_segments.withColumn(
            COMMON_ANCHOR, F.max(anchor).over(series_window([*keys, "bucket"]))
        )
        .groupBy(*keys, "bucket")
        .agg(
            *moments.merge_summaries(*partials),
            F.expr("sum(n_samples) as n_samples"),
            F.expr("sum(value_sum) as value_sum"),
            F.expr("min_by(prior_t, first_t) as prior_t"),
            *[F.max_by(name, "first_t").alias(name) for name in trailing_cols],
        )
    )


def _fill_buckets(
    buckets: DataFrame,
    grid: TimeGrid,
    keys: Sequence[str],
    linear: str | None,
    keep_empty: bool,
    with_closing: bool,
) -> DataFrame:
    """Gap-fill from each non-empty bucket up to the next, and clip the result to the grid's range."""
    interval_micros = to_micros(grid.interval)
    first_bucket = "greatest(bucket, grid_start)"
    last_bucket = f"least(next_t, grid_end) - {interval_micros}"
    if keep_empty:
        first_bucket = f"if(prior_t is null, grid_start, {first_bucket})"
    exploded = explode_steps(
        buckets.withColumns(_grid_bounds(grid)),
        first_bucket,
        last_bucket,
        interval_micros,
        "filled",
    )
    gap_summary = _summarize_segment(
        "last_",
        "next_",
        "filled",
        f"if(filled > bucket, filled + {interval_micros}, filled)",
        linear,
    )
    last_sample = "named_struct('ts', timestamp_micros(last_t), 'sample_id', last_id, 'value', last_value)"
    closing_expr = f"if(filled = grid_end - {interval_micros} and last_t < grid_end, {last_sample}, null) as closing"
    filled = exploded.selectExpr(
        *keys,
        "timestamp_micros(filled) as bucket_ts",
        *gap_summary.unless("filled = bucket", PartialSummary()).columns(),
        "if(filled = bucket, n_samples, 0) as n_samples",
        "if(filled = bucket, try_divide(value_sum, n_samples), null) as event_avg",
        *([closing_expr] if with_closing else []),
    )
    return filled if keep_empty else filled.filter("weight > 0")


def _summarize_segment(
    left_prefix: str, right_prefix: str, start: str, end: str, linear: str | None
) -> PartialSummary:
    """Summarize the segment ``[start, end)`` between two samples, identified by their column prefixes."""
    duration = f"({end} - {start})"
    if linear is None:
        return PartialSummary.level(f"{left_prefix}value", duration)

    start_fraction, end_fraction = (
        f"nvl(try_divide({bound} - {left_prefix}t, {right_prefix}t - {left_prefix}t), 0)"
        for bound in (start, end)
    )
    target_value = f"nvl(if({linear}, {right_prefix}value, null), {left_prefix}value)"
    return PartialSummary.ramp(
        f"{left_prefix}value", target_value, duration, start_fraction, end_fraction
    )
