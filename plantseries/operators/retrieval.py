"""Time series retrieval: range queries, snapshots, point-in-time lookups and resampling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantseries.functions.numbers import finite
from plantseries.functions.times import (
    floor_div,
    floor_timestamp,
    as_timestamp_column,
    to_micros,
    micros_between,
    add_duration,
)
from plantseries.operators.catalog import filter_samples_by_points
from plantseries.operators.grid import TimeGrid, explode_steps
from plantseries.operators.groups import (
    descending,
    deduplicate_by_key,
    hash_prefixed_keys,
)
from plantseries.operators.joins import join_lookup
from plantseries.operators.signals import (
    SLICE,
    series_window,
    deduplicate_and_sort,
    find_boundary_samples,
    aggregate_by_timestamp,
    time_rank,
    usable_text,
    usable_value,
)
from plantseries.schemas import SERIES_KEY
from plantseries.session import is_small, slice_length, repartition_for_parallelism
from plantseries.storage.scratch import materialize

# Candidate match columns for each retrieval mode, in order of preference.
_MATCHES_BY_MODE = {
    "at_or_before": ("exact", "earlier"),
    "before": ("earlier",),
    "at_or_after": ("exact", "later"),
    "after": ("later",),
    "exact": ("exact",),
}


class Boundary(StrEnum):
    """How a range query handles its start and end boundaries."""

    INSIDE = "inside"
    OUTSIDE = "outside"
    INTERPOLATED = "interpolated"


def scan_samples(
    samples: DataFrame, tags: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the distinct samples for ``tags`` in ``[start, end)``, including bad-quality and superseded ones."""
    filtered = filter_samples_by_points(
        samples.filter(TimeGrid.single(start, end).contains("ts")), tags
    )
    cleaned = filtered.withColumn("value_num", finite(F.col("value_num")))
    return cleaned.select(
        "sample_id", *SERIES_KEY, "ts", "value_num", "is_good"
    ).distinct()


def get_latest_samples(samples: DataFrame) -> DataFrame:
    """Return the latest sample for each series regardless of quality, with null values if it is bad."""
    readings = samples.select(
        *SERIES_KEY,
        "sample_id",
        "ts",
        usable_value().alias("value_num"),
        usable_text().alias("value_text"),
        "is_good",
    )
    return deduplicate_by_key(
        readings, SERIES_KEY, descending(F.unix_micros("ts")), "sample_id"
    )


def current_values(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every catalog point with its latest sample, or with nulls if it has none."""
    snapshot = catalog.select("point_id", *SERIES_KEY).join(
        get_latest_samples(samples), list(SERIES_KEY), "left"
    )
    return snapshot.select(
        "point_id", *SERIES_KEY, "ts", "value_num", "value_text", "is_good"
    )


def filter_values(
    signal: DataFrame, condition: Column, keep_filtered: bool = False
) -> DataFrame:
    """Return the recorded samples whose ``value`` satisfies ``condition``.

    With ``keep_filtered``, other samples are kept with a null value and flagged ``is_filtered``.
    Series with no matching samples are always dropped.
    """
    is_match = F.coalesce(F.isnotnull("value") & condition, F.lit(False))
    flagged = deduplicate_and_sort(signal).withColumns(
        {"value": F.when(is_match, F.col("value")), "is_filtered": ~is_match}
    )
    if keep_filtered:
        # Join the series-level flag back per slice to avoid reshuffling the samples.
        slice_flags = flagged.groupBy(SLICE, *SERIES_KEY).agg(
            F.bool_and("is_filtered").alias("is_dropped")
        )
        series_flags = slice_flags.withColumn(
            "is_dropped", F.bool_and("is_dropped").over(series_window(SERIES_KEY))
        )
        result = flagged.join(
            series_flags.filter("not is_dropped"), [SLICE, *SERIES_KEY], "left_semi"
        )
    else:
        result = flagged.filter("not is_filtered")
    return result.select(*SERIES_KEY, "ts", "value", "is_filtered")


def interpolated_values(
    signal: DataFrame,
    grid: TimeGrid,
    linear: str | None = None,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Resample each series onto a fixed grid, returning its ``value`` at every bucket start (``grid_ts``).

    The value is forward-filled from the latest sample at or before ``grid_ts``, recorded at ``sample_ts``. Where
    the boolean column ``linear`` is true and the next sample is usable, it is linearly interpolated instead.
    Only the first and last sample of each grid interval are needed, so the rest are dropped before the shuffle.
    """
    interval_micros = to_micros(grid.interval)
    n_points = to_micros(grid.end - grid.start) // interval_micros
    next_point = -floor_div(
        micros_between("ts", as_timestamp_column(grid.start)), interval_micros
    )
    series_keys = [*keys, *([linear] if linear else [])]

    def boundary_sample(ts: Column, sort_key: Column) -> Column:
        return F.struct(
            ts.alias("ts"), F.min_by("value", time_rank(sort_key)).alias("value")
        )

    first = boundary_sample(F.min("ts"), F.unix_micros("ts"))
    last = boundary_sample(F.max("ts"), -F.unix_micros("ts"))
    interval_bounds = (
        signal.withColumn(
            "point", F.least(F.greatest(next_point, F.lit(0)), F.lit(n_points))
        )
        .groupBy(*series_keys, "point")
        .agg(first.alias("first"), last.alias("last"))
    )
    window = series_window(series_keys).orderBy("point")
    point_ranges = repartition_for_parallelism(
        interval_bounds, *series_keys
    ).withColumns(
        {
            "from_point": F.when(F.row_number().over(window) == 1, 0).otherwise(
                F.col("point")
            ),
            "to_point": F.lead("point", default=n_points).over(window) - 1,
            "next": F.lead("first").over(window),
        }
    )
    points = explode_steps(
        point_ranges, "from_point", "to_point", 1, "grid_point"
    ).withColumn(
        "grid_ts",
        add_duration(
            as_timestamp_column(grid.start), F.col("grid_point") * interval_micros
        ),
    )
    value = F.col("last.value")
    if linear:
        fraction = F.try_divide(
            micros_between("last.ts", "grid_ts"), micros_between("last.ts", "next.ts")
        )
        value = F.coalesce(
            F.when(F.col(linear), value + (F.col("next.value") - value) * fraction),
            value,
        )
    has_sample = F.col("grid_point") >= F.col("point")
    return points.select(
        *keys,
        "grid_ts",
        F.when(has_sample, value).alias("value"),
        F.when(has_sample, F.col("last.ts")).alias("sample_ts"),
    )


def filtered_interpolation(
    signal: DataFrame, grid: TimeGrid, condition: Column, linear: str | None = None
) -> DataFrame:
    """Return ``interpolated_values`` only where the latest sample's ``value`` satisfies ``condition``.

    Interpolation never uses or skips over a non-matching sample; the previous value is forward-filled up to it.
    """
    masked = signal.withColumn("value", F.when(condition, F.col("value")))
    return interpolated_values(masked, grid, linear).filter("value is not null")


def recorded_values(
    signal: DataFrame,
    start: datetime,
    end: datetime,
    boundaries: Sequence[Boundary] = (Boundary.INSIDE,),
    linear: str | None = None,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return the samples in ``[start, end)``, once for each boundary type in ``boundaries``.

    ``OUTSIDE`` adds the nearest sample outside each boundary. ``INTERPOLATED`` adds the value at each
    boundary that has a sample at or before it, flagged ``is_computed`` unless the timestamps match exactly.
    """
    columns = [*keys, "ts", "value"]
    boundary_type = F.explode(
        F.lit([Boundary(boundary).value for boundary in boundaries])
    )
    in_range = deduplicate_and_sort(
        signal.filter(TimeGrid.single(start, end).contains("ts")), keys
    )
    result = in_range.select(
        boundary_type.alias("boundary_type"),
        *columns,
        F.lit(False).alias("is_computed"),
    )
    if Boundary.OUTSIDE in boundaries:
        outside_samples = find_boundary_samples(signal, keys, start, end)
        result = result.union(
            outside_samples.select(
                F.lit(Boundary.OUTSIDE.value), *columns, F.lit(False)
            )
        )
    if Boundary.INTERPOLATED in boundaries:
        boundary_grid = TimeGrid(start, end + (end - start), end - start)
        interpolated = interpolated_values(
            signal, boundary_grid, linear, keys
        ).withColumnRenamed("grid_ts", "ts")
        is_computed = F.col("sample_ts") < F.col("ts")
        # A sample exactly at the start is already in range, and a boundary with no prior sample has no value.
        boundary_values = interpolated.filter(
            is_computed | (F.col("sample_ts") == as_timestamp_column(end))
        )
        result = result.union(
            boundary_values.select(
                F.lit(Boundary.INTERPOLATED.value), *columns, is_computed
            )
        )
    return result


def filtered_recorded_values(
    signal: DataFrame,
    start: datetime,
    end: datetime,
    condition: Column | None = None,
    boundary: Boundary = Boundary.INSIDE,
    *,
    keep_filtered: bool = False,
    linear: str | None = None,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return ``recorded_values`` for one boundary type, treating any ``value`` that fails ``condition`` as unusable.

    Boundary values are never interpolated from or towards a non-matching sample. Rows with a null value are dropped,
    or flagged ``is_filtered`` if ``keep_filtered`` is set.
    """
    masked = (
        signal
        if condition is None
        else signal.withColumn("value", F.when(condition, F.col("value")))
    )
    values = recorded_values(masked, start, end, [boundary], linear, keys).drop(
        "boundary_type"
    )
    flagged = values.withColumn("is_filtered", F.isnull("value"))
    return flagged if keep_filtered else flagged.filter("not is_filtered")


def value_as_of(samples: DataFrame, probes: DataFrame) -> DataFrame:
    """As-of join each probe to the recorded sample at, before or after its timestamp, with no distance limit.

    ``retrieval_mode`` is ``at_or_before`` (the default when null), ``before``, ``at_or_after``, ``after`` or
    ``exact``. Each distinct probe timestamp is resolved once, by sorting it with the samples in its time slice. If
    that slice has no match, the nearest boundary sample of another slice is used. Samples are scanned and shuffled
    once; ``SampleIndex.samples_for`` avoids most of that scan. Unmatched probes are returned with nulls.
    """
    requests = probes.selectExpr(
        "probe_id",
        *SERIES_KEY,
        "probe_ts as ts",
        "nvl(retrieval_mode, 'at_or_before') as mode",
    )
    has_join_keys = F.expr(
        "server_name is not null and tag_name is not null and ts is not null"
    )
    values = [usable_value().alias("value_num"), usable_text().alias("value_text")]
    recorded = samples.select(
        *SERIES_KEY,
        "ts",
        F.struct(F.expr("ts as sample_ts"), "sample_id", *values).alias("sample"),
    )

    neighbours = materialize(
        _prune_samples(
            find_neighbours_in_slice(
                recorded, requests.filter(has_join_keys).select(*SERIES_KEY, "ts")
            )
        )
    )
    candidate_exprs = [
        "first as exact",
        "nvl(earlier, before_slice) as earlier",
        "nvl(later, after_slice) as later",
    ]
    candidates = neighbours.filter("is_asked").join(
        _find_slice_neighbours(neighbours), [SLICE, *SERIES_KEY]
    )
    join_keys = [*SERIES_KEY, "ts"]
    joined = join_lookup(
        requests.filter(has_join_keys),
        candidates.selectExpr(*join_keys, *candidate_exprs),
        join_keys,
        split_by=["probe_id"],
    )
    best_match = F.coalesce(
        *[
            F.when(F.col("mode") == mode, F.coalesce(*cols))
            for mode, cols in _MATCHES_BY_MODE.items()
        ]
    )
    fields = [
        best_match[name].alias(name)
        for name in ("sample_id", "sample_ts", "value_num", "value_text")
    ]
    null_key_probes = requests.filter(~has_join_keys).select("probe_id")
    return joined.select("probe_id", *fields).unionByName(
        null_key_probes, allowMissingColumns=True
    )


def plot_values(
    signal: DataFrame, start: datetime, end: datetime, pixels: int
) -> DataFrame:
    """Downsample each series while preserving its line chart at a width of ``pixels``.

    Keeps the first, last, minimum and maximum usable sample of each pixel column; see Jugel et
    al., "M4: A Visualization-Oriented Time Series Data Aggregation", PVLDB 2014.
    """
    in_range = signal.filter(TimeGrid.single(start, end).contains("ts"))
    range_micros = to_micros(end - start)
    pixel = floor_div(
        micros_between(as_timestamp_column(start), "ts") * pixels, range_micros
    )
    if (end - start) / pixels <= slice_length(signal.sparkSession):
        # Use one slice per pixel column so the aggregation needs no second shuffle.
        ordered = deduplicate_and_sort(
            in_range,
            slice_start=add_duration(
                as_timestamp_column(start), floor_div(pixel * range_micros, pixels)
            ),
        )
        group_keys = [SLICE, *SERIES_KEY, "pixel_no"]
    else:
        ordered = deduplicate_and_sort(in_range)
        group_keys = hash_prefixed_keys([*SERIES_KEY, "pixel_no"])
    sort_keys = {
        "first": "ts",
        "last": "-unix_micros(ts)",
        "min": "struct(value, ts)",
        "max": "struct(-value, ts)",
    }
    extrema = (
        ordered.filter("value is not null")
        .withColumn("pixel_no", pixel.cast("int"))
        .groupBy(*group_keys)
        .agg(
            *[
                F.expr(f"min_by(struct(ts, value), {sort_key}) as {kind}_pick")
                for kind, sort_key in sort_keys.items()
            ]
        )
    )
    downsampled = extrema.select(
        "*",
        F.inline(F.array_distinct(F.array(*[f"{kind}_pick" for kind in sort_keys]))),
    )
    flags = [f"ts = {kind}_pick.ts as is_{kind}" for kind in sort_keys]
    return downsampled.selectExpr(*SERIES_KEY, "ts", "pixel_no", "value", *flags)


def find_neighbours_in_slice(samples: DataFrame, probe_times: DataFrame) -> DataFrame:
    """Return each probe time with the ``earlier`` and ``later`` sample in its slice, plus the slice boundary rows.

    Both inputs need the series key and ``ts``. ``samples`` also needs a ``sample`` struct whose leading fields are
    ``sample_ts`` and ``sample_id``. Each output row represents the samples from ``first`` to ``last``, if any, and
    ``is_asked`` flags the rows at a probe time.
    """
    slice_keys = [SLICE, *SERIES_KEY]
    slice_start = floor_timestamp("ts", slice_length(samples.sparkSession))
    probes = probe_times.withColumns({SLICE: slice_start, "is_asked": F.lit(True)})
    samples = samples.withColumn(SLICE, slice_start)
    last = F.min("sample")
    if is_small(probe_times):
        # Broadcast the probed slices so each task can aggregate every other slice to a single row.
        probed_slices = probes.selectExpr(*slice_keys, "true as is_probed").distinct()
        flagged = filter_samples_by_points(samples, probed_slices).join(
            F.broadcast(probed_slices), slice_keys, "left"
        )
        samples = flagged.withColumn(
            "ts", F.when(F.col("is_probed"), F.col("ts")).otherwise(F.col(SLICE))
        )
        sort_key = F.struct("sample.sample_ts", descending("sample.sample_id"))
        last = F.coalesce(
            F.max_by("sample", F.when(F.isnull("is_probed"), sort_key)), last
        )
    # Prefix the keys with their hash so the sort compares a short prefix instead of long names.
    rows = samples.unionByName(probes, allowMissingColumns=True).withColumn(
        "_hash", F.hash(*slice_keys)
    )
    aggregates = [
        F.min("sample").alias("first"),
        last.alias("last"),
        F.expr("count(is_asked) > 0 as is_asked"),
    ]
    window = Window.partitionBy("_hash", *slice_keys).orderBy("ts")
    neighbours = {
        "earlier": F.expr("lag(last) ignore nulls"),
        "later": F.expr("lead(first) ignore nulls"),
    }
    return (
        aggregate_by_timestamp(rows, ["_hash", *slice_keys], aggregates)
        .withColumns(
            {name: neighbour.over(window) for name, neighbour in neighbours.items()}
        )
        .filter("is_asked or earlier is null or later is null")
        .drop("_hash")
    )


def _prune_samples(neighbours: DataFrame) -> DataFrame:
    """Null out all samples except candidate probe matches and slice boundaries, flagging the latter ``is_edge``."""
    return neighbours.withColumns(
        {
            "is_edge": F.expr(
                "first is not null and (earlier is null or later is null)"
            ),
            "first": F.expr("if(is_asked or earlier is null, first, null)"),
            "last": F.expr("if(later is null, last, null)"),
            **{
                name: F.when(F.col("is_asked"), F.col(name))
                for name in ("ts", "earlier", "later")
            },
        }
    )


def _find_slice_neighbours(neighbours: DataFrame) -> DataFrame:
    """Return each probed slice with the series' last sample before it and first sample after it."""
    slice_keys = [SLICE, *SERIES_KEY]
    slice_bounds = neighbours.filter("is_edge").select(*slice_keys, "first", "last")
    probed_slices = (
        neighbours.filter("is_asked").select(*slice_keys, "is_asked").distinct()
    )
    repartitioned = slice_bounds.unionByName(
        probed_slices, allowMissingColumns=True
    ).repartition(*SERIES_KEY)
    slices = repartitioned.groupBy(*hash_prefixed_keys(slice_keys)).agg(
        F.expr("min_by(first, first.sample_ts) as first"),
        F.expr("max_by(last, last.sample_ts) as last"),
        F.expr("bool_or(is_asked) as is_probed"),
    )
    window = series_window(SERIES_KEY).orderBy(SLICE)
    before, after = (
        F.expr(f"{offset_expr} ignore nulls").over(window)
        for offset_expr in ("lag(last)", "lead(first)")
    )
    with_neighbours = slices.withColumns({"before_slice": before, "after_slice": after})
    return with_neighbours.filter("is_probed").select(
        *slice_keys, "before_slice", "after_slice"
    )
