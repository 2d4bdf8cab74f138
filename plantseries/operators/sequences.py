"""Operators on consecutive rows of a series: gap detection and filling, value runs and counter deltas."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantseries.functions.times import (
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    round_timestamp,
    add_duration,
    utc_date,
)
from plantseries.operators.grid import explode_steps
from plantseries.operators.signals import SLICE, deduplicate_and_sort, with_next
from plantseries.schemas import SERIES_KEY

_CELLS_PER_ROW = 16


def detect_gaps(df: DataFrame, keys: Sequence[str], threshold: timedelta) -> DataFrame:
    """Return each pair of consecutive timestamps in a series that are strictly more than ``threshold`` apart.

    A time bucket of that length cannot contain a gap, so only its first and last timestamp are needed. Partial
    aggregation reduces the rows to those before the shuffle, and packs adjacent buckets into one fixed-size row.
    """
    bucketed = df.select(
        *keys,
        "ts",
        floor_div(F.unix_micros("ts"), max(to_micros(threshold), 1)).alias("_cell"),
    )
    bucket_ts_exprs = [
        f"if(_place = {offset}, ts, null)" for offset in range(_CELLS_PER_ROW)
    ]
    bounds_sql = ", ".join(f"min({ts}), max({ts})" for ts in bucket_ts_exprs)
    packed = (
        bucketed.withColumn("_place", F.pmod("_cell", _CELLS_PER_ROW))
        .groupBy(*keys, floor_div(F.col("_cell"), _CELLS_PER_ROW))
        .agg(F.expr(f"array_distinct(array_compact(array({bounds_sql}))) as times"))
        .select(*keys, "times", F.get("times", 0).alias("ts"))
    )
    pairs_sql = "inline(transform(times, (t, i) -> named_struct('ts', t, 'next_ts', nvl(get(times, i + 1), next_ts))))"
    pairs = with_next(
        deduplicate_and_sort(packed, keys, precedence=()), keys
    ).selectExpr(*keys, pairs_sql)
    gap_micros = micros_between("ts", "next_ts")
    return pairs.filter(gap_micros > to_micros(threshold)).select(
        *keys,
        F.col("ts").alias("gap_start"),
        F.col("next_ts").alias("gap_end"),
        (gap_micros / to_micros(SECOND)).alias("gap_seconds"),
    )


def fill_gaps(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str], interval: timedelta
) -> DataFrame:
    """Deduplicate each series by timestamp and forward-fill every gap longer than ``interval``.

    The first row by ``precedence`` is kept for each timestamp. Both ends of a gap are rounded to the interval's
    grid, and rows flagged ``is_filled`` are inserted at the grid timestamps strictly between them.
    """
    interval_micros = to_micros(interval)
    pairs = with_next(deduplicate_and_sort(df, keys, precedence), keys).withColumn(
        "_from", round_timestamp("ts", interval)
    )
    n_between = (
        micros_between("_from", round_timestamp("next_ts", interval)) / interval_micros
    ).cast("long") - 1
    n_copies = F.greatest(
        F.when(micros_between("ts", "next_ts") > interval_micros, n_between), F.lit(0)
    )
    exploded = explode_steps(
        pairs.withColumn("_n_copies", n_copies),
        "0",
        "_n_copies",
        1,
        "_copy",
        [*keys, "ts"],
    )
    is_filled = F.col("_copy") > 0
    ts = F.when(
        is_filled, add_duration("_from", F.col("_copy") * interval_micros)
    ).otherwise(F.col("ts"))
    return exploded.withColumns({"ts": ts, "is_filled": is_filled}).select(
        *df.columns, "is_filled"
    )


def find_value_runs(
    signal: DataFrame, keys: Sequence[str] = SERIES_KEY, wanted: Column | None = None
) -> DataFrame:
    """Return the maximal runs of consecutive samples with the same ``value``, which may be of any type or null.

    Each run has a start ``ts``, ``last_ts``, ``n_samples`` and ``next_ts`` (the start of the next run).
    Runs are computed per time slice, then merged across slice boundaries. ``wanted`` is a filter predicate
    on the runs; for those fully contained in a slice, it is applied before the second shuffle.
    """
    wanted = F.lit(True) if wanted is None else wanted
    single_sample_runs = deduplicate_and_sort(signal, keys).selectExpr(
        "*",
        "ts as last_ts",
        "next_in_slice as next_ts",
        "1L as n_samples",
        "true as is_first",
    )
    slice_runs = (
        _merge_adjacent_runs(single_sample_runs, [SLICE, *keys])
        .withColumn("_lane", F.expr(f"if(is_first or next_ts is null, null, {SLICE})"))
        .filter(F.isnull("_lane") | wanted)
        .withColumn("_hash", F.xxhash64(*keys, "_lane"))
    )
    merged_runs = _merge_adjacent_runs(slice_runs, ["_hash", *keys, "_lane"])
    return merged_runs.filter(wanted).select(
        *keys, "ts", "last_ts", "next_ts", "n_samples", "value"
    )


def compute_counter_deltas(signal: DataFrame) -> DataFrame:
    """Compute the daily increase of cumulative counters. A decrease is a reset to zero, so its delta is the new value."""
    pairs = with_next(
        deduplicate_and_sort(signal).filter("value is not null"), SERIES_KEY, ["value"]
    ).filter("next_ts is not null")
    return pairs.groupBy(*SERIES_KEY, utc_date("next_ts").alias("sample_day")).agg(
        F.expr(
            "sum(if(next_value < value, next_value, next_value - value)) as increase"
        ),
        F.expr("count(*) as n_steps"),
        F.expr("count_if(next_value < value) as n_resets"),
    )


def _merge_adjacent_runs(runs: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Merge each run flagged ``is_first`` into the previous run if their values are equal."""
    window = Window.partitionBy(*partition_keys).orderBy("ts")
    flagged = runs.withColumns(
        {
            "_continues": F.col("is_first")
            & F.lag("value").over(window).eqNullSafe(F.col("value")),
            "next_ts": F.coalesce("next_ts", F.lead("ts").over(window)),
            "is_first": F.row_number().over(window) == 1,
        }
    )
    return (
        flagged.withColumn(
            "_run", F.sum((~F.col("_continues")).cast("int")).over(window)
        )
        .groupBy(*partition_keys, "_run", "value")
        .agg(
            F.expr("min(ts) as ts"),
            F.expr("max(last_ts) as last_ts"),
            F.expr("max_by(next_ts, ts) as next_ts"),
            F.expr("sum(n_samples) as n_samples"),
            F.expr("bool_or(is_first) as is_first"),
        )
    )
