"""A persisted index over raw samples that stores each series' time slices, with row counts and boundary samples.

A slice is one UTC day, split further at timestamp quantiles for high-volume series. The statistics are computed once
at ingestion and serve two purposes. Aggregations get evenly sized slices without counting rows, so even a burst
within a single minute is spread across many tasks. Point-in-time lookups use the boundary samples to prune the scan
to a few slices, no matter how far the matching sample is from the requested time.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, time
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantseries.functions.times import (
    DAY,
    MICROSECOND,
    floor_timestamp,
    from_micros,
    as_timestamp_column,
    utc_date,
)
from plantseries.operators.groups import hash_prefixed_keys
from plantseries.operators.joins import broadcast_if_small, join_lookup
from plantseries.operators.signals import SLICE_BOUNDARY, earliest, latest
from plantseries.schemas import SERIES_KEY
from plantseries.session import slice_length
from plantseries.storage.scratch import materialize
from plantseries.storage.tables import DAY_COLUMN, DailyTable

SLICE_ROWS = 1_000_000
# Quantiles are estimated from a hash-based sample of the timestamps, with this many sampled per slice.
_SAMPLES_PER_SLICE = 32
# These step sizes let a binary search cover about a million slice boundaries per series and day.
_BINARY_SEARCH_STEPS = [1 << power for power in reversed(range(20))]

_SAMPLE_COLUMNS = ("sample_id", "ts", "value_num", "value_text", "is_good")
_BOUNDARY_SAMPLE_TYPE = "struct<sample_id: bigint, ts: timestamp, value_num: double, value_text: string, is_good: boolean>"
_SCHEMA = f"server_name string, tag_name string, {SLICE_BOUNDARY} timestamp, n_rows bigint, first {_BOUNDARY_SAMPLE_TYPE}, last {_BOUNDARY_SAMPLE_TYPE}"
# Slices that start after midnight are stored separately, because aggregations only need those.
_AT_MIDNIGHT, _WITHIN_DAY = "midnight", "later"


class SampleIndex:
    """Index over an append-only table whose rows are added in ``arrived_at`` order.

    Results remain correct if rows were appended since the last update, but the work may be more skewed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = DailyTable(
            spark, path, _SCHEMA, SLICE_BOUNDARY, section_column="opens"
        )

    @property
    def seen_until(self) -> datetime | None:
        """The watermark (latest indexed arrival time), or ``None`` if nothing has been indexed."""
        watermark_micros = self.table.progress.get("seen_until")
        return None if watermark_micros is None else from_micros(watermark_micros)

    def read(self) -> DataFrame:
        """Return one row per series and slice: its start ``cut_ts``, ``n_rows``, and ``first`` and ``last`` samples."""
        return self.table.read()

    def update(self, samples_df: DataFrame, slice_rows: int = SLICE_ROWS) -> None:
        """Reindex the days that have new samples, using slices of about ``slice_rows`` distinct timestamps."""
        arrivals_df = (
            samples_df.filter(self._is_new())
            .groupBy(utc_date("ts"))
            .agg(F.unix_micros(F.max("arrived_at")))
        )
        if not (latest_arrival_by_day := dict(arrivals_df.collect())):
            return
        affected_df = samples_df.filter(_build_day_filter(latest_arrival_by_day))
        sample = F.struct(*_SAMPLE_COLUMNS)
        slices_df = (
            _with_slice_start(
                affected_df,
                materialize(_compute_slice_boundaries(affected_df, slice_rows)),
            )
            .groupBy(*hash_prefixed_keys([*SERIES_KEY, SLICE_BOUNDARY]))
            .agg(
                F.count("*").alias("n_rows"),
                earliest(sample).alias("first"),
                latest(sample).alias("last"),
            )
            .withColumn(
                "opens",
                F.when(
                    F.col(SLICE_BOUNDARY) == floor_timestamp(SLICE_BOUNDARY, DAY),
                    _AT_MIDNIGHT,
                ).otherwise(_WITHIN_DAY),
            )
        )
        rebalanced_df = self.table.with_day(slices_df).hint("rebalance", DAY_COLUMN)
        self.table.replace_days(
            rebalanced_df, progress={"seen_until": max(latest_arrival_by_day.values())}
        )

    def sliced(self, samples_df: DataFrame) -> DataFrame:
        """Add ``cut_ts``, the slice key used by aggregations, to samples or a signal.

        Timestamps after the watermark have no index statistics and fall back to fixed-duration slices.
        """
        if self.seen_until is None:
            return samples_df
        unindexed_start = as_timestamp_column(self.seen_until + MICROSECOND)
        fallback_start = F.greatest(
            floor_timestamp("ts", slice_length(samples_df.sparkSession)),
            unindexed_start,
        )
        slice_start = F.when(
            F.col("ts") < unindexed_start, F.col(SLICE_BOUNDARY)
        ).otherwise(fallback_start)
        return _with_slice_start(samples_df, self._cuts()).withColumn(
            SLICE_BOUNDARY, slice_start
        )

    def samples_for(self, samples_df: DataFrame, probes_df: DataFrame) -> DataFrame:
        """Prune the samples to a subset that gives the same ``value_as_of`` results for the probes.

        Keeps the slices that overlap the probes, the boundary samples of all other slices, and rows that arrived since
        the last update. The table is scanned once, with both the day and arrival-time predicates pushed down.
        """
        if self.seen_until is None:
            return samples_df
        boundaries_df = self._cuts()
        slices_df = self.read()
        join_keys = [*SERIES_KEY, SLICE_BOUNDARY]
        sliced_probes_df = _with_slice_start(
            probes_df.selectExpr(*SERIES_KEY, "probe_ts as ts"), boundaries_df
        )
        ranges_df = sliced_probes_df.groupBy(join_keys).agg(
            F.min("ts").alias("since"), F.max("ts").alias("until")
        )
        matched_slices_df = materialize(
            slices_df.join(ranges_df, join_keys)
            .filter("n_rows > 2 and since <= last.ts and until >= first.ts")
            .selectExpr(*join_keys, "true as is_opened")
        )
        days = [
            day
            for (day,) in matched_slices_df.select(utc_date(SLICE_BOUNDARY))
            .distinct()
            .collect()
        ]
        scanned_df = _with_slice_start(
            samples_df.filter(_build_day_filter(days) | self._is_new()), boundaries_df
        )
        pruned_df = scanned_df.join(
            broadcast_if_small(matched_slices_df), join_keys, "left"
        ).filter(F.col("is_opened") | self._is_new())
        boundary_samples_df = slices_df.select(
            *SERIES_KEY, F.inline(F.array_distinct(F.array("first", "last")))
        )
        return boundary_samples_df.unionByName(
            pruned_df.select(boundary_samples_df.columns)
        )

    def _is_new(self) -> Column:
        return (
            F.lit(True)
            if self.seen_until is None
            else F.col("arrived_at") > as_timestamp_column(self.seen_until)
        )

    def _cuts(self) -> DataFrame:
        return self.table.read_days(self.table.days, _WITHIN_DAY)


def _compute_slice_boundaries(samples_df: DataFrame, slice_rows: int) -> DataFrame:
    """Compute intraday boundaries per series; most have none. Resent samples share a timestamp and count once."""
    stride = max(slice_rows // _SAMPLES_PER_SLICE, 1)
    sampled_times_df = (
        samples_df.filter(F.pmod(F.xxhash64(*SERIES_KEY, "ts"), stride) == 0)
        .select(*SERIES_KEY, "ts")
        .distinct()
    )
    row_idx = (
        F.row_number().over(
            Window.partitionBy(*SERIES_KEY, utc_date("ts")).orderBy("ts")
        )
        - 1
    )
    boundaries_df = sampled_times_df.withColumn("earlier", row_idx).filter(
        f"earlier > 0 and earlier % {slice_rows // stride} = 0"
    )
    return boundaries_df.selectExpr(*SERIES_KEY, f"ts as {SLICE_BOUNDARY}")


def _with_slice_start(df: DataFrame, boundaries_df: DataFrame) -> DataFrame:
    """Add each row's slice start: the latest boundary at or before ``ts`` for its series and day, or else midnight."""
    grouped = boundaries_df.groupBy(
        *SERIES_KEY, floor_timestamp(SLICE_BOUNDARY, DAY).alias("_midnight")
    )
    lookup_df = grouped.agg(F.sort_array(F.collect_list(SLICE_BOUNDARY)).alias("_cuts"))
    keyed_df = df.withColumn("_midnight", floor_timestamp("ts", DAY))
    joined_df = join_lookup(keyed_df, lookup_df, [*SERIES_KEY, "_midnight"], "left")

    def advance_search(offset: Column, step: Column) -> Column:
        return F.when(
            F.get("_cuts", offset + step - 1) <= F.col("ts"), offset + step
        ).otherwise(offset)

    boundary = F.when(
        F.isnotnull("_cuts"),
        F.get(
            "_cuts",
            F.aggregate(F.lit(_BINARY_SEARCH_STEPS), F.lit(0), advance_search) - 1,
        ),
    )
    return joined_df.select(
        *df.columns, F.coalesce(boundary, "_midnight").alias(SLICE_BOUNDARY)
    )


def _build_day_filter(days: Iterable[date]) -> Column:
    """Build a filter for ``ts`` on the given days, as a balanced tree of range predicates that supports pushdown."""

    def build_predicate(day_ranges: list[list[date]]) -> Column:
        if len(day_ranges) > 1:
            return build_predicate(
                day_ranges[: len(day_ranges) // 2]
            ) | build_predicate(day_ranges[len(day_ranges) // 2 :])
        start = datetime.combine(day_ranges[0][0], time.min, UTC)
        end = datetime.combine(day_ranges[0][-1], time.max, UTC)
        return F.col("ts").between(as_timestamp_column(start), as_timestamp_column(end))

    consecutive_days = groupby(
        enumerate(sorted(days)),
        lambda indexed_day: indexed_day[1].toordinal() - indexed_day[0],
    )
    day_ranges = [[day for _, day in group] for _, group in consecutive_days]
    return build_predicate(day_ranges) if day_ranges else F.lit(False)
