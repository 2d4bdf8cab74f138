"""Persisted time-weighted summaries: an incrementally upserted table and rollups at multiple resolutions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantseries.functions.times import (
    SECOND,
    as_utc,
    floor_timestamp,
    from_micros,
    as_timestamp_column,
    to_micros,
    add_duration,
    utc_date,
)
from plantseries.operators.grid import TimeGrid
from plantseries.operators.joins import join_lookup
from plantseries.operators.pending import get_export_cutoff
from plantseries.operators.signals import to_signal
from plantseries.operators.summaries import roll_up_summaries, time_weighted
from plantseries.plans.carry_ins import CarryIns
from plantseries.schemas import SERIES_KEY
from plantseries.storage.scratch import materialize, materialize_with_metrics
from plantseries.storage.tables import DailyTable, SnapshotTable

AVERAGES_SCHEMA = """
    server_name string, tag_name string, bucket_ts timestamp, avg_value double, coverage double, first_load int"""
ROLLUP_SCHEMA = """
    server_name string, tag_name string, bucket_ts timestamp,
    weight bigint, mean double, low double, high double, anchor double, offset double, variance double"""


class SummaryTable:
    """Time-weighted averages from ``start`` onward, updated incrementally as new and late samples arrive.

    Each load computes new buckets for all series. Existing buckets are recomputed only for series with late
    samples, from the earliest late sample to the first sample after the latest one. Only the affected daily
    partitions are rewritten, and the carry-in saved by an earlier load avoids rescanning older history.
    """

    def __init__(
        self, spark: SparkSession, path: str, start: datetime, interval: timedelta
    ):
        self.table = DailyTable(spark, path, AVERAGES_SCHEMA, "bucket_ts")
        self.carry_ins = CarryIns(spark, f"{path}/carry_ins")
        self.start = as_utc(start)
        self.interval = interval

    def read(self) -> DataFrame:
        """Return one row per series and covered bucket. ``first_load`` is the number of the load that inserted it."""
        return self.table.read()

    def load(self, samples: DataFrame, as_of: datetime) -> None:
        """Update the table through the end of the day before ``as_of``.

        This is a no-op if ``as_of`` is not later than the previous load's. ``samples`` must contain all samples
        seen so far, including every one that arrived before ``as_of``.
        """
        previous = self.table.progress
        end = (
            self.start
            + (get_export_cutoff(as_of) - self.start) // self.interval * self.interval
        )
        if end <= self.start or (previous and to_micros(as_of) <= previous["as_of"]):
            return
        progress = {
            "load_no": previous.get("load_no", 0) + 1,
            "as_of": to_micros(as_of),
            "end": to_micros(end),
        }
        if previous:
            self._merge(samples, previous, progress)
        else:
            averages = time_weighted(
                to_signal(samples), TimeGrid(self.start, end, self.interval)
            )
            self.table.replace_days(
                averages.withColumn("first_load", F.lit(1)), progress=progress
            )
        self.carry_ins.record(samples, end)

    def _merge(self, samples: DataFrame, previous: Mapping, progress: Mapping) -> None:
        old_end = from_micros(previous["end"])
        end = from_micros(progress["end"])
        late_samples = samples.filter(
            (F.col("arrived_at") >= as_timestamp_column(from_micros(previous["as_of"])))
            & (F.col("ts") < as_timestamp_column(old_end))
        )
        stale_spans, signal = self._stale_spans(samples, late_samples, old_end)
        columns = [*SERIES_KEY, "bucket_ts", "avg_value", "coverage"]
        stale_grid = TimeGrid("stale_from", "stale_until", self.interval)
        recomputed = time_weighted(
            join_lookup(signal, stale_spans, SERIES_KEY, sparse=True), stale_grid
        ).select(columns)

        stale_days = F.explode(
            F.sequence(
                utc_date("stale_from"),
                utc_date(add_duration("stale_until", -self.interval)),
            )
        )
        days = {day for (day,) in stale_spans.select(stale_days).distinct().collect()}
        days.update(self.table.days_between(old_end, end))
        existing = join_lookup(
            self.table.read_days(days),
            stale_spans,
            SERIES_KEY,
            "left",
            split_by=["bucket_ts"],
            sparse=True,
        )
        is_stale = F.expr(
            "(bucket_ts >= stale_from and bucket_ts < stale_until) is true"
        )
        join_keys = [*SERIES_KEY, "bucket_ts"]
        upserts = recomputed.join(
            existing.filter(is_stale).select(*join_keys, "first_load"),
            join_keys,
            "left",
        )
        if old_end < end:
            # No rows exist past the previous end, so new buckets can skip the first_load lookup.
            inserts = time_weighted(
                self.carry_ins.signal_from(samples, old_end),
                TimeGrid(old_end, end, self.interval),
            )
            upserts = upserts.unionByName(
                inserts.select(columns), allowMissingColumns=True
            )
        unchanged = existing.filter(~is_stale).select(self.table.schema.names)
        self.table.replace_days(
            unchanged.unionByName(upserts.fillna(progress["load_no"], ["first_load"])),
            days,
            progress,
        )

    def _stale_spans(
        self, samples: DataFrame, late_samples: DataFrame, old_end: datetime
    ) -> tuple[DataFrame, DataFrame]:
        """Return each series' span of stored buckets that ``late_samples`` may affect, and a signal covering them."""
        stale_from = F.greatest(
            floor_timestamp(F.min("ts"), self.interval, self.start),
            as_timestamp_column(self.start),
        )
        affected_series, metrics = materialize_with_metrics(
            late_samples.groupBy(*SERIES_KEY).agg(
                stale_from.alias("stale_from"), F.max("ts").alias("last_late")
            ),
            earliest=F.unix_micros(
                F.least(F.min("stale_from"), as_timestamp_column(old_end))
            ),
        )
        signal = self.carry_ins.signal_from(samples, from_micros(metrics["earliest"]))
        next_sample_ts = F.expr("min(if(ts > last_late, ts, null))")
        stale_until = F.least(
            add_duration(
                floor_timestamp(next_sample_ts, self.interval, self.start),
                self.interval,
            ),
            as_timestamp_column(old_end),
        )
        affected_signal = join_lookup(signal, affected_series, SERIES_KEY, sparse=True)
        spans = affected_signal.groupBy(*SERIES_KEY, "stale_from").agg(
            stale_until.alias("stale_until")
        )
        return materialize(spans.filter("stale_from < stale_until")), signal


def write_rollups(
    signal: DataFrame,
    start: datetime,
    end: datetime,
    resolutions: Mapping[str, timedelta],
    root: str,
) -> DataFrame:
    """Write one summary table per resolution to ``<root>/<name>`` and return their union.

    Only the finest resolution reads samples. Each coarser table is rolled up from the previous one to
    keep them consistent, so each interval must be a multiple of the next finer one.
    """
    sorted_resolutions = sorted(resolutions.items(), key=lambda item: item[1])
    if any(coarse % fine for (_, fine), (_, coarse) in pairwise(sorted_resolutions)):
        raise ValueError("Each resolution must be a multiple of the next finer one.")
    rollups: list[DataFrame] = []
    for name, interval in sorted_resolutions:
        grid = TimeGrid(start, end, interval)
        summaries = (
            roll_up_summaries(rollups[-1], grid)
            if rollups
            else time_weighted(signal, grid)
        )
        table = SnapshotTable(signal.sparkSession, f"{root}/{name}", ROLLUP_SCHEMA)
        rollups.append(table.replace(summaries).withColumn("resolution", F.lit(name)))
    return reduce(DataFrame.union, rollups).selectExpr(
        "resolution",
        *SERIES_KEY,
        "bucket_ts",
        f"weight / {to_micros(SECOND)} as covered_seconds",
        "mean as avg_value",
        "sqrt(variance) as std_value",
        "low as min_value",
        "high as max_value",
    )
