"""Streaming interval statistics. Output is append-only: each bucket is written once it closes and never updated."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantseries.functions.times import as_utc, as_timestamp_column, floor_datetime
from plantseries.operators.grid import TimeGrid
from plantseries.operators.summaries import event_weighted, time_weighted
from plantseries.operators.workload import Workload
from plantseries.schemas import SERIES_KEY
from plantseries.storage.scratch import materialize
from plantseries.storage.tables import LogTable
from plantseries.streaming.feeds import ALLOWED_LATENESS
from plantseries.streaming.settling import WatermarkedStream

_BUCKET_KEY_SCHEMA = "server_name string, tag_name string, bucket_ts timestamp"


class EventSummaryStream(WatermarkedStream):
    """Compute event-weighted statistics of on-time samples over clock-aligned tumbling windows.

    A sample ingested out of arrival order, after the watermark has passed its timestamp, is set aside as late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        interval: timedelta,
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, root, interval, lateness)
        self.interval = interval
        stats_schema = "n_samples bigint, avg_value double, min_value double, max_value double, std_value double"
        self.buckets = LogTable(
            spark, f"{root}/buckets", f"{_BUCKET_KEY_SCHEMA}, {stats_schema}"
        )

    def settle(
        self,
        signal: DataFrame,
        prev_watermark: datetime | None,
        watermark: datetime,
        batch_id: int,
    ) -> None:
        closed_df = signal.filter(
            F.col("ts") < as_timestamp_column(floor_datetime(watermark, self.interval))
        )
        if prev_watermark:
            closed_df = closed_df.filter(
                F.col("ts")
                >= as_timestamp_column(floor_datetime(prev_watermark, self.interval))
            )
        self.buckets.append(event_weighted(closed_df, self.interval), str(batch_id))


class TimeWeightedStream(WatermarkedStream):
    """Compute time-weighted averages from ``start`` onward, including buckets in which a sensor has no samples.

    The state holds the samples of open buckets plus the last earlier sample, which is carried forward into them.
    The aggregation already returns that sample, which avoids a second shuffle of the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        start: datetime,
        interval: timedelta,
        lateness: timedelta = ALLOWED_LATENESS,
        until: datetime | None = None,
    ):
        super().__init__(spark, root, interval, lateness, until)
        self.start = as_utc(start)
        self.interval = interval
        self.buckets = LogTable(
            spark,
            f"{root}/buckets",
            f"{_BUCKET_KEY_SCHEMA}, avg_value double, coverage double",
        )

    def settle(
        self,
        signal: DataFrame,
        prev_watermark: datetime | None,
        watermark: datetime,
        batch_id: int,
    ) -> None:
        self._close_buckets(signal, prev_watermark, watermark, batch_id)

    def _settle_and_draft(
        self,
        signal: DataFrame,
        prev_watermark: datetime | None,
        watermark: datetime,
        batch_id: int,
    ) -> str:
        return self._draft_state(
            self._close_buckets(signal, prev_watermark, watermark, batch_id), watermark
        )

    def _close_buckets(
        self,
        signal: DataFrame,
        prev_watermark: datetime | None,
        watermark: datetime,
        batch_id: int,
    ) -> DataFrame:
        """Append the newly closed buckets and return the samples that later buckets depend on."""
        grid_start, grid_end = (
            self._last_edge(ts) for ts in (prev_watermark or self.start, watermark)
        )
        if grid_start >= grid_end:
            return signal
        grid = TimeGrid(grid_start, grid_end, self.interval)
        workload = Workload.of(signal.filter(grid.contains("ts")), SERIES_KEY)
        buckets_df = time_weighted(
            signal, grid, keep_empty=True, workload=workload, with_closing=True
        )
        filtered_df = buckets_df.select(*self.buckets.schema.names, "closing").filter(
            "coverage > 0 or closing is not null"
        )
        materialized_df = materialize(filtered_df)
        self.buckets.append(materialized_df.filter("coverage > 0"), str(batch_id))
        carry_forward_df = materialized_df.filter("closing is not null").select(
            *SERIES_KEY, "closing.*"
        )
        return carry_forward_df.unionByName(
            signal.filter(F.col("ts") >= as_timestamp_column(grid_end))
        )

    def _last_edge(self, ts: datetime) -> datetime:
        return self.start + max((ts - self.start) // self.interval, 0) * self.interval
