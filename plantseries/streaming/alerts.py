"""Alerts for sensors that stop reporting."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantseries.functions.times import (
    HOUR,
    floor_timestamp,
    as_timestamp_column,
    to_micros,
    micros_between,
)
from plantseries.operators.signals import series_window
from plantseries.schemas import SERIES_KEY
from plantseries.session import run_concurrently
from plantseries.storage.scratch import materialize
from plantseries.storage.tables import LogTable, SnapshotTable
from plantseries.streaming.feeds import ALLOWED_LATENESS
from plantseries.streaming.settling import WatermarkedStream

ALERT_SCHEMA = (
    "server_name string, tag_name string, silent_since timestamp, resumed_at timestamp"
)


class SilenceAlertStream(WatermarkedStream):
    """Opens an alert when a sensor sends no valid data for longer than ``threshold``, and closes it on recovery."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        threshold: timedelta = 12 * HOUR,
        lateness: timedelta = ALLOWED_LATENESS,
        until: datetime | None = None,
    ):
        super().__init__(spark, root, timedelta(0), lateness, until)
        self.threshold = threshold
        self.open_alerts = SnapshotTable(spark, f"{root}/open_alerts", ALERT_SCHEMA)
        self.closed_alerts = LogTable(spark, f"{root}/closed_alerts", ALERT_SCHEMA)

    def read(self) -> DataFrame:
        """Return all alerts. ``resumed_at`` is null for alerts that are still open."""
        return self.closed_alerts.read().union(self.open_alerts.read())

    def admit(self, signal: DataFrame) -> DataFrame:
        return signal.filter("value is not null")

    def settle(
        self,
        signal: DataFrame,
        prev_watermark: datetime | None,
        watermark: datetime,
        batch_id: int,
    ) -> None:
        # A gap within a threshold-sized bucket cannot exceed the threshold, so keep only its first and last timestamps.
        buckets = (
            signal.filter(F.col("ts") < as_timestamp_column(watermark))
            .groupBy(*SERIES_KEY, floor_timestamp("ts", self.threshold))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("silent_since"))
            .withColumn(
                "resumed_at",
                F.lead("first_ts").over(series_window(SERIES_KEY).orderBy("first_ts")),
            )
        )
        gap_micros = micros_between(
            "silent_since", F.coalesce("resumed_at", as_timestamp_column(watermark))
        )
        alerts = materialize(
            buckets.filter(gap_micros > to_micros(self.threshold)).select(
                self.open_alerts.schema.names
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.closed_alerts.append(
                alerts.filter("resumed_at is not null"), str(batch_id)
            ),
            lambda: self.open_alerts.replace(alerts.filter("resumed_at is null")),
        )
