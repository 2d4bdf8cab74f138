"""Streaming upserts. The merges are idempotent and order-independent, so late rows are always accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantseries.operators.page_series import get_latest_points
from plantseries.operators.retrieval import get_latest_samples
from plantseries.session import run_concurrently
from plantseries.sources.pages import validate_points
from plantseries.storage.scratch import materialize
from plantseries.storage.tables import DAY_COLUMN, DailyTable, LogTable, SnapshotTable
from plantseries.streaming.feeds import process_available_batches

SNAPSHOT_SCHEMA = """
    server_name string, tag_name string, sample_id bigint, ts timestamp, value_num double, value_text string,
    is_good boolean"""
POINTS_SCHEMA = """
    server_name string, aggregate_name string, tag_name string, ts timestamp, point_value double, page_id bigint,
    point_no int, fetched_at timestamp"""
REJECTS_SCHEMA = "page_id bigint, request_id bigint, tag_name string, point_no int, reason string, rejected_text string"


class CurrentValuesStream:
    """Maintain a snapshot of the latest sample for each sensor."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.snapshot = SnapshotTable(spark, f"{root}/snapshot", SNAPSHOT_SCHEMA)

    def run(self, samples: DataFrame) -> None:
        """Process all available data in the sample stream, then stop."""
        process_available_batches(
            samples, f"{self.root}/checkpoint", self.process_batch
        )

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch into the snapshot, keeping the latest sample for each sensor."""
        existing_df = self.snapshot.read()
        self.snapshot.replace(
            get_latest_samples(
                existing_df.union(
                    batch_df.filter("tag_name is not null").select(existing_df.columns)
                )
            )
        )


class PageIngestStream:
    """Upsert points from landed web-historian pages into a day-partitioned table, keeping the latest fetch of each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.points = DailyTable(spark, f"{root}/points", POINTS_SCHEMA, "ts")
        self.quarantine = LogTable(spark, f"{root}/quarantine", REJECTS_SCHEMA)

    def run(self, pages: DataFrame) -> None:
        """Process all available data in the page stream, then stop."""
        process_available_batches(pages, f"{self.root}/checkpoint", self.process_batch)

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch's valid points into their day partitions and quarantine invalid records."""
        validated_df = materialize(validate_points(batch_df))
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(
                validated_df.filter("reason is not null"), str(batch_id)
            ),
            lambda: self._merge(
                validated_df.filter("reason is null").select(self.points.schema.names)
            ),
        )

    def _merge(self, updates_df: DataFrame) -> None:
        merged_df = get_latest_points(
            self.points.read_days(self.points.days_touched_by(updates_df)).union(
                updates_df
            )
        )
        self.points.replace_days(
            self.points.with_day(merged_df).hint("rebalance", DAY_COLUMN)
        )
