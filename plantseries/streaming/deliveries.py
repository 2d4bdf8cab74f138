"""Streaming jobs that consume upload receipts to detect overdue files and advance ledger watermarks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantseries.functions.times import MINUTE, to_micros, add_duration
from plantseries.operators.joins import join_lookup
from plantseries.operators.ledger import (
    commit_staged_watermarks,
    get_delivered_files,
    get_staged_watermarks,
)
from plantseries.schemas import LEDGER_KEY, PLANT_KEY
from plantseries.storage.scratch import materialize, materialize_with_metrics
from plantseries.storage.tables import LogTable, SnapshotTable
from plantseries.streaming.feeds import process_available_batches

DELIVERY_STATUS_SCHEMA = """
    file_id bigint, profile string, plant_name string, n_attempts bigint, delivered_at timestamp, is_overdue boolean"""
WATERMARKS_SCHEMA = """
    profile string, plant_name string, tag_name string,
    starting_ts timestamp, last_upload_ts timestamp, cleared_window timestamp"""
DELIVERY_STATE_SCHEMA = """
    file_id bigint, profile string, plant_name string, staged_at timestamp,
    receipt_id bigint, attempted_at timestamp, delivered boolean"""

_FILE_COLUMNS = ("file_id", *PLANT_KEY, "staged_at")
_RECEIPT_COLUMNS = ("file_id", "receipt_id", "attempted_at", "delivered")
_EVENT_TIME_COLUMNS = ("staged_at", "attempted_at")


class DeliveryMonitorStream:
    """Emits one delivery status per staged file once event time on both streams has passed its ``deadline``.

    Rows may arrive out of order by up to ``lateness``. A state table holds about one deadline's worth of files and
    receipts, and each micro-batch runs a batch join, salted to handle skew from heavily retried files. A stream-stream
    join would keep several state stores per shuffle partition, all of which report to the driver in every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        deadline: timedelta = 90 * MINUTE,
        lateness: timedelta = MINUTE,
    ):
        self.root = root
        self.deadline = deadline
        self.disorder = lateness
        self.verdicts = LogTable(spark, f"{root}/verdicts", DELIVERY_STATUS_SCHEMA)
        self.state = SnapshotTable(spark, f"{root}/state", DELIVERY_STATE_SCHEMA)

    def run(self, staged_files: DataFrame, receipts: DataFrame) -> None:
        """Process all available data on both streams, then stop."""
        files = staged_files.select(*_FILE_COLUMNS)
        events = files.unionByName(
            receipts.select(*_RECEIPT_COLUMNS), allowMissingColumns=True
        )
        process_available_batches(events, f"{self.root}/checkpoint", self.process_batch)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Emit the status of files whose deadline has passed. State is committed last, so replays are idempotent."""
        progress = self.state.progress
        if batch_id <= progress.get("batch_id", -1):
            return
        events, metrics = materialize_with_metrics(
            self.state.read().unionByName(batch),
            **{name: F.unix_micros(F.max(name)) for name in _EVENT_TIME_COLUMNS},
        )
        max_event_times = {
            name: max(
                (
                    source[name]
                    for source in (progress, metrics)
                    if source.get(name) is not None
                ),
                default=None,
            )
            for name in _EVENT_TIME_COLUMNS
        }
        event_time = F.unix_micros(F.coalesce(*_EVENT_TIME_COLUMNS))
        events = events.filter(F.isnotnull("file_id") & event_time.isNotNull())
        watermark = progress.get("frontier")
        if watermark is not None:
            events = events.filter(event_time >= watermark)
        if None not in max_event_times.values():
            # Files staged before the watermark are final, and receipts before it cannot belong to any other file.
            watermark = min(max_event_times.values()) - to_micros(
                self.disorder + self.deadline
            )
            due_files = (
                events.filter(F.unix_micros("staged_at") < watermark)
                .select(*_FILE_COLUMNS)
                .distinct()
            )
            self.verdicts.append(
                self._judge(due_files, events.filter("attempted_at is not null")),
                str(batch_id),
            )
            events = events.filter(event_time >= watermark)
        self.state.replace(
            events, {"batch_id": batch_id, "frontier": watermark, **max_event_times}
        )

    def _judge(self, files: DataFrame, receipts: DataFrame) -> DataFrame:
        on_time = F.col("attempted_at").between(
            F.col("staged_at"), add_duration("staged_at", self.deadline)
        )
        attempts = join_lookup(
            receipts.select(*_RECEIPT_COLUMNS),
            files,
            ["file_id"],
            split_by=["receipt_id"],
        ).filter(on_time)
        return (
            attempts.unionByName(files, allowMissingColumns=True)
            .groupBy("file_id", *PLANT_KEY)
            .agg(
                F.expr("count(distinct receipt_id) as n_attempts"),
                F.expr("min(if(delivered, attempted_at, null)) as delivered_at"),
            )
            .withColumn("is_overdue", F.isnull("delivered_at"))
        )


class LedgerCommitStream:
    """Advances ledger watermarks from receipts, which may arrive in any order.

    A successful delivery stays pending while earlier windows are undelivered or its file is not in ``staged_files``.
    Each tag also tracks ``cleared_window``, the latest window up to which it is unblocked. The state therefore holds
    only pending files, however many batches have run, and each batch recomputes only the affected tags.
    """

    def __init__(self, root: str, starting_ledger: DataFrame, staged_files: DataFrame):
        spark = staged_files.sparkSession
        self.root = root
        self.starting_ledger = starting_ledger
        self.staged_files = staged_files
        self.waiting = SnapshotTable(spark, f"{root}/waiting_files", "file_id bigint")
        self.marks = SnapshotTable(spark, f"{root}/ledger", WATERMARKS_SCHEMA)

    def run(self, receipts: DataFrame) -> None:
        """Process all available receipts, then stop."""
        if not self.marks.version:
            initial_columns = {
                "starting_ts": F.col("last_upload_ts"),
                "cleared_window": F.lit(None).cast("timestamp"),
            }
            self.marks.replace(self.starting_ledger.withColumns(initial_columns))
        process_available_batches(
            receipts, f"{self.root}/checkpoint", self.process_batch
        )

    def read(self) -> DataFrame:
        """Return each tag's watermark and whether the stream has advanced it."""
        return self.marks.read().selectExpr(
            *LEDGER_KEY,
            "last_upload_ts",
            "nvl(last_upload_ts > starting_ts, true) as is_advanced",
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Advance the watermarks unblocked by new deliveries. Pending files are evicted last, so replays are safe."""
        ledger = self.marks.read()
        delivered = materialize(
            get_delivered_files(batch).union(self.waiting.read()).distinct()
        )
        candidates = materialize(self._judge(delivered, ledger))
        updates = candidates.filter("not is_held").select(
            *LEDGER_KEY, "previous_ts", "last_upload_ts", "window_start"
        )
        max_exprs = [
            F.max(name).alias(name) for name in ("last_upload_ts", "cleared_window")
        ]
        self.marks.replace(
            ledger.union(updates).groupBy(*LEDGER_KEY, "starting_ts").agg(*max_exprs)
        )
        unmatched_files = delivered.join(self.staged_files, "file_id", "left_anti")
        self.waiting.replace(
            candidates.filter("is_held")
            .select("file_id")
            .distinct()
            .union(unmatched_files)
        )

    def _judge(self, delivered: DataFrame, ledger: DataFrame) -> DataFrame:
        """Return the staged watermarks of delivered files, with each tag's new watermark and ``is_held`` if blocked."""
        join_keys = list(LEDGER_KEY)
        staged = get_staged_watermarks(self.staged_files).join(
            delivered.withColumn("has_arrived", F.lit(True)), "file_id", "left"
        )
        pending = materialize(
            staged.join(
                staged.filter("has_arrived").select(join_keys), join_keys, "left_semi"
            )
            .join(ledger.select(*join_keys, "cleared_window"), join_keys, "left")
            .filter("has_arrived or nvl(window_start > cleared_window, true)")
        )
        # Compare windows with the initial watermark so that the result does not depend on batch boundaries.
        committed = commit_staged_watermarks(
            ledger.selectExpr(*join_keys, "starting_ts as last_upload_ts"), pending
        )
        is_blocked = F.expr("nvl(window_start >= blocked_at, false)")
        return (
            pending.filter("has_arrived")
            .join(committed, join_keys)
            .withColumn("is_held", is_blocked)
        )
