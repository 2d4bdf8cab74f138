"""Stateful streams whose results depend on earlier data, such as a value carried forward across a gap.

Spark's per-key state would route all samples from a high-volume meter through one task, and would call into
Python once per sensor. These jobs instead keep their state in a table and run the batch operators
over it, so a stream scales like the batch job and produces identical results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantseries.functions.times import (
    as_utc,
    from_micros,
    as_timestamp_column,
    to_micros,
)
from plantseries.operators.signals import SIGNAL_SCHEMA, to_signal, trim_to_range
from plantseries.schemas import SERIES_KEY
from plantseries.session import limit_scan_tasks, run_concurrently
from plantseries.storage.tables import LogTable, SnapshotTable
from plantseries.streaming.feeds import (
    ALLOWED_LATENESS,
    QUARANTINE_SCHEMA,
    process_available_batches,
    classify_untimely_sample,
)


class WatermarkedStream(ABC):
    """Base class for jobs that finalize a time range once no more on-time samples can arrive for it.

    The watermark (``frontier``) is the latest arrival time minus the allowed ``lateness``, capped at
    ``until`` if set. For each series, the state holds all samples from ``look_back`` before the watermark
    onward, plus the last preceding sample. Late and future-dated samples are quarantined in ``set_aside``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        look_back: timedelta,
        lateness: timedelta = ALLOWED_LATENESS,
        until: datetime | None = None,
    ):
        self.spark = spark
        self.root = root
        self.look_back = look_back
        self.lateness = lateness
        self.until = until and as_utc(until)
        self.state = SnapshotTable(spark, f"{root}/state", SIGNAL_SCHEMA)
        self.set_aside = LogTable(spark, f"{root}/set_aside", QUARANTINE_SCHEMA)

    @property
    def frontier(self) -> datetime | None:
        """The watermark up to which results are final, or ``None`` before the first commit."""
        progress = self.state.progress
        return from_micros(progress["frontier"]) if progress else None

    def run(self, samples: DataFrame) -> None:
        """Process all available samples from a stream ordered by arrival time, then stop."""
        limit_scan_tasks(samples.sparkSession)
        process_available_batches(
            samples, f"{self.root}/checkpoint", self.process_batch
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Advance the watermark and write finalized results. State is committed last, so replays are idempotent."""
        if batch_id > self.state.progress.get("batch_id", -1):
            # Each step rereads the batch. Caching a large backlog would use up the memory needed to sort it.
            self._advance(batch, batch_id)

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        max_arrival_micros = batch.agg(F.unix_micros(F.max("arrived_at"))).first()[0]
        if max_arrival_micros is None:
            return
        prev_watermark = self.frontier
        watermark = min(
            filter(None, [from_micros(max_arrival_micros) - self.lateness, self.until])
        )
        reason = classify_untimely_sample(self.lateness)
        if prev_watermark:
            watermark = max(watermark, prev_watermark)
            reason = reason.when(
                F.col("ts") < as_timestamp_column(prev_watermark), "late"
            )

        classified = batch.filter("tag_name is not null").withColumn("reason", reason)
        signal = self.state.read().unionByName(
            self.admit(to_signal(classified.filter("reason is null")))
        )
        staged_state_dir, _ = run_concurrently(
            self.spark,
            lambda: self._settle_and_draft(signal, prev_watermark, watermark, batch_id),
            lambda: self.set_aside.append(
                classified.filter("reason is not null"), str(batch_id)
            ),
        )
        self.state.publish(
            staged_state_dir, {"batch_id": batch_id, "frontier": to_micros(watermark)}
        )

    def _settle_and_draft(
        self,
        signal: DataFrame,
        prev_watermark: datetime | None,
        watermark: datetime,
        batch_id: int,
    ) -> str:
        """Write results if the watermark has advanced, stage the next state and return its directory name."""
        steps = [lambda: self._draft_state(signal, watermark)]
        if watermark != prev_watermark:
            steps.append(
                lambda: self.settle(signal, prev_watermark, watermark, batch_id)
            )
        return run_concurrently(self.spark, *steps)[0]

    def _draft_state(self, signal: DataFrame, watermark: datetime) -> str:
        return self.state.draft(
            trim_to_range(signal, SERIES_KEY, watermark - self.look_back)
        )

    def admit(self, signal: DataFrame) -> DataFrame:
        """Filter on-time samples to those this job needs. Keeps all samples by default."""
        return signal

    @abstractmethod
    def settle(
        self,
        signal: DataFrame,
        prev_watermark: datetime | None,
        watermark: datetime,
        batch_id: int,
    ) -> None:
        """Write results from ``prev_watermark`` to ``watermark``. Must be idempotent, as batches may be replayed."""
