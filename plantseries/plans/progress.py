"""Two strategies for tracking export progress and determining how far watermarks can advance."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantseries.functions.times import MICROSECOND, floor_timestamp, add_duration
from plantseries.operators import ledger as marks
from plantseries.operators import pending
from plantseries.operators.renames import exported_statistics
from plantseries.operators.spans import SPAN, SPAN_SCHEMA, subtract_spans, merge_spans
from plantseries.plans.outbox import Outbox, explode_file_columns
from plantseries.profiles import Profile
from plantseries.schemas import CHANNEL_KEY, CHANNEL_SCHEMA, FILE_COLUMN_KEY, LEDGER_KEY
from plantseries.storage.tables import SnapshotTable


class Progress(ABC):
    """Base class for export progress tracking.

    In all methods, ``files`` holds the outbox's open files with a ``has_arrived`` column.
    """

    @abstractmethod
    def with_marks(
        self, channels: DataFrame, ledger: DataFrame, run_ts: datetime
    ) -> DataFrame:
        """Apply ``pending.with_marks`` using the watermarks that this run's ranges start after."""

    def written_spans(self) -> DataFrame | None:
        """Return the spans already written per file column, or ``None`` if none can overlap this run's ranges."""
        return None

    def record_ranges(self, ranges: DataFrame) -> None:
        """Record a run's export ranges after its files have been staged."""

    @abstractmethod
    def waiting(self, ranges: DataFrame, manifest: DataFrame) -> DataFrame:
        """Return tags with buckets still pending after this manifest, from ``waiting_from`` to ``waiting_until``."""

    @abstractmethod
    def offers(
        self, ledger: DataFrame, files: DataFrame, all_arrived: bool
    ) -> DataFrame:
        """Return each tag's candidate watermark: the ``last_ts`` up to which delivery has no gaps."""

    def record_deliveries(
        self, ledger: DataFrame, files: DataFrame, all_arrived: bool
    ) -> None:
        """Record any state about delivered files that the updated ledger does not capture."""


class WatermarkProgress(Progress):
    """Track progress for dense sources, where every bucket up to a tag's latest staged file has been written.

    Files delivered after a stuck file cannot advance the watermark yet. Their candidate watermarks are stored in
    ``held``, merged into one per range between stuck files, and the files themselves are no longer tracked.
    """

    def __init__(self, outbox: Outbox, profile: Profile):
        self.outbox, self.profile = outbox, profile
        schema = "profile string, plant_name string, tag_name string, window_start timestamp, last_ts timestamp"
        self.held = SnapshotTable(
            outbox.spark, f"{outbox.root}/progress/{profile.name}/held_offers", schema
        )

    def with_marks(
        self, channels: DataFrame, ledger: DataFrame, run_ts: datetime
    ) -> DataFrame:
        if self.outbox.has_open_files:
            staged = self.outbox.open_files().withColumn("has_arrived", F.lit(False))
            ledger = marks.upsert_ledger(ledger, self._with_held(staged), run_ts)
        return pending.with_marks(channels, ledger)

    def waiting(self, ranges: DataFrame, manifest: DataFrame) -> DataFrame:
        tag_ranges = ranges.groupBy(*LEDGER_KEY).agg(
            F.min("range_start").alias("since"),
            F.max("range_end").alias("waiting_until"),
        )
        staged = (
            explode_file_columns(manifest)
            .groupBy(*LEDGER_KEY)
            .agg(F.max("last_ts").alias("last_ts"))
        )
        waiting_from = F.coalesce(
            add_duration("last_ts", self.profile.interval), "since"
        )
        spans = tag_ranges.join(staged, list(LEDGER_KEY), "left").withColumn(
            "waiting_from", waiting_from
        )
        return spans.filter("waiting_from < waiting_until")

    def offers(
        self, ledger: DataFrame, files: DataFrame, all_arrived: bool
    ) -> DataFrame:
        candidates = self._with_held(files)
        return (
            candidates
            if all_arrived
            else marks.get_committed_watermarks(
                marks.commit_staged_watermarks(ledger, candidates)
            )
        )

    def record_deliveries(
        self, ledger: DataFrame, files: DataFrame, all_arrived: bool
    ) -> None:
        if not all_arrived:
            self.held.replace(marks.held_offers(ledger, self._with_held(files)))
        elif self.outbox.n_stuck:
            self.held.clear()

    def _with_held(self, files: DataFrame) -> DataFrame:
        deferred = self.held.read().withColumn("has_arrived", F.lit(True))
        return (
            explode_file_columns(files, "has_arrived")
            .select(deferred.columns)
            .union(deferred)
        )


class SpanProgress(Progress):
    """Track progress for sparse sources, whose points can arrive out of order, late, or between two buckets.

    A watermark must stop at a tag's first gap, so it cannot track data written beyond it. That data is tracked as a
    set of spans per channel and statistic. A channel's ranges always start at its initial watermarks, and each run
    writes those ranges minus the stored spans. No timestamp is written twice or revised.
    """

    def __init__(self, outbox: Outbox, profile: Profile):
        self.outbox, self.profile = outbox, profile
        spark = outbox.spark
        folder = f"{outbox.root}/progress/{profile.name}"
        timestamp_fields = ", ".join(
            f"{name} timestamp"
            for name in (*pending.WATERMARK_COLUMNS, "range_start", "range_end")
        )
        self.ranges = SnapshotTable(
            spark,
            f"{folder}/ranges",
            f"{CHANNEL_SCHEMA}, tag_role string, {timestamp_fields}",
        )
        self.spans = SnapshotTable(
            spark,
            f"{folder}/spans",
            f"{CHANNEL_SCHEMA}, statistic string, {SPAN_SCHEMA}",
        )

    def with_marks(
        self, channels: DataFrame, ledger: DataFrame, run_ts: datetime
    ) -> DataFrame:
        initial_watermarks = (
            self.ranges.read()
            .select(*CHANNEL_KEY, F.struct(*pending.WATERMARK_COLUMNS).alias("first"))
            .distinct()
        )
        joined = pending.with_marks(channels, ledger).join(
            initial_watermarks, list(CHANNEL_KEY), "left"
        )
        watermarks = F.coalesce("first", F.struct(*pending.WATERMARK_COLUMNS))
        return joined.withColumns(
            {name: watermarks[name] for name in pending.WATERMARK_COLUMNS}
        ).drop("first")

    def written_spans(self) -> DataFrame:
        """Return the written spans after merging in new manifests, including any left by an interrupted run."""
        merged_version = self.spans.progress.get("manifests", 0)
        latest_version = self.outbox.manifests.version
        if merged_version < latest_version:
            all_spans = self.spans.read().union(
                _extract_spans(self.outbox.manifests.read_since(merged_version))
            )
            self.spans.replace(
                merge_spans(all_spans, FILE_COLUMN_KEY, self.profile.interval),
                {"manifests": latest_version},
            )
        return self.spans.read()

    def record_ranges(self, ranges: DataFrame) -> None:
        self.ranges.replace(ranges)

    def waiting(self, ranges: DataFrame, manifest: DataFrame) -> DataFrame:
        return (
            self._owed(ranges, self.written_spans())
            .groupBy(*LEDGER_KEY)
            .agg(
                F.min("span_start").alias("waiting_from"),
                F.max("span_end").alias("waiting_until"),
            )
        )

    def offers(
        self, ledger: DataFrame, files: DataFrame, all_arrived: bool
    ) -> DataFrame:
        """Return each tag's last pending bucket before the first delivery gap in any of its channels or statistics."""
        ranges = self.ranges.read()
        delivered = self.written_spans()
        interval = self.profile.interval
        if not all_arrived:
            delivered = subtract_spans(
                delivered,
                _extract_spans(files.filter("not has_arrived")),
                FILE_COLUMN_KEY,
                interval,
            )
        first_gaps = (
            self._owed(ranges, delivered)
            .groupBy(*LEDGER_KEY)
            .agg(F.min("span_start").alias("hole"))
        )
        upper_bound = F.least("range_end", "hole")
        contiguous = ranges.join(first_gaps, list(LEDGER_KEY), "left").filter(
            F.col("range_start") < upper_bound
        )
        return contiguous.withColumn(
            "last_ts",
            floor_timestamp(
                add_duration(upper_bound, -MICROSECOND), interval, "range_start"
            ),
        )

    def _owed(self, ranges: DataFrame, completed_spans: DataFrame) -> DataFrame:
        statistic_ranges = ranges.withColumn(
            "statistic", F.explode(exported_statistics(self.profile))
        )
        spans = statistic_ranges.selectExpr(
            *FILE_COLUMN_KEY, "range_start as span_start", "range_end as span_end"
        )
        return subtract_spans(
            spans, completed_spans, FILE_COLUMN_KEY, self.profile.interval
        )


def _extract_spans(manifest: DataFrame) -> DataFrame:
    """Return each file column's spans. A column with null spans has a dense source and covers its file's window."""
    full_window = F.array(
        F.struct(
            F.col("window_start").alias("span_start"),
            F.col("window_end").alias("span_end"),
        )
    )
    return explode_file_columns(manifest).select(
        *FILE_COLUMN_KEY, F.inline(F.coalesce("spans", full_window)).alias(*SPAN)
    )
