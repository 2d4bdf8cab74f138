"""Incremental export of one profile: plan, stage, deliver, commit.

Files are written first, then their manifest, then receipts, and the ledger last. Every step is
atomic and file names are deterministic, so a run that fails at any step can be recovered by
rerunning it. A run with nothing pending writes no files.

Planning excludes data that is already staged, whether or not it was delivered, and every run retries
undelivered files, so nothing is lost or staged twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantseries.functions.times import as_timestamp_column
from plantseries.operators import ledger as marks
from plantseries.operators import pending
from plantseries.operators.groups import with_group_aggregates
from plantseries.operators.renames import column_position, label_statistics
from plantseries.plans.historians import ExportPlan, Historian
from plantseries.plans.outbox import Outbox, exported_values
from plantseries.plans.progress import WatermarkProgress, Progress, SpanProgress
from plantseries.profiles import Profile
from plantseries.schemas import LEDGER_KEY
from plantseries.session import run_concurrently
from plantseries.sinks.delivery import Transport
from plantseries.sinks.reports import write_missing_tags, write_report
from plantseries.storage.scratch import materialize
from plantseries.storage.tables import SnapshotTable, create_empty_df


class ExportJob:
    """Export job for one profile, with all state and output stored under ``root``.

    In addition to the ``Outbox`` folders, it maintains the ``ledger`` and ``progress`` tables and the
    ``missing_tags`` and ``waiting_tags`` reports, each with a subfolder per profile.

    Args:
        channels: rows from ``load_channel_lists``; rows for other profiles are ignored.
        tag_map: optional rows from ``build_tag_map``, used to rename tags.
        imported_ledger: initial watermarks, used until the job has saved its own ledger.
    """

    def __init__(
        self,
        root: str,
        profile: Profile,
        channels: DataFrame,
        tag_map: DataFrame | None = None,
        imported_ledger: DataFrame | None = None,
    ):
        self.spark = channels.sparkSession
        self.root = root
        self.profile = profile
        self._profiles = {profile.name: profile}
        self.channels = channels.filter(F.col("profile") == profile.name)
        self.tag_map = tag_map
        self.imported_ledger = imported_ledger
        self.outbox = Outbox(self.spark, root, profile.name)
        self.receipts = self.outbox.receipts
        self.saved_ledger = SnapshotTable(
            self.spark, f"{root}/ledger/{profile.name}", marks.LEDGER_SCHEMA
        )

    def run(
        self,
        historian: Historian,
        as_of: datetime,
        transport: Transport | None = None,
        *,
        cutoff: datetime | None = None,
        horizon: datetime | None = None,
    ) -> DataFrame:
        """Export all pending data and return the manifest of files staged since the last completed run.

        ``cutoff`` defaults to the end of the day before ``as_of``. Without a transport, staged files
        count as delivered. With one, each watermark advances up to the tag's first failed file, and
        delivered files are removed from staging.
        """
        staged_files = self.stage(
            historian, cutoff or pending.get_export_cutoff(as_of), as_of, horizon
        )
        recent_files = self.outbox.recent_files()
        progress = self._progress(historian)
        if not self.outbox.has_open_files:
            return recent_files
        if transport is None:
            self._record(
                progress,
                self.outbox.open_files().withColumn("has_arrived", F.lit(True)),
                True,
                as_of,
            )
            self.outbox.settle_all()
        else:
            delivery_results = self.outbox.send(transport)
            self._record(
                progress,
                delivery_results,
                delivery_results.filter("not has_arrived").isEmpty(),
                as_of,
            )
            self.outbox.settle(delivery_results, staged_files)
        return recent_files

    def ledger(self) -> DataFrame:
        """Return the profile's current watermarks."""
        if self.saved_ledger.version or self.imported_ledger is None:
            return self.saved_ledger.read()
        return self.imported_ledger.filter(
            F.col("profile") == self.profile.name
        ).select(self.saved_ledger.schema.names)

    def manifest(self) -> DataFrame:
        """Return the latest manifest entry for every file staged by any run."""
        return self.outbox.manifest()

    def stage(
        self,
        historian: Historian,
        cutoff: datetime,
        run_ts: datetime,
        horizon: datetime | None = None,
    ) -> DataFrame:
        """Write pending files and their manifest, and report unknown and waiting tags, without advancing watermarks.

        A tag is waiting if the historian lacks some of its buckets, or if it needs values from before ``horizon``.
        """
        historian.check(self.profile)
        progress = self._progress(historian)
        watermarks = progress.with_marks(
            historian.locate(self.channels), self.ledger(), run_ts
        )
        candidates = materialize(
            pending.compute_ranges_after_watermarks(watermarks, cutoff, self._profiles)
        )
        tag_status = candidates.withColumnRenamed("is_known", "tag_exists")
        ranges = candidates.filter("n_buckets > 0")
        manifest, _ = run_concurrently(
            self.spark,
            lambda: self._write_files(
                _filter_within_horizon(ranges, horizon), historian, progress, run_ts
            ),
            lambda: write_missing_tags(
                tag_status, f"{self.root}/missing_tags/{self.profile.name}"
            ),
        )
        progress.record_ranges(candidates)
        if horizon is not None or not historian.fills_grid:
            tag_key = ["plant_name", "tag_name"]
            waiting = progress.waiting(ranges.filter("is_known"), manifest).select(
                *tag_key, "waiting_from", "waiting_until"
            )
            write_report(
                waiting, f"{self.root}/waiting_tags/{self.profile.name}", tag_key
            )
        return manifest

    def read_back(self, manifest: DataFrame, folder: str | None = None) -> DataFrame:
        """Read the values in the manifest's files in long format, from staging or a delivery ``folder``."""
        return exported_values(manifest, folder or self.outbox.staging)

    def _progress(self, historian: Historian) -> Progress:
        return (WatermarkProgress if historian.fills_grid else SpanProgress)(
            self.outbox, self.profile
        )

    def _write_files(
        self,
        ranges: DataFrame,
        historian: Historian,
        progress: Progress,
        run_ts: datetime,
    ) -> DataFrame:
        known_ranges = ranges.filter("is_known")
        if (scope := historian.reach(known_ranges)) is None:
            return create_empty_df(self.spark, self.outbox.manifests.schema)
        # Batch before dropping unknown tags, so that batch numbers stay stable when the catalog changes.
        batched = pending.with_tag_list_hash(
            pending.batch_tags(ranges, self._profiles).filter("is_known")
        )
        labelled = label_statistics(batched, self.tag_map, self.profile)
        columns = historian.fill(
            ExportPlan(
                self.profile, known_ranges, labelled, scope, progress.written_spans()
            )
        )
        # Version the file name if a later run can add to the same window, so it does not overwrite the earlier file.
        file_version = (
            None if historian.fills_grid else F.lit(self.outbox.next_manifest_no)
        )
        with_paths = pending.with_file_paths(columns, self._profiles, file_version)
        interval = self.profile.interval if historian.fills_grid else None
        with_positions = with_paths.withColumn(
            "position", column_position(self.profile)
        )
        return self.outbox.stage(
            with_positions, historian.column_fields, interval, run_ts
        )

    def _record(
        self, progress: Progress, files: DataFrame, all_delivered: bool, as_of: datetime
    ) -> None:
        ledger = self.ledger()
        updated = marks.upsert_ledger(
            ledger, progress.offers(ledger, files, all_delivered), as_of
        )
        progress.record_deliveries(
            self.saved_ledger.replace(updated), files, all_delivered
        )


def _filter_within_horizon(ranges: DataFrame, horizon: datetime | None) -> DataFrame:
    if horizon is None:
        return ranges
    with_earliest_start = with_group_aggregates(
        ranges, LEDGER_KEY, needs_from=F.min("range_start")
    )
    return with_earliest_start.filter(
        F.col("needs_from") >= as_timestamp_column(horizon)
    )
