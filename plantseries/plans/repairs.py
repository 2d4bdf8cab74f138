"""Re-export buckets that an incremental run would skip because they are behind the ledger's watermarks.

A bucket is ``missing`` if it falls in a gap between a tag's delivered files, and ``restated`` if late-arriving samples
changed it after it was exported. Repairs use their own outbox and file names, so they never overwrite regular export
files, and they never modify the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantseries.analytics.handover import late_sample_restatement
from plantseries.functions.times import (
    floor_timestamp,
    from_micros,
    to_micros,
    add_duration,
)
from plantseries.operators import pending
from plantseries.operators.deliveries import delivery_gaps
from plantseries.operators.grid import explode_steps
from plantseries.operators.renames import column_position, label_statistics
from plantseries.operators.spans import (
    SPAN_SCHEMA,
    grid_offset,
    times_to_spans,
    subtract_spans,
    merge_spans,
)
from plantseries.plans.historians import ExportPlan, SampleHistorian
from plantseries.plans.outbox import Outbox, exported_values, explode_file_columns
from plantseries.profiles import PROFILES, SOLAR, Profile
from plantseries.schemas import CHANNEL_KEY, CHANNEL_SCHEMA, LEDGER_KEY
from plantseries.session import run_concurrently
from plantseries.sinks.delivery import Transport
from plantseries.sinks.reports import write_report
from plantseries.sources.folder import DataFolder
from plantseries.storage.scratch import materialize
from plantseries.storage.tables import SnapshotTable, create_empty_df

MISSING, RESTATED = "missing", "restated"


@dataclass(frozen=True)
class RepairInputs:
    """Inputs shared by all repair jobs. ``channels`` include their catalog points, and ``holes`` are delivery gaps."""

    channels: DataFrame
    holes: DataFrame
    ledger: DataFrame
    tag_map: DataFrame
    samples: DataFrame
    historian: SampleHistorian

    @classmethod
    def gather(cls, data: DataFolder, profiles: Sequence[Profile]) -> RepairInputs:
        """Materialize a data folder's control tables once for reuse across jobs."""
        historian = SampleHistorian(data.signal, data.catalog)
        ledger = materialize(data.ledger)
        audit_tables = data.table("staged_files"), data.table("upload_receipts")
        channels, gaps, tag_map = run_concurrently(
            data.spark,
            lambda: materialize(historian.locate(data.channels)),
            lambda: materialize(
                delivery_gaps(
                    *audit_tables,
                    ledger,
                    {profile.name: profile for profile in profiles},
                )
            ),
            lambda: materialize(data.tag_map),
        )
        return cls(channels, gaps, ledger, tag_map, data.samples, historian)


class RepairJob:
    """Repair job for a single profile, with all state and output stored under ``root``.

    The ``repaired`` table holds each channel's repaired buckets as spans, with its latest repair timestamp. It is
    updated from the manifests, so reruns are idempotent even if the previous run was interrupted after staging its
    files. A restated bucket is repaired again only if later samples change it again. The ``unrepaired_holes`` report
    lists the gaps of tags that are no longer in the channel list or are missing from the catalog.

    Args:
        restates: whether to repair changed buckets in addition to missing ones.
    """

    def __init__(
        self, root: str, profile: Profile, inputs: RepairInputs, restates: bool
    ):
        self.root = root
        self.profile = profile
        self.evidence = inputs
        self.restates = restates
        self._profiles = {profile.name: profile}
        self.spark = inputs.channels.sparkSession
        self.channels = inputs.channels.filter(F.col("profile") == profile.name)
        self.holes = inputs.holes.filter(F.col("profile") == profile.name)
        self.outbox = Outbox(self.spark, root, profile.name)
        self.repaired = SnapshotTable(
            self.spark,
            f"{root}/repaired/{profile.name}",
            f"{CHANNEL_SCHEMA}, {SPAN_SCHEMA}, repaired_at timestamp",
        )

    def run(self, run_ts: datetime, transport: Transport | None = None) -> DataFrame:
        """Stage and send pending repairs, and return the manifest of files staged since the last completed run.

        All samples must have arrived by ``run_ts``, or the next run would treat them as new changes.
        """
        self._record()
        staged_files, _ = run_concurrently(
            self.spark, partial(self._stage, run_ts), self._report_unrepaired
        )
        self._record()
        recent_files = self.outbox.recent_files()
        if self.outbox.has_open_files and transport:
            self.outbox.settle(self.outbox.send(transport), staged_files)
        elif self.outbox.has_open_files:
            self.outbox.settle_all()
        return recent_files

    def due_buckets(self) -> DataFrame:
        """Return one row per known channel and ``bucket_ts`` that needs repair, with its ``reason``."""
        missing = self._missing_buckets().withColumn("is_missing", F.lit(True))
        buckets = (
            missing.unionByName(self._restated_buckets(), allowMissingColumns=True)
            if self.restates
            else missing
        )
        reason = (
            F.when(F.bool_or("is_missing"), MISSING).otherwise(RESTATED).alias("reason")
        )
        return buckets.groupBy(*CHANNEL_KEY, "bucket_ts").agg(reason)

    def _missing_buckets(self) -> DataFrame:
        join_keys = list(LEDGER_KEY)
        interval = self.profile.interval
        aligned_end = floor_timestamp(
            F.least("gap_end", add_duration("last_upload_ts", interval)),
            interval,
            "gap_start",
        )
        gaps = self.holes.filter("behind_mark").join(self.evidence.ledger, join_keys)
        channel_gaps = gaps.join(self.channels.filter("is_known"), join_keys)
        spans = channel_gaps.withColumns(
            {"span_start": F.col("gap_start"), "span_end": aligned_end}
        )
        unrepaired = subtract_spans(spans, self.repaired.read(), CHANNEL_KEY, interval)
        buckets = explode_steps(
            unrepaired,
            "unix_micros(span_start)",
            "unix_micros(span_end) - 1",
            to_micros(interval),
            "bucket",
        )
        return buckets.select(
            *CHANNEL_KEY, F.timestamp_micros("bucket").alias("bucket_ts")
        )

    def _restated_buckets(self) -> DataFrame:
        inputs = self.evidence
        join_keys = list(LEDGER_KEY)
        latest_repairs = (
            self.repaired.read()
            .groupBy(join_keys)
            .agg(F.max("repaired_at").alias("repaired_at"))
        )
        ledger_with_repairs = inputs.ledger.filter("run_ts is not null").join(
            latest_repairs, join_keys, "left"
        )
        effective_ledger = ledger_with_repairs.withColumn(
            "run_ts", F.greatest("run_ts", "repaired_at")
        )
        tags = self.channels.select(*join_keys, "server_name", "cod").distinct()
        catalog = inputs.historian.catalog
        interval = self.profile.interval
        changed = late_sample_restatement(
            tags, catalog, inputs.samples, effective_ledger, interval
        )
        return changed.join(self.channels, ["plant_name", "tag_name"]).select(
            *CHANNEL_KEY, "bucket_ts"
        )

    def _windows(self) -> DataFrame:
        """Return one row per channel and file window, with its ``repairs``.

        Buckets on different grids never share a file. A channel's range covers all of its windows on the same grid,
        so its samples are aggregated only once.
        """
        file_span = self.profile.file_span
        interval = self.profile.interval
        window_spec = Window.partitionBy(*CHANNEL_KEY, "grid")
        return (
            self.due_buckets()
            .withColumn("grid", grid_offset("bucket_ts", interval))
            .groupBy(
                *CHANNEL_KEY,
                "grid",
                floor_timestamp("bucket_ts", file_span, "grid").alias("window_start"),
            )
            .agg(
                F.sort_array(F.collect_list(F.struct("bucket_ts", "reason"))).alias(
                    "repairs"
                )
            )
            .withColumns(
                {
                    "range_start": F.min("window_start").over(window_spec),
                    "range_end": add_duration(
                        F.max(F.array_max("repairs.bucket_ts")).over(window_spec),
                        interval,
                    ),
                }
            )
            .join(self.channels, list(CHANNEL_KEY))
        )

    def _stage(self, run_ts: datetime) -> DataFrame:
        profile = self.profile
        historian = self.evidence.historian
        windows = materialize(self._windows())
        if (extent := historian.reach(windows)) is None:
            return create_empty_df(self.spark, self.outbox.manifests.schema)
        batched = pending.with_tag_list_hash(
            pending.batch_tags(windows, self._profiles, "window_start"), "window_start"
        )
        labelled = label_statistics(batched, self.evidence.tag_map, profile)
        summarized = historian.fill_windows(
            ExportPlan(profile, windows, labelled, extent)
        )

        repair_times = F.col("repairs.bucket_ts")
        values = F.transform(
            repair_times,
            lambda ts: F.get("values", (F.array_position("times", ts) - 1).cast("int")),
        )
        derived_columns = {
            "times": repair_times,
            "null_times": F.filter(
                repair_times, lambda _, index: F.get("values", index).isNull()
            ),
            "spans": times_to_spans(repair_times, profile.interval),
            "last_ts": F.array_max(repair_times),
            "window_end": add_duration("window_start", profile.file_span),
            "position": column_position(profile),
        }
        file_columns = summarized.withColumn("values", values).withColumns(
            derived_columns
        )
        with_paths = pending.with_file_paths(
            file_columns,
            self._profiles,
            F.lit(f"repair {self.outbox.next_manifest_no}"),
        )
        return self.outbox.stage(
            with_paths, ("null_times", "spans", "repairs"), None, run_ts
        )

    def _record(self) -> None:
        merged_version = self.repaired.progress.get("manifests", 0)
        latest_version = self.outbox.manifests.version
        if merged_version < latest_version:
            staged = explode_file_columns(
                self.outbox.manifests.read_since(merged_version), "staged_at"
            )
            all_spans = self.repaired.read().union(
                staged.select(*CHANNEL_KEY, F.inline("spans"), "staged_at")
            )
            latest_repairs = all_spans.groupBy(*CHANNEL_KEY).agg(
                F.max("repaired_at").alias("repaired_at")
            )
            merged_spans = merge_spans(all_spans, CHANNEL_KEY, self.profile.interval)
            self.repaired.replace(
                merged_spans.join(latest_repairs, list(CHANNEL_KEY)),
                {"manifests": latest_version},
            )

    def _report_unrepaired(self) -> None:
        listed_tags = self.channels.groupBy(*LEDGER_KEY).agg(
            F.bool_or("is_known").alias("is_known")
        )
        unmatched_gaps = self.holes.join(listed_tags, list(LEDGER_KEY), "left").filter(
            "is_known is not true"
        )
        sort_columns = ["plant_name", "tag_name", "gap_start"]
        problem_expr = "nvl2(is_known, 'not_in_catalog', 'not_listed') as problem"
        report = unmatched_gaps.selectExpr(
            *sort_columns, "gap_end", "behind_mark", problem_expr
        )
        write_report(
            report, f"{self.root}/unrepaired_holes/{self.profile.name}", sort_columns
        )


def repair_fleet(
    data: DataFolder,
    root: str,
    as_of: datetime,
    profiles: Sequence[Profile] = tuple(PROFILES.values()),
    restated_profiles: Sequence[str] = (SOLAR.name,),
    transport: Transport | None = None,
) -> DataFrame:
    """Repair all ``profiles`` concurrently and return the combined manifest.

    Changed buckets are restated only for the profiles named in ``restated_profiles``.
    """
    inputs, (last_arrival,) = run_concurrently(
        data.spark,
        lambda: RepairInputs.gather(data, profiles),
        lambda: data.samples.agg(F.unix_micros(F.max("arrived_at"))).first(),
    )
    # Guard against source clock skew: samples with future arrival times would otherwise look new on every run.
    run_ts = from_micros(max(to_micros(as_of), last_arrival or 0))
    jobs = [
        RepairJob(root, profile, inputs, profile.name in restated_profiles)
        for profile in profiles
    ]
    return reduce(
        DataFrame.union,
        run_concurrently(
            data.spark, *[partial(job.run, run_ts, transport) for job in jobs]
        ),
    )


def read_repaired_values(manifest: DataFrame, folder: str) -> DataFrame:
    """Return ``exported_values`` for a repair manifest, with an added ``reason`` column."""
    position = F.array_position("repairs.bucket_ts", F.col("bucket_ts")).cast("int")
    return exported_values(manifest, folder).withColumn(
        "reason", F.element_at("repairs", position)["reason"]
    )
