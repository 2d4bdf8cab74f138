"""Staging and delivery tracking for export files.

A file is *open* from the time it is staged until a run confirms and records its delivery. Files that remain open are
stored in a snapshot, so a run reads only that snapshot and newer log entries, however long a file has been failing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantseries.functions.times import as_timestamp_column
from plantseries.operators.groups import descending, deduplicate_by_key
from plantseries.schemas import ASSET_KEY, CHANNEL_KEY
from plantseries.session import run_concurrently
from plantseries.sinks.delivery import RECEIPT_SCHEMA, Transport
from plantseries.sinks.reports import write_report
from plantseries.sinks.wide_files import read_wide_cells, write_wide_files
from plantseries.storage.files import delete_files, archive_files
from plantseries.storage.paths import SharedPath
from plantseries.storage.scratch import materialize
from plantseries.storage.tables import LogTable, SnapshotTable

MANIFEST_SCHEMA = """
    file_path string, profile string, plant_name string, asset_name string, batch_no int,
    window_start timestamp, window_end timestamp, n_rows bigint, size_bytes bigint, staged_at timestamp,
    columns array<struct<
        column_name: string, tag_name: string, statistic: string, last_ts: timestamp,
        filled_times: array<timestamp>, null_times: array<timestamp>,
        spans: array<struct<span_start: timestamp, span_end: timestamp>>,
        repairs: array<struct<bucket_ts: timestamp, reason: string>>
    >>,
    value_counts array<bigint>, manifest_no bigint"""

_FILE_FIELDS = (*ASSET_KEY, "batch_no", "window_start", "window_end")
# A path can be restaged with more values, and the earlier file's receipt must not match the new version.
_FILE_KEY = ["file_path", "manifest_no"]


class Outbox:
    """One job's staged files and delivery state, stored under ``root`` in the ``name`` subfolder of each folder below.

    ``staging`` holds the files, ``manifest`` logs each file, and ``receipts`` logs each delivery attempt.
    ``open_files`` is the snapshot of undelivered files, which are reported in ``stuck_files``. A run deletes only
    files that it wrote itself. Files from earlier runs are archived in ``sent_late`` once delivered.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root
        self.name = name
        self.staging = str(SharedPath(spark, f"{root}/staging"))
        self.manifests = LogTable(spark, f"{root}/manifest/{name}", MANIFEST_SCHEMA)
        self.receipts = LogTable(
            spark, f"{root}/receipts/{name}", f"{RECEIPT_SCHEMA}, manifest_no bigint"
        )
        self.stuck = SnapshotTable(
            spark,
            f"{root}/open_files/{name}",
            f"{MANIFEST_SCHEMA}, n_attempts bigint, error_text string",
        )

    @property
    def next_manifest_no(self) -> int:
        """The manifest number for the next staged files. It does not change until their manifest is saved."""
        return self.manifests.version + 1

    @property
    def n_stuck(self) -> int:
        """The number of files left undelivered by the last completed run."""
        return self.stuck.progress.get("n_stuck", 0)

    @property
    def has_open_files(self) -> bool:
        """Whether any file still needs to be delivered or have its delivery recorded."""
        return bool(self.n_stuck or self.manifests.version > self._settled("manifests"))

    def stage(
        self,
        columns: DataFrame,
        column_fields: Sequence[str],
        interval: timedelta | None,
        run_ts: datetime,
    ) -> DataFrame:
        """Write ``columns`` to staging with ``write_wide_files``, then save and return the manifest."""
        fields = ("tag_name", "statistic", "last_ts", *column_fields)
        manifest = write_wide_files(
            columns, self.staging, _FILE_FIELDS, fields, interval
        )
        audit_columns = {
            "staged_at": as_timestamp_column(run_ts),
            "manifest_no": F.lit(self.next_manifest_no).cast("long"),
        }
        append = (
            self.manifests.append if interval else self.manifests.append_unless_empty
        )
        return append(manifest.withColumns(audit_columns))

    def manifest(self) -> DataFrame:
        """Return the latest manifest entry for every file staged by any run."""
        return deduplicate_by_key(
            self.manifests.read(), ["file_path"], descending("manifest_no")
        )

    def recent_files(self) -> DataFrame:
        """Return the files staged since the last completed run."""
        return self.manifests.read_since(self._settled("manifests"))

    def open_files(self) -> DataFrame:
        """Return the recently staged files and those left undelivered by earlier runs."""
        return self.recent_files().unionByName(
            self.stuck.read(), allowMissingColumns=True
        )

    def send(self, transport: Transport) -> DataFrame:
        """Try to send every undelivered open file, and return all open files with a ``has_arrived`` flag."""
        files = self.open_files()
        committed_version = self._settled("receipts")
        unsent = files.join(
            self.receipts.read_since(committed_version).filter("delivered"),
            _FILE_KEY,
            "left_anti",
        )
        self.receipts.append(
            transport.deliver(unsent, self.staging).join(
                unsent.select(_FILE_KEY), "file_path"
            )
        )
        outcomes = (
            self.receipts.read_since(committed_version)
            .groupBy(_FILE_KEY)
            .agg(
                F.expr("bool_or(delivered) as delivered"),
                F.expr("count(*) as n_new"),
                F.expr("max_by(error_text, attempted_at) as new_error"),
            )
        )
        return materialize(
            files.join(outcomes, _FILE_KEY, "left").selectExpr(
                *self.manifests.schema.names,
                "nvl(n_attempts, 0) + nvl(n_new, 0) as n_attempts",
                "nvl(new_error, error_text) as error_text",
                "nvl(delivered, false) as has_arrived",
            )
        )

    def settle(self, results: DataFrame, newly_staged: DataFrame) -> None:
        """Commit a run after ``send``: remove delivered files from staging, and keep the rest for retry."""
        failed = results.filter("not has_arrived")
        report_columns = ["staged_at", "file_path", *_FILE_FIELDS, "n_attempts"]
        n_failed, *_ = run_concurrently(
            self.spark,
            failed.count,
            lambda: self._release(
                results.filter("has_arrived").select("file_path"),
                newly_staged.select("file_path"),
            ),
            lambda: write_report(
                failed.select(*report_columns, "error_text"),
                f"{self.root}/stuck_files/{self.name}",
                report_columns[:2],
            ),
        )
        if n_failed:
            self.stuck.replace(failed, self._versions() | {"n_stuck": n_failed})
        else:
            self.settle_all()

    def settle_all(self) -> None:
        """Commit a run that leaves no open files, for example when staging counts as delivery."""
        self.stuck.clear(self._versions())

    def _settled(self, log_name: str) -> int:
        return self.stuck.progress.get(log_name, 0)

    def _versions(self) -> dict[str, int]:
        return {"manifests": self.manifests.version, "receipts": self.receipts.version}

    def _release(self, delivered: DataFrame, newly_staged: DataFrame) -> None:
        staging = self.staging
        archive_dir = str(
            SharedPath(self.spark, f"{self.root}/sent_late/{uuid.uuid4().hex}")
        )
        to_delete = newly_staged.join(delivered, "file_path", "left_semi")
        to_archive = delivered.join(newly_staged, "file_path", "left_anti")
        run_concurrently(
            self.spark,
            lambda: to_delete.foreachPartition(
                lambda rows: delete_files(staging, (row.file_path for row in rows))
            ),
            lambda: to_archive.foreachPartition(
                lambda rows: archive_files(
                    staging, (row.file_path for row in rows), archive_dir
                )
            ),
        )


def explode_file_columns(manifest: DataFrame, *extra_fields: str) -> DataFrame:
    """Explode a manifest to one row per file column, with its tag, ``last_ts``, ``n_values`` and ``extra_fields``."""
    entries = manifest.withColumn(
        "entry", F.explode(F.arrays_zip("columns", "value_counts"))
    )
    file_fields = (
        *ASSET_KEY,
        "file_path",
        "window_start",
        "window_end",
        "n_rows",
        *extra_fields,
    )
    return entries.selectExpr(
        *file_fields, "entry.columns.*", "entry.value_counts as n_values"
    )


def exported_values(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the manifest's files from ``folder`` in long format, with one row per exported value."""
    cells = read_wide_cells(manifest, folder).drop("column_name")
    exported = cells.filter(
        "value is not null or null_times is null or array_contains(null_times, bucket_ts)"
    )
    return exported.withColumnsRenamed(
        {"heading": "column_name", "value": "export_value"}
    )


def compute_channel_totals(values: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``exported_values`` per channel: first and last bucket, cell and value counts, and mean value.

    Of a wind channel's four statistics, only the averages count toward the mean. ``extra_aggs`` adds more aggregates.
    """
    return values.groupBy(*CHANNEL_KEY).agg(
        F.expr("min(bucket_ts) as first_ts"),
        F.expr("max(bucket_ts) as last_ts"),
        F.expr("count(*) as n_cells"),
        F.expr("count(export_value) as n_values"),
        F.expr(
            "avg(if(profile != 'wind' or statistic = 'Avg', export_value, null)) as avg_value"
        ),
        *extra_aggs,
    )
