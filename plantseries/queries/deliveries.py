"""Queries for the delivery ledger and the upload audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantseries.operators import deliveries, ledger
from plantseries.queries.period import AS_OF
from plantseries.schemas import LEDGER_KEY
from plantseries.session import run_concurrently
from plantseries.sinks.reports import write_quarantine, write_report
from plantseries.sources.folder import DataFolder
from plantseries.storage.scratch import materialize, new_scratch_path
from plantseries.storage.tables import SnapshotTable


def read_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the plants' text ledgers into one typed table, and quarantine malformed lines."""
    data = DataFolder(spark, data_dir)
    output_path = out_dir or new_scratch_path(spark, "ledger-import")
    table = SnapshotTable(
        spark, f"{output_path}/ledger", f"{ledger.LEDGER_SCHEMA}, n_lines bigint"
    )
    ledger_df, _ = run_concurrently(
        spark,
        lambda: table.replace(data.ledger),
        lambda: write_quarantine(
            ledger.get_rejected_ledger_lines(data.ledger_lines),
            f"{output_path}/rejected_lines",
        ),
    )
    return ledger_df


def upsert_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the watermarks of all staged files, as when transfer is disabled, and return the saved ledger."""
    data = DataFolder(spark, data_dir)
    output_path = out_dir or new_scratch_path(spark, "ledger-upsert")
    table = SnapshotTable(
        spark, f"{output_path}/ledger", f"{ledger.LEDGER_SCHEMA}, change_kind string"
    )
    ledger_df = table.read() if table.version else data.ledger
    return table.replace(
        ledger.upsert_ledger(
            ledger_df, ledger.get_staged_watermarks(data.table("staged_files")), AS_OF
        )
    )


def commit_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Advance watermarks through contiguous deliveries, save the ledger, and report files to remove or retry."""
    data = DataFolder(spark, data_dir)
    output_path = out_dir or new_scratch_path(spark, "ledger-commit")
    staged = data.table("staged_files")
    receipts = data.table("upload_receipts")
    table = SnapshotTable(spark, f"{output_path}/ledger", ledger.LEDGER_SCHEMA)
    ledger_df = table.read() if table.version else data.ledger
    committed = materialize(
        ledger.commit_deliveries(
            ledger_df, ledger.get_staged_watermarks(staged), receipts
        )
    )
    run_concurrently(
        spark,
        lambda: table.replace(
            ledger.upsert_ledger(
                ledger_df, ledger.get_committed_watermarks(committed), AS_OF
            )
        ),
        lambda: write_report(
            deliveries.get_file_dispositions(staged, receipts),
            f"{output_path}/files",
            ["file_id"],
            ["disposition"],
        ),
    )
    return committed.select(*LEDGER_KEY, "previous_ts", "last_upload_ts", "blocked_at")


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's counts of delivered, failed and unattempted files, and its maximum delivery latency."""
    data = DataFolder(spark, data_dir)
    return deliveries.delivery_audit(
        data.table("staged_files"), data.table("upload_receipts")
    )


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges that were never delivered although later files were."""
    data = DataFolder(spark, data_dir)
    return deliveries.delivery_gaps(
        data.table("staged_files"), data.table("upload_receipts"), data.ledger
    )
