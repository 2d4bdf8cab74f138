"""Queries that plan the next export run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantseries.functions.times import DAY
from plantseries.operators import ledger, page_series, pending
from plantseries.operators.catalog import with_exists_flag
from plantseries.queries.period import AS_OF, END
from plantseries.schemas import CHANNEL_KEY
from plantseries.sources.folder import DataFolder
from plantseries.sources.pages import decode_pages, request_mismatch_reason


def split_new_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify tags as new, previously delivered or retired by comparing the channel lists with the ledger."""
    data = DataFolder(spark, data_dir)
    return ledger.classify_tags(data.channels, data.ledger)


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's watermark and own start with its plant or turbine frontier, to show lagging channels."""
    data = DataFolder(spark, data_dir)
    return pending.compute_resume_points(data.channels, data.ledger).select(
        *CHANNEL_KEY, "last_upload_ts", "own_start", "frontier"
    )


def pending_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's regular range through the end of yesterday, plus a backfill range if new or lagging."""
    return _get_pending_ranges(DataFolder(spark, data_dir)).select(
        *CHANNEL_KEY, "range_kind", "range_start", "range_end", "n_buckets"
    )


def assign_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pending channel to its output files for the next run."""
    assignments = _get_file_assignments(DataFolder(spark, data_dir))
    return assignments.select(
        *CHANNEL_KEY,
        "range_kind",
        "batch_no",
        "window_start",
        "window_end",
        "file_stem",
    )


def export_file_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files planned for the next run, with their tag batches, windows and names."""
    return pending.describe_files(_get_file_assignments(DataFolder(spark, data_dir)))


def export_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resume point and backlog size of each plant or turbine."""
    data = DataFolder(spark, data_dir)
    return pending.compute_export_backlog(data.channels, data.ledger, AS_OF)


def plan_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the time ranges and statistics still to be fetched from the web historian for each pending tag."""
    data = DataFolder(spark, data_dir)
    daily_pages = data.table("tracker_pages").filter(
        request_mismatch_reason(*page_series.TRACKER_REQUEST).isNull()
    )
    points_by_interval = {
        page_series.PAGE_INTERVAL: decode_pages(data.pages),
        DAY: decode_pages(daily_pages),
    }
    return page_series.plan_fetches(_get_pending_ranges(data), points_by_interval)


def _get_pending_ranges(data: DataFolder) -> DataFrame:
    return pending.compute_pending_ranges(data.channels, data.ledger, END)


def _get_file_assignments(data: DataFolder) -> DataFrame:
    batched = with_exists_flag(
        pending.batch_tags(_get_pending_ranges(data)), data.catalog
    )
    return pending.assign_export_files(batched.filter("tag_exists"))
