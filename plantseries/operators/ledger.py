"""The delivery ledger, which stores each tag's *watermark*: the start of its last delivered bucket.

Watermarks only move forward. A *staged watermark* is a candidate watermark for one tag from one staged
file; it has the ledger key, ``file_id``, ``window_start`` and ``last_ts``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantseries.functions.text import null_to_empty
from plantseries.functions.times import as_timestamp_column, parse_ledger_time
from plantseries.schemas import LEDGER_KEY

LEDGER_SCHEMA = "profile string, plant_name string, tag_name string, last_upload_ts timestamp, run_ts timestamp"


def parse_ledger(lines: DataFrame) -> DataFrame:
    """Parse text ledger lines into one typed row per tag, with its latest watermark and when that was last recorded."""
    valid_lines = _validate_lines(lines).filter("reason is null")
    timestamps = F.struct(
        "last_upload_ts", parse_ledger_time(F.col("run_time")).alias("run_ts")
    )
    latest = valid_lines.groupBy(*LEDGER_KEY).agg(
        F.max(timestamps).alias("latest"), F.count("*").alias("n_lines")
    )
    return latest.select(*LEDGER_KEY, "latest.*", "n_lines")


def get_rejected_ledger_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_ledger`` rejects, each with a ``reason``."""
    return _validate_lines(lines).filter("reason is not null").drop("last_upload_ts")


def classify_tags(channels: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return every tag in ``channels`` or ``ledger`` with its ``tag_status``: new, existing or retired."""
    listed_tags = (
        channels.select(*LEDGER_KEY).distinct().withColumn("is_listed", F.lit(True))
    )
    status = (
        F.when(F.isnull("is_listed"), "retired")
        .when(F.isnull("last_upload_ts"), "new")
        .otherwise("existing")
    )
    return listed_tags.join(ledger, list(LEDGER_KEY), "full").select(
        *LEDGER_KEY, status.alias("tag_status"), "last_upload_ts"
    )


def get_staged_watermarks(staged_files: DataFrame) -> DataFrame:
    """Return one staged watermark for each tag in each non-empty staged file."""
    file_tags = staged_files.filter("last_ts is not null").withColumn(
        "tag_name", F.explode("tag_names")
    )
    return file_tags.filter("tag_name != ''").select(
        *LEDGER_KEY, "file_id", "window_start", "last_ts"
    )


def get_delivered_files(receipts: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each file delivered at least once, even if a later attempt failed."""
    return receipts.filter("delivered").select("file_id").distinct()


def upsert_ledger(
    ledger: DataFrame, watermarks: DataFrame, run_ts: datetime
) -> DataFrame:
    """Upsert watermarks without checking receipts, as when staging counts as delivery.

    ``change_kind`` records whether each tag was inserted, updated or kept.
    """
    latest = watermarks.groupBy(*LEDGER_KEY).agg(F.max("last_ts").alias("offered"))
    change_kind = F.expr(
        "case when last_upload_ts is null then 'inserted' when offered > last_upload_ts then 'updated' else 'kept' end"
    )
    return ledger.join(latest, list(LEDGER_KEY), "full").select(
        *LEDGER_KEY,
        F.greatest("last_upload_ts", "offered").alias("last_upload_ts"),
        F.when(change_kind == "kept", F.col("run_ts"))
        .otherwise(as_timestamp_column(run_ts))
        .alias("run_ts"),
        change_kind.alias("change_kind"),
    )


def commit_deliveries(
    ledger: DataFrame, staged_watermarks: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Advance each watermark through delivered windows, stopping at the first undelivered one.

    A window counts as delivered if any of its files past the previous watermark was delivered. The result has the
    previous watermark as ``previous_ts``, the new one, and ``blocked_at``, the start of the blocking window.
    """
    delivered_files = get_delivered_files(receipts).withColumn(
        "has_arrived", F.lit(True)
    )
    return commit_staged_watermarks(
        ledger, staged_watermarks.join(delivered_files, "file_id", "left")
    )


def commit_staged_watermarks(
    ledger: DataFrame, staged_watermarks: DataFrame
) -> DataFrame:
    """Advance watermarks as in ``commit_deliveries``, reading delivery status from the ``has_arrived`` column."""
    key = list(LEDGER_KEY)
    previous_watermarks = ledger.select(
        *key, F.col("last_upload_ts").alias("previous_ts")
    )
    windows = (
        staged_watermarks.groupBy(*key, "window_start")
        .agg(
            F.expr("max(last_ts) as staged_ts"),
            F.expr("max(if(has_arrived, last_ts, null)) as delivered_ts"),
        )
        .join(previous_watermarks, key, "full")
    )

    def is_after_watermark(ts_col: str) -> str:
        return f"nvl({ts_col} > previous_ts, {ts_col} is not null)"

    is_blocking = f"{is_after_watermark('staged_ts')} and not {is_after_watermark('delivered_ts')}"
    with_blocked_at = windows.withColumn(
        "blocked_at",
        F.expr(f"min(if({is_blocking}, window_start, null))").over(
            Window.partitionBy(*key)
        ),
    )
    committable_ts = "max(if(window_start >= blocked_at, null, delivered_ts))"
    return (
        with_blocked_at.groupBy(*key, "previous_ts", "blocked_at")
        .agg(F.expr(f"greatest(previous_ts, {committable_ts}) as last_upload_ts"))
        .select(*key, "previous_ts", "last_upload_ts", "blocked_at")
    )


def get_committed_watermarks(committed: DataFrame) -> DataFrame:
    """Return the watermarks from ``commit_deliveries`` in the schema that ``upsert_ledger`` expects."""
    return committed.filter("last_upload_ts is not null").select(
        *LEDGER_KEY, F.col("last_upload_ts").alias("last_ts")
    )


def held_offers(ledger: DataFrame, staged_watermarks: DataFrame) -> DataFrame:
    """Compact the delivered staged watermarks that ``commit_staged_watermarks`` could not commit yet.

    Only an undelivered file can block a watermark, so it is enough to retain the latest staged watermark between two
    such files. Each tag keeps at most two rows per undelivered file.
    """
    key = list(LEDGER_KEY)
    uncommitted = staged_watermarks.join(ledger, key, "left").filter(
        "nvl(last_ts > last_upload_ts, true)"
    )
    blocking_start = F.expr("max(if(has_arrived, null, window_start))").over(
        Window.partitionBy(key).orderBy("window_start")
    )
    return (
        uncommitted.withColumn("obstacle", blocking_start)
        .filter("has_arrived")
        .groupBy(*key, "obstacle", F.col("window_start") == F.col("obstacle"))
        .agg(
            F.max("window_start").alias("window_start"),
            F.max("last_ts").alias("last_ts"),
        )
        .select(*key, "window_start", "last_ts")
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    reason = (
        F.when(null_to_empty("plant_name") == "", "no_plant")
        .when(null_to_empty("tag_name") == "", "no_tag")
        .when(F.isnull("last_upload_ts"), "unreadable_time")
    )
    return lines.withColumn(
        "last_upload_ts", parse_ledger_time(F.col("last_upload_time"))
    ).withColumn("reason", reason)
