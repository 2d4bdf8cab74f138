"""Delivery audit reports built from staged files and upload receipts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantseries.functions.times import SECOND, to_micros, micros_between, add_duration
from plantseries.operators.ledger import get_delivered_files
from plantseries.profiles import PROFILES, Profile, per_profile
from plantseries.schemas import LEDGER_KEY, PLANT_KEY


def get_file_outcomes(staged_files: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add ``n_attempts``, ``delivered_at`` and ``outcome`` (delivered, failed or untried) to each staged file."""
    attempts = receipts.groupBy("file_id").agg(
        F.count_distinct("receipt_id").alias("n_attempts"),
        F.expr("min(if(delivered, attempted_at, null)) as delivered_at"),
    )
    outcome = (
        F.when(F.isnotnull("delivered_at"), "delivered")
        .when(F.isnull("n_attempts"), "untried")
        .otherwise("failed")
    )
    joined = staged_files.join(attempts, "file_id", "left")
    return joined.withColumns(
        {"outcome": outcome, "n_attempts": F.zeroifnull("n_attempts")}
    )


def get_file_dispositions(staged_files: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each staged file's disposition: ``removable`` if it was delivered, otherwise ``retry``."""
    return get_file_outcomes(staged_files, receipts).selectExpr(
        "file_id",
        *PLANT_KEY,
        "file_path",
        "if(outcome = 'delivered', 'removable', 'retry') as disposition",
    )


def delivery_audit(staged_files: DataFrame, receipts: DataFrame) -> DataFrame:
    """Summarize delivered, failed and untried files and delivery latency for each plant."""
    outcomes = ("delivered", "failed", "untried")
    return (
        get_file_outcomes(staged_files, receipts)
        .groupBy(*PLANT_KEY)
        .agg(
            F.count("*").alias("n_files"),
            *[
                F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
                for outcome in outcomes
            ],
            F.sum("n_attempts").alias("n_attempts"),
            F.expr("sum(if(outcome = 'delivered', size_bytes, 0)) as delivered_bytes"),
            (
                F.max(micros_between("staged_at", "delivered_at")) / to_micros(SECOND)
            ).alias("max_wait_seconds"),
            F.expr(
                "min(if(outcome = 'delivered', null, staged_at)) as oldest_undelivered_at"
            ),
        )
    )


def delivery_gaps(
    staged_files: DataFrame,
    receipts: DataFrame,
    ledger: DataFrame,
    profiles: Mapping[str, Profile] = PROFILES,
) -> DataFrame:
    """Find time gaps between each tag's delivered files.

    ``behind_mark`` flags gaps starting at or before the ledger's high-water mark, which a normal resume would skip.
    """
    interval = per_profile(profiles, lambda profile: to_micros(profile.interval))
    delivered_spans = (
        staged_files.join(get_delivered_files(receipts), "file_id", "left_semi")
        .withColumn("span_end", add_duration("last_ts", interval))
        .filter("span_end > window_start")
        .withColumn("tag_name", F.explode(F.array_compact("tag_names")))
        .groupBy(*LEDGER_KEY, "window_start")
        .agg(F.max("span_end").alias("span_end"))
    )
    preceding_window = (
        Window.partitionBy(*LEDGER_KEY)
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        delivered_spans.withColumn(
            "gap_start", F.max("span_end").over(preceding_window)
        )
        .filter("gap_start < window_start")
        .join(ledger, list(LEDGER_KEY), "left")
        .withColumn("behind_mark", F.expr("nvl(last_upload_ts >= gap_start, false)"))
        .selectExpr(*LEDGER_KEY, "gap_start", "window_start as gap_end", "behind_mark")
    )
