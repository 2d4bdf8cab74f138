"""Streaming sources over landing directories, and helpers shared by the streaming jobs.

A stream's watermark only advances when it reads new rows. A feed that may go idle should therefore
send *heartbeats*: rows with the current time in their timestamp columns and null in all other columns.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantseries.functions.times import HOUR, add_duration
from plantseries.schemas import TABLES
from plantseries.storage.scratch import scratch_scope

ALLOWED_LATENESS = HOUR
QUARANTINE_SCHEMA = f"{TABLES['tag_samples']}, reason string"


def read_feed(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in ``landing_dir`` as a stream, using the fixed schema of ``table``.

    Related files should be added atomically by renaming a subdirectory into place. Set ``files_per_batch``
    only if files land sequentially in order of arrival time.
    """
    reader = spark.readStream.schema(TABLES[table]).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(landing_dir)


def process_available_batches(
    stream: DataFrame, checkpoint: str, handle_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop.

    After a failure Spark replays the last batch with the same ID, so the handler must be idempotent.
    Scratch tables written by the handler are deleted after each batch.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )
    writer.foreachBatch(scratch_scope()(handle_batch)).start().awaitTermination()


def classify_untimely_sample(lateness: timedelta) -> Column:
    """Return a sample's quarantine reason (``future_dated`` or ``late``), or null if it is on time."""
    arrived_at = F.col("arrived_at")
    return F.when(arrived_at < F.col("ts"), "future_dated").when(
        arrived_at > add_duration("ts", lateness), "late"
    )
