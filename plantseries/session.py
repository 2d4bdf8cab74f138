"""Session defaults, and the two tuning settings that the operators read from the session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import timedelta
from functools import cache
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SLICE_SECONDS = "spark.plantseries.sliceSeconds"
SMALL_INPUT_BYTES = "spark.plantseries.smallInputBytes"
SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
METHOD_BYTES = "spark.sql.codegen.hugeMethodLimit"
_MIN_BYTES_PER_TASK = 128 << 10
_MAX_BYTES_PER_TASK = 16 << 20
_UNKNOWN_BYTES = 1 << 62
_MIN_CORES = 12

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Samples compress so well that even a few megabytes justify several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # One export run generates more classes than the default cache holds, and streaming needs them again every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The legacy INT96 encoding has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # On local disk, Hadoop would otherwise write a checksum file per file and spawn a process to set its permissions.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any other classic (non-Connect) session."""
    builder = SparkSession.builder.appName("plantseries").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def slice_length(spark: SparkSession) -> timedelta:
    """Return the maximum time span of a high-volume series' raw samples that is sorted in one task.

    The default distributes four days of a single series across all cores, giving slices of several hours on a small
    cluster and a few minutes on a large one. Shorter slices would add no parallelism, and would put most samples of a
    sparse series in separate slices, leaving nothing to pre-aggregate before the next shuffle.
    """
    if seconds := spark.conf.get(SLICE_SECONDS, None):
        return timedelta(seconds=float(seconds))
    n_slices = min(shuffle_partitions(spark), _get_core_count(spark.sparkContext))
    return max(timedelta(days=4) / n_slices, timedelta(minutes=1))


def limit_scan_tasks(spark: SparkSession) -> None:
    """Limit scan partitions to 32 MiB, unless the session already configures a size.

    Samples take about 13 bytes in Parquet and over ten times that in a hash table. At Spark's default partition size,
    a deduplication task would hold ten million samples and spill them all before the shuffle.
    """
    if spark.conf.get(SCAN_BYTES, None) is None:
        spark.conf.set(SCAN_BYTES, "32m")


def limit_generated_methods(spark: SparkSession) -> None:
    """Limit the size of whole-stage codegen methods, unless the session already configures a limit.

    The JVM never JIT-compiles a method over 8,000 bytes. A long filter in such a method makes a scan about 20x slower.
    """
    if spark.conf.get(METHOD_BYTES, None) is None:
        spark.conf.set(METHOD_BYTES, "8000")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` without running a job. An unknown size yields a very large value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is known to be below the broadcast threshold."""
    return estimate_input_bytes(df) < small_input_bytes(df.sparkSession)


def small_input_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Tables of this size or larger are not broadcast."""
    return int(spark.conf.get(SMALL_INPUT_BYTES, str(8 << 20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame) -> int:
    """Return the shuffle partition count, scaled down to as few as one task per core for small inputs."""
    spark = df.sparkSession
    n_tasks_by_size = estimate_input_bytes(df) // _MIN_BYTES_PER_TASK
    return min(
        shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, n_tasks_by_size),
    )


def min_tasks_for_input(df: DataFrame) -> int:
    """Return the number of tasks needed to bound the input size per task, or 1 if the size is unknown."""
    input_bytes = estimate_input_bytes(df)
    return 1 + (
        input_bytes // _MAX_BYTES_PER_TASK if input_bytes < _UNKNOWN_BYTES else 0
    )


def repartition_for_parallelism(
    df: DataFrame, *keys: str, min_tasks: int = 1
) -> DataFrame:
    """Repartition by ``keys`` before a step with a high per-row cost, such as processing one file per row.

    Adaptive execution sizes tasks by input size alone, and would otherwise coalesce these partitions into a few.
    """
    return df.repartition(max(task_count(df), min_tasks), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@cache
def _get_core_count(context: SparkContext) -> int:
    """Return the core count, cached so that slices stay consistent across a plan as executors are added or removed."""
    return max(context.defaultParallelism, _MIN_CORES)
