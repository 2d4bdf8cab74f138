"""CSV report and quarantine writers. Each run writes a new numbered version, preserving earlier output."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantseries.functions.names import safe_file_name
from plantseries.functions.times import LEDGER_FORMAT
from plantseries.session import repartition_for_parallelism, task_count
from plantseries.sources.csv_files import LEDGER_HEADER
from plantseries.storage.files import atomic_write
from plantseries.storage.paths import SharedPath

# Column header for missing-tag reports.
MISSING_TAGS = "Missing Tags"

# The folder name that Spark reads as a null partition value.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_WRITE_BYTES = 1 << 20
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": LEDGER_FORMAT,
}


class ValidationResult(NamedTuple):
    """Accepted and rejected rows written by ``write_with_quarantine``."""

    accepted: DataFrame
    rejected: DataFrame


def write_report(
    df: DataFrame,
    folder: str,
    order_by: Sequence[str] = (),
    split_by: Sequence[str] = (),
) -> str:
    """Write a CSV report partitioned by ``split_by`` and return the new version's path.

    Large reports are range-partitioned, so reading the part files in name order yields rows sorted by ``order_by``.
    """
    version_path = _next_version_path(df.sparkSession, folder)
    sorted_df = df.orderBy(*split_by, *order_by) if split_by or order_by else df
    sorted_df.write.partitionBy(*split_by).options(**_CSV_OPTIONS).csv(version_path)
    return version_path


def write_missing_tags(
    tags_df: DataFrame, folder: str, split_by: str = "server_name"
) -> str:
    """Write one sorted CSV per ``split_by`` value, listing the distinct tags for which ``tag_exists`` is false.

    Partitions with no missing tags get a header-only CSV, to distinguish "nothing missing" from "not checked".
    """
    version_path = _next_version_path(tags_df.sparkSession, folder)
    key = F.coalesce(F.col(split_by).cast("string"), F.lit(""))
    subfolder = F.when(key.rlike(r"\A[\w.-]{1,100}\z"), key).otherwise(
        _folder_name(key)
    )
    # Emit a null placeholder for every tag. It produces no CSV row but ensures the partition's file is created.
    entries = F.array(F.lit(None), F.when(~F.col("tag_exists"), F.col("tag_name")))
    lines_df = tags_df.select(
        subfolder.alias(split_by), F.explode(entries).alias("line")
    ).distinct()
    sorted_df = repartition_for_parallelism(lines_df, split_by).sortWithinPartitions(
        split_by, "line"
    )
    _write_small_files(
        sorted_df.withColumnRenamed("line", MISSING_TAGS), version_path, split_by
    )
    return version_path


def write_plant_ledgers(ledger_df: DataFrame, folder: str) -> str:
    """Write a profile's ledger as one CSV per plant, in the format expected by ``read_ledger_csv``."""
    version_path = _next_version_path(ledger_df.sparkSession, folder)
    lines_df = ledger_df.select(
        "plant_name", "tag_name", "last_upload_ts", "run_ts"
    ).toDF(*LEDGER_HEADER)
    plant, tag = lines_df.columns[:2]
    keyed_df = lines_df.withColumn("plant", _folder_name(F.col(plant)))
    sorted_df = keyed_df.repartitionByRange(
        task_count(ledger_df), "plant", tag
    ).sortWithinPartitions("plant", tag)
    _write_small_files(sorted_df, version_path, "plant")
    return version_path


def write_quarantine(rejected_df: DataFrame, folder: str) -> str:
    """Write rejected rows as Parquet, which preserves their original content exactly."""
    version_path = _next_version_path(rejected_df.sparkSession, folder)
    rejected_df.write.parquet(version_path)
    return version_path


def write_partitioned(df: DataFrame, folder: str, split_by: str) -> DataFrame:
    """Write Parquet partitioned by ``split_by`` and return a DataFrame backed by the written files."""
    version_path = _next_version_path(df.sparkSession, folder)
    df.write.partitionBy(split_by).parquet(version_path)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def write_with_quarantine(df: DataFrame, folder: str) -> ValidationResult:
    """Write rows with a ``reason`` to the rejected partition and the rest to the accepted partition, in one pass."""
    labeled_df = df.withColumn(
        "verdict", F.when(F.isnull("reason"), "accepted").otherwise("rejected")
    )
    written_df = write_partitioned(labeled_df, folder, "verdict")
    return ValidationResult(
        *[
            written_df.filter(F.col("verdict") == verdict).drop("verdict")
            for verdict in ValidationResult._fields
        ]
    )


def latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest version with a ``_SUCCESS`` marker, or ``None`` if there is none."""
    root = SharedPath(spark, folder)
    committed_versions = (
        name for name in reversed(root.names()) if (root / f"{name}/_SUCCESS").exists()
    )
    return next((f"{root}/{name}" for name in committed_versions), None)


def _write_small_files(sorted_df: DataFrame, version_path: str, split_by: str) -> None:
    """Write CSV partitioned by ``split_by``, which must hold safe folder names and be sorted within each task.

    Spark's writer has a fixed overhead per file, and the driver then commits the partition folders sequentially.
    With thousands of small files this dominates the runtime, so each task commits its own files instead.
    Rows whose data columns are all null are skipped.
    """
    data_columns = sorted_df.drop(split_by).columns
    header = f"{','.join(data_columns)}\n".encode()
    partition_value = F.coalesce(split_by, F.lit(_NULL_FOLDER))
    has_data = F.coalesce(
        *[F.col(name).cast("string") for name in data_columns]
    ).isNotNull()
    csv_line = F.when(has_data, F.to_csv(F.struct(*data_columns), _CSV_OPTIONS))
    lines_df = sorted_df.select(
        F.format_string(
            f"{split_by}=%s/part-%05d.csv", partition_value, F.spark_partition_id()
        ).alias("name"),
        F.concat(csv_line, F.lit("\n")).cast("binary").alias("line"),
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["line"].to_pylist())
        )
        for file_path, file_rows in groupby(rows, itemgetter(0)):
            with atomic_write(f"{version_path}/{file_path}") as stream:
                buffer = bytearray(header)
                for _, line in file_rows:
                    buffer += line or b""
                    if len(buffer) > _WRITE_BYTES:
                        stream.write(buffer)
                        buffer = bytearray()
                stream.write(buffer)
        yield from ()

    lines_df.mapInArrow(write_files, "name string").collect()
    SharedPath(sorted_df.sparkSession, version_path).publish_text("_SUCCESS", "")


def _folder_name(name: Column) -> Column:
    """Return a safe ASCII folder name, since executors often run in a locale that cannot create non-ASCII paths."""
    return safe_file_name(
        F.regexp_replace(name, r"\P{ASCII}", "-"), F.struct(name.alias("name"))
    )


def _next_version_path(spark: SparkSession, folder: str) -> str:
    root = SharedPath(spark, folder)
    versions = [int(name) for name in root.names() if name.isdecimal()]
    return f"{root}/{max(versions, default=0) + 1:06d}"
