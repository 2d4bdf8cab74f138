"""Readers for manually maintained CSV inputs: tag mappings and per-plant ledgers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plantseries.storage.paths import SharedPath
from plantseries.storage.tables import create_empty_df

# Mappings from CSV header to DataFrame column name for each file type.
TAG_MAP_HEADER = {"old tags": "old_tag", "new tags": "new_tag"}
LEDGER_HEADER = {
    "Plant Name": "plant_name",
    "Tag Name": "tag_name",
    "Last Upload Time": "last_upload_time",
    "Run Time": "run_time",
}


def read_tag_map_csv(spark: SparkSession, path: str, profile: str) -> DataFrame:
    """Read a profile's tag mapping file as a ``tag_map`` table, which is empty if the file is missing."""
    # A multi-line CSV is never split across tasks, so the generated IDs increase in file order.
    lines_df = _read_csv(spark, path, TAG_MAP_HEADER)
    return lines_df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(profile).alias("profile"),
        "*",
    )


def read_ledger_csv(spark: SparkSession, folder: str, profile: str) -> DataFrame:
    """Read all ledger files under a folder as an ``upload_ledger`` table, which is empty if the folder is missing."""
    return _read_csv(spark, folder, LEDGER_HEADER).select(
        F.lit(profile).alias("profile"), "*"
    )


def _read_csv(
    spark: SparkSession, path: str, column_map: Mapping[str, str]
) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in column_map])
    if not SharedPath(spark, path).exists():
        return create_empty_df(spark, schema).toDF(*column_map.values())
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv")
    return reader.csv(
        path, schema, header=True, enforceSchema=False, multiLine=True, escape='"'
    ).toDF(*column_map.values())
