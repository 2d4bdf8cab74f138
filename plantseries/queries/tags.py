"""Queries that search, describe and rename tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantseries.operators import catalog, renames
from plantseries.profiles import WIND
from plantseries.schemas import SERIES_KEY
from plantseries.sources.folder import DataFolder


def distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct server and tag pairs in the fleet's channel lists."""
    return catalog.distinct_tags(DataFolder(spark, data_dir).channels)


def missing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed tags that are missing from their server's catalog."""
    data = DataFolder(spark, data_dir)
    return catalog.missing_tags(data.channels, data.catalog)


def resolve_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed tag to the catalog point that provides its samples."""
    data = DataFolder(spark, data_dir)
    return catalog.resolve_tags(data.channels, data.catalog)


def tag_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit, descriptors and commonly used attributes of each listed tag."""
    points = DataFolder(spark, data_dir).catalog
    return catalog.with_tag_attributes(
        resolve_tags(spark, data_dir), points, ["span", "zero", "scan", "pointsource"]
    )


def search_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog points that match each saved search."""
    data = DataFolder(spark, data_dir)
    return catalog.search_tags(data.catalog, data.table("tag_searches"))


def tag_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the server-qualified path and display name of each search result."""
    return catalog.tag_paths(search_tags(spark, data_dir))


def combine_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of listed points and search results, excluding points with scanning disabled."""
    points = DataFolder(spark, data_dir).catalog
    scan_disabled = points.filter(catalog.get_attribute("scan") == "0")
    combined = catalog.combine_tag_sets(
        resolve_tags(spark, data_dir), search_tags(spark, data_dir), scan_disabled
    )
    return points.select("point_id", *SERIES_KEY).join(combined, "point_id")


def read_tag_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tag mapping from the rename table or rename files, with one new name per profile and old tag."""
    return DataFolder(spark, data_dir).tag_map


def rename_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's export name, flagging name collisions within a plant or turbine."""
    data = DataFolder(spark, data_dir)
    return renames.rename_tags(data.channels, data.tag_map)


def label_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export column name for each wind channel and statistic."""
    data = DataFolder(spark, data_dir)
    labelled = renames.label_statistics(
        data.channels.filter("profile = 'wind'"), data.tag_map, WIND
    )
    return labelled.select(
        "plant_name", "asset_name", "tag_name", "tag_role", "statistic", "column_name"
    )


def resolve_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chained renames to each tag's final name, and detect cycles in the rename files."""
    return renames.resolve_rename_chains(DataFolder(spark, data_dir).tag_map)
