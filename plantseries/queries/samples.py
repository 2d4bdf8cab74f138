"""Queries that ingest, clean and retrieve raw samples."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantseries.functions import times
from plantseries.operators import cleaning, retrieval
from plantseries.operators.catalog import with_continuity_flag
from plantseries.operators.grid import TimeGrid
from plantseries.plans.archive import RawSampleTable, SampleArchive
from plantseries.plans.extracts import ExtractRequest, write_search_extracts
from plantseries.queries.period import END, START, reporting_grid
from plantseries.schemas import SERIES_KEY
from plantseries.sources.folder import DataFolder
from plantseries.sources.sample_index import SampleIndex
from plantseries.storage.scratch import new_scratch_path

_SCANNED_RANGE = (
    datetime(2024, 3, 5, 12, tzinfo=UTC),
    datetime(2024, 3, 10, tzinfo=UTC),
)
_RECORDED_RANGE = (datetime(2024, 3, 7, tzinfo=UTC), datetime(2024, 3, 9, tzinfo=UTC))


def ingest_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all samples into the archive, and reconcile received row counts per server and day."""
    data = DataFolder(spark, data_dir)
    archive = SampleArchive(spark, out_dir or new_scratch_path(spark, "archive"))
    archive.load(data.samples, data.catalog)
    return archive.account_for(data.samples)


def index_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the index for summaries and lookups, and return row counts and first/last samples per series and day."""
    index = SampleIndex(spark, out_dir or new_scratch_path(spark, "sample-index"))
    index.update(DataFolder(spark, data_dir).samples)
    return (
        index.read()
        .groupBy(*SERIES_KEY, times.utc_date("first.ts").alias("sample_day"))
        .agg(
            F.expr("sum(n_rows) as n_rows"),
            F.expr("min(first.ts) as first_ts"),
            F.expr("min_by(first.sample_id, first.ts) as first_sample_id"),
            F.expr("max(last.ts) as last_ts"),
            F.expr("max_by(last.sample_id, last.ts) as last_sample_id"),
        )
    )


def scan_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store samples partitioned by day, and scan a time range of all power sensors using partition pruning."""
    data = DataFolder(spark, data_dir)
    raw_table = RawSampleTable(spark, out_dir or new_scratch_path(spark, "received"))
    raw_table.add(data.samples)
    return retrieval.scan_samples(
        raw_table.read(*_SCANNED_RANGE),
        data.catalog.filter("eng_unit = 'kW'"),
        *_SCANNED_RANGE,
    )


def dedupe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate samples by series and timestamp, keeping the first with the group's row and version counts."""
    return cleaning.dedupe_samples(DataFolder(spark, data_dir).samples)


def apply_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sample to its catalog point type, and set bad values to null."""
    data = DataFolder(spark, data_dir)
    return cleaning.apply_quality(data.samples, data.catalog)


def coerce_text_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric values from readings stored as text."""
    return cleaning.coerce_text_readings(DataFolder(spark, data_dir).samples)


def format_sample_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's timestamp rounded to the export grids, and in the ledger, request and sample formats."""
    return (
        DataFolder(spark, data_dir)
        .samples.select("sample_id", "ts")
        .distinct()
        .select(
            "sample_id",
            times.round_timestamp("ts", times.SECOND).alias("second_ts"),
            times.round_timestamp("ts", 10 * times.MINUTE).alias("grid_ts"),
            times.format_utc("ts", times.LEDGER_FORMAT).alias("ledger_text"),
            times.format_utc("ts", times.REQUEST_FORMAT).alias("request_text"),
            times.format_utc("ts", times.SAMPLE_FORMAT).alias("sample_text"),
        )
    )


def recorded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two days of raw samples for each of the three boundary modes."""
    data = DataFolder(spark, data_dir)
    signal = with_continuity_flag(data.signal, data.catalog)
    values = retrieval.recorded_values(
        signal, *_RECORDED_RANGE, list(retrieval.Boundary), linear="is_continuous"
    )
    return values.withColumnRenamed("value", "value_num")


def search_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an extract per saved search: two days of its points' readings above zero, and their 2-hour statistics."""
    data = DataFolder(spark, data_dir)
    grid = TimeGrid(*_RECORDED_RANGE, 2 * times.HOUR)
    request = ExtractRequest(
        grid, retrieval.Boundary.INTERPOLATED, F.col("value") > 0, keep_filtered=True
    )
    output_path = out_dir or new_scratch_path(spark, "extracts")
    return write_search_extracts(
        data.signal, data.catalog, data.table("tag_searches"), request, output_path
    )


def filter_values(
    spark: SparkSession, data_dir: str, keep_filtered: bool = True
) -> DataFrame:
    """Return samples above 100. Those sensors' other samples are flagged, or dropped if ``keep_filtered`` is false."""
    values = retrieval.filter_values(
        DataFolder(spark, data_dir).signal, F.col("value") > 100, keep_filtered
    )
    return values.withColumnRenamed("value", "value_num")


def value_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the sample at, before or after each probe's timestamp."""
    data = DataFolder(spark, data_dir)
    probes = data.table("value_probes")
    return retrieval.value_as_of(data.index.samples_for(data.samples, probes), probes)


def current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sample for each catalog point."""
    data = DataFolder(spark, data_dir)
    return retrieval.current_values(data.samples, data.catalog)


def interpolated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor to an hourly grid, using linear interpolation except for discrete states."""
    data = DataFolder(spark, data_dir)
    signal = with_continuity_flag(data.signal, data.catalog)
    values = retrieval.interpolated_values(
        signal, reporting_grid(times.HOUR), linear="is_continuous"
    )
    return values.selectExpr(*SERIES_KEY, "grid_ts", "value as value_num")


def filtered_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor hourly where it reads above zero, without interpolating across filtered-out samples."""
    data = DataFolder(spark, data_dir)
    signal = with_continuity_flag(data.signal, data.catalog)
    values = retrieval.filtered_interpolation(
        signal, reporting_grid(times.HOUR), F.col("value") > 0, "is_continuous"
    )
    return values.selectExpr(*SERIES_KEY, "grid_ts", "value as value_num")


def plot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor's series for a chart 96 pixels wide."""
    downsampled_df = retrieval.plot_values(
        DataFolder(spark, data_dir).signal, START, END, pixels=96
    )
    return downsampled_df.withColumnRenamed("value", "value_num")
