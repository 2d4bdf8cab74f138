"""Queries that load channel lists from all supported layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantseries.functions.text import strip
from plantseries.functions.times import to_utc
from plantseries.operators import channels, sheets
from plantseries.plans.validation import (
    convert_block_lists,
    load_workbook_cells,
    report_missing_headers,
)
from plantseries.schemas import ASSET_KEY, PLANT_KEY, SHEET_KEY
from plantseries.sinks.reports import write_report
from plantseries.sources.folder import DataFolder
from plantseries.storage.scratch import materialize, new_scratch_path


def load_channel_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per exported tag in the flat lists, and write a CSV report for the list owners to review."""
    channels_df = materialize(DataFolder(spark, data_dir).channels)
    write_report(
        channels_df,
        out_dir or new_scratch_path(spark, "channels"),
        [*ASSET_KEY, "tag_order"],
    )
    return channels_df


def fill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the plant, server and start date onto each flat list row."""
    filled_df = channels.forward_fill_plant_rows(
        DataFolder(spark, data_dir).channel_rows
    )
    return filled_df.select("row_id", "workbook_id", *PLANT_KEY, "server_name", "cod")


def plant_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's server and start date, plus the power tag for wind plants."""
    return channels.get_plant_attributes(
        channels.forward_fill_plant_rows(DataFolder(spark, data_dir).channel_rows)
    )


def unpivot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the flat lists to one row per tag occurrence, keeping duplicates to trace tags to their source cells."""
    tags = channels.unpivot_tags(
        channels.forward_fill_plant_rows(DataFolder(spark, data_dir).channel_rows)
    )
    return tags.select("row_id", "cell_pos", *ASSET_KEY, "tag_name")


def parse_plant_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manually entered plant start date with its parsed UTC timestamp."""
    start_dates = DataFolder(spark, data_dir).channel_rows.filter(
        "plant_start is not null"
    )
    return start_dates.select(
        "row_id", "plant_start", to_utc(strip("plant_start")).alias("cod")
    )


def read_sheet_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all cells of the draft workbooks and quarantine unreadable files."""
    workbooks = DataFolder(spark, data_dir).table("draft_workbooks")
    return load_workbook_cells(workbooks, out_dir or new_scratch_path(spark, "drafts"))


def promote_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the data cells of the draft workbooks, each with its column heading."""
    cells = sheets.promote_header(
        materialize(read_sheet_cells(spark, data_dir, out_dir))
    )
    return cells.select(*SHEET_KEY, "row_no", "col_no", "heading", "cell_text")


def load_draft_channel_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the draft workbooks as flat list rows, the format used to configure exports."""
    return sheets.extract_flat_channel_rows(
        materialize(read_sheet_cells(spark, data_dir, out_dir))
    )


def detect_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect the header row and known columns of each free-form sheet, and report sheets without a header."""
    cells = DataFolder(spark, data_dir).sheet_cells
    report_missing_headers(
        cells,
        list(sheets.KNOWN_HEADINGS),
        out_dir or new_scratch_path(spark, "headers"),
    )
    return sheets.detect_header(cells)


def extract_plant_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, server and start date of each plant block in the solar sheets."""
    return sheets.extract_plant_blocks(DataFolder(spark, data_dir).sheet_cells)


def convert_block_channel_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert block-layout solar sheets to one row per plant and tag, and also write the result as CSV."""
    cells = DataFolder(spark, data_dir).sheet_cells
    output_path = out_dir or new_scratch_path(spark, "block-lists")
    return convert_block_lists(cells, output_path)


def convert_titled_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert tracker and storage sheets with title rows to flat rows, and report sheets without a header."""
    cells = DataFolder(spark, data_dir).sheet_cells
    output_path = out_dir or new_scratch_path(spark, "titled-lists")
    report_missing_headers(
        cells, [sheets.TRACKER_SHEET, sheets.STORAGE_SHEET], output_path
    )
    return sheets.convert_titled_lists(cells)
