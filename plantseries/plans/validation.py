"""Validation jobs that check channel lists and write CSV reports for their maintainers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from plantseries.functions.times import DAY, MINUTE
from plantseries.operators import health, sheets
from plantseries.operators.catalog import with_exists_flag
from plantseries.operators.grid import TimeGrid
from plantseries.schemas import SERIES_KEY
from plantseries.session import run_concurrently
from plantseries.sinks.reports import (
    write_missing_tags,
    write_report,
    write_with_quarantine,
)
from plantseries.sources.folder import DataFolder
from plantseries.sources.workbooks import read_sheet_cells, unpack_workbooks
from plantseries.storage.scratch import materialize


def load_workbook_cells(workbooks: DataFrame, folder: str) -> DataFrame:
    """Return the cells of all readable workbooks. Quarantine the rest under ``<folder>/workbooks`` with a reason."""
    return read_sheet_cells(
        write_with_quarantine(
            unpack_workbooks(workbooks), f"{folder}/workbooks"
        ).accepted
    )


def report_missing_headers(
    cells: DataFrame, sheet_names: Sequence[str], folder: str
) -> None:
    """Report sheets that cannot be converted because they have no recognized header."""
    write_report(
        sheets.find_sheets_without_header(cells, sheet_names), f"{folder}/sheet_errors"
    )


def convert_block_lists(cells: DataFrame, folder: str) -> DataFrame:
    """Convert block-layout solar sheets, write the result as CSV, and report the sheets without a header."""
    converted, _ = run_concurrently(
        cells.sparkSession,
        lambda: materialize(sheets.convert_block_channel_list(cells)),
        lambda: report_missing_headers(cells, [sheets.CHANNEL_SHEET], folder),
    )
    write_report(
        converted, f"{folder}/converted", ["workbook_id", "plant_name", "tag_order"]
    )
    return converted


def validate_channels(
    channels: DataFrame, catalog: DataFrame, folder: str
) -> DataFrame:
    """Check that each listed tag exists on its server, and report missing tags and counts per server."""
    return _report_existence(health.check_channels(channels, catalog), folder)


def validate_lists(data: DataFolder, layout: str, folder: str) -> DataFrame:
    """Validate a data folder's ``flat`` channel lists or ``block``-layout solar lists, and write the reports."""
    if layout == "flat":
        return validate_channels(data.channels, data.catalog, folder)
    if layout != "block":
        raise ValueError(f"The layout must be flat or block, not {layout!r}.")
    converted = convert_block_lists(data.sheet_cells, folder)
    return _report_existence(health.check_block_lists(converted, data.catalog), folder)


def validate_wind_workbooks(
    workbooks: DataFrame, catalog: DataFrame, folder: str
) -> DataFrame:
    """Validate proposed wind channel lists directly from their workbooks, and report missing tags per workbook."""
    tags = sheets.extract_wind_sheet_tags(
        materialize(load_workbook_cells(workbooks, folder))
    )
    results = materialize(with_exists_flag(tags, catalog))
    write_missing_tags(results, f"{folder}/missing_tags", split_by="workbook_id")
    return results.select("workbook_id", *SERIES_KEY, "tag_exists", "first_row_no")


def recent_grid(
    as_of: datetime, lookback: timedelta = 5 * DAY, interval: timedelta = 15 * MINUTE
) -> TimeGrid:
    """Return the time grid used to profile a tag's recent data."""
    return TimeGrid(as_of - lookback, as_of, interval)


def validate_recent_data(
    channels: DataFrame,
    catalog: DataFrame,
    signal: DataFrame,
    grid: TimeGrid,
    folder: str,
) -> DataFrame:
    """Build and write the tag health report, along with missing tags and counts by condition."""
    report = materialize(health.tag_health(channels, catalog, signal, grid))
    run_concurrently(
        channels.sparkSession,
        lambda: write_report(report, f"{folder}/health", SERIES_KEY),
        lambda: write_missing_tags(report, f"{folder}/missing_tags"),
        lambda: write_report(
            health.validation_counts(report),
            f"{folder}/counts",
            ["report_level", "server_name"],
        ),
    )
    return report


def _report_existence(results: DataFrame, folder: str) -> DataFrame:
    results = materialize(results)
    run_concurrently(
        results.sparkSession,
        lambda: write_missing_tags(results, f"{folder}/missing_tags"),
        lambda: write_report(
            health.existence_counts(results), f"{folder}/counts", ["server_name"]
        ),
    )
    return results
