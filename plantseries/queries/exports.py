"""Export queries. Each writes its files and returns the data read back from them."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantseries.functions.times import DAY, HOUR
from plantseries.operators.layout import pivot_wide
from plantseries.operators.sheets import SHEET_PROFILES, select_block_channels
from plantseries.operators.summaries import Weighting
from plantseries.plans.export import ExportJob
from plantseries.plans.fleet import (
    FleetSettings,
    export_fleet,
    open_historians,
    run_fleet_export,
)
from plantseries.plans.historians import Historian, PageHistorian
from plantseries.plans.outbox import compute_channel_totals, exported_values
from plantseries.plans.repairs import repair_fleet, read_repaired_values
from plantseries.plans.server_files import write_server_files
from plantseries.profiles import (
    SOLAR,
    STATISTIC_COLUMNS,
    STORAGE,
    TRACKER,
    WIND,
    Profile,
    ResumePolicy,
)
from plantseries.queries.channel_lists import convert_block_channel_list
from plantseries.queries.pages import decode_pages
from plantseries.queries.period import AS_OF, END, reporting_grid
from plantseries.schemas import CHANNEL_KEY, FILE_COLUMN_KEY
from plantseries.session import run_concurrently
from plantseries.sinks.wide_files import read_wide_cells, read_wide_files
from plantseries.sources.folder import DataFolder
from plantseries.storage.scratch import new_scratch_path

_PLANT_CELL_COLUMNS = (
    "plant_name",
    "tag_name",
    "bucket_ts",
    "column_name",
    "export_value",
)
_TRACKER_CELL_COLUMNS = ("plant_name", "tag_name", "bucket_ts", "export_value")
_TURBINE_CELL_COLUMNS = (
    "plant_name",
    "asset_name",
    "tag_name",
    "statistic",
    "bucket_ts",
    "column_name",
    "export_value",
)


def fleet_export_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all four profiles with transfer disabled, and return the ledger with per-tag export results."""
    settings = FleetSettings(out_dir or new_scratch_path(spark, "fleet-export"), AS_OF)
    return run_fleet_export(DataFolder(spark, data_dir), settings)


def workbook_export_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the fleet directly from the plants' workbooks, and aggregate the exported values per channel."""
    root = out_dir or new_scratch_path(spark, "export")
    sheet_profiles = SHEET_PROFILES | {"Battery_Tags": STORAGE.name}
    settings = FleetSettings(
        root, AS_OF, solar_layout="mixed", sheet_profiles=sheet_profiles
    )
    run = export_fleet(DataFolder(spark, data_dir), settings)
    totals = compute_channel_totals(exported_values(run.manifest, f"{root}/staging"))
    return run.channels.select(*CHANNEL_KEY, "workbook_id").join(
        totals, list(CHANNEL_KEY)
    )


def solar_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the solar plants' pending 10-minute averages to zipped wide files."""
    return _run_export(DataFolder(spark, data_dir), SOLAR, out_dir).select(
        *_PLANT_CELL_COLUMNS
    )


def solar_block_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the solar export for plants with block-layout channel lists. Each tag resumes from its own watermark."""
    root = out_dir or new_scratch_path(spark, "export")
    channels = select_block_channels(convert_block_channel_list(spark, data_dir, root))
    profile = replace(SOLAR, resume=ResumePolicy.PER_TAG)
    return _run_export(
        DataFolder(spark, data_dir), profile, root, channels=channels
    ).select(*_PLANT_CELL_COLUMNS)


def tracker_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the pending daily time-weighted standard deviation of each tracker's position."""
    return _run_export(DataFolder(spark, data_dir), TRACKER, out_dir).select(
        *_TRACKER_CELL_COLUMNS
    )


def tracker_export_sample_std(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the tracker export with the sample standard deviation, weighting all readings equally."""
    return _run_export(
        DataFolder(spark, data_dir), replace(TRACKER, basis=Weighting.EVENT), out_dir
    ).select(*_TRACKER_CELL_COLUMNS)


def wind_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export four pending 10-minute statistics for every turbine and for plant power."""
    return _run_export(DataFolder(spark, data_dir), WIND, out_dir).select(
        *_TURBINE_CELL_COLUMNS
    )


def wind_export_event_weighted(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the wind export weighting all readings equally, and pivot the result to one column per statistic."""
    cells = _run_export(
        DataFolder(spark, data_dir), replace(WIND, basis=Weighting.EVENT), out_dir
    )
    key_columns = ["plant_name", "asset_name", "tag_name", "bucket_ts"]
    return pivot_wide(
        cells, key_columns, "statistic", "export_value", STATISTIC_COLUMNS
    )


def storage_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the battery plants' pending 10-minute averages to numbered, uncompressed files in batches of 500 tags."""
    return _run_export(DataFolder(spark, data_dir), STORAGE, out_dir).select(
        *_PLANT_CELL_COLUMNS, "batch_no", "window_start"
    )


def page_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the solar and storage exports from landed web-historian pages."""
    data = DataFolder(spark, data_dir)
    root = out_dir or new_scratch_path(spark, "export")
    historian = PageHistorian(decode_pages(spark, data_dir, f"{root}/points"))
    solar, storage = run_concurrently(
        spark,
        *[
            partial(_run_export, data, profile, root, historian)
            for profile in (SOLAR, STORAGE)
        ],
    )
    return solar.union(storage).selectExpr(
        "profile",
        *_PLANT_CELL_COLUMNS,
        "array_contains(filled_times, bucket_ts) as is_filled",
    )


def wind_page_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the wind export from landed web-historian pages, which store each statistic separately."""
    root = out_dir or new_scratch_path(spark, "export")
    historian = PageHistorian(decode_pages(spark, data_dir, f"{root}/points"))
    return _run_export(DataFolder(spark, data_dir), WIND, root, historian).select(
        *_TURBINE_CELL_COLUMNS
    )


def tracker_page_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export daily tracker standard deviations from landed pages. Watermarks stop before days not yet received."""
    data = DataFolder(spark, data_dir)
    root = out_dir or new_scratch_path(spark, "export")
    cells = _run_export(
        data,
        TRACKER,
        root,
        open_historians(data, "pages", [TRACKER], root)[TRACKER.name],
    )
    return cells.selectExpr(
        *_TRACKER_CELL_COLUMNS, "array_contains(filled_times, bucket_ts) as is_filled"
    )


def repair_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Re-export undelivered buckets behind the watermarks, and solar buckets changed by late-arriving samples."""
    root = out_dir or new_scratch_path(spark, "repairs")
    values = read_repaired_values(
        repair_fleet(DataFolder(spark, data_dir), root, AS_OF), f"{root}/staging"
    )
    return values.select(
        *FILE_COLUMN_KEY, "bucket_ts", "reason", "column_name", "export_value"
    )


def write_wide_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all sensors' hourly averages as uncompressed wide files, and return summary statistics for each file."""
    root = out_dir or new_scratch_path(spark, "wide-csv")
    key_columns = ["server_name", "batch_no", "window_start", "file_path"]
    signal = DataFolder(spark, data_dir).signal
    manifest = write_server_files(
        signal,
        reporting_grid(HOUR),
        root,
        batch_size=500,
        file_span=2 * DAY,
        zipped=False,
    )
    return read_wide_files(manifest.select(key_columns), f"{root}/files").selectExpr(
        *key_columns,
        "bigint(size(headings)) as n_tags",
        "headings[0] as first_tag",
        "element_at(headings, -1) as last_tag",
        "bigint(size(times)) as n_rows",
        "times[0] as first_ts",
        "element_at(times, -1) as last_ts",
        "bigint(size(array_compact(flatten(values)))) as n_values",
        "array_min(flatten(values)) as min_value",
        "array_max(flatten(values)) as max_value",
    )


def write_wide_zip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all sensors' 6-hour averages as zipped wide files, and return each cell with its position."""
    root = out_dir or new_scratch_path(spark, "wide-zip")
    signal = DataFolder(spark, data_dir).signal
    manifest = write_server_files(
        signal,
        reporting_grid(6 * HOUR),
        root,
        batch_size=1000,
        file_span=2 * DAY,
        zipped=True,
    )
    position_columns = ("batch_no", "window_start", "line_no", "col_no")
    cells = read_wide_cells(manifest, f"{root}/files")
    return cells.selectExpr(
        "server_name",
        "heading as tag_name",
        "bucket_ts",
        *position_columns,
        "value as avg_value",
    )


def _run_export(
    data: DataFolder,
    profile: Profile,
    root: str | None,
    historian: Historian | None = None,
    channels: DataFrame | None = None,
) -> DataFrame:
    root = root or new_scratch_path(data.spark, "export")
    historian = (
        historian or open_historians(data, "samples", [profile], root)[profile.name]
    )

    def run_job() -> DataFrame:
        job = ExportJob(
            root,
            profile,
            data.channels if channels is None else channels,
            data.tag_map,
            data.ledger,
        )
        return job.read_back(job.run(historian, AS_OF))

    return run_concurrently(
        data.spark, run_job, partial(historian.prepare_next_run, END)
    )[0]
