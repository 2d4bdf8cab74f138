"""Command line: ``python -m plantseries ingest|index|export|repair|extract|validate|query|queries``."""

from __future__ import annotations

import argparse
import tomllib
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import functions as F

from plantseries.functions.times import DAY, MINUTE, floor_datetime
from plantseries.operators import health
from plantseries.operators.grid import TimeGrid
from plantseries.operators.retrieval import Boundary
from plantseries.plans import validation
from plantseries.plans.archive import SampleArchive
from plantseries.plans.extracts import (
    SUMMARY_KINDS,
    ExtractRequest,
    write_search_extracts,
)
from plantseries.plans.fleet import FleetSettings, run_fleet_export
from plantseries.plans.lists import SOLAR_LAYOUTS, fleet_channels
from plantseries.plans.outbox import explode_file_columns
from plantseries.plans.repairs import repair_fleet
from plantseries.queries import all_queries
from plantseries.session import build_session
from plantseries.sinks.delivery import folder_transport
from plantseries.sources.folder import DataFolder
from plantseries.sources.sample_index import SLICE_ROWS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    parser = argparse.ArgumentParser(prog="plantseries")
    subparsers = parser.add_subparsers(required=True)

    ingest = subparsers.add_parser(
        "ingest", help="merge the raw samples into the data folder's archive"
    )
    ingest.add_argument("data_dir")
    ingest.set_defaults(run=_run_ingest)

    index = subparsers.add_parser(
        "index", help="bring the index of the raw samples up to date"
    )
    index.add_argument("data_dir")
    index.add_argument(
        "--slice-rows",
        type=int,
        default=SLICE_ROWS,
        help="how many samples one task sorts at a time",
    )
    index.set_defaults(run=_run_index)

    export = subparsers.add_parser("export", help="run the enabled export profiles")
    export.add_argument("data_dir")
    export.add_argument("settings", type=_load_settings, help="a TOML file of settings")
    export.set_defaults(run=_run_export)

    repair = subparsers.add_parser(
        "repair", help="export again what is missing or has changed behind the marks"
    )
    repair.add_argument("data_dir")
    repair.add_argument(
        "settings", type=_load_settings, help="the export's TOML file of settings"
    )
    repair.set_defaults(run=_run_repair)

    extract = subparsers.add_parser(
        "extract", help="write the values and summaries that each saved search finds"
    )
    extract.add_argument("data_dir")
    extract.add_argument("out_dir")
    extract.add_argument("start", type=datetime.fromisoformat)
    extract.add_argument("end", type=datetime.fromisoformat)
    extract.add_argument("--interval-minutes", type=int, default=60)
    extract.add_argument(
        "--boundary", type=Boundary, choices=list(Boundary), default=Boundary.INSIDE
    )
    extract.add_argument(
        "--where",
        default="true",
        help="an SQL condition on value for the recorded samples",
    )
    extract.add_argument(
        "--keep-filtered",
        action="store_true",
        help="flag failing samples instead of dropping them",
    )
    extract.add_argument(
        "--statistics", nargs="*", choices=SUMMARY_KINDS, default=list(SUMMARY_KINDS)
    )
    extract.set_defaults(run=_run_extract)

    validate = subparsers.add_parser("validate", help="report missing and silent tags")
    validate.add_argument("data_dir")
    validate.add_argument("out_dir")
    validate.add_argument(
        "--as-of", type=datetime.fromisoformat, default=datetime.now(UTC)
    )
    validate.add_argument("--days-back", type=int, default=5)
    validate.add_argument("--interval-minutes", type=int, default=15)
    validate.add_argument("--solar-layout", choices=SOLAR_LAYOUTS, default="flat")
    validate.set_defaults(run=_run_validate)

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument("data_dir")
    query.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query.add_argument(
        "--save-to",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )

    options = parser.parse_args(argv)
    options.run(options)


def _load_settings(path: str) -> FleetSettings:
    try:
        return FleetSettings.from_mapping(
            {"as_of": datetime.now(UTC)} | tomllib.loads(Path(path).read_text("utf-8"))
        )
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run_ingest(options: argparse.Namespace) -> None:
    data = DataFolder(build_session(), options.data_dir)
    archive = SampleArchive.of(data)
    archive.load(data.samples, data.catalog)
    archive.record_closings()


def _run_index(options: argparse.Namespace) -> None:
    data = DataFolder(build_session(), options.data_dir)
    data.index.update(data.samples, options.slice_rows)


def _run_export(options: argparse.Namespace) -> None:
    ledger = run_fleet_export(
        DataFolder(build_session(), options.data_dir), options.settings
    )
    totals = ledger.groupBy("profile").agg(
        F.expr("count_if(n_cells > 0) as exported_tags"),
        F.expr("sum(n_values) as exported_values"),
        F.expr("max(last_upload_ts) as latest_mark"),
    )
    totals.orderBy("profile").show()


def _run_repair(options: argparse.Namespace) -> None:
    data = DataFolder(
        build_session(), options.data_dir, options.settings.sheet_profiles
    )
    settings = options.settings
    transport = (
        folder_transport(data.spark, settings.transfer_to)
        if settings.transfer_to
        else None
    )
    repairs_dir = f"{settings.output_dir}/repairs"
    manifest = repair_fleet(
        data, repairs_dir, settings.as_of, settings.active_profiles, transport=transport
    )
    repairs = explode_file_columns(manifest).select("profile", F.inline("repairs"))
    repairs.groupBy("profile", "reason").count().orderBy("profile", "reason").show()


def _run_extract(options: argparse.Namespace) -> None:
    data = DataFolder(build_session(), options.data_dir)
    grid = TimeGrid(options.start, options.end, options.interval_minutes * MINUTE)
    condition = F.expr(options.where)
    request = ExtractRequest(
        grid,
        options.boundary,
        condition,
        options.keep_filtered,
        tuple(options.statistics),
    )
    written = write_search_extracts(
        data.signal, data.catalog, data.table("tag_searches"), request, options.out_dir
    )
    written.groupBy("search_id").count().orderBy("search_id").show()


def _run_validate(options: argparse.Namespace) -> None:
    data = DataFolder(build_session(), options.data_dir)
    interval = options.interval_minutes * MINUTE
    grid = validation.recent_grid(
        floor_datetime(options.as_of, interval), options.days_back * DAY, interval
    )
    channels = fleet_channels(data, options.solar_layout, options.out_dir)
    report = validation.validate_recent_data(
        channels, data.catalog, data.signal, grid, options.out_dir
    )
    health.validation_counts(report).orderBy("report_level", "server_name").show(
        truncate=False
    )
    health.problem_tag_preview(report).orderBy("problem", "list_no").show(
        40, truncate=False
    )


def _run_query(options: argparse.Namespace) -> None:
    result = all_queries()[options.name](build_session(), options.data_dir)
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(all_queries().items()):
        print(f"{name}: {query.__doc__}")


if __name__ == "__main__":
    main()
