import re
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from plantseries.functions.times import DAY, HOUR, MINUTE
from plantseries.operators.grid import TimeGrid
from plantseries.operators.renames import build_tag_map
from plantseries.operators.summaries import Weighting
from plantseries.plans.export import ExportJob
from plantseries.plans.historians import PageHistorian, SampleHistorian
from plantseries.plans.server_files import write_server_files
from plantseries.profiles import SOLAR, STORAGE, TRACKER, WIND, ResumePolicy
from plantseries.sinks.delivery import Transport, folder_transport
from plantseries.sinks.wide_files import read_wide_cells, write_wide_files
from plantseries.sources.pages import decode_pages
from tests.builders import (
    BAD_VALUE,
    MINUTES_PER_DAY,
    at,
    catalog,
    channels,
    configured,
    make_data_page,
    make_df,
    ledger,
    read_csv_file,
    read_report,
    collect_sorted_rows,
    signal,
)

AS_OF = at(7 * MINUTES_PER_DAY + 9 * 60)


def read_staged_files(root) -> list[tuple[str, list[list[str]]]]:
    """Return sorted (name without digest, CSV rows) pairs for all files under root, including hidden files."""
    return sorted(
        (re.sub(r"_[0-9a-f]{16}", "", path.name), read_csv_file(path))
        for path in root.rglob("*")
        if path.is_file()
    )


def marks(job):
    return collect_sorted_rows(job.ledger(), "tag_name", "last_upload_ts")


@pytest.fixture
def historian(spark):
    return SampleHistorian(
        signal(
            spark, {"a": [(-30 * MINUTES_PER_DAY, 1)], "B": [(5, 2), (15, BAD_VALUE)]}
        ),
        catalog(spark, "a", "B"),
    )


@pytest.fixture
def new_job(spark, tmp_path):
    """Return a job factory where tag A has two days delivered, B is new and renamed, and a third tag does not exist."""
    tag_map = build_tag_map(make_df(spark, "tag_map", [(1, "solar", "B", "Bee")]))
    channels_df = channels(spark, ["A", "ghost", "B"])
    ledger_df = ledger(spark, {"A": 2 * MINUTES_PER_DAY - 10, "retired": 0})
    return lambda: ExportJob(str(tmp_path), SOLAR, channels_df, tag_map, ledger_df)


def test_backfills_new_tags_and_rerun_is_idempotent(
    spark, tmp_path, any_size, new_job, historian
):
    new_job().run(historian, AS_OF)
    files = read_staged_files(tmp_path / "staging")
    assert [(name, lines[0][1:], len(lines) - 1) for name, lines in files] == [
        ("Sun_One_20240101_000000.zip", ["Bee"], 288),
        ("Sun_One_20240103_000000.zip", ["A", "Bee"], 288),
        ("Sun_One_20240105_000000.zip", ["A", "Bee"], 288),
        ("Sun_One_20240107_000000.zip", ["A", "Bee"], 144),
    ]
    assert files[0][1][2:4] == [
        ["2024-01-01 00:10:00+00:00", "2"],
        ["2024-01-01 00:20:00+00:00", ""],
    ]
    assert files[3][1][-1] == ["2024-01-07 23:50:00+00:00", "1", ""]
    assert marks(new_job()) == [
        ("A", 7 * MINUTES_PER_DAY - 10),
        ("B", 7 * MINUTES_PER_DAY - 10),
        ("retired", 0),
    ]
    assert read_report(spark, tmp_path / "missing_tags/solar") == {
        "server_name=srv": [["Missing Tags"], ["ghost"]]
    }

    assert collect_sorted_rows(new_job().run(historian, AS_OF), "file_path") == []
    assert (
        read_staged_files(tmp_path / "staging"),
        new_job().saved_ledger.version,
    ) == (files, 1)


def test_incremental_runs_match_single_run(new_job, historian, tmp_path):
    job = new_job()
    job.run(historian, at(3 * MINUTES_PER_DAY))
    job.run(historian, AS_OF)
    single_run_job = ExportJob(
        str(tmp_path / "at_once"), SOLAR, job.channels, job.tag_map, job.imported_ledger
    )
    columns = ("column_name", "bucket_ts", "export_value")
    assert collect_sorted_rows(
        job.read_back(job.manifest()), *columns
    ) == collect_sorted_rows(
        single_run_job.read_back(single_run_job.run(historian, AS_OF)), *columns
    )


def test_recovers_from_interruption_and_failed_upload_without_loss_or_duplicates(
    spark, tmp_path, new_job, historian
):
    working_transport = folder_transport(spark, str(tmp_path / "receiver"))
    send = working_transport.send

    def flaky_send(file_path, content):
        if "20240105" in file_path:
            raise ConnectionError("link down")
        send(file_path, content)

    new_job().stage(historian, at(7 * MINUTES_PER_DAY), AS_OF)
    all_files = read_staged_files(tmp_path / "staging")
    assert marks(new_job()) == [("A", 2 * MINUTES_PER_DAY - 10), ("retired", 0)]

    new_job().run(historian, AS_OF, Transport(flaky_send, attempts=2))
    assert marks(new_job())[:2] == [
        ("A", 4 * MINUTES_PER_DAY - 10),
        ("B", 4 * MINUTES_PER_DAY - 10),
    ]
    assert read_staged_files(tmp_path / "staging") == [all_files[2]]
    assert collect_sorted_rows(
        new_job().receipts.read().filter("not delivered"), "attempt_no", "error_text"
    ) == [
        (1, "link down"),
        (2, "link down"),
    ]

    new_job().run(historian, AS_OF, working_transport)
    assert marks(new_job())[:2] == [
        ("A", 7 * MINUTES_PER_DAY - 10),
        ("B", 7 * MINUTES_PER_DAY - 10),
    ]
    assert (
        read_staged_files(tmp_path / "staging"),
        read_staged_files(tmp_path / "receiver"),
    ) == ([], all_files)


def test_turbine_files_have_four_statistics_and_state_column_last(spark, tmp_path):
    source = SampleHistorian(
        signal(spark, {"ST": [(0, 1)], "KW": [(0, 10), (5, 20)]}),
        catalog(spark, "ST", "KW"),
    )
    job = ExportJob(
        str(tmp_path), WIND, channels(spark, ["ST", "KW"], "wind", "Gale Hill", "T/1")
    )
    job.run(source, at(MINUTES_PER_DAY))
    ((name, lines),) = read_staged_files(tmp_path / "staging")
    assert name == "Gale_Hill_T-1_20240101_000000.zip"
    assert lines[:2] == [
        ["timestamp", "KW_Avg", "KW_Min", "KW_Max", "KW_StD", "ST_Avg"],
        ["2024-01-01 00:00:00+00:00", "15", "10", "20", "5", "1"],
    ]
    assert marks(job) == [("KW", MINUTES_PER_DAY - 10), ("ST", MINUTES_PER_DAY - 10)]


def test_event_weighted_files_count_each_reading_once_and_can_resume_per_tag(
    spark, tmp_path
):
    series = {"A": [(-5, 99), (0, 1), (1, 3), (9, 5), (25, 7)], "B": [(0, 9), (10, 4)]}
    profile = replace(
        WIND,
        basis=Weighting.EVENT,
        statistics=("Avg", "StD"),
        resume=ResumePolicy.PER_TAG,
    )
    channels_df = channels(spark, list(series), "wind", asset="T1", positions=[1, 2])
    job = ExportJob(
        str(tmp_path),
        profile,
        channels_df,
        imported_ledger=ledger(spark, {"B": 0}, "wind"),
    )
    exported = job.read_back(
        job.run(
            SampleHistorian(signal(spark, series), catalog(spark, *series)),
            at(MINUTES_PER_DAY),
        )
    )
    assert collect_sorted_rows(
        exported.filter("export_value is not null"),
        "column_name",
        "bucket_ts",
        "export_value",
    ) == [
        ("A_Avg", 0, 3),
        ("A_Avg", 20, 7),
        ("A_StD", 0, 2),
        ("B_Avg", 10, 4),
    ]
    assert collect_sorted_rows(job.manifest(), "window_start", "n_rows") == [
        (0, 144),
        (10, 143),
    ]


def test_truncated_file_names_retain_turbine_and_timestamp(spark, tmp_path):
    source = SampleHistorian(signal(spark, {"ST": [(0, 1)]}), catalog(spark, "ST"))
    ExportJob(
        str(tmp_path), WIND, channels(spark, ["ST"], "wind", "P" * 300, "T" * 300)
    ).run(source, at(MINUTES_PER_DAY))
    assert [name for name, _ in read_staged_files(tmp_path / "staging")] == [
        f"{'P' * 64}_{'T' * 64}_20240101_000000.zip"
    ]


def test_multi_block_file_preserves_value_positions(spark, tmp_path):
    columns = spark.range(1500).selectExpr(
        "'f.zip' as file_path",
        "id as position",
        "string(id) as column_name",
        "array(timestamp_seconds(id)) as times",
        "array(double(id)) as values",
    )
    write_wide_files(columns, str(tmp_path)).collect()
    _, *lines = read_csv_file(tmp_path / "f.zip")
    assert [line[1:] for line in lines] == [
        [""] * n + [str(n)] + [""] * (1499 - n) for n in range(1500)
    ]


@pytest.mark.parametrize("interval", [None, 10 * MINUTE])
def test_output_is_independent_of_block_and_arrow_batch_size(spark, tmp_path, interval):
    columns = spark.range(24).selectExpr(
        "if(id % 2 = 0, 'f.zip', 'g.csv') as file_path",
        "-id as position",
        "string(id) as column_name",
        "timestamp_seconds(0) as window_start",
        "timestamp_seconds(36000) as window_end",
        "if(id < 2, null, filter(sequence(50, 3), n -> n % id = 0 and n not between 20 and 35)) as lines",
        "transform(lines, n -> timestamp_seconds(600 * n)) as times",
        "transform(lines, n -> nullif(n, 12) / 7) as values",
    )
    outputs = {}
    for block_fields, batch_rows in [(1 << 20, 10_000), (20, 5)]:
        with configured(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
        ):
            folder = tmp_path / str(block_fields)
            manifest = write_wide_files(
                columns, str(folder), interval=interval, block_fields=block_fields
            ).collect()
        outputs[block_fields] = {
            row.file_path: (row, (folder / row.file_path).read_bytes())
            for row in manifest
        }
    assert outputs[20] == outputs[1 << 20]
    assert {
        (row.n_rows, row.size_bytes - len(content))
        for row, content in outputs[20].values()
    } == ({(60, 0)} if interval else {(16, 0), (25, 0)})


def test_max_hold_expires_stale_sensor_values(spark, tmp_path):
    series = {"A": [(-20, 1), (30, 2), (55, 4)], "dead": [(-25, 9)]}
    job = ExportJob(
        str(tmp_path),
        replace(SOLAR, max_hold=25 * MINUTE),
        channels(spark, list(series)),
    )
    manifest = job.run(
        SampleHistorian(signal(spark, series), catalog(spark, *series)),
        at(MINUTES_PER_DAY),
    )
    exported = job.read_back(manifest).filter("export_value is not null")
    assert collect_sorted_rows(exported, "bucket_ts", "export_value") == [
        (0, 1),
        (30, 2),
        (40, 2),
        (50, 3),
        (60, 4),
        (70, 4),
    ]


def test_tracker_daily_buckets_align_to_plant_start(spark, tmp_path):
    source = SampleHistorian(
        signal(spark, {"T": [(0, -30), (18 * 60, 30)]}), catalog(spark, "T")
    )
    ExportJob(
        str(tmp_path), TRACKER, channels(spark, ["T"], "tracker", cod=6 * 60)
    ).run(source, at(3 * MINUTES_PER_DAY))
    ((_, lines),) = read_staged_files(tmp_path / "staging")
    assert lines[1:] == [
        ["2024-01-01 06:00:00+00:00", "30"],
        ["2024-01-02 06:00:00+00:00", "0"],
    ]


def test_page_export_aligns_series_and_derives_watermarks_from_points(spark, tmp_path):
    pages_df = make_df(
        spark,
        "api_pages",
        [make_data_page(1, {"A": [(-10, 9), (0, 1), (20, None)], "B": [(5, 2)]})],
    )
    job = ExportJob(str(tmp_path), STORAGE, channels(spark, ["A", "B", "C"], "storage"))
    manifest = job.run(PageHistorian(decode_pages(pages_df)), at(MINUTES_PER_DAY))
    ((name, lines),) = read_staged_files(tmp_path / "staging")
    assert name == "Sun OneStorage-File01_20240101.csv"
    assert [line[1:] for line in lines] == [
        ["A", "B"],
        ["1", ""],
        ["", "2"],
        ["1", ""],
        ["", ""],
    ]
    exported = collect_sorted_rows(
        job.read_back(manifest), "tag_name", "bucket_ts", "export_value"
    )
    assert exported == [("A", 0, 1), ("A", 10, 1), ("A", 20, None), ("B", 5, 2)]
    assert marks(job) == [("A", 20)], "a point between two buckets completes neither"


@pytest.mark.parametrize("zipped", [False, True])
def test_edge_case_headers_and_numbers_round_trip_exactly(spark, tmp_path, zipped):
    values = {
        'a,"b"': 0.1 + 0.2,
        'A,"b"': -1e-300,
        "line\nbreak": 3997507564.125,
        "timestamp": 1e21,
        " Süd\r": BAD_VALUE,
    }
    source = signal(spark, {tag: [(0, value)] for tag, value in values.items()})
    for _ in range(2):
        manifest = write_server_files(
            source, TimeGrid(at(0), at(180), HOUR), str(tmp_path), 4, 2 * HOUR, zipped
        )
    assert [len(lines) for _, lines in read_staged_files(tmp_path / "files")] == [
        3,
        2,
        3,
        2,
    ]
    expected = sorted(
        (tag, minute, value) for tag, value in values.items() for minute in (0, 60, 120)
    )
    assert (
        collect_sorted_rows(
            read_wide_cells(manifest, str(tmp_path / "files")),
            "heading",
            "bucket_ts",
            "value",
        )
        == expected
    )


def test_task_retry_after_write_is_idempotent(spark, tmp_path):
    schema = "file_path string, position long, column_name string, times array<timestamp>, values array<double>"
    columns = make_df(
        spark,
        schema,
        [
            ("f.zip", 2, "same", [at(0.01)], [2.0]),
            ("f.zip", 1, "same", [at(1), at(0.01)], [None, 1.0]),
        ],
    )

    def fail_first_attempt(batches):
        consumed_batches = list(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        yield from consumed_batches

    manifest = write_wide_files(columns, str(tmp_path)).select(
        "file_path", F.col("n_rows")
    )
    assert collect_sorted_rows(
        manifest.mapInArrow(fail_first_attempt, manifest.schema)
    ) == [("f.zip", 2)]
    assert read_staged_files(tmp_path) == [
        (
            "f.zip",
            [
                ["timestamp", "same", "same"],
                ["2024-01-01 00:00:00.600000+00:00", "1", "2"],
                ["2024-01-01 00:01:00.000000+00:00", "", ""],
            ],
        )
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"interval": 7 * MINUTE},
        {"interval": 3 * DAY},
        {"batch_size": 0},
        {"statistics": ("Sum",)},
        {"file_stem": "{owner}"},
    ],
    ids=str,
)
def test_invalid_profiles_are_rejected(change):
    with pytest.raises(ValueError):
        replace(SOLAR, **change)
