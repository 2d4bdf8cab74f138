"""Tests for recovery across runs: failed uploads, late-arriving pages and persisted carry-in. Failures are simulated."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from plantseries.functions.times import HOUR
from plantseries.operators import page_series, pending
from plantseries.plans.export import ExportJob
from plantseries.plans.historians import (
    DailyPageHistorian,
    PageHistorian,
    SampleHistorian,
)
from plantseries.plans.progress import WatermarkProgress
from plantseries.profiles import SOLAR, STORAGE, TRACKER, WIND
from plantseries.sinks.delivery import Transport, folder_transport
from plantseries.sources.pages import (
    decode_pages,
    request_mismatch_reason,
    validate_points,
)
from plantseries.storage.tables import LogTable
from plantseries.streaming.export import ExportStream
from tests.builders import (
    MINUTES_PER_DAY,
    at,
    catalog,
    channels,
    make_data_page,
    make_df,
    ledger,
    read_csv_file,
    read_report,
    collect_sorted_rows,
    samples,
    signal,
)


@pytest.fixture
def transport(spark, tmp_path):
    send_to_receiver = folder_transport(spark, str(tmp_path / "receiver")).send

    def make_transport(fail_on=None):
        def send(file_path, content):
            if fail_on and fail_on in file_path:
                raise ConnectionError("link down")
            send_to_receiver(file_path, content)

        return Transport(send, attempts=1)

    return make_transport


def summarize_exported_files(directory):
    tables = [read_csv_file(path) for path in directory.rglob("*") if path.is_file()]
    return sorted((rows[0][1:], rows[1][0][5:16], len(rows) - 1) for rows in tables)


def marks(job):
    return dict(collect_sorted_rows(job.ledger(), "tag_name", "last_upload_ts"))


def waiting(spark, report_dir):
    return [row[1:3] for row in read_report(spark, report_dir)["."][1:]]


def test_failed_batch_for_new_storage_plant_is_delivered_on_next_run(
    spark, tmp_path, transport
):
    source = SampleHistorian(
        signal(spark, {"A": [(0, 1)], "B": [(0, 2)]}), catalog(spark, "A", "B")
    )
    job = ExportJob(
        str(tmp_path),
        replace(STORAGE, batch_size=1),
        channels(spark, ["A", "B"], "storage"),
    )
    job.run(source, at(2 * MINUTES_PER_DAY), transport("File02"))
    assert (marks(job), summarize_exported_files(tmp_path / "staging")) == (
        {"A": 2 * MINUTES_PER_DAY - 10},
        [(["B"], "01-01 00:00", 288)],
    )

    job.run(source, at(3 * MINUTES_PER_DAY), transport())
    windows = [("01-01 00:00", 288), ("01-03 00:00", 144)]
    assert summarize_exported_files(tmp_path / "receiver") == [
        ([tag], *window) for tag in "AB" for window in windows
    ]
    assert (marks(job), summarize_exported_files(tmp_path / "staging")) == (
        dict.fromkeys("AB", 3 * MINUTES_PER_DAY - 10),
        [],
    )
    assert summarize_exported_files(tmp_path / "sent_late") == [
        (["B"], "01-01 00:00", 288)
    ]
    assert (
        job.run(source, at(3 * MINUTES_PER_DAY), transport()).isEmpty()
        and job.receipts.read().count() == 5
    )


def test_retried_turbine_file_retains_shared_tag(spark, tmp_path, transport):
    tags = ["S1", "S2", "MET"]
    source = SampleHistorian(
        signal(spark, dict.fromkeys(tags, [(0, 1)])), catalog(spark, *tags)
    )
    t1_channels_df, t2_channels_df = (
        channels(spark, [f"S{n}", "MET"], "wind", asset=f"T{n}") for n in (1, 2)
    )
    job = ExportJob(str(tmp_path), WIND, t1_channels_df.union(t2_channels_df))
    job.run(source, at(MINUTES_PER_DAY), transport("_T2_"))
    job.run(source, at(MINUTES_PER_DAY), transport())
    shared_columns = ["MET_Avg", "MET_Min", "MET_Max", "MET_StD"]
    assert summarize_exported_files(tmp_path / "receiver") == [
        ([*shared_columns, f"S{n}_Avg"], "01-01 00:00", 144) for n in (1, 2)
    ]
    assert (marks(job), summarize_exported_files(tmp_path / "staging")) == (
        dict.fromkeys(tags, MINUTES_PER_DAY - 10),
        [],
    )


def test_stream_recovers_from_failed_upload_and_reports_tags_without_history(
    spark, tmp_path, transport
):
    for batch_id, (tags, fail_on) in enumerate(
        [("A", None), ("A", ".zip"), ("A", None), ("AB", None)]
    ):
        job = ExportJob(
            str(tmp_path), replace(SOLAR, interval=HOUR), channels(spark, list(tags))
        )
        batch_df = samples(
            spark,
            {"A": [(60 * batch_id, batch_id), (60 * batch_id + 120, batch_id + 2)]},
            9 * batch_id,
        )
        ExportStream(job, catalog(spark, "A", "B"), transport(fail_on)).process_batch(
            batch_df, batch_id
        )
        assert marks(job) == {"A": 0 if fail_on else 60 * batch_id}
    received_df = job.read_back(job.manifest(), str(tmp_path / "receiver"))
    assert collect_sorted_rows(received_df, "bucket_ts", "export_value") == [
        (0, 0),
        (60, 1),
        (120, 2),
        (180, 3),
    ]
    assert waiting(spark, tmp_path / "waiting_tags/solar") == [
        ["B", "2024-01-01 00:00:00"]
    ]


def test_late_arriving_aggregate_is_exported(spark, tmp_path):
    series = {"KW": [(0, 1), (MINUTES_PER_DAY - 10, 2)]}
    pages = [
        make_data_page(n, series, request_id=n, aggregate_name=name)
        for n, name in enumerate(page_series.AGGREGATES)
    ]
    job = ExportJob(
        str(tmp_path), WIND, channels(spark, ["KW"], "wind", asset="T1", positions=[1])
    )
    job.run(
        PageHistorian(decode_pages(make_df(spark, "api_pages", pages[:3]))),
        at(MINUTES_PER_DAY),
    )
    assert (marks(job), waiting(spark, tmp_path / "waiting_tags/wind")) == (
        {},
        [["KW", "2024-01-01 00:00:00"]],
    )

    job.run(
        PageHistorian(decode_pages(make_df(spark, "api_pages", pages))),
        at(MINUTES_PER_DAY),
    )
    headers = [["KW_Avg", "KW_Min", "KW_Max"], ["KW_StD"]]
    assert summarize_exported_files(tmp_path / "staging") == [
        (columns, "01-01 00:00", 144) for columns in headers
    ]
    assert (marks(job), waiting(spark, tmp_path / "waiting_tags/wind")) == (
        {"KW": MINUTES_PER_DAY - 10},
        [],
    )


def test_pages_are_exported_exactly_once_despite_late_arrival_and_interrupted_runs(
    spark, tmp_path, transport
):
    job = ExportJob(str(tmp_path), STORAGE, channels(spark, ["A", "B"], "storage"))
    pages = [
        make_data_page(
            1, {"A": [(0, 1), (10, None), (30, 3)], "B": [(20, 7)]}, request_id=2
        ),
        make_data_page(
            2,
            {"A": [(5, 4), (10, 9), (20, 9), (30, 9), (40, 5)], "B": [(0, 6), (10, 6)]},
            request_id=1,
        ),
    ]
    partial_source, full_source = (
        PageHistorian(decode_pages(make_df(spark, "api_pages", pages[:n])))
        for n in (1, 2)
    )

    (first_file,) = job.run(
        partial_source, at(MINUTES_PER_DAY), transport(".csv")
    ).collect()
    assert (marks(job), waiting(spark, tmp_path / "waiting_tags/storage")) == (
        {},
        [["A", "2024-01-01 00:40:00"], ["B", "2024-01-01 00:00:00"]],
    )
    job.stage(full_source, at(MINUTES_PER_DAY), at(MINUTES_PER_DAY))
    (second_file,) = job.run(
        full_source, at(MINUTES_PER_DAY), transport(first_file.file_path)
    ).collect()
    assert marks(job) == {"B": 10}

    assert job.run(full_source, at(MINUTES_PER_DAY), transport()).isEmpty()
    assert (marks(job), summarize_exported_files(tmp_path / "staging")) == (
        {"A": 40, "B": 20},
        [],
    )
    received_df = job.read_back(job.manifest(), str(tmp_path / "receiver"))
    assert collect_sorted_rows(
        received_df, "manifest_no", "tag_name", "bucket_ts", "export_value"
    ) == [
        *[
            (1, "A", 0, 1),
            (1, "A", 10, None),
            (1, "A", 20, None),
            (1, "A", 30, 3),
            (1, "B", 20, 7),
        ],
        *[(2, "A", 5, 4), (2, "A", 40, 5), (2, "B", 0, 6), (2, "B", 10, 6)],
    ]
    version = job.saved_ledger.version
    assert job.run(full_source, at(2 * MINUTES_PER_DAY), transport()).isEmpty()
    assert (
        job.saved_ledger.version,
        first_file.file_path == second_file.file_path,
    ) == (version, False)


def test_persistently_failing_file_is_reported_without_growing_reads_or_state(
    spark, tmp_path, transport, monkeypatch
):
    source = SampleHistorian(signal(spark, {"A": [(0, 1)]}), catalog(spark, "A"))
    job = ExportJob(str(tmp_path), SOLAR, channels(spark, ["A"]))
    original_read_since = LogTable.read_since
    parts_read = {}
    state_sizes = {}

    def spy_read_since(log, version):
        parts_read[day] = parts_read.get(day, 0) + log.version - version
        return original_read_since(log, version)

    monkeypatch.setattr(LogTable, "read_since", spy_read_since)
    for day in range(1, 21):
        assert collect_sorted_rows(
            job.run(source, at(day * MINUTES_PER_DAY), transport("20240101")),
            "window_start",
        ) == [(day - 1) * MINUTES_PER_DAY]
        state_sizes[day] = (
            job.outbox.open_files().count(),
            WatermarkProgress(job.outbox, SOLAR).held.read().count(),
        )
    assert (parts_read[20], state_sizes[2], state_sizes[20], marks(job)) == (
        parts_read[2],
        (1, 1),
        (1, 1),
        {},
    )
    (stuck_file,) = read_report(spark, tmp_path / "stuck_files/solar")["."][1:]
    assert (stuck_file[0], stuck_file[-2:]) == (
        "2024-01-02 00:00:00",
        ["20", "link down"],
    )

    job.run(source, at(20 * MINUTES_PER_DAY), transport())
    assert (marks(job), job.outbox.has_open_files) == (
        {"A": 20 * MINUTES_PER_DAY - 10},
        False,
    )
    assert len(read_report(spark, tmp_path / "stuck_files/solar")["."]) == 1


def test_tracker_watermark_stops_before_gap_in_request_coverage(spark, tmp_path):
    def make_tracker_page(
        request_id, points, interval="1d", aggregate="StandardDeviationSample"
    ):
        series = {
            "T": [
                (day * MINUTES_PER_DAY + 360 + offset, value)
                for day, offset, value in points
            ]
        }
        return make_data_page(
            request_id,
            series,
            request_id=request_id,
            aggregate_name=aggregate,
            aggregate_interval=interval,
        )

    pages = [
        make_tracker_page(1, [(0, 0.005, 1), (3, 0, None)]),
        make_tracker_page(2, [(2, 0, 5), (3, 0, 6)]),
        make_tracker_page(3, [(5, 0, 7)]),
        make_tracker_page(4, [(4, 0, 8)], interval="10m"),
        make_tracker_page(5, [(4, 0, 9)], aggregate="TimeAverage2"),
    ]
    validated_df = validate_points(
        make_df(spark, "tracker_pages", pages),
        request_mismatch_reason(*page_series.TRACKER_REQUEST),
    )
    assert collect_sorted_rows(validated_df.filter("reason is not null"), "reason") == [
        "other_aggregate",
        "other_interval",
    ]

    job = ExportJob(
        str(tmp_path / "out"), TRACKER, channels(spark, ["T"], "tracker", cod=360)
    )
    with pytest.raises(ValueError, match="do not fit"):
        job.run(PageHistorian(validated_df), at(9 * MINUTES_PER_DAY))
    assert not (tmp_path / "out").exists()

    exported_df = job.read_back(
        job.run(
            DailyPageHistorian(validated_df.filter("reason is null")),
            at(9 * MINUTES_PER_DAY),
        )
    )
    expected_days = [
        (0, 1, False),
        (1, 1, True),
        (2, 5, False),
        (3, None, False),
        (5, 7, False),
    ]
    is_filled = F.array_contains("filled_times", F.col("bucket_ts"))
    assert collect_sorted_rows(exported_df, "bucket_ts", "export_value", is_filled) == [
        (n * MINUTES_PER_DAY + 360, *rest) for n, *rest in expected_days
    ]
    assert marks(job) == {"T": 3 * MINUTES_PER_DAY + 360}


def test_planned_fetches_cover_exactly_the_missing_buckets(spark):
    ranges_df = pending.compute_pending_ranges(
        channels(spark, ["A", "B"]), ledger(spark, {"B": 50}), at(60)
    )
    points_df = decode_pages(
        make_df(
            spark,
            "api_pages",
            [make_data_page(1, {"A": [(10, None), (10, 1), (25, 1), (30.005, 1)]})],
        )
    )
    fetches_df = page_series.plan_fetches(
        ranges_df, {page_series.PAGE_INTERVAL: points_df}
    )
    assert collect_sorted_rows(fetches_df, "fetch_start", "fetch_end", "n_buckets") == [
        (0, 10, 1),
        (20, 30, 1),
        (40, 60, 2),
    ]
