"""Streaming tests. Each feeds its input in several batches, recreating the job between runs to simulate a restart."""

import random
import statistics
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from plantseries.functions.times import HOUR, MINUTE
from plantseries.operators.grid import TimeGrid
from plantseries.operators.retrieval import get_latest_samples
from plantseries.operators.signals import to_signal
from plantseries.operators.summaries import event_weighted, time_weighted
from plantseries.plans.export import ExportJob
from plantseries.profiles import SOLAR
from plantseries.storage.tables import SnapshotTable
from plantseries.streaming.alerts import SilenceAlertStream
from plantseries.streaming.deliveries import DeliveryMonitorStream, LedgerCommitStream
from plantseries.streaming.export import ExportStream
from plantseries.streaming.feeds import read_feed
from plantseries.streaming.summaries import EventSummaryStream, TimeWeightedStream
from plantseries.streaming.upserts import CurrentValuesStream, PageIngestStream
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
    page,
    make_random_series,
    receipts,
    collect_sorted_rows,
    samples,
    staged_files,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def land(spark, tmp_path):
    def append_to_feed(table_name, df):
        df.write.parquet(str(tmp_path / table_name), mode="append")
        return read_feed(spark, table_name, str(tmp_path / table_name))

    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield append_to_feed


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def delayed(spark):
    """Return samples, including duplicates, that arrive early, on time, at the lateness limit or past it."""
    rng = random.Random(1)
    delays = [-1, 0, 0, 5, 37, 60, 61]
    raw_df = samples(
        spark,
        {
            tag: [(t, v, t + rng.choice(delays)) for t, v in points]
            for tag, points in make_random_series(11).items()
        },
    )
    return raw_df.union(raw_df.filter("sample_id < 40"))


def make_heartbeat_df(spark, minute):
    return make_df(spark, "tag_samples", [{"ts": at(minute), "arrived_at": at(minute)}])


def split_by_arrival_time(spark, raw_df):
    arrived_at = F.col("arrived_at")
    return [
        raw_df.filter(arrived_at < at(77)),
        raw_df.filter((arrived_at >= at(77)) & (arrived_at < at(130))),
        raw_df.filter(arrived_at >= at(130)).union(make_heartbeat_df(spark, 400)),
    ]


def filter_on_time_samples(raw_df):
    return raw_df.filter("arrived_at between ts and ts + interval 1 hour")


def test_event_summaries_match_batch_result(spark, land, root, delayed):
    for batch_df in split_by_arrival_time(spark, delayed):
        job = EventSummaryStream(spark, root, 15 * MINUTE)
        job.run(land("tag_samples", batch_df))
    assert_same_rows(
        job.buckets.read(),
        event_weighted(to_signal(filter_on_time_samples(delayed)), 15 * MINUTE),
    )
    assert (
        job.set_aside.read().count()
        == delayed.count() - filter_on_time_samples(delayed).count()
    )


def test_event_summaries_are_accurate_for_large_counters_and_quarantine_late_samples(
    spark, root
):
    counter_values = [3_999_999_000.01 + 0.01 * step**2 for step in range(10)]
    job = EventSummaryStream(spark, root, 15 * MINUTE)
    job.process_batch(
        samples(spark, {"A": list(enumerate(counter_values))}).union(
            make_heartbeat_df(spark, 200)
        ),
        0,
    )
    job.process_batch(samples(spark, {"A": [(12, 5)]}, first_id=99), 1)
    assert collect_sorted_rows(job.buckets.read(), "std_value") == [
        pytest.approx(statistics.stdev(counter_values), rel=1e-12)
    ]
    assert collect_sorted_rows(job.set_aside.read(), "sample_id", "reason") == [
        (99, "late")
    ]


def test_time_weighted_averages_match_batch_result_with_one_state_row_per_series(
    spark, land, root, delayed
):
    for batch_df in split_by_arrival_time(spark, delayed):
        job = TimeWeightedStream(spark, root, at(0), 10 * MINUTE, until=at(300))
        job.run(land("tag_samples", batch_df))
    expected_df = time_weighted(
        to_signal(filter_on_time_samples(delayed)),
        TimeGrid(at(0), at(300), 10 * MINUTE),
    )
    assert_same_rows(job.buckets.read(), expected_df.select(job.buckets.schema.names))
    assert collect_sorted_rows(job.state.read(), "tag_name") == collect_sorted_rows(
        filter_on_time_samples(delayed).select("tag_name").distinct()
    )
    assert set(collect_sorted_rows(job.set_aside.read(), "reason")) == {
        "future_dated",
        "late",
    }


def test_silence_alert_opens_on_timeout_and_closes_when_samples_resume(
    spark, land, root
):
    def run_and_collect_alerts(batch_df):
        job = SilenceAlertStream(spark, root, threshold=2 * HOUR)
        job.run(land("tag_samples", batch_df))
        return collect_sorted_rows(job.read(), "silent_since", "resumed_at")

    assert (
        run_and_collect_alerts(
            samples(spark, {"A": [(0, 1), (120, 1), (200, BAD_VALUE)]}).union(
                make_heartbeat_df(spark, 300)
            )
        )
        == []
    )
    assert run_and_collect_alerts(make_heartbeat_df(spark, 301)) == [(120, None)]
    assert run_and_collect_alerts(
        samples(spark, {"A": [(320, 1), (310, 1, 330), (400, 1)]}, first_id=9)
    ) == [(120, 310)]


@pytest.mark.parametrize("stop_before", ["ledger", "state"])
def test_export_batch_replay_is_idempotent(
    spark, land, root, tmp_path, monkeypatch, stop_before
):
    def make_stream():
        return ExportStream(
            ExportJob(root, SOLAR, channels(spark, ["A"], cod=5)), catalog(spark, "A")
        )

    def get_staged_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.zip")}

    original_publish = SnapshotTable.publish

    def publish_or_fail(table, *args):
        if f"/{stop_before}" in table.path:
            raise InterruptedError
        return original_publish(table, *args)

    make_stream().run(
        land("tag_samples", samples(spark, {"A": [(0, 1), (27, 3), (80, 5, 89)]}))
    )
    feed = land(
        "tag_samples",
        samples(spark, {"A": [(30, 4, 90)]}, first_id=9).union(
            make_heartbeat_df(spark, 110)
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(SnapshotTable, "publish", publish_or_fail)
        make_stream().run(feed)
    stream = make_stream()
    stream.run(feed)
    exported_df = stream.job.read_back(stream.job.manifest())
    assert collect_sorted_rows(exported_df, "bucket_ts", "export_value") == [
        (5, 1),
        (15, 1),
        (25, 3.1),
        (35, 4),
    ]
    assert collect_sorted_rows(stream.job.ledger(), "last_upload_ts") == [35]

    previous_mtimes = get_staged_file_mtimes()
    make_stream().run(feed)
    assert len(previous_mtimes) == 2 and get_staged_file_mtimes() == previous_mtimes


def test_newly_listed_tag_is_not_exported_before_backfill(spark, root):
    hourly_profile = replace(SOLAR, interval=HOUR)
    catalog_df = catalog(spark, "A", "B")
    first_batch_df = samples(spark, {"A": [(0, 1), (300, 1)], "B": [(0, 1), (100, 2)]})
    ExportStream(
        ExportJob(root, hourly_profile, channels(spark, ["A"])), catalog_df
    ).process_batch(first_batch_df, 0)
    job = ExportJob(root, hourly_profile, channels(spark, ["A", "B"]))
    ExportStream(job, catalog_df).process_batch(make_heartbeat_df(spark, 420), 1)
    assert collect_sorted_rows(job.ledger(), "tag_name", "last_upload_ts") == [
        ("A", 300)
    ]


def test_snapshot_is_independent_of_batch_order(spark, land, root, delayed):
    for batch_df in reversed(split_by_arrival_time(spark, delayed)):
        job = CurrentValuesStream(spark, root)
        job.run(land("tag_samples", batch_df))
    assert_same_rows(job.snapshot.read(), get_latest_samples(delayed))


def test_page_ingest_keeps_latest_fetch_regardless_of_arrival_order(spark, land, root):
    batches = [
        [make_data_page(5, {"A": [(0, None), (0, 7)]})],
        [page(6, "<html>")],
        [make_data_page(1, {"A": [(0, 1), (MINUTES_PER_DAY, 2)]})],
    ]
    for batch in batches:
        job = PageIngestStream(spark, root)
        job.run(land("api_pages", make_df(spark, "api_pages", batch)))
    assert collect_sorted_rows(job.points.read(), "ts", "point_value", "page_id") == [
        (0, None, 5),
        (MINUTES_PER_DAY, 2, 1),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "page_id", "reason") == [
        (6, "malformed")
    ]


def test_delivery_status_is_emitted_once_per_file_after_deadline(spark, land, root):
    def run_and_collect_statuses(files_df, receipts_df):
        job = DeliveryMonitorStream(spark, root)
        job.run(land("staged_files", files_df), land("upload_receipts", receipts_df))
        return collect_sorted_rows(
            job.verdicts.read(), "file_id", "n_attempts", "delivered_at", "is_overdue"
        )

    early_receipts_df = receipts(spark, (1, False, 10), (2, True, 5), (9, True, 20))
    assert (
        run_and_collect_statuses(
            staged_files(spark, (1, 0, None, []), (2, 10, None, []), (3, 20, None, [])),
            early_receipts_df.union(early_receipts_df),
        )
        == []
    )
    later_receipts_df = receipts(
        spark, (1, True, 90), (2, True, 101), first_id=9
    ).union(make_df(spark, "upload_receipts", [{"attempted_at": at(200)}]))
    assert run_and_collect_statuses(
        make_df(spark, "staged_files", [{"staged_at": at(200)}]), later_receipts_df
    ) == [
        (1, 2, 90, False),
        (2, 0, None, True),
        (3, 0, None, True),
    ]


def test_watermark_advances_only_after_earlier_window_is_delivered(spark, land, root):
    staged_df = staged_files(
        spark, (1, 0, 20, ["A"]), (2, 0, 50, ["A"]), (3, 60, 110, ["A", "B"])
    )

    def run_and_collect_watermarks(*attempts):
        job = LedgerCommitStream(root, ledger(spark, {"A": -10, "idle": 5}), staged_df)
        job.run(land("upload_receipts", receipts(spark, *attempts)))
        return collect_sorted_rows(
            job.read(), "tag_name", "last_upload_ts", "is_advanced"
        )

    assert run_and_collect_watermarks((3, True), (1, False), (9, True)) == [
        ("A", -10, False),
        ("B", 110, True),
        ("idle", 5, False),
    ]
    assert run_and_collect_watermarks((1, True), (3, False)) == [
        ("A", 110, True),
        ("B", 110, True),
        ("idle", 5, False),
    ]
