"""Tests for state management in upload receipt streams."""

import random

import pytest

from plantseries.operators.ledger import commit_deliveries, get_staged_watermarks
from plantseries.streaming.deliveries import DeliveryMonitorStream, LedgerCommitStream
from tests.builders import MINUTES_PER_DAY, at, make_df, ledger, collect_sorted_rows

FILES_SCHEMA = "file_id long, window_start timestamp, last_ts timestamp, tag_names array<string>, staged_at timestamp"
RECEIPTS_SCHEMA = (
    "receipt_id long, file_id long, attempted_at timestamp, delivered boolean"
)


def make_staged_files_df(spark, rows):
    profile, plant_name = (
        ledger(spark, {"A": 0}).select("profile", "plant_name").first()
    )
    enriched_rows = [(*row, profile, plant_name) for row in rows]
    return make_df(
        spark, f"{FILES_SCHEMA}, profile string, plant_name string", enriched_rows
    )


def make_success_receipts_df(spark, file_ids):
    return make_df(
        spark,
        RECEIPTS_SCHEMA,
        [(file_id, file_id, at(0), True) for file_id in file_ids],
    )


def make_parquet_stream(df, path):
    df.coalesce(1).write.mode("append").parquet(str(path))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(path))


def test_commit_stream_retains_only_pending_files_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    daily_files_df = make_staged_files_df(
        spark,
        [
            (
                day,
                at(day * MINUTES_PER_DAY),
                at(day * MINUTES_PER_DAY + 60),
                ["A"],
                at(0),
            )
            for day in range(20)
        ],
    )
    job = LedgerCommitStream(str(tmp_path), ledger(spark, {}), daily_files_df)
    job.run(
        make_parquet_stream(
            make_success_receipts_df(spark, [*range(17), 18, 19, 99]),
            tmp_path / "receipts",
        )
    )
    assert collect_sorted_rows(job.read(), "last_upload_ts") == [
        16 * MINUTES_PER_DAY + 60
    ]
    assert collect_sorted_rows(job.waiting.read(), "file_id") == [18, 19, 99]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job.waiting, "replace", lambda df: 1 / 0)
        job.process_batch(make_success_receipts_df(spark, [17]), 1)
    job.process_batch(make_success_receipts_df(spark, [17]), 1)
    assert collect_sorted_rows(job.read(), "last_upload_ts") == [
        19 * MINUTES_PER_DAY + 60
    ]
    assert collect_sorted_rows(job.waiting.read(), "file_id") == [99]


def test_out_of_order_batches_produce_same_watermarks_as_single_commit(spark, tmp_path):
    rng = random.Random(6)
    tags = [f"T{n}" for n in range(40)]
    rows = []
    for file_id in range(240):
        start = rng.randrange(5) * MINUTES_PER_DAY
        rows.append(
            (
                file_id,
                at(start),
                at(start + rng.randrange(MINUTES_PER_DAY)),
                rng.choices(tags, k=2),
                at(0),
            )
        )
    files_df = make_staged_files_df(spark, rows)
    initial_ledger_df = ledger(
        spark, {tag: rng.randrange(3 * MINUTES_PER_DAY) for tag in tags[::2]}
    )
    delivery_order = rng.sample(range(240), 200)

    job = LedgerCommitStream(str(tmp_path), initial_ledger_df, files_df)
    job.run(
        make_parquet_stream(
            make_success_receipts_df(spark, delivery_order[:70]), tmp_path / "receipts"
        )
    )
    for batch_id, file_ids in enumerate(
        (delivery_order[60:140], delivery_order[140:]), start=1
    ):
        job.process_batch(make_success_receipts_df(spark, file_ids), batch_id)
    expected_df = commit_deliveries(
        initial_ledger_df,
        get_staged_watermarks(files_df),
        make_success_receipts_df(spark, delivery_order),
    ).filter("last_upload_ts is not null")
    assert collect_sorted_rows(
        job.read(), "tag_name", "last_upload_ts"
    ) == collect_sorted_rows(expected_df, "tag_name", "last_upload_ts")


def test_repeatedly_retried_file_gets_one_status_with_exact_attempt_count(
    spark, tmp_path
):
    # Rows with a null file_id are heartbeats that advance event time past the deadlines.
    files_df = make_staged_files_df(
        spark,
        [
            (file_id, None, None, [], at(minute))
            for file_id, minute in ((1, 0), (2, 5), (None, MINUTES_PER_DAY))
        ],
    )
    attempts = [(n % 500, 1, at(n % 50), n % 500 in (130, 470)) for n in range(1500)]
    receipts_df = make_df(
        spark,
        RECEIPTS_SCHEMA,
        [*attempts, (600, 2, at(96), True), (None, None, at(MINUTES_PER_DAY), None)],
    )
    job = DeliveryMonitorStream(spark, str(tmp_path))
    job.run(
        make_parquet_stream(files_df, tmp_path / "files"),
        make_parquet_stream(receipts_df, tmp_path / "receipts"),
    )
    statuses = collect_sorted_rows(
        job.verdicts.read(), "file_id", "n_attempts", "delivered_at", "is_overdue"
    )
    assert statuses == [(1, 500, 20, False), (2, 0, None, True)]


def test_monitor_persists_only_open_deadlines_and_recovers_without_duplicates(
    spark, tmp_path, monkeypatch
):
    def run_monitor(files, attempts):
        files_df = make_staged_files_df(
            spark, [(file_id, None, None, [], at(minute)) for file_id, minute in files]
        )
        job.run(
            make_parquet_stream(files_df, tmp_path / "files"),
            make_parquet_stream(
                make_df(spark, RECEIPTS_SCHEMA, attempts), tmp_path / "receipts"
            ),
        )

    job = DeliveryMonitorStream(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(job.state, "replace", lambda *_: 1 / 0)
        run_monitor([(1, 0), (2, 150)], [(1, 1, at(90), True), (2, 2, at(160), False)])
    run_monitor(
        [(1, 0), (3, 300)],
        [(2, 2, at(160), False), (3, 2, at(170), True), (4, 3, at(301), True)],
    )
    assert collect_sorted_rows(
        job.verdicts.read(), "file_id", "n_attempts", "delivered_at"
    ) == [(1, 1, 90), (2, 2, 170)]
    assert collect_sorted_rows(job.state.read(), "file_id") == [3, 3]
    assert not (tmp_path / "checkpoint/state").exists()
