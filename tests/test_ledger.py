from dataclasses import replace

import pytest

from plantseries.operators import deliveries, pending
from plantseries.operators import ledger as marks
from plantseries.operators.renames import build_tag_map
from plantseries.profiles import SOLAR, ResumePolicy
from plantseries.sinks.reports import write_plant_ledgers
from plantseries.sources.csv_files import read_ledger_csv, read_tag_map_csv
from tests.builders import (
    MINUTES_PER_DAY,
    at,
    channels,
    ledger,
    receipts,
    collect_sorted_rows,
    staged_files,
)


def test_csv_ledgers_keep_latest_watermark_and_reject_invalid_lines(spark, tmp_path):
    header = "Plant Name,Tag Name,Last Upload Time,Run Time\n"
    (tmp_path / "One_log.csv").write_text(
        f"\ufeff{header}One,A,2024-01-01 00:20:00,never\nOne,A,2024-01-01 00:10:00,2024-01-01 09:00:00\n"
        'One,"B, ""east""",2024-01-01 00:10:00,2024-01-01 01:00:00\nOne,C,1/1/2024 00:10,\n,D,2024-01-01 00:10:00,\n',
        encoding="utf-8",
    )
    (tmp_path / "Two_log.csv").write_text(header)
    (tmp_path / "Three_log.csv").write_text("")
    lines = read_ledger_csv(spark, str(tmp_path), "solar")
    assert collect_sorted_rows(
        marks.parse_ledger(lines).drop("profile", "plant_name")
    ) == [
        ("A", 20, None, 2),
        ('B, "east"', 10, 60, 1),
    ]
    assert collect_sorted_rows(
        marks.get_rejected_ledger_lines(lines), "tag_name", "reason"
    ) == [
        ("C", "unreadable_time"),
        ("D", "no_plant"),
    ]
    assert (
        collect_sorted_rows(read_ledger_csv(spark, str(tmp_path / "absent"), "solar"))
        == []
    )


def test_per_plant_ledgers_round_trip(spark, tmp_path):
    original = ledger(spark, {' A,"1" ': 10, "b": 20}, plant="Ørv / 1").union(
        ledger(spark, {"A": 30}, plant="Ørv - 1")
    )
    output_path = write_plant_ledgers(original, str(tmp_path))
    assert len(list(tmp_path.glob("*/plant=*"))) == 2
    assert collect_sorted_rows(
        marks.parse_ledger(read_ledger_csv(spark, output_path, "solar")).drop("n_lines")
    ) == collect_sorted_rows(original)


def test_tag_map_csv_preserves_quoted_names_and_line_order(spark, tmp_path):
    path = tmp_path / "solar.csv"
    path.write_text(
        'old tags,new tags\na,x\n"b,""1""", Süd\na,y\na,\n', encoding="utf-8"
    )
    tag_map = build_tag_map(read_tag_map_csv(spark, str(path), "solar"))
    assert collect_sorted_rows(tag_map, "old_tag", "new_tag", "n_lines") == [
        ("a", "y", 2),
        ('b,"1"', " Süd", 1),
    ]
    path.write_text("old tags,new tags\n")
    assert collect_sorted_rows(read_tag_map_csv(spark, str(path), "solar")) == []
    assert (
        collect_sorted_rows(
            read_tag_map_csv(spark, str(tmp_path / "absent.csv"), "solar")
        )
        == []
    )


def test_classifies_tags_as_new_existing_or_retired(spark):
    classified_df = marks.classify_tags(
        channels(spark, ["A", "B"]), ledger(spark, {"A": 10, "b": 20})
    )
    assert collect_sorted_rows(
        classified_df, "tag_name", "tag_status", "last_upload_ts"
    ) == [
        ("A", "existing", 10),
        ("B", "new", None),
        ("b", "retired", 20),
    ]


@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        (
            SOLAR,
            [
                ("ahead", 60, 100),
                ("lags", 25, 55),
                ("lags", 60, 100),
                ("new", 0, 60),
                ("new", 60, 100),
            ],
        ),
        (
            replace(SOLAR, backfills_new_tags=False),
            [("ahead", 60, 100), ("lags", 25, 55), ("lags", 60, 100), ("new", 60, 100)],
        ),
        (
            replace(SOLAR, resume=ResumePolicy.PER_TAG),
            [("ahead", 60, 100), ("lags", 25, 95), ("new", 0, 100)],
        ),
    ],
    ids=["backfill", "no_backfill_for_new_tags", "per_tag"],
)
def test_pending_ranges_cover_whole_buckets_without_overlap(
    spark, any_size, profile, expected
):
    ledger_df = ledger(spark, {"ahead": 50, "lags": 15, "retired": 90})
    channels_df = channels(spark, ["ahead", "lags", "new"]).union(
        channels(spark, ["undated"], plant="Two", cod=None)
    )
    ranges = pending.compute_pending_ranges(
        channels_df, ledger_df, at(103), {"solar": profile}
    )
    assert (
        collect_sorted_rows(ranges, "tag_name", "range_start", "range_end") == expected
    )


def test_files_are_split_by_tag_batch_and_time_window(spark, any_size):
    channels_df = channels(
        spark, [f"T{n}" for n in range(1001)], "storage", plant="Big Bank"
    )
    ranges = pending.compute_pending_ranges(
        channels_df, ledger(spark, {}), at(3 * MINUTES_PER_DAY)
    )
    files = collect_sorted_rows(
        pending.describe_files(pending.assign_export_files(pending.batch_tags(ranges))),
        "file_stem",
        "n_tags",
        "first_tag",
        "n_rows",
    )
    assert files == [
        (f"Big BankStorage-File0{batch}_2024010{day}", n_tags, first_tag, n_rows)
        for batch, n_tags, first_tag in [
            (1, 500, "T0"),
            (2, 500, "T500"),
            (3, 1, "T1000"),
        ]
        for day, n_rows in [(1, 288), (3, 144)]
    ]


def test_backlog_counts_at_least_one_interval(spark):
    channels_df = channels(spark, ["A", "B"]).union(
        channels(spark, ["C"], plant="Undated", cod=None)
    )
    backlog = pending.compute_export_backlog(
        channels_df,
        ledger(spark, {"A": 3 * MINUTES_PER_DAY - 10}),
        at(3 * MINUTES_PER_DAY + 60),
    )
    assert collect_sorted_rows(
        backlog, "plant_name", "n_new_tags", "resume_ts", "pending_points", "tag_days"
    ) == [
        ("Sun One", 1, 3 * MINUTES_PER_DAY, 2, 6),
        ("Undated", 1, None, None, None),
    ]


def test_watermark_upsert_is_monotonic_and_idempotent(spark):
    updates_df = marks.get_staged_watermarks(
        staged_files(
            spark,
            (1, 0, 50, ["behind", "ahead", "new", "", None]),
            (2, 60, None, ["no_rows"]),
        )
    )
    upserted_df = marks.upsert_ledger(
        ledger(spark, {"behind": 10, "ahead": 90}), updates_df, at(500)
    )
    columns = ("tag_name", "last_upload_ts", "run_ts")
    assert collect_sorted_rows(upserted_df, *columns, "change_kind") == [
        ("ahead", 90, 0, "kept"),
        ("behind", 50, 500, "updated"),
        ("new", 50, 500, "inserted"),
    ]
    assert collect_sorted_rows(
        marks.upsert_ledger(upserted_df, updates_df, at(900)), *columns
    ) == collect_sorted_rows(upserted_df, *columns)


def test_watermarks_stop_at_first_undelivered_window(spark):
    common_tags = ["blocked", "past_the_hole", "restaged"]
    staged_df = staged_files(
        spark,
        (1, 0, 50, common_tags),
        (2, 60, 110, [*common_tags, "never"]),
        (3, 60, 110, ["restaged"]),
        (4, 120, 170, common_tags),
    )
    receipts_df = receipts(
        spark, (1, True), (1, False), (2, None), (3, True), (4, True), (99, True)
    )
    ledger_df = ledger(spark, {"past_the_hole": 110, "idle": 5})
    committed_df = marks.commit_deliveries(
        ledger_df, marks.get_staged_watermarks(staged_df), receipts_df
    )
    expected = [
        ("blocked", 50, 60),
        ("idle", 5, None),
        ("never", None, 60),
        ("past_the_hole", 170, None),
        ("restaged", 170, None),
    ]
    assert (
        collect_sorted_rows(committed_df, "tag_name", "last_upload_ts", "blocked_at")
        == expected
    )
    recommitted_df = marks.commit_deliveries(
        marks.upsert_ledger(
            ledger_df, marks.get_committed_watermarks(committed_df), at(0)
        ),
        marks.get_staged_watermarks(staged_df),
        receipts_df,
    )
    assert (
        collect_sorted_rows(recommitted_df, "tag_name", "last_upload_ts", "blocked_at")
        == expected
    )


def test_audit_counts_each_file_and_receipt_once(spark):
    staged_df = staged_files(spark, (1, 0, 50, []), (2, 60, 110, []), (3, 120, 170, []))
    receipts_df = receipts(spark, (1, False, 1), (1, True, 2), (2, None, 61))
    audit = deliveries.delivery_audit(staged_df, receipts_df.union(receipts_df))
    assert collect_sorted_rows(audit.drop("profile", "plant_name")) == [
        (3, 1, 1, 1, 3, 100, 120.0, 60)
    ]
    assert collect_sorted_rows(
        deliveries.get_file_dispositions(staged_df, receipts_df),
        "file_id",
        "disposition",
    ) == [
        (1, "removable"),
        (2, "retry"),
        (3, "retry"),
    ]


def test_finds_delivery_gaps_between_merged_intervals(spark):
    intervals = [(0, 90), (20, 30), (100, 110), (150, 160), (200, 210), (300, 310)]
    staged_df = staged_files(
        spark, *[(n, start, last, ["A"]) for n, (start, last) in enumerate(intervals)]
    )
    gaps = deliveries.delivery_gaps(
        staged_df,
        receipts(spark, *[(n, n != 4) for n in range(6)]),
        ledger(spark, {"A": 160}),
    )
    assert collect_sorted_rows(gaps, "gap_start", "gap_end", "behind_mark") == [
        (120, 150, True),
        (170, 300, False),
    ]
