from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from plantseries.functions.times import DAY, HOUR
from plantseries.operators.grid import TimeGrid
from plantseries.operators.signals import to_signal
from plantseries.operators.summaries import time_weighted
from plantseries.plans.archive import RawSampleTable, SampleArchive
from plantseries.plans.summary_tables import SummaryTable, write_rollups
from plantseries.session import run_concurrently
from plantseries.storage import files
from plantseries.storage.paths import SharedPath
from plantseries.storage.scratch import materialize, scratch_scope
from plantseries.storage.tables import DailyTable, LogTable, SnapshotTable
from tests.builders import (
    BAD_VALUE,
    MINUTES_PER_DAY,
    at,
    catalog,
    make_df,
    collect_sorted_rows,
    samples,
    signal,
)
from tests.comparison import assert_same_rows


def test_failed_write_leaves_previous_snapshot_readable(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id long")
    assert collect_sorted_rows(table.read()) == []
    table.replace(spark.range(2), {"step": 1})
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).select(
                F.when(F.col("id") < 99, F.col("id"))
                .otherwise(F.raise_error("stop"))
                .alias("id")
            )
        )
    assert (collect_sorted_rows(table.read()), table.progress) == ([0, 1], {"step": 1})
    assert collect_sorted_rows(
        table.replace(table.read().selectExpr("id + 5 as id"))
    ) == [5, 6]
    assert not any(
        file.startswith(tuple(table.superseded_folders()))
        for file in table.read().inputFiles()
    )
    assert table.superseded_folders()


def test_replayed_append_does_not_duplicate_rows(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), "id long")
    for name, df in [
        ("a", spark.range(1)),
        ("b", spark.range(1, 2)),
        ("b", spark.range(1, 2)),
    ]:
        table.append(df, name)
    assert (collect_sorted_rows(table.read()), table.version) == ([0, 1], 3)


def test_daily_partitions_are_replaced_and_cleared_independently(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "ts timestamp", "ts")
    table.replace_days(
        make_df(
            spark, "ts timestamp", [(at(day * MINUTES_PER_DAY),) for day in range(3)]
        )
    )
    table.replace_days(
        make_df(spark, "ts timestamp", [(at(MINUTES_PER_DAY + 5),)]),
        cleared=[date(2024, 1, 3)],
    )
    assert collect_sorted_rows(table.read()) == [0, MINUTES_PER_DAY + 5]


def test_failed_atomic_write_keeps_original_and_leaves_no_temp_files(tmp_path):
    path = tmp_path / "file.csv"
    path.write_text("old")
    with pytest.raises(InterruptedError), files.atomic_write(str(path)) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert (list(tmp_path.iterdir()), path.read_text()) == ([path], "old")


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    written_files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert written_files and all(
        checkpoint_dir.removeprefix("file:") in file for file in written_files
    )


def test_late_samples_merge_into_their_partition_and_range_reads_prune_partitions(
    spark, tmp_path
):
    raw_table = RawSampleTable(spark, str(tmp_path))
    raw_table.add(
        samples(spark, {"A": [(day * MINUTES_PER_DAY, 1) for day in range(5)]})
    )
    for _ in range(2):
        raw_table.add(samples(spark, {"A": [(5, 1)]}, first_id=9))
    assert collect_sorted_rows(raw_table.read(at(0), at(MINUTES_PER_DAY)), "ts") == [
        0,
        5,
    ]
    input_files = raw_table.read(
        at(MINUTES_PER_DAY + 1), at(3 * MINUTES_PER_DAY)
    ).inputFiles()
    assert {file.split("/")[-2] for file in input_files} == {
        "utc_day=2024-01-02",
        "utc_day=2024-01-03",
    }


def test_archive_load_is_idempotent_and_independent_of_batching(spark, tmp_path):
    raw_df = samples(
        spark,
        {
            "A": [(0, BAD_VALUE), (0, 2), (5, float("nan")), (MINUTES_PER_DAY, 4)],
            "unknown": [(0, 1), (0, 2)],
        },
    )
    raw_df = raw_df.union(raw_df.filter("sample_id in (0, 4)"))
    catalog_df = catalog(spark, "A")
    bulk_archive = SampleArchive(spark, str(tmp_path / "a"))
    incremental_archive = SampleArchive(spark, str(tmp_path / "b"))
    bulk_archive.load(raw_df, catalog_df)
    incremental_archive.load(raw_df.filter("sample_id > 0"), catalog_df)
    second_day_files = incremental_archive.read(
        at(MINUTES_PER_DAY), at(2 * MINUTES_PER_DAY)
    ).inputFiles()
    for _ in range(2):
        incremental_archive.load(raw_df.filter("sample_id = 0"), catalog_df)
    assert (
        incremental_archive.read(
            at(MINUTES_PER_DAY), at(2 * MINUTES_PER_DAY)
        ).inputFiles()
        == second_day_files
    )

    for archive in (bulk_archive, incremental_archive):
        assert collect_sorted_rows(archive.read(), "sample_id", "value_num") == [
            (0, -1),
            (2, None),
            (3, 4),
        ]
        assert collect_sorted_rows(archive.quarantine(), "sample_id", "reason") == [
            (1, "superseded"),
            (4, "unknown"),
            (5, "unknown"),
        ]
    assert collect_sorted_rows(
        incremental_archive.account_for(raw_df).drop("server_name", "sample_day")
    ) == [
        (1, 0, 0, 0, 1, 1, 1),
        (7, 2, 2, 1, 2, 0, 1),
    ]


def test_carry_in_uses_closing_samples_unless_stale(spark, tmp_path):
    archive = SampleArchive(spark, str(tmp_path))
    catalog_df = catalog(spark, "A")

    def read_timestamps():
        return collect_sorted_rows(
            archive.read_with_carry_in(
                at(2 * MINUTES_PER_DAY), at(3 * MINUTES_PER_DAY)
            ),
            "ts",
        )

    archive.load(
        samples(
            spark,
            {"A": [(0, 1), (5, 2), (2 * MINUTES_PER_DAY, 3), (3 * MINUTES_PER_DAY, 4)]},
        ),
        catalog_df,
    )
    archive.record_closings()
    assert read_timestamps() == [5, 2 * MINUTES_PER_DAY]
    archive.load(samples(spark, {"A": [(9, 7)]}, first_id=9), catalog_df)
    assert read_timestamps() == [0, 5, 9, 2 * MINUTES_PER_DAY]
    archive.record_closings()
    assert read_timestamps() == [9, 2 * MINUTES_PER_DAY]


def test_late_samples_update_delete_and_restore_hourly_summaries(spark, tmp_path):
    raw_df = samples(
        spark,
        {
            "changed": [(0, 1), (30, 3, MINUTES_PER_DAY + 1)],
            "removed_then_restored": [
                (0, 1),
                (600, BAD_VALUE, MINUTES_PER_DAY + 1),
                (1200, 2, 2 * MINUTES_PER_DAY + 1),
            ],
            "untouched": [(-MINUTES_PER_DAY, 7)],
        },
    )
    table = SummaryTable(spark, str(tmp_path), at(0), HOUR)
    for day in (1, 2, 2, 3):
        arrived_df = raw_df.filter(F.col("arrived_at") < at(day * MINUTES_PER_DAY))
        table.load(arrived_df, at(day * MINUTES_PER_DAY))
        stored_df = table.read().drop("first_load")
        assert_same_rows(
            stored_df,
            time_weighted(
                to_signal(arrived_df), TimeGrid(at(0), at(day * MINUTES_PER_DAY), HOUR)
            ).select(stored_df.columns),
        )
    first_day_df = table.read().filter(F.col("bucket_ts") < at(MINUTES_PER_DAY))
    assert collect_sorted_rows(
        first_day_df.groupBy("tag_name", "first_load").count()
    ) == [
        ("changed", 1, 24),
        ("removed_then_restored", 1, 10),
        ("removed_then_restored", 3, 4),
        ("untouched", 1, 24),
    ]


def test_write_rollups_creates_one_table_per_resolution(spark, tmp_path):
    signal_df = signal(
        spark, {"A": [(0, 1), (6 * 60, BAD_VALUE), (MINUTES_PER_DAY, 6)]}
    )
    rollups_df = write_rollups(
        signal_df,
        at(0),
        at(2 * MINUTES_PER_DAY),
        {"2d": 2 * DAY, "1d": DAY},
        str(tmp_path),
    )
    assert collect_sorted_rows(rollups_df, "resolution", "avg_value", "std_value") == [
        ("1d", 1, 0),
        ("1d", 6, 0),
        ("2d", 5, 2),
    ]
    assert sorted(folder.name for folder in tmp_path.iterdir()) == ["1d", "2d"]
    with pytest.raises(ValueError):
        write_rollups(
            signal_df,
            at(0),
            at(MINUTES_PER_DAY),
            {"2h": 2 * HOUR, "3h": 3 * HOUR},
            str(tmp_path),
        )


def test_late_sample_rewrites_only_partitions_up_to_next_sample(spark, tmp_path):
    raw_df = samples(
        spark,
        {
            "A": [
                (0, 1),
                (MINUTES_PER_DAY + 90, 2),
                (MINUTES_PER_DAY + 30, 5, 4 * MINUTES_PER_DAY + 1),
            ],
            "B": [(0, 7)],
        },
    )
    table = SummaryTable(spark, str(tmp_path), at(0), HOUR)
    table.load(
        raw_df.filter(F.col("arrived_at") < at(4 * MINUTES_PER_DAY)),
        at(4 * MINUTES_PER_DAY),
    )
    previous_versions = table.table.day_versions
    table.load(raw_df, at(4 * MINUTES_PER_DAY + 60))
    assert [
        day
        for day, version in table.table.day_versions.items()
        if version != previous_versions[day]
    ] == ["2024-01-02"]
    assert collect_sorted_rows(
        table.read().filter("avg_value not in (1, 2, 7)"),
        "bucket_ts",
        "avg_value",
        "first_load",
    ) == [
        (MINUTES_PER_DAY, 3, 1),
        (MINUTES_PER_DAY + 60, 3.5, 1),
    ]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
    assert [
        SharedPath(spark, df.inputFiles()[0]).exists() for df in (outer_df, scoped_df)
    ] == [True, False]


def test_reading_long_log_opens_few_commit_files(spark, tmp_path, monkeypatch):
    # Stub out folder I/O so that building a long history runs no Spark jobs.
    monkeypatch.setattr(LogTable, "_write_folder", lambda log, part: part)
    monkeypatch.setattr(LogTable, "_read_folders", lambda log, folders: list(folders))
    log = LogTable(spark, str(tmp_path), "id long")
    entries = [(f"name{n % 50}", f"part{n}") for n in range(70)]
    for name, part in entries:
        log.append(part, name)
    for since_version in range(71):
        assert log.read_since(since_version) == list(
            dict(entries[since_version:]).values()
        )

    original_read_commit = LogTable._read_commit
    versions_read = []
    monkeypatch.setattr(
        LogTable,
        "_read_commit",
        lambda log, version: versions_read.append(version)
        or original_read_commit(log, version),
    )
    assert (len(log.read()), versions_read) == (50, [70, 68, 64])
