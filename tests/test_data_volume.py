"""Tests for the volume of data that operators shuffle and store."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plantseries.analytics.sensors import flatline_runs
from plantseries.functions.times import DAY, HOUR, MINUTE
from plantseries.operators.catalog import get_signal_for_points, with_continuity_flag
from plantseries.operators.grid import TimeGrid
from plantseries.operators.joins import join_lookup
from plantseries.operators.reach import ScanScope
from plantseries.operators.retrieval import filter_values, plot_values
from plantseries.operators.sequences import detect_gaps
from plantseries.operators.summaries import (
    STATISTICS,
    roll_up_summaries,
    compute_summaries,
    time_weighted,
    time_weighted_runs,
)
from plantseries.plans import server_files
from plantseries.plans.archive import SampleArchive
from plantseries.plans.historians import ExportPlan, PageHistorian, SampleHistorian
from plantseries.profiles import SOLAR, WIND
from plantseries.schemas import SERIES_KEY
from plantseries.session import (
    SCAN_BYTES,
    SLICE_SECONDS,
    SMALL_INPUT_BYTES,
    slice_length,
)
from plantseries.sinks.reports import write_missing_tags, write_plant_ledgers
from plantseries.sinks.wide_files import write_wide_files
from plantseries.streaming.summaries import EventSummaryStream
from tests.builders import (
    SERVER,
    at,
    catalog,
    configured,
    make_df,
    ledger,
    make_random_series,
    read_report,
    collect_sorted_rows,
    samples,
    signal,
)
from tests.comparison import assert_same_rows, count_shuffled_rows

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_slice_length_ignores_extra_shuffle_partitions_on_same_cores(spark):
    def get_slice_length(n_partitions):
        with configured(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            return slice_length(spark)

    assert get_slice_length(1000) == get_slice_length(5000)


def test_tasks_write_plant_ledgers_with_final_file_names(spark, tmp_path):
    tags = [" padded ", "#1", 'a "b", c', "two\nlines", "Ørv\\1"]
    ledger_df = ledger(spark, dict.fromkeys(tags, 10), plant="Sun, Øne")
    version_dir = Path(
        write_plant_ledgers(ledger_df, str(tmp_path)).removeprefix("file:")
    )
    assert all(
        re.fullmatch(r"part-\d{5}\.csv", part.name) for part in version_dir.glob("*/*")
    )
    ((header, *lines),) = read_report(spark, tmp_path).values()
    assert header == ["Plant Name", "Tag Name", "Last Upload Time", "Run Time"]
    assert lines == [
        ["Sun, Øne", tag, "2024-01-01 00:10:00", "2024-01-01 00:00:00"] for tag in tags
    ]


@pytest.fixture
def fleet(spark):
    """Yield a signal of 20,000 samples (100 per series at 10-minute intervals) with lookup broadcasts disabled."""
    with configured(spark, NO_AUTO_BROADCAST | {SMALL_INPUT_BYTES: 100}):
        yield spark.range(20_000, numPartitions=2).selectExpr(
            f"'{SERVER}' as server_name",
            "concat('T', id div 100) as tag_name",
            f"timestamp_seconds({at(0).timestamp():.0f} + id % 100 * 600) as ts",
            "id as sample_id",
            "double(if(id < 200, 7, id % 13)) as value",
        )


def test_export_repairs_page_points_only_for_requested_series(spark, fleet):
    points_df = fleet.selectExpr(
        "*",
        "1L as request_id",
        "'TimeAverage2' as aggregate_name",
        "1L as page_id",
        "0 as point_no",
    ).withColumnRenamed("value", "point_value")
    schema = "server_name string, tag_name string, range_start timestamp, range_end timestamp"
    ranges_df = make_df(spark, schema, [(SERVER, "T1", at(0), at(30))])
    pending_df = PageHistorian(points_df).pending_points(
        ExportPlan(SOLAR, ranges_df, ranges_df, ScanScope(at(0), at(30))), ranges_df
    )
    assert count_shuffled_rows(pending_df) < 5000
    assert collect_sorted_rows(pending_df, "bucket_ts", "point_value") == [
        (0, 7),
        (10, 7),
        (20, 7),
    ]


def test_deduplication_limits_task_size_and_shuffles_each_timestamp_once(spark, fleet):
    with configured(spark, {SCAN_BYTES: "1g"}):
        filter_values(fleet, F.col("value") > 5)
        assert spark.conf.get(SCAN_BYTES) == "1g"
        spark.conf.unset(SCAN_BYTES)
        flagged_df = filter_values(fleet, F.col("value") > 5, keep_filtered=True)
        assert spark.conf.get(SCAN_BYTES) == "32m"
    assert (
        "partial_min(ts"
        not in flagged_df._jdf.queryExecution().executedPlan().toString()
    )
    assert count_shuffled_rows(flagged_df) < 30_000
    assert_same_rows(
        flagged_df.select(*SERIES_KEY, "ts"), fleet.select(*SERIES_KEY, "ts")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_sparse_lookup_join_shuffles_few_unmatched_rows(spark, fleet, how):
    lookup_df = catalog(spark, *[f"T{n}" for n in range(10)]).select(
        *SERIES_KEY, "point_id"
    )
    joined_df = join_lookup(fleet, lookup_df, SERIES_KEY, how, sparse=True)
    assert 1000 < count_shuffled_rows(joined_df) < 3000
    assert_same_rows(joined_df, fleet.join(lookup_df, list(SERIES_KEY), how))


def test_expanded_runs_match_time_weighted_buckets(spark, any_slices):
    signal_df = signal(spark, make_random_series(3))
    grid = TimeGrid(at(0), at(140), 7 * MINUTE)
    runs_df = time_weighted_runs(signal_df, grid, 30 * MINUTE)
    buckets_df = runs_df.selectExpr(
        "*", "explode(sequence(0, n_buckets - 1)) as n"
    ).select(
        *SERIES_KEY,
        F.expr("timestamp_seconds(unix_seconds(bucket_ts) + n * 420) as bucket_ts"),
        *STATISTICS,
    )
    assert_same_rows(buckets_df, compute_summaries(signal_df, grid))


@pytest.mark.parametrize("block_fields", [4, 1000])
def test_wide_file_writer_expands_run_length_encoded_values(
    spark, tmp_path, block_fields
):
    schema = "position int, column_name string, times array<timestamp>, values array<double>, repeats array<int>"
    rows = [
        (1, "A", [at(30), at(0)], [2.0, 1.0], [3, 2]),
        (2, "B", None, None, None),
        (3, "C", [at(10)], [5.0], [4]),
    ]
    file_metadata = {
        "file_path": F.lit("a.csv"),
        "window_start": F.lit(at(0)),
        "window_end": F.lit(at(60)),
    }
    columns_df = make_df(spark, schema, rows).withColumns(file_metadata)
    (manifest_row,) = write_wide_files(
        columns_df, str(tmp_path), interval=10 * MINUTE, block_fields=block_fields
    ).collect()
    lines = [
        line.partition(",")[2] for line in (tmp_path / "a.csv").read_text().splitlines()
    ]
    assert lines == ["A,B,C", "1,,", "1,,5", ",,5", "2,,5", "2,,5", "2,,"]
    assert manifest_row.value_counts == [5, 0, 4]


def test_per_workbook_missing_tag_reports_are_written_by_multiple_tasks(
    spark, tmp_path
):
    validation_df = spark.range(40).selectExpr(
        "id as workbook_id", "'a,b' as tag_name", "id % 2 = 0 as tag_exists"
    )
    write_missing_tags(validation_df, str(tmp_path), split_by="workbook_id")
    expected = {
        f"workbook_id={n}": [["Missing Tags"], *[["a,b"]] * (n % 2)] for n in range(40)
    }
    assert read_report(spark, tmp_path) == expected
    assert len({part.name[:10] for part in tmp_path.rglob("*.csv")}) > 1


def test_archive_load_shuffles_samples_once_with_large_catalog(
    spark, fleet, tmp_path, monkeypatch
):
    raw_df = fleet.selectExpr(
        "*",
        "value as value_num",
        "'' as value_text",
        "true as is_good",
        "ts as arrived_at",
    )
    archive = SampleArchive(spark, str(tmp_path))
    written_dfs = []
    monkeypatch.setattr(archive.table, "replace_days", written_dfs.append)
    with configured(spark, {SMALL_INPUT_BYTES: 5000}):
        archive.load(
            raw_df.replace("T0", None, "tag_name"),
            catalog(spark, *[f"T{n}" for n in range(2, 900)]),
        )
    assert count_shuffled_rows(written_dfs[0]) == 20_000
    assert collect_sorted_rows(written_dfs[0].groupBy("outcome").count()) == [
        ("stored", 19_800),
        ("unknown", 200),
    ]


def test_stream_does_not_cache_micro_batch(spark, tmp_path, monkeypatch):
    job = EventSummaryStream(spark, str(tmp_path), HOUR)
    batch_df = samples(spark, {"A": [(0, 1), (200, 2)]})
    cache_states = []
    monkeypatch.setattr(
        job, "settle", lambda *_: cache_states.append(batch_df.is_cached)
    )
    job.process_batch(batch_df, 0)
    assert cache_states == [False]


def test_signal_lookup_shuffles_only_samples_of_requested_points(spark, fleet):
    points_df = catalog(spark, *[f"T{n}" for n in range(10)]).withColumnRenamed(
        "tag_name", "point_name"
    )
    signal_df = get_signal_for_points(fleet, points_df)
    assert count_shuffled_rows(signal_df) < 3000
    assert collect_sorted_rows(signal_df, "sample_id") == list(range(1000))


def test_statistics_are_run_length_encoded_for_turbine_without_new_samples(spark):
    schema = "server_name string, point_name string, point_id long, range_start timestamp, range_end timestamp"
    ranges_df = make_df(spark, schema, [(SERVER, "A", 0, at(0), at(0) + DAY)])
    columns_df = ranges_df.selectExpr(
        "*", "'wind' as profile", "explode(array('Max', 'StD')) as statistic"
    )
    historian = SampleHistorian(signal(spark, {"A": [(-5, 3)]}), catalog(spark, "A"))
    filled_df = historian.fill(
        ExportPlan(WIND, ranges_df, columns_df, ScanScope(at(0), at(0) + DAY))
    )
    assert collect_sorted_rows(filled_df, "statistic", "values", "repeats") == [
        ("Max", [3], [144]),
        ("StD", [0], [144]),
    ]


def test_gap_detection_shuffles_far_fewer_rows_than_input(spark, fleet):
    assert count_shuffled_rows(detect_gaps(fleet, SERIES_KEY, 10 * MINUTE)) < 10_000
    minutes = sorted(random.Random(4).choices(range(-2000, 2000), k=600))
    gaps_df = detect_gaps(
        signal(spark, {"A": [(minute, 1) for minute in minutes]}),
        SERIES_KEY,
        10 * MINUTE,
    )
    assert collect_sorted_rows(gaps_df, "gap_start", "gap_end") == [
        (a, b) for a, b in zip(minutes, minutes[1:]) if b - a > 10
    ]


def test_rollup_does_not_repartition_by_bucket(fleet):
    six_hourly_df = time_weighted(fleet, TimeGrid(at(0), at(0) + DAY, 6 * HOUR))
    daily_df = roll_up_summaries(six_hourly_df, TimeGrid(at(0), at(0) + DAY, DAY))
    plan = daily_df._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(r"Exchange hashpartitioning\(.*bucket_ts", plan)
    assert_same_rows(
        daily_df.select(*SERIES_KEY, "bucket_ts", *STATISTICS),
        compute_summaries(fleet, TimeGrid(at(0), at(0) + DAY, DAY)),
    )


def test_flatline_detection_does_not_shuffle_samples_for_catalog_join(spark, fleet):
    runs_df = flatline_runs(
        fleet, catalog(spark, *[f"T{n}" for n in range(1, 200)], T0="Digital")
    )
    assert count_shuffled_rows(runs_df) < 35_000
    assert collect_sorted_rows(
        runs_df, "tag_name", "run_start", "run_end", "n_samples"
    ) == [("T1", 0, 990, 100)]


def test_plot_values_shuffles_samples_once(spark, fleet):
    with configured(spark, {SLICE_SECONDS: 4 * 3600}):
        downsampled_df = plot_values(fleet, at(3), at(1000), pixels=7)
    assert count_shuffled_rows(downsampled_df) == 19_800
    with configured(spark, {SLICE_SECONDS: 3600}):
        assert_same_rows(downsampled_df, plot_values(fleet, at(3), at(1000), pixels=7))


def test_continuous_series_are_not_shuffled_for_state_tag_join(spark, fleet):
    flagged_df = with_continuity_flag(
        fleet, catalog(spark, "T0", T1="Digital", T2="Digital")
    )
    assert count_shuffled_rows(flagged_df) < 2000
    assert collect_sorted_rows(
        flagged_df.filter("not is_continuous"), "sample_id"
    ) == list(range(100, 300))
    assert flagged_df.count() == 20_000


def test_forward_filled_value_is_passed_to_writer_once_per_server_file(
    spark, tmp_path, monkeypatch
):
    def assert_and_write(columns_df, *args, **kwargs):
        assert collect_sorted_rows(columns_df, "values") == [[3], [3]]
        return write_wide_files(columns_df, *args, **kwargs)

    monkeypatch.setattr(server_files, "write_wide_files", assert_and_write)
    signal_df = signal(spark, {"A": [(-5, 3)]})
    grid = TimeGrid(at(0), at(0) + 2 * DAY, HOUR)
    manifest_df = server_files.write_server_files(
        signal_df, grid, str(tmp_path), 500, DAY, zipped=False
    )
    assert collect_sorted_rows(manifest_df, "value_counts") == [[24], [24]]
