"""Tests for streaming shuffle volume and for consistent results across partitioning strategies."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from plantseries.functions.times import HOUR, MINUTE
from plantseries.operators.grid import TimeGrid
from plantseries.operators.signals import find_boundary_samples
from plantseries.operators.summaries import time_weighted
from plantseries.operators.workload import Workload
from plantseries.schemas import SERIES_KEY
from plantseries.streaming.summaries import TimeWeightedStream
from tests.builders import SERVER, at, make_random_series, collect_sorted_rows, signal
from tests.comparison import assert_same_rows, count_shuffled_rows


def test_stream_shuffles_low_volume_series_once_for_averages_and_state(
    spark, tmp_path, monkeypatch
):
    hourly_df = spark.range(20_000, numPartitions=20).selectExpr(
        "id as sample_id",
        f"'{SERVER}' as server_name",
        "concat('T', id % 500) as tag_name",
        f"timestamp_seconds({at(0).timestamp():.0f} + id div 500 * 3600) as ts",
        "double(id div 500) as value_num",
        "'' as value_text",
        "true as is_good",
        "ts as arrived_at",
    )
    original_parquet = DataFrameWriter.parquet
    shuffled_row_counts = []

    def count_and_save(writer, *args, **kwargs):
        shuffled_row_counts.append(count_shuffled_rows(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_save)
    job = TimeWeightedStream(spark, str(tmp_path), at(0), HOUR)
    job.process_batch(hourly_df, 0)
    assert sum(shuffled_row_counts) < 21_000
    assert collect_sorted_rows(job.buckets.read(), "avg_value") == sorted(
        list(range(38)) * 500
    )


@pytest.mark.parametrize("is_busy", [None, "tag_name < 'T2'", "true"])
def test_buckets_and_closing_samples_are_independent_of_workload(spark, is_busy):
    signal_df = signal(spark, make_random_series(5))
    grid = TimeGrid(at(0), at(140), 7 * MINUTE)
    hot_keys_df = (
        F.broadcast(signal_df.filter(is_busy).select(*SERIES_KEY).distinct())
        if is_busy
        else None
    )
    actual_df = time_weighted(
        signal_df.union(signal_df),
        grid,
        keep_empty=True,
        workload=Workload(3, hot_keys_df),
        with_closing=True,
    )
    expected_df = time_weighted(signal_df, grid, keep_empty=True)
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )
    closing_df = actual_df.filter("closing is not null").select(
        *SERIES_KEY, "closing.*"
    )
    assert_same_rows(closing_df, find_boundary_samples(signal_df, SERIES_KEY, grid.end))


def test_workload_detects_hot_keys_and_scales_tasks_with_sample_count(spark):
    df = spark.range(100_000).selectExpr(
        "if(id % 2 = 0, 'meter', concat('T', id % 2000)) as tag_name"
    )
    workload = Workload.of(df, ["tag_name"], samples_per_task=2000)
    assert (collect_sorted_rows(workload.busy), workload.n_tasks) == (
        ["meter"],
        pytest.approx(50, abs=2),
    )
    assert [split_df.count() for split_df in workload.split(df)] == [50_000, 50_000]
    assert Workload.of(df.limit(0), ["tag_name"]) == Workload(1)
