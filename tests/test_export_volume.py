"""Tests that export parallelism scales with input size."""

from pyspark.sql import functions as F

from plantseries import session
from plantseries.functions.times import DAY
from plantseries.operators.reach import ScanScope
from plantseries.plans import historians
from plantseries.plans.historians import ExportPlan, SampleHistorian
from plantseries.profiles import WIND
from plantseries.sinks.wide_files import write_wide_files
from tests.builders import SERVER, at, catalog, configured, collect_sorted_rows

SINGLE_SHUFFLE_PARTITION = {"spark.sql.shuffle.partitions": 1}


def test_aggregation_task_count_scales_beyond_shuffle_partitions(spark, monkeypatch):
    readings = spark.range(720_000).selectExpr(
        f"'{SERVER}' as server_name",
        "concat('T', id % 500) as tag_name",
        f"timestamp_seconds({at(0).timestamp():.0f} + id div 500 * 60) as ts",
        "id as sample_id",
        "double(id div 500 % 10) as value",
    )
    points = catalog(spark, *[f"T{n}" for n in range(500)])
    bounds = {"range_start": F.lit(at(0)), "range_end": F.lit(at(0) + DAY)}
    ranges = points.selectExpr(
        "server_name", "tag_name as point_name", "point_id"
    ).withColumns(bounds)
    columns = ranges.selectExpr("*", "'wind' as profile", "'Avg' as statistic")
    original_cells_per_window = historians.cells_per_window
    partition_counts = []

    def spy_cells_per_window(runs, *args):
        partition_counts.append(runs.rdd.getNumPartitions())
        return original_cells_per_window(runs, *args)

    monkeypatch.setattr(historians, "cells_per_window", spy_cells_per_window)
    with configured(spark, SINGLE_SHUFFLE_PARTITION):
        filled = SampleHistorian(readings, points).fill(
            ExportPlan(WIND, ranges, columns, ScanScope(at(0), at(0) + DAY))
        )
        assert collect_sorted_rows(filled, "values") == [[4.5] * 144] * 500
    assert partition_counts == [3]


def test_write_task_count_scales_beyond_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "_MAX_BYTES_PER_TASK", 100, raising=False)
    columns = spark.range(40).selectExpr(
        "concat(id, '.csv') as file_path",
        "1 as position",
        "'A' as column_name",
        "array(timestamp_seconds(0)) as times",
        "array(1D) as values",
    )
    with configured(spark, SINGLE_SHUFFLE_PARTITION):
        manifest = write_wide_files(columns, str(tmp_path))
        assert len(set(collect_sorted_rows(manifest, F.spark_partition_id()))) == 4
    assert len(list(tmp_path.glob("*.csv"))) == 40
