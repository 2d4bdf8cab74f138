"""Tests for physical plan shape and partition skew, which query results alone would not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from plantseries.functions.times import DAY, EPOCH, MINUTE
from plantseries.operators.grid import TimeGrid
from plantseries.operators.joins import join_lookup, join_sparse
from plantseries.operators.retrieval import find_neighbours_in_slice, value_as_of
from plantseries.operators.sequences import fill_gaps
from plantseries.operators.signals import (
    SLICE,
    deduplicate_and_sort,
    align_signals,
    to_signal,
    with_next,
)
from plantseries.operators.summaries import (
    Weighting,
    slice_by_bucket,
    compute_summaries,
)
from plantseries.plans.archive import SampleArchive
from plantseries.queries import all_queries
from plantseries.schemas import SERIES_KEY
from plantseries.session import SLICE_SECONDS, SMALL_INPUT_BYTES
from plantseries.sources.sample_index import SampleIndex
from tests.builders import (
    MINUTES_PER_DAY,
    at,
    catalog,
    configured,
    collect_sorted_rows,
    samples,
)
from tests.comparison import assert_same_rows

QUERIES = all_queries()
NO_SMALL_INPUT_OPTIMIZATIONS = {
    SMALL_INPUT_BYTES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
LAZY_QUERIES = """
    time_weighted_summaries linear_summaries event_weighted_summary range_summary filtered_summaries_fixed_interval
    dedupe_samples apply_quality recorded_values filter_values value_as_of current_values interpolated_values
    plot_values search_tags tag_paths fill_gaps align_series browse_tags flatline_runs state_episodes
    energy_counter_deltas approx_active_tags approx_value_quantiles delivery_audit delivery_gaps""".split()


def get_physical_plan(df) -> str:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lopsided(spark):
    """Yield skewed samples, half from one meter, with auto-broadcast and partition coalescing disabled."""
    with configured(
        spark,
        NO_SMALL_INPUT_OPTIMIZATIONS
        | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        yield spark.range(60_000).selectExpr(
            "'srv' as server_name",
            "if(id % 2 = 0, 'meter', concat('T', id % 200)) as tag_name",
            "timestamp_seconds(id * 20) as ts",
            "id as sample_id",
        )


def compute_max_partition_fraction(df) -> float:
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts(normalize=True)
        .max()
    )


def test_skewed_series_is_sorted_across_partitions(lopsided):
    partitioned_df = lopsided.repartition(*SERIES_KEY)
    assert compute_max_partition_fraction(partitioned_df) > 0.5
    assert compute_max_partition_fraction(deduplicate_and_sort(partitioned_df)) < 0.25
    assert (
        compute_max_partition_fraction(
            with_next(deduplicate_and_sort(partitioned_df), SERIES_KEY)
        )
        < 0.25
    )


def test_align_signals_shuffles_by_slice_not_timestamp(lopsided):
    aligned_df = align_signals(
        lopsided.withColumn("value", F.lit(1.0)),
        ["server_name"],
        {"meter": F.col("tag_name") == "meter"},
    )
    assert not re.findall(
        r"Exchange hashpartitioning\(.*\bts#", get_physical_plan(aligned_df)
    )
    assert compute_max_partition_fraction(aligned_df) < 0.3


def test_only_skewed_series_are_sliced_even_within_one_minute(
    spark, lopsided, tmp_path
):
    ts = F.expr(
        "if(tag_name = 'meter', timestamp_millis(sample_id), timestamp_seconds(sample_id))"
    )
    burst_df = lopsided.withColumns(
        {"ts": ts, "arrived_at": F.lit(at(0)), "value_num": F.sqrt("sample_id")}
    )
    burst_df = burst_df.withColumns(
        {"value_text": F.lit(""), "is_good": F.col("sample_id") % 11 > 0}
    )
    index = SampleIndex(spark, str(tmp_path))
    index.update(burst_df, slice_rows=1000)
    signal_df = index.sliced(to_signal(burst_df))
    sliced_df = slice_by_bucket(signal_df, SERIES_KEY, EPOCH, 14 * DAY)
    slice_counts = dict(
        sliced_df.groupBy("tag_name").agg(F.count_distinct(SLICE)).collect()
    )
    assert (slice_counts.pop("meter"), set(slice_counts.values())) == (
        pytest.approx(30, abs=3),
        {1},
    )
    assert compute_max_partition_fraction(sliced_df) < 0.25
    for basis in Weighting:
        hourly_grid = TimeGrid(EPOCH, EPOCH + DAY, 60 * MINUTE)
        assert_same_rows(
            compute_summaries(signal_df, hourly_grid, basis),
            compute_summaries(to_signal(burst_df), hourly_grid, basis),
        )


@pytest.mark.parametrize("basis", Weighting)
def test_sliced_and_unsliced_buckets_have_same_statistics(spark, lopsided, basis):
    signal_df = lopsided.withColumn(
        "value", F.expr("if(sample_id % 11 = 0, null, sqrt(sample_id % 97))")
    )

    def compute_daily_summaries(slice_seconds):
        with configured(spark, {SLICE_SECONDS: slice_seconds}):
            return compute_summaries(
                signal_df, TimeGrid(EPOCH + DAY, EPOCH + 15 * DAY, DAY), basis
            )

    assert_same_rows(compute_daily_summaries(7000), compute_daily_summaries(86_400))


def test_deduplication_preaggregates_before_shuffle_except_for_archived_samples(
    spark, lopsided, tmp_path
):
    duplicated_df = lopsided.withColumn(
        "ts", F.expr("if(tag_name = 'meter', timestamp_seconds(0), ts)")
    )
    assert (
        "partial_min_by"
        in get_physical_plan(deduplicate_and_sort(duplicated_df)).rpartition(
            "Exchange"
        )[2]
    )
    assert get_physical_plan(deduplicate_and_sort(duplicated_df)).count("Exchange") == 1
    adjacent_ts_df = lopsided.where("sample_id < 60").withColumn(
        "ts", F.expr("timestamp_micros(sample_id div 20)")
    )
    assert collect_sorted_rows(
        deduplicate_and_sort(adjacent_ts_df).where("tag_name = 'meter'"), "sample_id"
    ) == [0, 20, 40]
    assert collect_sorted_rows(
        deduplicate_and_sort(duplicated_df).where("tag_name = 'meter'"), "sample_id"
    ) == [0]

    archive = SampleArchive(spark, str(tmp_path))
    archive.load(samples(spark, {"A": [(0, 1)]}), catalog(spark, "A"))
    assert (
        get_physical_plan(deduplicate_and_sort(to_signal(archive.read()))).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_hot_join_key_is_salted_without_changing_result(spark, lopsided, how):
    lookup_df = catalog(spark, "meter", *[f"T{n}" for n in range(190)]).select(
        *SERIES_KEY, "point_id"
    )
    lookup_df = lookup_df.union(lookup_df.limit(2))
    salted_df = join_lookup(lopsided, lookup_df, SERIES_KEY, how)
    assert_same_rows(salted_df, lopsided.join(lookup_df, list(SERIES_KEY), how))
    assert compute_max_partition_fraction(salted_df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_for_any_filter_size(spark, lopsided, how):
    df = lopsided.where("sample_id < 3000").selectExpr(
        "tag_name", "nullif(sample_id div 2 - 700, 7) as key"
    )
    lookup_df = spark.range(400).selectExpr(
        "nullif(id div 2 * 9 - 900, 0) as key", "id as note"
    )
    for filter_bits in (1, 500, 1 << 26):
        assert_same_rows(
            join_sparse(df, lookup_df, ["key"], how, filter_bits),
            df.join(lookup_df, "key", how),
        )
    with pytest.raises(ValueError, match="same types"):
        join_sparse(
            df, lookup_df.withColumn("key", F.col("key").cast("int")), ["key"], how
        )


def test_sparse_join_does_not_shuffle_unmatched_rows(spark, lopsided):
    df = spark.range(60_000, numPartitions=1)
    lookup_df = spark.range(0, 60_000, 20).withColumn("note", F.lit(1))
    assert compute_max_partition_fraction(df.repartition("id")) < 0.25
    assert compute_max_partition_fraction(
        join_sparse(df, lookup_df, ["id"], "left")
    ) == pytest.approx(0.95, abs=0.001)


def test_duplicate_as_of_probes_are_spread_across_partitions(spark, lopsided):
    probes_df = lopsided.selectExpr(
        *SERIES_KEY, "sample_id as probe_id", "'before' as retrieval_mode"
    )
    result_df = value_as_of(
        samples(spark, {"meter": [(0, 7), (5, 8)]}),
        probes_df.withColumn("probe_ts", F.lit(at(5))),
    )
    assert collect_sorted_rows(result_df.groupBy("value_num").count()) == [
        (None, 30_000),
        (7, 30_000),
    ]
    assert compute_max_partition_fraction(result_df) < 0.25


def test_neighbour_lookup_preaggregates_duplicates_and_shuffles_samples_once(
    spark, any_size
):
    samples_df = spark.range(60_000).selectExpr(
        "'srv' as server_name",
        "'meter' as tag_name",
        "timestamp_seconds(if(id % 2 = 0, 600, id)) as ts",
        "named_struct('sample_ts', ts, 'sample_id', id) as sample",
    )
    neighbours_df = find_neighbours_in_slice(
        samples_df, samples_df.where("sample.sample_id % 2 = 0").drop("sample")
    )
    plan = get_physical_plan(neighbours_df)
    samples_plan, _, _ = plan.partition("BroadcastExchange")
    assert (
        samples_plan.count("Exchange") == 1
        and "partial_min(sample" in plan.partition("Exchange")[2]
    )
    neighbour_cols = [
        F.col(f"{name}.sample_id").alias(name)
        for name in ("earlier", "first", "last", "later")
    ]
    assert collect_sorted_rows(neighbours_df.where("is_asked"), *neighbour_cols) == [
        (599, 0, 0, 601)
    ]


def test_fill_gaps_emits_one_row_per_step_over_decades(spark):
    gap_minutes = 30 * 365 * MINUTES_PER_DAY
    filled_df = fill_gaps(
        to_signal(samples(spark, {"A": [(-gap_minutes, 1), (0, 2)]})),
        SERIES_KEY,
        ["sample_id"],
        10 * MINUTE,
    )
    totals_df = filled_df.where("is_filled").agg(
        F.count("ts"), F.count_distinct("ts"), F.min("ts"), F.max("ts")
    )
    assert collect_sorted_rows(totals_df) == [
        (gap_minutes // 10 - 1, gap_minutes // 10 - 1, 10 - gap_minutes, -10)
    ]
    assert compute_max_partition_fraction(filled_df.select("is_filled")) < 0.3
