import statistics

import pytest
from pyspark.sql import functions as F

from plantseries.functions.times import HOUR, MINUTE
from plantseries.operators import summaries
from plantseries.operators.grid import TimeGrid
from plantseries.operators.summaries import STATISTICS, Weighting
from tests import brute_force
from tests.builders import (
    BAD_VALUE,
    SERVER,
    at,
    make_df,
    make_random_series,
    collect_sorted_rows,
    signal,
)
from tests.comparison import approx_rows

GOLDEN_SERIES = {
    "A": [(0, 10), (5, 20), (20, 50), (30, 50)],
    "B": [(-5, 4), (2, BAD_VALUE), (6, 8)],
    "C": [(15, 7)],
}
HALF_HOUR_GRID = TimeGrid(at(0), at(30), 10 * MINUTE)
TWO_HOUR_GRID = TimeGrid(at(0), at(120), 10 * MINUTE)
COLUMNS = ("tag_name", "bucket_ts", *STATISTICS, "coverage")


def test_values_are_forward_filled_until_next_sample(spark):
    assert collect_sorted_rows(
        summaries.time_weighted(signal(spark, GOLDEN_SERIES), HALF_HOUR_GRID), *COLUMNS
    ) == approx_rows(
        [
            ("A", 0, 15, 10, 20, 5, 1),
            ("A", 10, 20, 20, 20, 0, 1),
            ("A", 20, 50, 50, 50, 0, 1),
            ("B", 0, 6.666667, 4, 8, 1.885618, 0.6),
            ("B", 10, 8, 8, 8, 0, 1),
            ("B", 20, 8, 8, 8, 0, 1),
            ("C", 10, 7, 7, 7, 0, 0.5),
            ("C", 20, 7, 7, 7, 0, 1),
        ]
    )


def test_linear_interpolation_crosses_bucket_boundaries(spark):
    linear_df = signal(spark, {"A": GOLDEN_SERIES["A"]}).withColumn(
        "ramps", F.lit(True)
    )
    assert collect_sorted_rows(
        summaries.time_weighted(linear_df, HALF_HOUR_GRID, linear="ramps"), *COLUMNS
    ) == approx_rows(
        [
            ("A", 0, 20, 10, 30, 5.773503, 1),
            ("A", 10, 40, 30, 50, 5.773503, 1),
            ("A", 20, 50, 50, 50, 0, 1),
        ]
    )


def test_time_weighting_matches_brute_force(spark, any_slices):
    series = make_random_series(1) | {
        "only_later": [(500, 1.0)],
        "only_earlier": [(-500, 1.0)],
        "only_bad": [(5, BAD_VALUE)],
    }
    linear_tags = [tag for tag in series if tag[-1] in "02468"]
    signal_df = signal(spark, series).withColumn(
        "ramps", F.col("tag_name").isin(linear_tags)
    )
    expected = [
        (
            tag,
            start,
            *brute_force.statistics(series[tag], start, start + 10, tag in linear_tags),
        )
        for tag in sorted(series)
        for start in range(0, 120, 10)
    ]
    actual_df = summaries.time_weighted(
        signal_df, TWO_HOUR_GRID, linear="ramps", keep_empty=True
    )
    assert collect_sorted_rows(actual_df, *COLUMNS) == approx_rows(expected)


def test_each_series_can_have_its_own_grid(spark, any_slices):
    series = make_random_series(2)
    starts = {tag: 3 * index for index, tag in enumerate(series)}
    bounds_df = make_df(
        spark,
        "tag_name string, since timestamp, until timestamp",
        [(t, at(s), at(s + 40)) for t, s in starts.items()],
    )
    expected = [
        (tag, start, *brute_force.statistics(series[tag], start, start + 10))
        for tag in sorted(series)
        for start in range(starts[tag], starts[tag] + 40, 10)
    ]
    actual_df = summaries.time_weighted(
        signal(spark, series).join(bounds_df, "tag_name"),
        TimeGrid("since", "until", 10 * MINUTE),
    )
    assert collect_sorted_rows(actual_df, *COLUMNS) == approx_rows(
        row for row in expected if row[-1] > 0
    )


def test_event_weighting_matches_brute_force(spark, any_slices):
    series, expected = make_random_series(3), []
    for tag in sorted(series):
        for start in range(0, 120, 10):
            values = [
                v
                for t, v in brute_force.deduplicate_samples(series[tag]).items()
                if start <= t < start + 10 and v is not None
            ]
            if values:
                stddev = statistics.stdev(values) if len(values) > 1 else None
                expected.append(
                    (
                        tag,
                        start + 10,
                        statistics.fmean(values),
                        min(values),
                        max(values),
                        stddev,
                    )
                )
    actual_df = summaries.compute_summaries(
        signal(spark, series), TWO_HOUR_GRID, Weighting.EVENT, stamp_end=True
    )
    assert collect_sorted_rows(actual_df, *COLUMNS[:-1]) == approx_rows(expected)


@pytest.mark.parametrize(
    ("basis", "deviation"),
    [(Weighting.TIME, statistics.pstdev), (Weighting.EVENT, statistics.stdev)],
)
def test_stddev_is_exact_for_constants_and_accurate_for_large_counters(
    spark, any_slices, basis, deviation
):
    counter_values = [3_999_999_000.01 + 0.01 * step**2 for step in range(10)]
    superseded_spike = (0, -9999.0)
    series = {
        "constant": [(minute, 0.1) for minute in range(10)],
        "counter": [*enumerate(counter_values), superseded_spike],
    }
    grid = TimeGrid.single(at(0), at(10))
    constant_stats, counter_stats = collect_sorted_rows(
        summaries.compute_summaries(signal(spark, series), grid, basis),
        "avg_value",
        "std_value",
    )
    assert constant_stats == (0.1, 0.0)
    assert counter_stats[1] == pytest.approx(deviation(counter_values), rel=1e-12)


def test_rollup_matches_direct_aggregation(spark):
    signal_df = signal(spark, make_random_series(4))
    hourly_grid = TimeGrid(at(0), at(120), HOUR)
    rollup_df = summaries.roll_up_summaries(
        summaries.time_weighted(signal_df, TWO_HOUR_GRID), hourly_grid
    )
    assert collect_sorted_rows(rollup_df, *COLUMNS) == approx_rows(
        collect_sorted_rows(summaries.time_weighted(signal_df, hourly_grid), *COLUMNS)
    )


def test_range_summary_has_both_weightings_and_every_series(spark):
    summary_df = summaries.range_summary(
        signal(spark, {"A": GOLDEN_SERIES["A"], "later": [(99, 1)]}), at(0), at(30)
    )
    assert collect_sorted_rows(
        summary_df, "tag_name", "avg_value", "coverage", "n_samples", "event_avg"
    ) == approx_rows([("A", 28.333333, 1, 3, 26.666667), ("later", None, 0, 0, None)])


def test_filtered_out_sample_still_ends_previous_interval(spark):
    signal_df = signal(spark, {"A": [(0, 30), (4, 1), (8, 20), (10, 1)]})
    summary_df = summaries.compute_filtered_summaries(
        signal_df, HALF_HOUR_GRID, F.col("value") >= 20
    )
    assert collect_sorted_rows(
        summary_df, "bucket_ts", "avg_value", "coverage"
    ) == approx_rows([(0, 26.666667, 0.6)])


def test_fixed_interval_filter_ignores_values_between_sampling_times(spark):
    signal_df = signal(spark, {"A": [(0, 30), (1, 99), (4, 20), (10, 1)]})
    summary_df = summaries.compute_sampled_filtered_summaries(
        signal_df, HALF_HOUR_GRID, F.col("value") >= 20, 5 * MINUTE
    )
    assert collect_sorted_rows(
        summary_df, "bucket_ts", "n_passing", "avg_value", "max_value"
    ) == [(0, 2, 25, 30)]


def test_means_over_overlapping_windows_match_brute_force(spark, any_slices):
    series = make_random_series(5)
    starts = [
        (tag, start)
        for tag in sorted([*series, "unknown"])
        for start in (-60, 0, 3, 7, 10, 13, 95, 400)
    ]
    windows_df = make_df(
        spark,
        "server_name string, tag_name string, ts timestamp",
        [(SERVER, t, at(s)) for t, s in starts],
    )
    expected = [
        (tag, start, brute_force.statistics(series.get(tag, []), start, start + 10)[0])
        for tag, start in starts
    ]
    actual_df = summaries.compute_window_means(
        signal(spark, series), windows_df, 10 * MINUTE
    )
    assert collect_sorted_rows(actual_df, "tag_name", "ts", "avg_value") == approx_rows(
        expected
    )


@pytest.mark.parametrize(("end", "interval"), [(25, 10), (0, 10), (30, 0)])
def test_grid_requires_whole_buckets(end, interval):
    with pytest.raises(ValueError):
        TimeGrid(at(0), at(end), interval * MINUTE)
