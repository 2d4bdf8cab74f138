import operator
from itertools import groupby, pairwise

from pyspark.sql import functions as F

from plantseries.functions.times import MINUTE
from plantseries.operators import cleaning, retrieval, sequences
from plantseries.operators.grid import TimeGrid
from plantseries.operators.retrieval import Boundary
from plantseries.operators.signals import deduplicate_and_sort, align_signals, with_next
from plantseries.schemas import SERIES_KEY
from tests import brute_force
from tests.builders import (
    BAD_VALUE,
    MINUTES_PER_DAY,
    SERVER,
    at,
    catalog,
    make_df,
    make_random_series,
    collect_sorted_rows,
    samples,
    signal,
)
from tests.comparison import approx_rows


def test_interpolation_matches_brute_force(spark):
    series = make_random_series(6) | {"only_later": [(500, 1.0)]}
    linear_tags = [tag for tag in series if tag[-1] in "02468"]
    signal_df = signal(spark, series).withColumn(
        "ramps", F.col("tag_name").isin(linear_tags)
    )
    expected = [
        (tag, t, brute_force.value_at(series[tag], t, tag in linear_tags))
        for tag in sorted(series)
        for t in range(0, 120, 10)
    ]
    actual_df = retrieval.interpolated_values(
        signal_df, TimeGrid(at(0), at(120), 10 * MINUTE), "ramps"
    )
    assert collect_sorted_rows(
        actual_df, "tag_name", "grid_ts", "value"
    ) == approx_rows(expected)


def test_recorded_values_boundary_modes(spark):
    series = {
        "between": [(0, 10), (5, 20), (20, 50), (30, 50)],
        "on_edges": [(3, 1), (10, 2)],
        "starts_inside": [(4, BAD_VALUE)],
    }
    signal_df = signal(spark, series).withColumn("ramps", F.lit(True))
    actual_df = retrieval.recorded_values(
        signal_df, at(3), at(10), list(Boundary), "ramps"
    )
    inside_rows = [
        ("between", 5, 20, False),
        ("on_edges", 3, 1, False),
        ("starts_inside", 4, None, False),
    ]
    boundary_rows = {
        "inside": [],
        "outside": [
            ("between", 0, 10, False),
            ("between", 20, 50, False),
            ("on_edges", 10, 2, False),
        ],
        "interpolated": [
            ("between", 3, 16, True),
            ("between", 10, 30, True),
            ("on_edges", 10, 2, False),
            ("starts_inside", 10, None, True),
        ],
    }
    expected = sorted(
        (boundary, *row)
        for boundary, rows in boundary_rows.items()
        for row in inside_rows + rows
    )
    assert collect_sorted_rows(actual_df.drop("server_name")) == approx_rows(expected)


def test_lookups_match_brute_force(spark, any_slices):
    series = make_random_series(7, n_series=12)
    comparators = {
        "at_or_before": operator.le,
        None: operator.le,
        "before": operator.lt,
        "at_or_after": operator.ge,
    }
    comparators |= {
        "after": operator.gt,
        "exact": operator.eq,
        "nearest": lambda *_: False,
    }
    lookups = [
        (tag, t, mode)
        for tag in [*series, "unknown", None]
        for t in [*range(-60, 200, 13), None]
        for mode in comparators
    ]
    probes = [
        (n, SERVER, tag, None if t is None else at(t), mode)
        for n, (tag, t, mode) in enumerate(lookups)
    ]
    expected = []
    for probe_id, (tag, t, mode) in enumerate(lookups):
        values_by_ts = brute_force.deduplicate_samples(series.get(tag, []))
        matched_ts = min(
            (s for s in values_by_ts if t is not None and comparators[mode](s, t)),
            key=lambda s: abs(s - t),
            default=None,
        )
        expected.append((probe_id, matched_ts, values_by_ts.get(matched_ts)))
    actual_df = retrieval.value_as_of(
        samples(spark, series), make_df(spark, "value_probes", probes)
    )
    assert (
        collect_sorted_rows(actual_df, "probe_id", "sample_ts", "value_num") == expected
    )


def test_current_values_include_tags_with_bad_or_missing_samples(spark):
    raw_df = samples(
        spark,
        {
            "A": [(9, 1), (9, 2), (3, 7, 50)],
            "B": [(1, 5), (2, BAD_VALUE)],
            "uncatalogued": [(0, 1)],
        },
    )
    current_df = retrieval.current_values(raw_df, catalog(spark, "A", "B", "C"))
    assert collect_sorted_rows(
        current_df, "tag_name", "ts", "value_num", "is_good"
    ) == [
        ("A", 9, 1, True),
        ("B", 2, None, False),
        ("C", None, None, None),
    ]


def test_scan_drops_only_exact_duplicates(spark):
    raw_df = samples(
        spark, {"A": [(0, 1), (5, 2), (5, float("nan")), (10, 3)], "B": [(5, 1)]}
    )
    scanned_df = retrieval.scan_samples(
        raw_df.union(raw_df), catalog(spark, "A"), at(5), at(10)
    )
    assert collect_sorted_rows(scanned_df, "sample_id", "value_num") == [
        (1, 2),
        (2, None),
    ]


def test_filtered_samples_are_dropped_or_flagged(spark):
    signal_df = signal(
        spark, {"A": [(0, 1), (1, 9), (2, BAD_VALUE)], "superseded": [(0, 1), (0, 9)]}
    )
    columns = ("tag_name", "ts", "value", "is_filtered")
    assert collect_sorted_rows(
        retrieval.filter_values(signal_df, F.col("value") > 5), *columns
    ) == [("A", 1, 9, False)]
    flagged_df = retrieval.filter_values(
        signal_df, F.col("value") > 5, keep_filtered=True
    )
    assert collect_sorted_rows(flagged_df, *columns) == [
        ("A", 0, None, True),
        ("A", 1, 9, False),
        ("A", 2, None, True),
    ]


def test_plot_downsampling_keeps_endpoints_and_earliest_min_max(spark, any_slices):
    signal_df = signal(
        spark,
        {
            "A": [
                (0, 5),
                (1, 9),
                (2, 6),
                (3, 1),
                (4, 9),
                (5, 1),
                (6, 5),
                (7, BAD_VALUE),
                (10, 3),
                (20, 8),
            ]
        },
    )
    downsampled_df = retrieval.plot_values(signal_df, at(0), at(20), pixels=2)
    assert collect_sorted_rows(
        downsampled_df, "ts", "pixel_no", "is_first", "is_last", "is_min", "is_max"
    ) == [
        (0, 0, True, False, False, False),
        (1, 0, False, False, False, True),
        (3, 0, False, False, True, False),
        (6, 0, False, True, False, False),
        (10, 1, True, True, True, True),
    ]


def test_deduplication_keeps_first_sample_per_timestamp_regardless_of_quality(spark):
    raw_df = samples(spark, {"A": [(0, BAD_VALUE), (0, 9)], "a": [(0, float("inf"))]})
    deduplicated_df = cleaning.dedupe_samples(raw_df.union(raw_df))
    assert collect_sorted_rows(
        deduplicated_df, "tag_name", "sample_id", "value_num", "n_rows", "n_versions"
    ) == [
        ("A", 0, -1, 4, 2),
        ("a", 2, None, 2, 1),
    ]


def test_samples_are_cast_to_catalog_point_type(spark):
    series = {
        "I": [(0, -2.9), (1, 2.0**63), (2, BAD_VALUE)],
        "F": [(0, 1.5)],
        "S": [(0, "")],
        "X": [(0, 1)],
    }
    raw_df = samples(
        spark,
        series
        | {"T": [(0, "2024-01-01 00:07:00"), (1, "soon")], "uncatalogued": [(0, 1)]},
    )
    typed_df = cleaning.apply_quality(
        raw_df, catalog(spark, "F", I="Int32", S="String", T="Timestamp", X="float64")
    )
    non_null_values = [
        [value for value in row[2:] if value is not None]
        for row in collect_sorted_rows(typed_df)
    ]
    assert non_null_values == [[-2], [], [], [1.5], [""], [], [7], []]


def test_with_next_finds_next_row_across_slices(spark, any_slices):
    series = make_random_series(8)
    expected = [
        (tag, t, *next_sample)
        for tag in sorted(series)
        for (t, _), next_sample in pairwise(
            [*brute_force.deduplicate_samples(series[tag]).items(), (None, None)]
        )
    ]
    actual_df = with_next(
        deduplicate_and_sort(signal(spark, series)), SERIES_KEY, ["value"]
    )
    assert (
        collect_sorted_rows(actual_df, "tag_name", "ts", "next_ts", "next_value")
        == expected
    )


def test_value_runs_are_merged_across_slices(spark, any_slices):
    series = make_random_series(9) | {
        "returns": [(0, 5.0), (1, 6.0), (2, 5.0), (70, 5.0), (200, 5.0)]
    }
    expected = []
    for tag in sorted(series):
        runs = [
            list(run)
            for _, run in groupby(
                brute_force.deduplicate_samples(series[tag]).items(),
                key=lambda sample: sample[1],
            )
        ]
        for run, next_run in pairwise([*runs, [(None, None)]]):
            expected.append(
                (tag, run[0][0], run[-1][0], next_run[0][0], len(run), run[0][1])
            )
    assert (
        collect_sorted_rows(
            sequences.find_value_runs(signal(spark, series)).drop("server_name")
        )
        == expected
    )


def test_aligned_signals_are_forward_filled_independently(spark, any_slices):
    series = dict(
        sorted(make_random_series(10).items(), key=lambda item: -len(item[1]))[:2]
    )
    aligned_df = align_signals(
        signal(spark, series),
        ["server_name"],
        {tag: F.col("tag_name") == tag for tag in series},
    )
    times = sorted({point[0] for points in series.values() for point in points})
    assert collect_sorted_rows(aligned_df, "ts", *series) == [
        (t, *[brute_force.value_at(points, t) for points in series.values()])
        for t in times
    ]


def test_detects_and_fills_all_gaps(spark, any_slices):
    signal_df = signal(
        spark,
        {"A": [(0, 1), (10, 2), (10, 9), (40, 3), (60, BAD_VALUE), (85, 5), (96, 6)]},
    )
    gaps_df = sequences.detect_gaps(signal_df, SERIES_KEY, 10 * MINUTE)
    assert collect_sorted_rows(gaps_df, "gap_start", "gap_end") == [
        (10, 40),
        (40, 60),
        (60, 85),
        (85, 96),
    ]
    filled_df = sequences.fill_gaps(signal_df, SERIES_KEY, ["sample_id"], 10 * MINUTE)
    assert collect_sorted_rows(filled_df.filter("is_filled"), "ts", "value") == [
        (20, 2),
        (30, 2),
        (50, 3),
        (70, None),
        (90, 5),
    ]


def test_counter_deltas_handle_resets_and_skip_bad_samples(spark):
    signal_df = signal(
        spark,
        {
            "A": [
                (0, 100),
                (5, 130),
                (6, BAD_VALUE),
                (9, 4),
                (2 * MINUTES_PER_DAY, 10),
            ],
            "single": [(0, 1)],
        },
    )
    assert collect_sorted_rows(
        sequences.compute_counter_deltas(signal_df),
        F.dayofmonth("sample_day"),
        "increase",
        "n_steps",
        "n_resets",
    ) == [
        (1, 34, 2, 1),
        (3, 6, 1, 0),
    ]
