import random
import statistics

import pytest
from pyspark.sql import functions as F

from plantseries.analytics import handover, sensors, solar, wind
from plantseries.functions.times import HOUR, MINUTE
from plantseries.operators.grid import TimeGrid
from plantseries.plans import validation
from tests.builders import (
    BAD_VALUE,
    MINUTES_PER_DAY,
    at,
    catalog,
    channels,
    configured,
    make_df,
    ledger,
    read_report,
    collect_sorted_rows,
    samples,
    make_sheet_xml,
    signal,
    workbook,
)
from tests.comparison import approx_rows


def test_missing_tags_are_reported_sorted_per_server(spark, tmp_path):
    other_server_df = channels(spark, ["A"], plant="Two").withColumn(
        "server_name", F.lit("other")
    )
    validation.validate_channels(
        channels(spark, ["z", "a", "Y"]).union(other_server_df),
        catalog(spark, "A"),
        str(tmp_path),
    )
    assert read_report(spark, tmp_path / "missing_tags") == {
        "server_name=other": [["Missing Tags"], ["A"]],
        "server_name=srv": [["Missing Tags"], ["Y"], ["z"]],
    }
    assert read_report(spark, tmp_path / "counts")["."][1:] == [
        ["other", "0", "1"],
        ["srv", "1", "2"],
    ]


def test_wind_workbook_rows_are_validated_against_their_own_server(spark, tmp_path):
    sheet = [
        ["PI Server Name", "Plant Active Power", "Wind Turbine Operating State"],
        [None, "not checked", "A"],
        [" srv ", None, " "],
        [None, None, "a\t", "ghost"],
        [None, None, "a"],
    ]
    drafts = [
        (1, "wind.xlsx", at(0), workbook({"Channel_Tags": make_sheet_xml(sheet)})),
        (2, "empty.xlsx", at(0), b""),
    ]
    result_df = validation.validate_wind_workbooks(
        make_df(spark, "draft_workbooks", drafts), catalog(spark, "A"), str(tmp_path)
    )
    assert collect_sorted_rows(result_df) == [
        (1, "", "A", False, 1),
        (1, "srv", "a", True, 3),
        (1, "srv", "ghost", False, 3),
    ]
    assert read_report(spark, tmp_path / "missing_tags") == {
        "workbook_id=1": [["Missing Tags"], ["A"], ["ghost"]]
    }
    rejected_df = spark.read.parquet(
        str(tmp_path / "workbooks/000001/verdict=rejected")
    )
    assert collect_sorted_rows(rejected_df, "file_name", "reason") == [
        ("empty.xlsx", "empty")
    ]


def test_high_cardinality_active_tag_estimates_are_accurate_and_ignore_order_and_duplicates(
    spark,
):
    def collect_estimates(df):
        return collect_sorted_rows(
            sensors.active_tags(df, trailing_days=2),
            "sample_day",
            "active_tags",
            "active_tags_2d",
        )

    signal_df = spark.range(180_000).selectExpr(
        "'srv' as server_name",
        "string(id % 90000) as tag_name",
        "timestamp_seconds(id div 60000 * 86400) as ts",
        "1d as value",
    )
    baseline = collect_estimates(signal_df)
    assert [n for _, *counts in baseline for n in counts] == pytest.approx(
        [6e4, 6e4, 6e4, 9e4, 6e4, 9e4], rel=0.05
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        assert (
            collect_estimates(signal_df.union(signal_df).orderBy(F.desc("tag_name")))
            == baseline
        )


def clip(values: list[float]) -> tuple[int, list[float]]:
    for n_passes in range(10):
        threshold = (
            4 * statistics.stdev(values) if len(set(values)) > 1 else float("inf")
        )
        mean = statistics.fmean(values)
        inliers = [value for value in values if abs(value - mean) <= threshold]
        if inliers == values:
            return n_passes, values
        values = inliers
    return 10, values


def test_sigma_clipping_matches_brute_force(spark):
    rng = random.Random(1)
    noise = [rng.gauss(0, 1) for _ in range(300)]
    series = {
        "both_sides": [*noise, 40, -45, 9000],
        "calm": noise,
        "constant": [0.1] * 30,
        "endless": [*noise, *(30.0**power for power in range(1, 14))],
        "one_spike": [5.0] * 40 + [99],
        "single": [1.0],
    }
    expected = []
    for tag, values in series.items():
        n_passes, inliers = clip(values)
        stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
        expected.append(
            (
                tag,
                n_passes,
                len(inliers),
                len(values) - len(inliers),
                statistics.fmean(inliers),
                stddev,
                min(inliers),
                max(inliers),
            )
        )
    signal_df = signal(
        spark,
        {
            tag: [*enumerate(values), (0, 1e6), (-1, BAD_VALUE)]
            for tag, values in series.items()
        },
    )
    assert collect_sorted_rows(
        sensors.sigma_clipped_limits(signal_df).drop("server_name")
    ) == approx_rows(expected)


def test_flatlines_require_long_contiguous_runs(spark):
    def make_constant_series(value, step=180):
        return [(n * step, value) for n in range(6)]

    series = {
        "frozen": make_constant_series(5),
        "idle": make_constant_series(0),
        "brief": make_constant_series(5, 10),
        "broken": [*make_constant_series(5), (200, BAD_VALUE)],
        "state": make_constant_series(1),
    }
    flatlines_df = sensors.flatline_runs(
        signal(spark, series),
        catalog(spark, "frozen", "idle", "brief", "broken", state="Digital"),
    )
    assert collect_sorted_rows(flatlines_df.drop("server_name")) == [
        ("frozen", 0, 900, 6, 5)
    ]


def test_episodes_split_on_bad_values_but_not_on_repeated_states(spark):
    samples_df = samples(
        spark,
        {
            "S": [
                (-9, "Off"),
                (-5, "Run"),
                (5, "Run"),
                (10, BAD_VALUE),
                (12, "Run"),
                (20, "run"),
                (30, "Off"),
            ]
        },
    )
    episodes_df = sensors.state_episodes(
        samples_df, catalog(spark, S="Digital"), at(0), at(30)
    )
    assert collect_sorted_rows(
        episodes_df, "episode_start", "episode_end", "state_name"
    ) == [
        (0, 10, "Run"),
        (12, 20, "Run"),
        (20, 30, "run"),
    ]


def test_missing_tags_reduce_completeness(spark):
    signal_df = signal(
        spark, {"carried": [(-5, 1)], "half": [(MINUTES_PER_DAY / 2, 1)]}
    )
    channels_df = channels(spark, ["carried", "half", "quiet", "ghost"])
    scores_df = handover.plant_data_completeness(
        channels_df,
        catalog(spark, "carried", "half", "quiet"),
        signal_df,
        at(0),
        at(MINUTES_PER_DAY),
    )
    assert collect_sorted_rows(
        scores_df, "n_tags", "n_missing", "n_reporting", "n_uncovered", "coverage"
    ) == [(4, 1, 1, 2, 0.375)]


def test_buckets_are_restated_only_where_late_samples_change_signal(spark):
    late_arrival = 999
    series = {
        "A": [
            (-50, 9, late_arrival),
            (-50, 4),
            (10, 4),
            (12, 4, late_arrival),
            (20, 2, late_arrival),
            (25, 6, late_arrival),
            (30, 4),
            (45, BAD_VALUE, late_arrival),
            (55, 1, late_arrival),
        ]
    }
    ledger_df = ledger(spark, {"A": 40}, recorded=100)
    restated_df = handover.late_sample_restatement(
        channels(spark, ["A"]),
        catalog(spark, "A"),
        samples(spark, series),
        ledger_df,
        10 * MINUTE,
    )
    assert collect_sorted_rows(
        restated_df, "bucket_ts", "sent_value", "current_value"
    ) == [(0, 4, 9), (20, 4, 4), (40, 4, 4)]


def test_inverter_energy_balance_and_regression_against_meter(spark):
    meter = [(hour * 60, 10.0 * hour) for hour in range(24)]
    signal_df = signal(
        spark,
        {"M": meter, "half": [(t, 1 + kw / 2) for t, kw in meter], "flat": [(0, 3)]},
    )
    inputs = (
        channels(spark, ["M", "half", "flat", "quiet"], positions=[0, 3, 3, 3]),
        catalog(spark, "M", "half", "flat", "quiet"),
        signal_df,
    )
    balance_df = solar.plant_energy_balance(*inputs, at(0), at(MINUTES_PER_DAY))
    assert collect_sorted_rows(
        balance_df, "meter_kwh", "inverter_kwh", "n_inverters"
    ) == approx_rows([(2760, 1380 + 24 + 72, 2)])
    fits_df = solar.inverter_peer_fit(
        *inputs, TimeGrid(at(0), at(MINUTES_PER_DAY), HOUR)
    )
    assert collect_sorted_rows(fits_df.drop("plant_name")) == approx_rows(
        [("flat", 22, 0, 3, None), ("half", 22, 0.5, 1, 1)]
    )


def test_trackers_with_stddev_below_half_the_median_are_flagged_stuck(spark, any_size):
    amplitudes = {"a": 0, "b": 10, "c": 30, "d": 40}
    signal_df = signal(
        spark,
        {
            tag: [(0, -angle), (MINUTES_PER_DAY / 2, angle)]
            for tag, angle in amplitudes.items()
        },
    )
    result_df = solar.stuck_trackers(
        channels(spark, list(amplitudes), "tracker"),
        catalog(spark, *amplitudes),
        signal_df,
        at(0),
        at(MINUTES_PER_DAY),
    )
    assert collect_sorted_rows(
        result_df, "position_std", "plant_median_std", "is_stuck"
    ) == [
        (0, 20, True),
        (10, 20, False),
        (30, 20, False),
        (40, 20, False),
    ]


def test_clustering_separates_day_types_regardless_of_partitioning(spark):
    day_types = [(0, 0, 0), (40, 42, 1), (-10, 30, 15), (-55, 55, 35)]
    rows = [
        (kind, *(value + n / 10 for value in features))
        for kind, features in enumerate(day_types)
        for n in range(9)
    ]
    days_df = make_df(
        spark, "kind int, min_angle double, max_angle double, std_angle double", rows
    )
    centroids_df = solar.fit_day_clusters(days_df)
    assert (
        collect_sorted_rows(
            solar.assign_day_clusters(days_df, centroids_df).filter(
                "kind != cluster_no"
            )
        )
        == []
    )
    assert collect_sorted_rows(
        solar.fit_day_clusters(days_df.repartition(5))
    ) == collect_sorted_rows(centroids_df)
    for small_df in (days_df.limit(1), days_df.limit(0)):
        assert set(
            collect_sorted_rows(
                solar.assign_day_clusters(small_df, solar.fit_day_clusters(small_df)),
                "cluster_no",
            )
        ) <= {0}


def test_energy_includes_only_running_time_with_valid_power(spark):
    signal_df = signal(
        spark,
        {
            "S": [(60, 1), (240, 3), (300, 4), (360, BAD_VALUE)],
            "P": [(-9, 100), (120, BAD_VALUE), (180, -10)],
        },
    )
    channels_df = channels(spark, ["S", "P"], "wind", asset="T1")
    daily_df = wind.turbine_availability(
        channels_df, catalog(spark, "S", "P"), signal_df, at(0), at(2 * MINUTES_PER_DAY)
    )
    assert collect_sorted_rows(
        daily_df, "known_hours", "running_hours", "availability", "running_kwh"
    ) == [(5, 3, 0.8, 90)]


def test_power_curves_interpolate_and_ignore_outliers(spark):
    def make_hourly_df(turbine, points):
        schema = "plant_name string, asset_name string, wind_speed_avg double, power_avg double"
        return make_df(spark, schema, [("Gale", turbine, *point) for point in points])

    train_df = make_hourly_df(
        "T1", [(4.5, 100), (8.5, 900)] * 12 + [(4.5, 9999)]
    ).union(make_hourly_df("too_new", [(5, 5)]))
    test_df = make_hourly_df("T1", [(speed, None) for speed in (1, 5.5, 30)]).union(
        make_hourly_df("too_new", [(5, None)])
    )
    assert collect_sorted_rows(
        wind.predict_power(test_df, wind.fit_power_curves(train_df)), "expected_power"
    ) == [100, 300, 900]


def test_turbine_measurements_are_pivoted_with_one_row_per_hour(spark):
    signal_df = signal(
        spark, {"ST": [(60, 1)], "SPEED": [(60, 4), (90, 8), (120, BAD_VALUE)]}
    )
    channels_df = channels(spark, ["ST", "SPEED"], "wind", asset="T1", positions=[0, 2])
    wide_df = wind.turbine_measurements(
        channels_df,
        catalog(spark, "ST", "SPEED"),
        signal_df,
        TimeGrid(at(0), at(180), HOUR),
    )
    assert collect_sorted_rows(
        wide_df, "bucket_ts", "state_avg", "power_avg", "wind_speed_avg"
    ) == [
        (0, None, None, None),
        (60, 1, None, 6),
        (120, 1, None, None),
    ]
