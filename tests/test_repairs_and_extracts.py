"""Check repairs and extracts against manually computed results."""

import pytest
from pyspark.sql import functions as F

from plantseries.functions.times import MINUTE
from plantseries.operators.deliveries import delivery_gaps
from plantseries.operators.grid import TimeGrid
from plantseries.operators.renames import build_tag_map
from plantseries.operators.retrieval import (
    Boundary,
    filtered_interpolation,
    filtered_recorded_values,
)
from plantseries.operators.signals import to_signal
from plantseries.operators.summaries import Weighting, compute_filtered_summaries
from plantseries.plans.extracts import ExtractRequest, write_search_extracts
from plantseries.plans.historians import SampleHistorian
from plantseries.plans.repairs import RepairInputs, RepairJob, read_repaired_values
from plantseries.profiles import SOLAR
from tests.builders import (
    BAD_VALUE,
    at,
    catalog,
    channels,
    make_df,
    ledger,
    read_report,
    receipts,
    collect_sorted_rows,
    samples,
    signal,
    staged_files,
)

READINGS = [(-10, 2), (10, 4), (15, -1), (15, 9), (30, 6), (50, -8)]


def test_repair_of_gaps_and_restatements_is_idempotent_and_picks_up_new_changes(
    spark, tmp_path
):
    tags = ["A", "ghost", "retired"]
    ledger_df = ledger(spark, dict.fromkeys(tags, 60), recorded=100)
    files_df = staged_files(
        spark, (1, 0, 10, tags), (2, 45, 45, tags), (3, 95, 95, ["A"])
    )
    gaps_df = delivery_gaps(
        files_df, receipts(spark, (1, True), (2, True), (3, True)), ledger_df
    )
    tag_map = build_tag_map(make_df(spark, "tag_map", [(1, "solar", "A", "Ay")]))

    def run_repair(readings, minute):
        raw_df = samples(spark, {"a": readings})
        historian = SampleHistorian(to_signal(raw_df), catalog(spark, "a"))
        inputs = RepairInputs(
            historian.locate(channels(spark, tags[:2])),
            gaps_df,
            ledger_df,
            tag_map,
            raw_df,
            historian,
        )
        manifest_df = RepairJob(str(tmp_path), SOLAR, inputs, restates=True).run(
            at(minute)
        )
        repaired_df = read_repaired_values(
            manifest_df, str(tmp_path / "staging")
        ).filter("column_name = 'Ay'")
        return collect_sorted_rows(repaired_df, "bucket_ts", "reason", "export_value")

    readings = [(-999, 1), (15, 3, 200), (30, BAD_VALUE), (60, 5)]
    assert run_repair(readings, 300) == [
        (10, "restated", 2),
        (20, "missing", 3),
        (30, "missing", None),
        (55, "missing", 5),
    ]
    files = {path: path.read_bytes() for path in (tmp_path / "staging").glob("*/*")}
    report = read_report(spark, tmp_path / "unrepaired_holes/solar")["."][1:]
    assert [(row[1], row[-1]) for row in report] == [
        ("ghost", "not_in_catalog"),
        ("retired", "not_listed"),
    ]

    assert run_repair(readings, 400) == []
    assert run_repair([*readings, (25, 7, 450)], 500) == [(20, "restated", 5)]
    assert len(files) == 2 and all(
        path.read_bytes() == content for path, content in files.items()
    )


@pytest.mark.parametrize(
    ("boundary", "before", "after"),
    [
        (Boundary.INSIDE, [], []),
        (Boundary.OUTSIDE, [(-10, 2)], [(50, None)]),
        (Boundary.INTERPOLATED, [(0, 3)], [(40, 6)]),
    ],
)
def test_filter_applies_to_every_boundary_mode(spark, boundary, before, after):
    signal_df = signal(spark, {"A": READINGS}).withColumn("is_continuous", F.lit(True))
    expected = [*before, (10, 4), (15, None), (30, 6), *after]
    for keep_filtered in (True, False):
        actual_df = filtered_recorded_values(
            signal_df,
            at(0),
            at(40),
            F.col("value") > 0,
            boundary,
            keep_filtered=keep_filtered,
            linear="is_continuous",
        )
        assert collect_sorted_rows(actual_df, "ts", "value", "is_filtered") == [
            (t, v, v is None) for t, v in expected if keep_filtered or v
        ]


def test_filtered_samples_are_excluded_from_interpolation_and_summaries(spark):
    signal_df = signal(spark, {"A": READINGS}).withColumn("is_continuous", F.lit(True))
    predicate = F.col("value") > 0
    interpolated_df = filtered_interpolation(
        signal_df, TimeGrid(at(0), at(60), 10 * MINUTE), predicate, "is_continuous"
    )
    assert collect_sorted_rows(interpolated_df, "grid_ts", "value") == [
        (0, 3),
        (10, 4),
        (30, 6),
        (40, 6),
    ]
    hourly_df = compute_filtered_summaries(
        signal_df,
        TimeGrid(at(0), at(60), 60 * MINUTE),
        predicate,
        Weighting.EVENT,
        stamp_end=True,
    )
    assert collect_sorted_rows(
        hourly_df, "bucket_ts", "n_samples", "avg_value", "std_value"
    ) == [(60, 2, 5, 2**0.5)]


def test_writes_labelled_extract_for_each_search_with_matches(spark, tmp_path):
    catalog_df = catalog(spark, "A/1", "Absent", State="Digital").withColumn(
        "eng_unit", F.lit("kW")
    )
    searches_df = make_df(
        spark,
        "tag_searches",
        [
            (n, None, pattern, None, None)
            for n, pattern in enumerate(["a*", "*t*", "x"])
        ],
    )
    grid = TimeGrid(at(0), at(20), 20 * MINUTE)
    request = ExtractRequest(
        grid, Boundary.INTERPOLATED, F.col("value") > 0, statistics=("MINIMUM",)
    )
    signal_df = signal(spark, {"A/1": READINGS, "State": READINGS, "absent": READINGS})
    extracts_df = write_search_extracts(
        signal_df, catalog_df, searches_df, request, str(tmp_path)
    )

    def make_expected_rows(boundary_value):
        return [
            ("MINIMUM", 0, -1),
            ("RECORDED", 0, boundary_value),
            ("RECORDED", 10, 4),
        ]

    expected = {
        (0, r"A\1"): make_expected_rows(3),
        (1, "State"): make_expected_rows(2),
    } | {(n, "Absent"): [("MINIMUM", 0, None)] for n in (0, 1)}
    assert collect_sorted_rows(
        extracts_df,
        "search_id",
        "full_path",
        "eng_unit",
        "value_kind",
        "ts",
        "value_num",
    ) == [
        (search_id, rf"\\srv\{tag}", "kW", *row)
        for (search_id, tag), rows in sorted(expected.items())
        for row in rows
    ]
    assert sorted(path.name for path in tmp_path.glob("*/search_id=*")) == [
        "search_id=0",
        "search_id=1",
    ]
    with pytest.raises(ValueError):
        ExtractRequest(grid, statistics=("TOTAL",))
