"""Tests for scan pruning in backfills and lookups, and for splitting large sheets into chunks."""

import random

import pytest
from pyspark.sql import functions as F

from plantseries.operators.reach import NameRange, ScanScope
from plantseries.operators.retrieval import value_as_of
from plantseries.queries.statements import SqlStatements
from plantseries.sources.folder import DataFolder
from plantseries.sources.sample_index import SampleIndex
from plantseries.sources.workbooks import read_sheet_cells, unpack_workbooks
from tests.builders import (
    MINUTES_PER_DAY,
    SERVER,
    at,
    catalog,
    channels,
    make_df,
    ledger,
    make_random_series,
    collect_sorted_rows,
    samples,
    workbook,
)
from tests.comparison import assert_same_rows, count_scanned_rows, run_sql

NEW_TAG = "n'e\\w ${é}"
TAGS = [NEW_TAG, "T1", "T2", "T3"]
MODES = ("at_or_before", "before", "at_or_after", "after", "exact")


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Write ten days of hourly samples, one file per tag and day, using the hour index as the value."""
    path = str(tmp_path_factory.mktemp("history") / "raw")
    raw_df = samples(
        spark, dict.fromkeys(TAGS, [(60 * hour, hour) for hour in range(240)])
    )
    raw_df.coalesce(1).write.option("maxRecordsPerFile", 24).parquet(path)
    return spark.read.parquet(path), path


def make_probes_df(spark, *probes):
    return make_df(
        spark,
        "value_probes",
        [
            (n, SERVER, tag, at(minute), mode)
            for n, (tag, minute, mode) in enumerate(probes)
        ],
    )


def make_ranges_df(spark, start_days, end_day):
    rows = [
        (tag, at(day * MINUTES_PER_DAY), at(end_day * MINUTES_PER_DAY))
        for tag, day in start_days.items()
    ]
    return make_df(
        spark, "tag_name string, range_start timestamp, range_end timestamp", rows
    )


def test_scan_scope_groups_earliest_tags_into_backfill_tiers(spark):
    ranges_df = make_ranges_df(
        spark,
        {"a": 0, "b": 10, "c": 97, "d": 99} | {f"T{n}": 100 for n in range(6)},
        101,
    )
    tiers = {
        at(0): ["a", "b"],
        at(97 * MINUTES_PER_DAY): ["c"],
        at(99 * MINUTES_PER_DAY): ["d"],
    }
    assert ScanScope.of(ranges_df) == ScanScope(
        at(100 * MINUTES_PER_DAY), at(101 * MINUTES_PER_DAY), tiers
    )
    assert ScanScope.of(ranges_df, max_named=2).backfills == tiers | {
        at(0): [NameRange("a", "b")]
    }
    assert ScanScope.of(ranges_df, max_named=2, max_ranges=0) == ScanScope(
        at(97 * MINUTES_PER_DAY), at(101 * MINUTES_PER_DAY), {at(0): ["a", "b"]}
    )
    assert ScanScope.of(ranges_df.limit(0)) is None


def test_backfilling_large_plants_does_not_move_common_scan_start(spark):
    start_day = F.expr(
        "case when id div 10000 = 2 then 0 when id div 10000 = 7 or id = 5 then 90 else 100 end"
    )
    ranges_df = spark.range(100_000).select(
        F.expr("format_string('P%d.%04d', id div 10000, id % 10000) as tag_name"),
        F.timestamp_seconds(at(0).timestamp() + 86400 * start_day).alias("range_start"),
        F.lit(at(101 * MINUTES_PER_DAY)).alias("range_end"),
    )
    tiers = {
        at(0): [NameRange("P2.0000", "P2.9999")],
        at(90 * MINUTES_PER_DAY): ["P0.0005", NameRange("P7.0000", "P7.9999")],
    }
    assert ScanScope.of(ranges_df) == ScanScope(
        at(100 * MINUTES_PER_DAY), at(101 * MINUTES_PER_DAY), tiers
    )


@pytest.mark.parametrize(("max_named", "max_ranges"), [(1, 2), (30, 64)])
def test_scan_scope_covers_all_pending_ranges_regardless_of_limits(
    spark, max_named, max_ranges
):
    rng = random.Random(max_named)
    start_days = {
        f"{rng.choice(TAGS)}{n}": rng.choice([0, 3, 8, 9, 9, 9, 9, 9])
        for n in range(300)
    }
    ranges_df = make_ranges_df(spark, start_days, 10)
    scope = ScanScope.of(ranges_df, max_named=max_named, max_ranges=max_ranges)
    assert ranges_df.filter(scope.contains("range_start")).count() == 300


def test_name_range_predicate_is_pushed_down(history):
    raw_df, path = history
    scope = ScanScope(
        at(9 * MINUTES_PER_DAY),
        at(10 * MINUTES_PER_DAY),
        {at(0): [NameRange("T3", NEW_TAG)], at(7 * MINUTES_PER_DAY): ["T1"]},
    )
    assert (
        count_scanned_rows(raw_df.filter(scope.contains()), path) == 2 * 240 + 72 + 24
    )


def test_indexed_lookups_read_only_required_days_in_one_scan(spark, tmp_path, history):
    (raw_df, path), index = history, SampleIndex(spark, str(tmp_path))
    index.update(raw_df)
    probes_df = make_probes_df(
        spark,
        ("T1", 3 * MINUTES_PER_DAY + 90, "after"),
        ("T2", 900 * MINUTES_PER_DAY, "before"),
        ("T3", 6 * MINUTES_PER_DAY - 1, "after"),
    )
    pruned_df = index.samples_for(raw_df, probes_df)
    assert count_scanned_rows(pruned_df, path) == 4 * 24
    assert collect_sorted_rows(
        value_as_of(pruned_df, probes_df), "probe_id", "value_num"
    ) == [(0, 74), (1, 239), (2, 144)]


def test_stale_and_updated_index_both_match_full_scan(spark, tmp_path):
    early_df = samples(spark, make_random_series(1)).withColumn(
        "arrived_at", F.lit(at(500))
    )
    late_df = samples(
        spark, make_random_series(2, span=(5, 3000)), first_id=-9000
    ).withColumn("arrived_at", F.lit(at(4000)))
    all_samples_df = early_df.union(late_df)
    index = SampleIndex(spark, str(tmp_path))
    rng = random.Random(3)
    probes_df = make_probes_df(
        spark,
        *[
            (f"T{n % 27}", rng.randrange(-50, 200), rng.choice(MODES))
            for n in range(400)
        ],
    )
    expected = value_as_of(all_samples_df, probes_df).toArrow()

    index.update(early_df, slice_rows=8)
    unaffected_day_version = index.table.day_versions["2023-12-31"]
    assert_same_rows(
        value_as_of(index.samples_for(all_samples_df, probes_df), probes_df), expected
    )
    for _ in range(2):
        index.update(all_samples_df, slice_rows=8)
    assert_same_rows(
        value_as_of(index.samples_for(all_samples_df, probes_df), probes_df), expected
    )
    assert (index.table.version, index.table.day_versions["2023-12-31"]) == (
        2,
        unaffected_day_version,
    )


def test_indexed_lookups_match_reference_sql(spark, data_dir, tmp_path):
    data = DataFolder(spark, data_dir)
    index = SampleIndex(spark, str(tmp_path))
    index.update(data.samples, slice_rows=64)
    probes_df = data.table("value_probes")
    actual_df = value_as_of(index.samples_for(data.samples, probes_df), probes_df)
    assert_same_rows(actual_df, run_sql(SqlStatements().sql("value_as_of"), data_dir))


def test_splitting_large_sheet_on_row_boundaries_preserves_cells(spark):
    misleading_xml = '<c t="inlineStr"><is><t><![CDATA[<row></sheetData>]]></t></is></c><!-- <row> -->'
    rows = "".join(
        f'<row><c t="s"><v>{n}</v></c>{misleading_xml}</row><row/>' for n in range(300)
    )
    shared_strings = "".join(f"<si><t>é{n}</t></si>" for n in range(300))
    workbook_df = make_df(
        spark,
        "draft_workbooks",
        [
            (
                1,
                "long.xlsx",
                at(0),
                workbook({"Long": rows, "Empty": ""}, shared_strings),
            )
        ],
    )
    chunked_df = unpack_workbooks(workbook_df, part_chars=500)
    assert max(collect_sorted_rows(chunked_df, F.length("xml"))) < 750
    expected = [
        cell
        for n in range(300)
        for cell in [(2 * n, 0, f"é{n}"), (2 * n, 1, "<row></sheetData>")]
    ]
    for parts_df in (chunked_df, unpack_workbooks(workbook_df)):
        assert (
            collect_sorted_rows(
                read_sheet_cells(parts_df), "row_no", "col_no", "cell_text"
            )
            == expected
        )
