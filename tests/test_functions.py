from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from plantseries.functions import names, times
from plantseries.functions.numbers import finite, to_number
from plantseries.functions.text import clean_cell, clean_tag
from tests.builders import at, make_df


def assert_maps(spark, function, cases: dict, input_type="string"):
    results = (
        make_df(spark, f"x {input_type}", [(value,) for value in cases])
        .select(function(F.col("x")))
        .toArrow()
    )
    assert dict(zip(cases, results[0].to_pylist(), strict=True)) == cases


def test_parses_manually_entered_dates_to_utc(spark):
    valid_cases = {
        "45292.5": at(12 * 60),
        "45292.00000000001": at(0) + times.MICROSECOND,
        "2024": datetime(1905, 7, 16, tzinfo=UTC),
        "2024-01-01": at(0),
        "2024-01-01T00:00:00-06:00": at(6 * 60),
        "2024-01-01 08:00:00+05:45": at(135),
        "1/2/2024": at(24 * 60),
        "01/02/2024T01:00:00Z": at(25 * 60),
        "3/10/2024 02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    }
    invalid_inputs = [
        None,
        "",
        "n/a",
        "2/30/2024",
        "2024-1-1",
        "123456",
        "45292.",
        "2024-01-01Z",
        "2024-01-01 25:00:00",
        "٤٥",
    ]
    assert_maps(spark, times.to_utc, valid_cases | dict.fromkeys(invalid_inputs))


def test_ledger_timestamps_require_exact_format(spark):
    invalid_inputs = [
        "2024-01-01",
        "2024-01-01T00:10:00",
        " 2024-01-01 00:10:00",
        "2024-01-01 00:10:00\n",
        "2024-01-32 00:00:00",
    ]
    assert_maps(
        spark,
        times.parse_ledger_time,
        {"2024-01-01 00:10:00": at(10)} | dict.fromkeys(invalid_inputs),
    )


def test_iso_parsing_applies_offsets_and_truncates_to_microseconds(spark):
    cases = {
        "2024-01-01T00:10:00": at(10),
        "2023-12-31T18:10:00.0000019-06:00": at(10) + times.MICROSECOND,
        "2024-01-01T00:10:00.5Z": at(10) + times.SECOND / 2,
        "2024-01-01 00:10:00": None,
        "pending": None,
    }
    assert_maps(spark, times.parse_iso_time, cases)


@pytest.mark.parametrize("unit", [times.SECOND, 10 * times.MINUTE])
def test_timestamps_round_half_to_even(spark, unit):
    steps = {0.5: 0, 1.5: 2, 2.5: 2, 2.500001: 3, 3.49: 3, 4: 4, -0.5: 0, -1.5: -2}
    cases = {
        times.EPOCH + value * unit: times.EPOCH + rounded * unit
        for value, rounded in steps.items()
    }
    assert_maps(spark, lambda ts: times.round_timestamp(ts, unit), cases, "timestamp")


def test_formatting_and_dates_use_utc_across_dst_transition(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 5, 120, tzinfo=UTC)
    cases = {dst_gap_ts: "03/10/2024 02:30:05.000120", None: None}
    assert_maps(
        spark, lambda ts: times.format_utc(ts, times.SAMPLE_FORMAT), cases, "timestamp"
    )
    before_epoch = times.EPOCH - times.MICROSECOND
    assert_maps(
        spark,
        times.utc_date,
        {ts: ts.date() for ts in (dst_gap_ts, before_epoch)},
        "timestamp",
    )


def test_parses_only_plain_finite_numbers(spark):
    valid_cases = {" 1.5 ": 1.5, "\t-.5\n": -0.5, "40.": 40.0, "+1E3": 1000.0}
    invalid_inputs = [
        None,
        "",
        "Bad",
        "1d",
        "2f",
        "NaN",
        "inf",
        "Infinity",
        "0x1F",
        "1,250",
        "3 kW",
        "٣",
        "1e999",
        ".",
        "\xa01",
    ]
    assert_maps(spark, to_number, valid_cases | dict.fromkeys(invalid_inputs))
    assert_maps(
        spark, finite, {1.0: 1.0, float("nan"): None, float("-inf"): None}, "double"
    )


def test_trims_unicode_whitespace_from_cells(spark):
    assert_maps(
        spark, clean_cell, {"\t a b\xa0\n": "a b", "\u2003": None, "": None, None: None}
    )
    assert_maps(
        spark,
        lambda text: clean_tag(text, text.contains("TRK")),
        {"\\ TRK\\1 ": "TRK1", " INV\\1": "INV\\1"},
    )


def test_paths_use_backslashes(spark):
    assert_maps(
        spark,
        lambda tag: names.qualified_path(F.lit("srv"), tag),
        {"A/B.kW": r"\\srv\A\B.kW"},
    )
    assert_maps(spark, names.leaf_name, {r"\\srv\A\B.kW": "B.kW"})


def test_file_names_are_sanitized_and_unique(spark):
    stems = ["a/b", "a:b", "../up", "_hidden", "Ørv & Co", "語" * 300]
    file_names_df = make_df(spark, "stem string", [(stem,) for stem in stems]).select(
        names.safe_file_name("stem", F.struct("stem"))
    )
    results = file_names_df.toArrow()[0].to_pylist()
    assert len(set(results)) == len(stems)
    assert all(
        "/" not in name and name[0] not in "._" and len(name.encode()) < 200
        for name in results
    )
    assert results[4].startswith("Ørv & Co_")
