"""Tests for span operations, checked against Python sets, and for pending watermark updates."""

import random

from pyspark.sql import functions as F

from plantseries.functions.times import MINUTE
from plantseries.operators import ledger as marks
from plantseries.operators.spans import (
    SPAN_SCHEMA,
    spans_contain,
    times_to_spans,
    subtract_spans,
    merge_spans,
)
from tests.builders import at, make_df, ledger, collect_sorted_rows

STEP = 10 * MINUTE


def merge_into_spans(times):
    """Merge a set of (key, minute) pairs into sorted (key, start, end) spans."""

    def find_span_end(key, minute):
        return find_span_end(key, minute + 10) if (key, minute) in times else minute

    return sorted(
        (key, minute, find_span_end(key, minute))
        for key, minute in times
        if (key, minute - 10) not in times
    )


def make_random_spans(spark, seed):
    rng = random.Random(seed)
    starts = [(rng.randrange(30), rng.randrange(-100, 100, 5)) for _ in range(200)]
    spans = [(key, start, start + 10 * rng.randrange(-1, 6)) for key, start in starts]
    spans_df = make_df(
        spark,
        f"key int, {SPAN_SCHEMA}",
        [(key, at(start), at(end)) for key, start, end in spans],
    )
    return spans_df, {
        (key, minute) for key, start, end in spans for minute in range(start, end, 10)
    }


def test_span_union_and_difference_match_python_sets(spark):
    (spans_df, times), (excluded_df, excluded_times) = make_random_spans(
        spark, 1
    ), make_random_spans(spark, 2)
    assert collect_sorted_rows(
        merge_spans(spans_df, ["key"], STEP)
    ) == merge_into_spans(times)
    assert collect_sorted_rows(
        subtract_spans(spans_df, excluded_df, ["key"], STEP)
    ) == merge_into_spans(times - excluded_times)


def test_times_to_spans_covers_exactly_the_input_timestamps(spark):
    _, times = make_random_spans(spark, 3)
    rows = [
        (key, [at(minute) for time_key, minute in times if time_key == key])
        for key in range(31)
    ]
    times_df = make_df(spark, "key int, times array<timestamp>", rows)
    spans_df = times_df.withColumn("spans", times_to_spans(F.col("times"), STEP))
    assert collect_sorted_rows(spans_df, "key", F.inline("spans")) == merge_into_spans(
        times
    )
    probes_df = spans_df.withColumn(
        "ts", F.explode(F.lit([at(minute) for minute in range(-110, 160, 5)]))
    )
    assert collect_sorted_rows(
        probes_df.filter(spans_contain("spans", F.col("ts"), STEP)), "key", "ts"
    ) == sorted(times)


def test_pending_updates_give_same_watermarks_as_full_file_history(spark):
    rng = random.Random(4)
    files = [
        (f"T{rng.randrange(60)}", 100 * rng.randrange(12), rng.random())
        for _ in range(900)
    ]
    staged_df = make_df(
        spark,
        "profile string, plant_name string, tag_name string, window_start timestamp, last_ts timestamp, delay double",
        [
            ("solar", "Sun One", tag, at(start), at(start + 90), delay)
            for tag, start, delay in files
        ],
    )
    early_df, later_df = (
        staged_df.withColumn("has_arrived", F.col("delay") < cutoff)
        for cutoff in (0.75, 0.92)
    )
    initial_ledger_df = ledger(spark, {"T1": 390})
    updated_ledger_df = marks.upsert_ledger(
        initial_ledger_df,
        marks.get_committed_watermarks(
            marks.commit_staged_watermarks(initial_ledger_df, early_df)
        ),
        at(0),
    )
    pending_df = marks.held_offers(updated_ledger_df, early_df).withColumn(
        "has_arrived", F.lit(True)
    )
    incremental_df = pending_df.unionByName(
        later_df.filter("delay >= 0.75").drop("delay")
    )
    assert collect_sorted_rows(
        marks.commit_staged_watermarks(updated_ledger_df, incremental_df)
    ) == collect_sorted_rows(
        marks.commit_staged_watermarks(updated_ledger_df, later_df)
    )
