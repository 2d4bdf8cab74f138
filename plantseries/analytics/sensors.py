"""Per-sensor profiling: value ranges, activity, flatlines, states and counters."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantseries.functions.times import (
    HOUR,
    SECOND,
    as_timestamp_column,
    to_micros,
    micros_between,
    utc_date,
)
from plantseries.operators.catalog import (
    FLOAT_TYPES,
    STATE_TYPE,
    filter_samples_by_points,
)
from plantseries.operators.joins import LookupJoiner, bloom_prefilter
from plantseries.operators.sequences import compute_counter_deltas, find_value_runs
from plantseries.operators.signals import (
    SLICE,
    deduplicate_and_sort,
    trim_to_range,
    usable_text,
)
from plantseries.schemas import SERIES_KEY
from plantseries.storage.scratch import materialize, materialize_with_metrics

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# A theta sketch keeps the 2^14 smallest hashes regardless of input order, giving a standard error below 1%.
_SKETCH_BITS = 14


def value_quantiles(signal: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute the exact count, min and max per series, plus approximate p05, p50 and p95 from a mergeable sketch."""
    stats = (
        _filter_valid_samples(signal)
        .groupBy("tag_name", "server_name")
        .agg(
            F.count("*").alias("n_samples"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.percentile_approx(
                "value", list(_QUANTILES.values()), round(1 / rank_error)
            ).alias("quantiles"),
        )
    )
    quantile_cols = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)
    ]
    return stats.select(
        *SERIES_KEY, "n_samples", "min_value", "max_value", *quantile_cols
    )


def active_tags(signal: DataFrame, trailing_days: int = 5) -> DataFrame:
    """Estimate the number of distinct tags with a non-null value per server, daily and over a trailing window.

    The samples are scanned once. Trailing counts are computed by merging the daily sketches.
    """
    daily_sketches = (
        signal.filter("value is not null")
        .groupBy(*SERIES_KEY, utc_date("ts").alias("active_day"))
        .count()
        .groupBy("server_name", "active_day")
        .agg(
            F.sum("count").alias("n_rows"),
            F.theta_sketch_agg(F.xxhash64("tag_name"), _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy("server_name", F.date_add("active_day", "age").alias("sample_day"))
        .agg(
            F.expr("max(if(age = 0, n_rows, null)) as n_rows"),
            F.expr(
                "max(if(age = 0, theta_sketch_estimate(sketch), null)) as active_tags"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
                f"active_tags_{trailing_days}d"
            ),
        )
        .filter("n_rows is not null")
    )


def sigma_clipped_limits(
    signal: DataFrame, n_sigma: float = 4.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each series' plausible value range by removing outliers with iterative sigma clipping.

    The retained values always form an interval, so each iteration needs only the previous one's
    statistics. A series converges once its min and max are within ``n_sigma`` standard deviations of the mean.
    """
    values = materialize(
        _filter_valid_samples(signal).select(*SERIES_KEY, SLICE, "value")
    )
    inliers = values.withColumn("n_values", F.lit(None).cast("long"))
    threshold = F.col("std_value") * n_sigma
    has_outliers = (F.col("max_value") - F.col("avg_value") > threshold) | (
        F.col("avg_value") - F.col("min_value") > threshold
    )
    joiner = LookupJoiner(values, SERIES_KEY, split_by=[SLICE])
    results = []
    for iteration in range(max_iterations + 1):
        stats = inliers.groupBy(*SERIES_KEY).agg(
            F.expr("nvl(max(n_values), count(*)) as n_values"),
            F.expr("count(*) as n_kept"),
            F.expr("least(greatest(avg(value), min(value)), max(value)) as avg_value"),
            F.expr(
                "stddev_samp(value) * if(min(value) = max(value), 0, 1) as std_value"
            ),
            F.expr("min(value) as min_value"),
            F.expr("max(value) as max_value"),
        )
        should_continue = F.coalesce(has_outliers, F.lit(False)) & F.lit(
            iteration < max_iterations
        )
        stats, metrics = materialize_with_metrics(
            stats.withColumn("goes_on", should_continue), more=F.max("goes_on")
        )
        results.append(
            stats.filter("not goes_on").withColumn("n_rounds", F.lit(iteration))
        )
        if not metrics["more"]:
            break
        is_inlier = F.expr("value between min_value and max_value") & (
            F.abs(F.expr("value - avg_value")) <= threshold
        )
        values_with_stats = joiner.join(stats.filter("goes_on"))
        inliers = values_with_stats.filter(is_inlier).select(
            *SERIES_KEY, "value", "n_values"
        )
    stat_cols = ("avg_value", "std_value", "min_value", "max_value")
    return reduce(DataFrame.union, results).selectExpr(
        *SERIES_KEY, "n_rounds", "n_kept", "n_values - n_kept as n_removed", *stat_cols
    )


def flatline_runs(
    signal: DataFrame,
    catalog: DataFrame,
    min_samples: int = 6,
    min_duration: timedelta = 12 * HOUR,
) -> DataFrame:
    """Find long runs of a constant valid value on analog sensors. Zero is excluded, as it is normal for idle equipment."""
    analog_series = catalog.filter(F.col("point_type").isin(*FLOAT_TYPES)).select(
        *SERIES_KEY
    )
    is_long = (F.col("n_samples") >= min_samples) & (
        micros_between("ts", "last_ts") >= to_micros(min_duration)
    )
    # Apply the exact join last so that it shuffles a few runs instead of all samples.
    candidate_runs = find_value_runs(
        bloom_prefilter(signal, analog_series, SERIES_KEY),
        wanted=is_long & (F.col("value") != 0),
    )
    runs = candidate_runs.join(analog_series.distinct(), list(SERIES_KEY))
    return runs.selectExpr(
        *SERIES_KEY,
        "ts as run_start",
        "last_ts as run_end",
        "n_samples",
        "value as value_num",
    )


def state_episodes(
    samples: DataFrame, catalog: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the contiguous intervals of each known state per state series, clipped to ``[start, end)``."""
    states = filter_samples_by_points(
        samples, catalog.filter(F.col("point_type") == STATE_TYPE)
    )
    signal = states.select(*SERIES_KEY, "ts", "sample_id", usable_text().alias("value"))
    episodes = find_value_runs(trim_to_range(signal, SERIES_KEY, start, end)).select(
        *SERIES_KEY,
        F.greatest("ts", as_timestamp_column(start)).alias("episode_start"),
        F.least("next_ts", as_timestamp_column(end)).alias("episode_end"),
        F.col("value").alias("state_name"),
    )
    duration = micros_between("episode_start", "episode_end") / to_micros(SECOND)
    valid_episodes = episodes.filter(
        "state_name is not null and episode_start < episode_end"
    )
    return valid_episodes.withColumn("duration_seconds", duration)


def energy_counter_deltas(signal: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute daily production from each cumulative kWh counter."""
    counters = filter_samples_by_points(
        signal, catalog.filter(F.col("eng_unit") == "kWh")
    )
    return compute_counter_deltas(counters).withColumnRenamed("increase", "energy_kwh")


def _filter_valid_samples(signal: DataFrame) -> DataFrame:
    return deduplicate_and_sort(signal).filter("value is not null")
