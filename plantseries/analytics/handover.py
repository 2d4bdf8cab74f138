"""Data-quality checks for plant deliveries: completeness, and restatements caused by late-arriving samples."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.functions.times import DAY, floor_timestamp, add_duration, utc_date
from plantseries.operators.catalog import get_signal_for_points, with_catalog_points
from plantseries.operators.grid import TimeGrid
from plantseries.operators.joins import join_lookup
from plantseries.operators.signals import (
    split_holds_by_bucket,
    align_signals,
    to_signal,
    trim_to_range,
)
from plantseries.operators.summaries import time_weighted_per_channel
from plantseries.schemas import LEDGER_KEY, PLANT_KEY, SERIES_KEY
from plantseries.storage.scratch import materialize


def plant_data_completeness(
    channels: DataFrame,
    catalog: DataFrame,
    signal: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Count missing, reporting and uncovered tags and compute mean coverage per plant and day."""
    daily_grid = TimeGrid(start, end, DAY)
    tags = materialize(
        with_catalog_points(
            channels.select(*PLANT_KEY, *SERIES_KEY).distinct(), catalog
        )
    )
    plant_days = (
        tags.groupBy(*PLANT_KEY)
        .agg(
            F.expr("count(*) as n_tags"),
            F.expr("count_if(point_id is null) as n_missing"),
        )
        .withColumn("bucket_ts", F.explode(daily_grid.bucket_starts()))
    )
    daily_coverage = (
        time_weighted_per_channel(signal, tags, daily_grid)
        .groupBy(*PLANT_KEY, "bucket_ts")
        .agg(
            F.expr("count_if(n_samples > 0) as n_reporting"),
            F.expr("count(*) as n_covered"),
            F.expr("sum(coverage) as covered_days"),
        )
    )
    return (
        plant_days.join(daily_coverage, [*PLANT_KEY, "bucket_ts"], "left")
        .fillna(0)
        .withColumn("sample_day", utc_date("bucket_ts"))
        .selectExpr(
            *PLANT_KEY,
            "sample_day",
            "n_tags",
            "n_missing",
            "n_reporting",
            "n_tags - n_covered as n_uncovered",
            "covered_days / n_tags as coverage",
        )
    )


def late_sample_restatement(
    channels: DataFrame,
    catalog: DataFrame,
    samples: DataFrame,
    ledger: DataFrame,
    interval: timedelta,
) -> DataFrame:
    """Return delivered buckets whose signal was changed by late-arriving samples.

    The delivered signal is reconstructed from the samples that had arrived by the ledger's ``run_ts``. A bucket
    is reported if the delivered and current signals differ at any point, even if their means are equal.
    """
    delivered = materialize(
        with_catalog_points(channels.join(ledger, list(LEDGER_KEY)), catalog)
        .filter("point_id is not null and run_ts is not null and last_upload_ts >= cod")
        .withColumn(
            "delivered_until",
            add_duration(floor_timestamp("last_upload_ts", interval, "cod"), interval),
        )
    )
    delivery_cols = ["cod", "delivered_until", "run_ts"]
    keys = ["point_id", *delivery_cols]
    signal = get_signal_for_points(
        to_signal(samples, [*SERIES_KEY, "arrived_at"]), delivered, delivery_cols
    )
    signal = signal.withColumn("was_sent", F.col("arrived_at") <= F.col("run_ts"))
    affected_keys = materialize(
        signal.filter("not was_sent and ts < delivered_until").select(keys).distinct()
    )

    trimmed = trim_to_range(
        join_lookup(signal, affected_keys, keys, "left_semi"),
        [*keys, "was_sent"],
        "cod",
        "delivered_until",
    )
    aligned = align_signals(
        trimmed, keys, {"sent": F.col("was_sent"), "current": F.lit(True)}
    )

    def time_weighted_mean(name: str) -> Column:
        return F.expr(
            f"sum({name} * duration) / sum(nvl2({name}, duration, null)) as {name}_value"
        )

    return (
        split_holds_by_bucket(
            aligned, keys, TimeGrid("cod", "delivered_until", interval)
        )
        .groupBy(*keys, "bucket_ts")
        .agg(
            time_weighted_mean("sent"),
            time_weighted_mean("current"),
            F.expr("bool_and(sent <=> current) as is_unchanged"),
        )
        .filter("not is_unchanged")
        .join(delivered, keys)
        .select("plant_name", "tag_name", "bucket_ts", "sent_value", "current_value")
    )
