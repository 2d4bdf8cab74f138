"""Wind turbine analytics: pivoted measurements, availability and power curves."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantseries.functions.times import DAY, HOUR, to_micros, utc_date
from plantseries.operators.catalog import (
    get_last_point_samples_before,
    get_signal_for_points,
    with_catalog_points,
)
from plantseries.operators.channels import first_per_position
from plantseries.operators.grid import TimeGrid
from plantseries.operators.layout import pivot_wide
from plantseries.operators.signals import split_holds_by_bucket, align_signals
from plantseries.operators.summaries import time_weighted_per_channel
from plantseries.storage.scratch import materialize

TURBINE = ("plant_name", "asset_name")

# The measurements in the first tag cells of a wind row, by position.
STATE, POWER = 0, 1
MEASUREMENTS = dict(
    enumerate(
        ("state_avg", "power_avg", "wind_speed_avg", "rotor_speed_avg", "gear_temp_avg")
    )
)

# Turbine state codes. The remaining states (fault and service) count as unavailable.
RUNNING, IDLE, CURTAILED = 1, 2, 3

CURVE_SCHEMA = "plant_name string, asset_name string, n_train bigint, knots array<struct<speed: double, power: double>>"


def turbine_measurements(
    channels: DataFrame, catalog: DataFrame, signal: DataFrame, grid: TimeGrid
) -> DataFrame:
    """Pivot time-weighted averages of the ``MEASUREMENTS`` to one row per turbine and bucket, including empty buckets."""
    turbine_channels = _get_turbine_channels(channels, catalog, *MEASUREMENTS)
    averages = time_weighted_per_channel(signal, turbine_channels, grid).select(
        *TURBINE, "bucket_ts", "cell_pos", "avg_value"
    )
    time_spine = (
        turbine_channels.select(*TURBINE)
        .distinct()
        .withColumn("bucket_ts", F.explode(grid.bucket_starts()))
    )
    long_df = averages.unionByName(time_spine, allowMissingColumns=True)
    return pivot_wide(
        long_df, [*TURBINE, "bucket_ts"], "cell_pos", "avg_value", MEASUREMENTS
    )


def turbine_availability(
    channels: DataFrame,
    catalog: DataFrame,
    signal: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Compute known and running hours, availability and running energy per turbine and day with a known state."""
    turbine_channels = _get_turbine_channels(channels, catalog, STATE, POWER)
    daily_grid = TimeGrid(start, end, DAY)
    channel_keys = [*TURBINE, "cell_pos"]
    in_range_samples = get_signal_for_points(
        signal.filter(daily_grid.contains("ts")), turbine_channels, channel_keys
    )
    samples = in_range_samples.unionByName(
        get_last_point_samples_before(signal, turbine_channels, start, channel_keys)
    )
    aligned = align_signals(
        samples,
        TURBINE,
        {"state": F.col("cell_pos") == STATE, "power": F.col("cell_pos") == POWER},
    )
    micros_per_hour = to_micros(HOUR)
    return (
        split_holds_by_bucket(aligned, TURBINE, daily_grid)
        .filter("state is not null")
        .groupBy(*TURBINE, utc_date("bucket_ts").alias("sample_day"))
        .agg(
            F.expr(f"sum(duration) / {micros_per_hour} as known_hours"),
            F.expr(
                f"sum(if(state = {RUNNING}, duration, 0)) / {micros_per_hour} as running_hours"
            ),
            F.expr(
                f"sum(if(state in ({RUNNING}, {IDLE}, {CURTAILED}), duration, 0)) / sum(duration) as availability"
            ),
            F.expr(
                f"sum(if(state = {RUNNING}, power * duration, null)) / {micros_per_hour} as running_kwh"
            ),
        )
    )


def filter_running_examples(measurements: DataFrame) -> DataFrame:
    """Filter ``turbine_measurements`` to buckets where the turbine ran continuously and its readings are in range."""
    running = measurements.filter(F.abs(F.col("state_avg") - RUNNING) <= 0.001)
    valid_examples = running.filter(
        "wind_speed_avg between 0 and 40 and power_avg between -100 and 10000"
    )
    return valid_examples.select(*TURBINE, "bucket_ts", "wind_speed_avg", "power_avg")


def fit_power_curves(examples: DataFrame, min_examples: int = 24) -> DataFrame:
    """Fit each turbine's power curve by the method of bins: median speed and power per 1 m/s wind speed bin.

    Medians make the curve robust to outliers that were flagged as good quality.
    """
    bins = examples.groupBy(*TURBINE, F.floor("wind_speed_avg")).agg(
        F.count("*").alias("n_examples"),
        F.median("wind_speed_avg").alias("speed"),
        F.median("power_avg").alias("power"),
    )
    curves = bins.groupBy(*TURBINE).agg(
        F.sum("n_examples").alias("n_train"),
        F.sort_array(F.collect_list(F.struct("speed", "power"))).alias("knots"),
    )
    return curves.filter(F.col("n_train") >= min_examples)


def predict_power(examples: DataFrame, curves: DataFrame) -> DataFrame:
    """Add ``expected_power`` by linear interpolation between knots, clamping out-of-range speeds to the endpoints."""
    bracketed = (
        examples.join(curves, list(TURBINE))
        .selectExpr(
            "*", "size(filter(knots, knot -> knot.speed <= wind_speed_avg)) as n_below"
        )
        .selectExpr(
            "*",
            "knots[greatest(n_below - 1, 0)] as below",
            "knots[least(n_below, size(knots) - 1)] as above",
        )
    )
    fraction_sql = (
        "nvl(try_divide(wind_speed_avg - below.speed, above.speed - below.speed), 0)"
    )
    return bracketed.selectExpr(
        *examples.columns,
        "n_train",
        f"below.power + (above.power - below.power) * {fraction_sql} as expected_power",
    )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute mean absolute error and bias per turbine, per plant and fleet-wide; null names mark rollup totals."""
    return predictions.rollup(*TURBINE).agg(
        F.expr("count(*) as n_hours"),
        F.expr("avg(abs(expected_power - power_avg)) as mean_absolute_error"),
        F.expr("avg(expected_power - power_avg) as bias"),
    )


def _get_turbine_channels(
    channels: DataFrame, catalog: DataFrame, *positions: int
) -> DataFrame:
    selected_channels = channels.filter(
        (F.col("profile") == "wind") & F.col("cell_pos").isin(*positions)
    )
    return materialize(
        with_catalog_points(first_per_position(selected_channels), catalog)
    )
