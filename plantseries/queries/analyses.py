"""Data quality and plant performance queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantseries.analytics import handover, sensors, solar, wind
from plantseries.functions.times import DAY, HOUR, as_timestamp_column
from plantseries.profiles import SOLAR
from plantseries.queries.period import END, START, reporting_grid
from plantseries.sinks.reports import write_report
from plantseries.sources.folder import DataFolder
from plantseries.storage.scratch import materialize, new_scratch_path
from plantseries.storage.tables import SnapshotTable


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's min, max and approximate percentiles to help detect scaling errors."""
    return sensors.value_quantiles(DataFolder(spark, data_dir).signal)


def approx_active_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active sensors on each server, per day and over the trailing five days."""
    return sensors.active_tags(DataFolder(spark, data_dir).signal)


def clipped_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's value range after removing outliers by sigma clipping."""
    return sensors.sigma_clipped_limits(DataFolder(spark, data_dir).signal)


def flatline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flatlined sensors that repeat the same good-quality value for at least 12 hours."""
    data = DataFolder(spark, data_dir)
    return sensors.flatline_runs(data.signal, data.catalog)


def state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group turbine states and battery alarms into episodes with start and end timestamps."""
    data = DataFolder(spark, data_dir)
    return sensors.state_episodes(data.samples, data.catalog, START, END)


def energy_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily production from the cumulative energy counters."""
    data = DataFolder(spark, data_dir)
    return sensors.energy_counter_deltas(data.signal, data.catalog)


def plant_data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data completeness for each plant."""
    data = DataFolder(spark, data_dir)
    return handover.plant_data_completeness(
        data.channels, data.catalog, data.signal, START, END
    )


def late_sample_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find solar buckets that late-arriving samples changed after delivery."""
    data = DataFolder(spark, data_dir)
    channels = data.channels.filter(F.col("profile") == SOLAR.name)
    return handover.late_sample_restatement(
        channels, data.catalog, data.samples, data.ledger, SOLAR.interval
    )


def plant_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each solar plant's daily metered energy with the total from its inverters."""
    data = DataFolder(spark, data_dir)
    return solar.plant_energy_balance(
        data.channels, data.catalog, data.signal, START, END
    )


def inverter_peer_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size and consistency of each inverter's contribution to its plant's metered power."""
    data = DataFolder(spark, data_dir)
    return solar.inverter_peer_fit(
        data.channels, data.catalog, data.signal, reporting_grid(HOUR)
    )


def stuck_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trackers whose daily movement is far below that of other trackers in the same plant."""
    data = DataFolder(spark, data_dir)
    return solar.stuck_trackers(data.channels, data.catalog, data.signal, START, END)


def tracker_day_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign tracker days to four clusters by movement pattern, and save the centroids."""
    data = DataFolder(spark, data_dir)
    tracker_days = materialize(
        solar.tracker_days(data.channels, data.catalog, data.signal)
    )
    centroids_table = SnapshotTable(
        spark,
        out_dir or new_scratch_path(spark, "tracker-centres"),
        solar.CENTRES_SCHEMA,
    )
    return solar.assign_day_clusters(
        tracker_days, centroids_table.replace(solar.fit_day_clusters(tracker_days))
    )


def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot hourly turbine data to a fixed schema with one column per measurement."""
    data = DataFolder(spark, data_dir)
    return wind.turbine_measurements(
        data.channels, data.catalog, data.signal, reporting_grid(HOUR)
    )


def turbine_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's daily availability and the energy it produced while running."""
    data = DataFolder(spark, data_dir)
    return wind.turbine_availability(
        data.channels, data.catalog, data.signal, START, END
    )


def wind_power_curve_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict power for the last two days using power curves fitted on earlier data.

    Also saves the fitted curves and writes a report of prediction errors on the holdout set.
    """
    folder = out_dir or new_scratch_path(spark, "power-curves")
    examples = materialize(wind.filter_running_examples(pivot_wide(spark, data_dir)))
    is_held_out = F.col("bucket_ts") >= as_timestamp_column(END - 2 * DAY)
    curves_table = SnapshotTable(spark, f"{folder}/curves", wind.CURVE_SCHEMA)
    fitted_curves = curves_table.replace(
        wind.fit_power_curves(examples.filter(~is_held_out))
    )
    predictions = wind.predict_power(examples.filter(is_held_out), fitted_curves)
    write_report(wind.prediction_errors(predictions), f"{folder}/held_out_errors")
    return predictions
