"""Solar plant analytics: meter-to-inverter reconciliation and tracker peer comparison."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantseries.functions.times import DAY, HOUR, to_micros, utc_date
from plantseries.operators.catalog import get_signal_for_points, with_catalog_points
from plantseries.operators.grid import TimeGrid
from plantseries.operators.groups import with_row_number, with_group_aggregates
from plantseries.operators.summaries import event_weighted, time_weighted_per_channel
from plantseries.storage.scratch import materialize, materialize_with_metrics

# Positions of the two power tags among a solar row's tag cells.
METER_POWER = 0
INVERTER_POWER = 3

ANGLE_FEATURES = ("min_angle", "max_angle", "std_angle")
CENTRES_SCHEMA = "cluster_no int, min_angle double, max_angle double, std_angle double"
_FEATURE_ROWS_PER_TASK = 500_000


def plant_energy_balance(
    channels: DataFrame,
    catalog: DataFrame,
    signal: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Compare metered energy with total inverter energy per plant and day."""
    power_channels = materialize(
        with_catalog_points(_filter_power_channels(channels), catalog)
    )
    energy = time_weighted_per_channel(
        signal, power_channels, TimeGrid(start, end, DAY)
    ).selectExpr(
        "*",
        f"avg_value * weight / {to_micros(HOUR)} as kwh",
        f"cell_pos = {METER_POWER} as is_meter",
    )
    totals = energy.groupBy(
        "plant_name", utc_date("bucket_ts").alias("sample_day")
    ).agg(
        F.expr("sum(if(is_meter, kwh, null)) as meter_kwh"),
        F.expr("sum(if(is_meter, null, kwh)) as inverter_kwh"),
        F.expr("count_if(not is_meter) as n_inverters"),
    )
    return totals.selectExpr(
        "*", "if(inverter_kwh > 0, meter_kwh / inverter_kwh, null) as meter_ratio"
    )


def inverter_peer_fit(
    channels: DataFrame,
    catalog: DataFrame,
    signal: DataFrame,
    hourly_grid: TimeGrid,
    min_meter_kw: float = 10.05,
    min_hours: int = 12,
) -> DataFrame:
    """Fit a least-squares regression of each inverter's power on its plant's meter power over production hours."""
    first_meter_order = F.min(
        F.when(F.col("cell_pos") == METER_POWER, F.col("tag_order"))
    )
    power_channels = with_group_aggregates(
        _filter_power_channels(channels), ["plant_name"], meter_order=first_meter_order
    )
    selected_channels = materialize(
        with_catalog_points(
            power_channels.where(
                f"cell_pos = {INVERTER_POWER} or tag_order = meter_order"
            ),
            catalog,
        )
    )
    hourly = materialize(
        time_weighted_per_channel(signal, selected_channels, hourly_grid).select(
            "plant_name", "tag_name", "cell_pos", "bucket_ts", "avg_value"
        )
    )
    meters = hourly.where(
        (F.col("cell_pos") == METER_POWER) & (F.col("avg_value") > min_meter_kw)
    )
    examples = (
        hourly.where(F.col("cell_pos") == INVERTER_POWER)
        .withColumnRenamed("avg_value", "y")
        .join(
            meters.selectExpr("plant_name", "bucket_ts", "avg_value as x"),
            ["plant_name", "bucket_ts"],
        )
    )
    fits = examples.groupBy("plant_name", "tag_name").agg(
        F.expr("count(*) as n_hours"),
        F.expr("regr_slope(y, x) as slope"),
        F.expr("regr_intercept(y, x) as intercept"),
        F.expr("if(max(y) - min(y) < 0.001, null, regr_r2(y, x)) as r_squared"),
        F.expr("max(x) - min(x) as meter_span"),
    )
    return fits.where((F.col("n_hours") >= min_hours) & (F.col("meter_span") > 1)).drop(
        "meter_span"
    )


def stuck_trackers(
    channels: DataFrame,
    catalog: DataFrame,
    signal: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Compute each tracker's daily position standard deviation and flag values below half the plant median."""
    group_keys = ["plant_name", "sample_day"]
    daily_stats = time_weighted_per_channel(
        signal, _get_tracker_channels(channels, catalog), TimeGrid(start, end, DAY)
    )
    position_stats = daily_stats.withColumns(
        {"sample_day": utc_date("bucket_ts"), "position_std": F.col("std_value")}
    )
    movement = materialize(
        position_stats.select("plant_name", "tag_name", "sample_day", "position_std")
    )
    # Compute the median from ranks, because the median aggregate would buffer a whole plant's rows in memory.
    ranked = with_row_number(movement, group_keys, ["position_std"], "place")
    with_counts = with_group_aggregates(ranked, group_keys, size=F.count("*"))
    median = F.expr("avg(if(2 * place between size and size + 2, position_std, null))")
    with_median = with_group_aggregates(
        with_counts, group_keys, plant_median_std=median
    )
    return with_median.selectExpr(
        *movement.columns,
        "plant_median_std",
        "position_std < plant_median_std / 2 as is_stuck",
    )


def tracker_days(
    channels: DataFrame, catalog: DataFrame, signal: DataFrame, min_samples: int = 4
) -> DataFrame:
    """Compute the ``ANGLE_FEATURES`` per tracker and day, ignoring angles outside [-90, 90]."""
    trackers = _get_tracker_channels(channels, catalog)
    angles = get_signal_for_points(signal, trackers).withColumn(
        "value", F.expr("if(value between -90 and 90, value, null)")
    )
    return (
        event_weighted(angles, DAY, ["point_id"])
        .where(F.col("n_samples") >= min_samples)
        .join(trackers, "point_id")
        .withColumnsRenamed(
            dict(
                zip(
                    ("min_value", "max_value", "std_value"), ANGLE_FEATURES, strict=True
                )
            )
        )
        .select(
            "plant_name",
            "tag_name",
            utc_date("bucket_ts").alias("sample_day"),
            *ANGLE_FEATURES,
        )
    )


def fit_day_clusters(daily_features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Fit k-means to daily tracker features and return up to ``k`` centroids, numbered by increasing movement."""
    rounded = daily_features.groupBy(
        *[F.round(name, 6).alias(name) for name in ANGLE_FEATURES]
    ).count()
    distinct_features, metrics = materialize_with_metrics(rounded, n_rows=F.count("*"))
    if metrics["n_rows"] <= k:
        centroids = [
            tuple(row) for row in distinct_features.select(*ANGLE_FEATURES).collect()
        ]
    else:
        # Initialization depends on partitioning and row order. Derive both from the data for a reproducible fit.
        n_partitions = 1 + metrics["n_rows"] // _FEATURE_ROWS_PER_TASK
        partitioned = distinct_features.repartition(
            n_partitions, *ANGLE_FEATURES
        ).sortWithinPartitions(*ANGLE_FEATURES)
        vectors = partitioned.select(
            array_to_vector(F.array(*ANGLE_FEATURES)).alias("features"), "count"
        )
        model = KMeans(k=k, seed=seed, weightCol="count", maxIter=100, tol=0.01).fit(
            vectors
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    sorted_centroids = pd.DataFrame(centroids, columns=ANGLE_FEATURES).sort_values(
        list(reversed(ANGLE_FEATURES))
    )
    numbered_centroids = sorted_centroids.reset_index(drop=True).reset_index(
        names="cluster_no"
    )
    return daily_features.sparkSession.createDataFrame(
        pa.Table.from_pandas(numbered_centroids), CENTRES_SCHEMA
    )


def assign_day_clusters(daily_features: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the nearest centroid's ``cluster_no``. Collects the small ``fit_day_clusters`` result to the driver."""
    candidates = [
        F.struct(
            sum((F.col(name) - centroid[name]) ** 2 for name in ANGLE_FEATURES).alias(
                "distance"
            ),
            F.lit(centroid.cluster_no).alias("cluster_no"),
        )
        for centroid in centroids.collect()
    ]
    return daily_features.withColumn(
        "cluster_no",
        F.array_min(F.array(*candidates))["cluster_no"] if candidates else F.lit(0),
    )


def _filter_power_channels(channels: DataFrame) -> DataFrame:
    return channels.where(
        (F.col("profile") == "solar")
        & F.col("cell_pos").isin(METER_POWER, INVERTER_POWER)
    )


def _get_tracker_channels(channels: DataFrame, catalog: DataFrame) -> DataFrame:
    return materialize(
        with_catalog_points(channels.where(F.col("profile") == "tracker"), catalog)
    )
