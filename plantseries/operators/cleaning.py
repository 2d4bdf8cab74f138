"""Convert raw readings into typed, deduplicated samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantseries.functions.numbers import finite, to_number
from plantseries.functions.times import parse_ledger_time
from plantseries.operators.catalog import (
    FLOAT_TYPES,
    INTEGER_TYPES,
    TEXT_TYPES,
    TIME_TYPES,
)
from plantseries.operators.groups import deduplicate_by_key
from plantseries.operators.joins import join_lookup
from plantseries.schemas import SERIES_KEY


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """Keep the first sample per series and timestamp, with counts of input rows and distinct versions."""
    reading_cols = ("sample_id", "value_num", "value_text", "is_good")
    versions = (
        samples.withColumn("value_num", finite(F.col("value_num")))
        .groupBy(*SERIES_KEY, "ts", *reading_cols)
        .count()
    )
    return (
        versions.groupBy("ts", *SERIES_KEY)
        .agg(
            F.min_by(F.struct(*reading_cols), "sample_id").alias("first"),
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
        )
        .select(*SERIES_KEY, "ts", "first.*", "n_rows", "n_versions")
    )


def apply_quality(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Populate the value column matching the point type for each good-quality sample of a catalog point."""
    points = deduplicate_by_key(
        catalog.select(*SERIES_KEY, "point_id", "point_type"), SERIES_KEY, "point_id"
    )
    readings = join_lookup(samples, points, SERIES_KEY).select(
        "sample_id", "point_type", "is_good", "value_num", "value_text"
    )
    numeric_value = F.col("value_num")
    fits_64_bits = (numeric_value >= -(2.0**63)) & (numeric_value < 2.0**63)
    typed_columns = {
        "int_value": (
            INTEGER_TYPES,
            F.when(fits_64_bits, numeric_value.try_cast("bigint")),
        ),
        "float_value": (FLOAT_TYPES, finite(numeric_value)),
        "text_value": (TEXT_TYPES, F.col("value_text")),
        "time_value": (TIME_TYPES, parse_ledger_time(F.col("value_text"))),
    }
    return readings.distinct().select(
        "sample_id",
        "point_type",
        *[
            F.when(
                F.col("is_good") & F.col("point_type").isin(*point_types), value
            ).alias(name)
            for name, (point_types, value) in typed_columns.items()
        ],
    )


def coerce_text_readings(samples: DataFrame) -> DataFrame:
    """Parse good-quality, text-only readings as numbers. ``parsed_value`` is null if the text is not numeric."""
    text_readings = samples.filter(
        "is_good and value_num is null and value_text is not null"
    )
    deduplicated = text_readings.select(
        "sample_id", *SERIES_KEY, "value_text"
    ).distinct()
    return deduplicated.select(
        "sample_id", *SERIES_KEY, to_number("value_text").alias("parsed_value")
    )
