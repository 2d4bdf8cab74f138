"""Data extracts: recorded values and summaries for the points that match saved searches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.operators.catalog import STATE_TYPE, get_point_labels, search_tags
from plantseries.operators.grid import TimeGrid
from plantseries.operators.joins import join_lookup
from plantseries.operators.retrieval import Boundary, filtered_recorded_values
from plantseries.operators.signals import find_boundary_samples
from plantseries.operators.summaries import STATISTICS, Weighting, compute_summaries
from plantseries.schemas import SERIES_KEY
from plantseries.sinks.reports import write_partitioned
from plantseries.storage.scratch import materialize

RECORDED = "RECORDED"
# Maps the historian's summary type names to their statistic columns.
SUMMARY_KINDS = dict(
    zip(("AVERAGE", "MINIMUM", "MAXIMUM", "STD_DEV"), STATISTICS, strict=True)
)

_POINT_KEY = ["point_id"]


@dataclass(frozen=True, eq=False)
class ExtractRequest:
    """Extract options applied to every point.

    Attributes:
        grid: the time range and the summary buckets.
        boundary: which values to add to the recorded values at the range boundaries.
        condition: a predicate on ``value`` for recorded samples. Summaries are not filtered.
        keep_filtered: whether rows that fail the predicate are retained as flagged placeholders.
        statistics: keys of ``SUMMARY_KINDS``; empty to extract recorded values only.
        basis: whether summaries are time-weighted or event-weighted.
    """

    grid: TimeGrid
    boundary: Boundary = Boundary.INSIDE
    condition: Column | None = None
    keep_filtered: bool = False
    statistics: tuple[str, ...] = tuple(SUMMARY_KINDS)
    basis: Weighting = Weighting.TIME

    def __post_init__(self) -> None:
        if len(self.statistics) != len(set(self.statistics) & set(SUMMARY_KINDS)):
            raise ValueError(
                f"Statistics must be distinct and among {', '.join(SUMMARY_KINDS)}."
            )


def extract_points(
    signal: DataFrame, points: DataFrame, request: ExtractRequest
) -> DataFrame:
    """Return ``point_id``, ``value_kind``, ``ts``, ``value_num`` and ``is_filtered`` for the given catalog points.

    Points match series by exact name, and states are never interpolated. Every point gets every summary bucket, with
    a null value where there is no data. Outside the range, the scan emits only each series' boundary samples.
    """
    grid = request.grid
    boundary_samples = find_boundary_samples(signal, SERIES_KEY, grid.start, grid.end)
    samples = signal.filter(grid.contains("ts")).unionByName(
        materialize(boundary_samples), allowMissingColumns=True
    )
    point_lookup = points.select(
        *SERIES_KEY,
        *_POINT_KEY,
        (F.col("point_type") != STATE_TYPE).alias("is_continuous"),
    )
    point_samples = join_lookup(samples, point_lookup, SERIES_KEY).drop(*SERIES_KEY)

    recorded = filtered_recorded_values(
        point_samples,
        grid.start,
        grid.end,
        request.condition,
        request.boundary,
        keep_filtered=request.keep_filtered,
        linear="is_continuous",
        keys=_POINT_KEY,
    ).selectExpr(
        *_POINT_KEY,
        f"'{RECORDED}' as value_kind",
        "ts",
        "value as value_num",
        "is_filtered",
    )
    if not request.statistics:
        return recorded

    all_buckets = points.select(
        *_POINT_KEY, F.explode(grid.bucket_starts()).alias("bucket_ts")
    )
    summaries = compute_summaries(point_samples, grid, request.basis, _POINT_KEY).hint(
        "merge"
    )
    summary_map = F.create_map(
        *[
            part
            for kind in request.statistics
            for part in (F.lit(kind), SUMMARY_KINDS[kind])
        ]
    )
    unpivoted = all_buckets.join(summaries, [*_POINT_KEY, "bucket_ts"], "left").select(
        *_POINT_KEY,
        F.col("bucket_ts").alias("ts"),
        F.explode(summary_map).alias("value_kind", "value_num"),
    )
    return recorded.unionByName(unpivoted.withColumn("is_filtered", F.lit(False)))


def write_search_extracts(
    signal: DataFrame,
    catalog: DataFrame,
    searches: DataFrame,
    request: ExtractRequest,
    folder: str,
) -> DataFrame:
    """Write one Parquet extract per search with at least one match, and return all written rows.

    Rows include their point's ``full_path`` and ``eng_unit``. A point that matches several searches is computed once
    and appears in each of their extracts. Large extracts are split across multiple tasks.
    """
    matches = materialize(
        search_tags(catalog, searches)
        .select("search_id", *_POINT_KEY)
        .join(get_point_labels(catalog), _POINT_KEY)
    )
    points = materialize(
        catalog.join(matches, _POINT_KEY, "left_semi").select(
            *_POINT_KEY, *SERIES_KEY, "point_type"
        )
    )
    labelled = join_lookup(
        materialize(extract_points(signal, points, request)), matches, _POINT_KEY
    )
    columns = [
        "search_id",
        *_POINT_KEY,
        "value_kind",
        "ts",
        "full_path",
        "eng_unit",
        "value_num",
        "is_filtered",
    ]
    return write_partitioned(
        labelled.hint("rebalance", "search_id"), folder, "search_id"
    ).select(columns)
