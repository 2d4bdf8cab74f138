"""Gap filling, alignment and validation of pre-aggregated series from the web historian."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantseries.functions.names import lookup
from plantseries.functions.text import null_to_empty
from plantseries.functions.times import (
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    round_timestamp,
    add_duration,
)
from plantseries.operators import sequences
from plantseries.operators.chains import find_reachable_nodes
from plantseries.operators.grid import explode_steps
from plantseries.operators.groups import descending, deduplicate_by_key
from plantseries.operators.layout import pivot_wide
from plantseries.operators.renames import exported_statistics
from plantseries.operators.signals import deduplicate_and_sort, with_next
from plantseries.operators.summaries import compute_window_means
from plantseries.profiles import PROFILES, STATISTIC_COLUMNS, per_profile
from plantseries.schemas import CHANNEL_KEY, SERIES_KEY
from plantseries.storage.scratch import materialize

# Maps the web historian's aggregate names to statistic names.
AGGREGATES = {
    "TimeAverage2": "Avg",
    "Minimum2": "Min",
    "Maximum2": "Max",
    "StandardDeviationSample": "StD",
}
PAGE_INTERVAL = 10 * MINUTE
# The aggregate and interval required for tracker page requests.
TRACKER_REQUEST = ("StandardDeviationSample", "1d")

POINT_KEY = ("server_name", "aggregate_name", "tag_name", "ts")
_REQUEST_SERIES_KEY = ("request_id", "server_name", "aggregate_name", "tag_name")
_PAGE_ORDER = ("page_id", "point_no")


def detect_gaps(points: DataFrame, interval: timedelta = PAGE_INTERVAL) -> DataFrame:
    """Find gaps longer than ``interval`` in each series of a request, across all of its pages."""
    return sequences.detect_gaps(
        _fill_null_aggregate_name(points), _REQUEST_SERIES_KEY, interval
    )


def fill_gaps(points: DataFrame, interval: timedelta = PAGE_INTERVAL) -> DataFrame:
    """Deduplicate each series of a request by timestamp and forward-fill its gaps."""
    filled = sequences.fill_gaps(
        _fill_null_aggregate_name(points), _REQUEST_SERIES_KEY, _PAGE_ORDER, interval
    )
    return filled.select(*_REQUEST_SERIES_KEY, "ts", "point_value", "is_filled")


def select_export_points(
    points: DataFrame, statistics: tuple[str, ...], interval: timedelta = PAGE_INTERVAL
) -> DataFrame:
    """Fill gaps and return one point per series, ``statistic`` and whole-second ``bucket_ts``, across all requests.

    Deduplication prefers recorded points over filled ones, then the earliest request and timestamp.
    """
    selected_points = points.filter(
        lookup("aggregate_name", AGGREGATES).isin(*statistics)
    )
    candidates = fill_gaps(selected_points, interval).withColumns(
        {
            "statistic": lookup("aggregate_name", AGGREGATES),
            "bucket_ts": round_timestamp("ts", SECOND),
        }
    )
    key = [*SERIES_KEY, "statistic", "bucket_ts"]
    deduplicated = deduplicate_by_key(
        candidates.drop("aggregate_name"), key, "is_filled", "request_id", "ts"
    )
    return deduplicated.select(*key, "point_value", "is_filled")


def align_points_to_range_grids(
    points: DataFrame, ranges: DataFrame, interval: timedelta
) -> DataFrame:
    """Resample each series to the bucket starts of its ``ranges``, for grids that are not clock-aligned.

    Timestamps are rounded to the second. Within a request, values are forward-filled and flagged ``is_filled``, but
    never past the last point. Deduplication across requests prefers recorded points, then the earliest request.
    """
    rounded = points.select(
        *_REQUEST_SERIES_KEY,
        *_PAGE_ORDER,
        "point_value",
        round_timestamp("ts", SECOND).alias("ts"),
    )
    segments = with_next(
        deduplicate_and_sort(rounded, _REQUEST_SERIES_KEY, _PAGE_ORDER),
        _REQUEST_SERIES_KEY,
    ).join(ranges, list(SERIES_KEY))
    start_ts = F.greatest("ts", "range_start")
    interval_micros = to_micros(interval)
    bounds = {
        "first": F.unix_micros(start_ts)
        + F.pmod(micros_between(start_ts, "range_start"), interval_micros),
        "last": F.expr(
            "least(nvl(unix_micros(next_ts) - 1, unix_micros(ts)), unix_micros(range_end) - 1)"
        ),
    }
    key = [*ranges.columns, "statistic", "bucket_ts"]
    candidates = explode_steps(
        segments.withColumns(bounds), "first", "last", interval_micros, "bucket"
    ).withColumns(
        {
            "statistic": lookup("aggregate_name", AGGREGATES),
            "bucket_ts": F.timestamp_micros("bucket"),
            "is_filled": F.col("bucket") != F.unix_micros("ts"),
        }
    )
    precedence = ("is_filled", "request_id")
    return deduplicate_by_key(
        candidates.select(*key, *precedence, "point_value"), key, *precedence
    ).drop("request_id")


def plan_fetches(
    ranges: DataFrame, points_by_interval: Mapping[timedelta, DataFrame]
) -> DataFrame:
    """Plan the remaining fetches for rows of ``compute_pending_ranges``, given the decoded points of each interval.

    Returns one row per channel, required aggregate and run of consecutive missing buckets. A bucket is missing if no
    point's timestamp, rounded to the second, matches its start. Points with null values count as fetched.
    """
    interval_micros = per_profile(
        PROFILES, lambda profile: to_micros(profile.interval)
    ).cast("long")
    aggregate_name = lookup(
        "statistic", {statistic: name for name, statistic in AGGREGATES.items()}
    )
    required = materialize(
        ranges.filter("server_name is not null")
        .withColumn("statistic", F.explode(per_profile(PROFILES, exported_statistics)))
        .withColumns({"aggregate_name": aggregate_name, "width": interval_micros})
    )
    source_key = [*SERIES_KEY, "aggregate_name", "width"]
    interval_dfs = [
        points.withColumns(
            {
                "width": F.lit(to_micros(interval)).cast("long"),
                "ts": round_timestamp("ts", SECOND),
            }
        )
        for interval, points in points_by_interval.items()
    ]
    fetched = reduce(
        DataFrame.union, [points.select(*source_key, "ts") for points in interval_dfs]
    ).distinct()

    range_key = [*source_key, "range_start", "range_end"]
    source_ranges = required.select(range_key).distinct()
    is_on_grid = F.pmod(micros_between("range_start", "ts"), F.col("width")) == 0
    matched = source_ranges.join(fetched, source_key).filter(
        is_on_grid & F.expr("ts >= range_start and ts < range_end")
    )
    # Each range has at most one row per bucket. Its end is added as a sentinel row to close the last gap.
    expected_ts = add_duration(
        F.lag("ts").over(Window.partitionBy(range_key).orderBy("ts")), F.col("width")
    )
    gaps = (
        matched.unionByName(source_ranges.withColumn("ts", F.col("range_end")))
        .select(
            *range_key,
            F.coalesce(expected_ts, "range_start").alias("fetch_start"),
            F.col("ts").alias("fetch_end"),
        )
        .filter("fetch_start < fetch_end")
    )
    n_buckets = floor_div(
        micros_between("fetch_start", "fetch_end"), F.col("width")
    ).alias("n_buckets")
    fetch_cols = ("aggregate_name", "fetch_start", "fetch_end", "server_name")
    return required.join(gaps, range_key).select(*CHANNEL_KEY, *fetch_cols, n_buckets)


def align_series(points: DataFrame) -> DataFrame:
    """Pivot the four separately fetched statistics into columns, keeping every timestamp present in any of them."""
    columns = {
        name: STATISTIC_COLUMNS[statistic] for name, statistic in AGGREGATES.items()
    }
    deduplicated = _deduplicate_points(
        points.filter(F.col("aggregate_name").isin(*AGGREGATES))
    )
    n_aggregates = F.count("*").cast("int").alias("n_aggregates")
    return pivot_wide(
        deduplicated,
        [*SERIES_KEY, "ts"],
        "aggregate_name",
        "point_value",
        columns,
        n_aggregates,
    )


def get_latest_points(points: DataFrame) -> DataFrame:
    """Return the most recently fetched point for each ``POINT_KEY``."""
    order_by = (
        descending(F.unix_micros("fetched_at")),
        descending("page_id"),
        "point_no",
    )
    return deduplicate_by_key(_fill_null_aggregate_name(points), POINT_KEY, *order_by)


def reconcile_historians(
    points: DataFrame, signal: DataFrame, interval: timedelta = PAGE_INTERVAL
) -> DataFrame:
    """Compare the web historian's averages with averages computed from raw samples, per series."""
    averages = materialize(
        _deduplicate_points(
            points.filter(lookup("aggregate_name", AGGREGATES) == "Avg")
        )
    )
    joined = averages.join(
        compute_window_means(signal, averages, interval), [*SERIES_KEY, "ts"], "left"
    )
    return (
        joined.withColumn(
            "difference", F.abs(F.col("point_value") - F.col("avg_value"))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("count(*) as n_points"),
            F.expr("count(difference) as n_compared"),
            F.expr("avg(nvl2(difference, point_value, null)) as page_avg"),
            F.expr("avg(nvl2(difference, avg_value, null)) as sample_avg"),
            F.expr("max(difference) as max_abs_diff"),
        )
    )


def follow_page_chains(validated_pages: DataFrame) -> DataFrame:
    """Follow each request's continuation tokens through the valid pages from ``validate_pages``.

    The ``outcome`` is ``complete`` if the last page has no continuation, ``loop`` if it points back
    to a page already visited, and ``broken`` if the page it points to, or the first page, is missing.
    """
    pages = materialize(
        validated_pages.select(
            "request_id", "page_id", "sent_token", "continuation", "reason"
        )
    )
    unique_pages = deduplicate_by_key(
        pages.filter("reason is null").drop("reason"),
        ["request_id", "sent_token"],
        "page_id",
    )
    successors = unique_pages.selectExpr(
        "request_id", "sent_token as continuation", "page_id as target"
    )
    edges = materialize(
        unique_pages.join(
            successors, ["request_id", "continuation"], "left"
        ).selectExpr(
            "request_id",
            "page_id as node",
            "target",
            "sent_token is null as is_start",
            "if(continuation is null, 'complete', if(target is null, 'broken', 'loop')) as ending",
        )
    )
    reachable_pages = find_reachable_nodes(edges, ["request_id"]).join(
        edges, ["request_id", "node"]
    )
    return (
        reachable_pages.unionByName(
            pages.select("request_id"), allowMissingColumns=True
        )
        .groupBy("request_id")
        .agg(
            F.expr("nvl(max_by(ending, n_steps), 'broken') as outcome"),
            F.expr("count(node) as n_pages"),
            F.expr("max_by(node, n_steps) as last_page_id"),
        )
    )


def _fill_null_aggregate_name(points: DataFrame) -> DataFrame:
    return points.withColumn("aggregate_name", null_to_empty("aggregate_name"))


def _deduplicate_points(points: DataFrame) -> DataFrame:
    values = points.select(*POINT_KEY, *_PAGE_ORDER, "point_value")
    return deduplicate_by_key(values, POINT_KEY, *_PAGE_ORDER).drop(*_PAGE_ORDER)
