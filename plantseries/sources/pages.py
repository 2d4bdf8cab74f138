"""Validate raw web historian responses and decode their data, context and browse payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.functions.numbers import to_number
from plantseries.functions.text import null_to_empty
from plantseries.functions.times import parse_iso_time
from plantseries.operators.groups import descending, deduplicate_by_key
from plantseries.schemas import SERIES_KEY
from plantseries.session import is_small, repartition_for_parallelism

_GOOD_STATUS = "Good"

# Parse one nesting level at a time, leaving the next as a JSON string, so a malformed entry does not affect others.
# Avoid the variant type: it decodes text using the JVM's default charset, which is often ASCII on executors.
_ENVELOPE = "struct<statusCode: string, continuation: string, closingMarker: string>"
_PAYLOADS = {
    "data": ("data", "map<string, string>"),
    "context": ("data", "array<string>"),
    "browse": ("tags", "array<string>"),
}
_POINT = "struct<t: string, v: string>"
_CONTEXT_ITEM = "struct<tagName: string, tagContext: map<string, string>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

POINT_COLUMNS = (
    "page_id",
    "tag_name",
    "point_no",
    "request_id",
    "server_name",
    "aggregate_name",
    "ts",
    "point_value",
)


def validate_pages(pages_df: DataFrame) -> DataFrame:
    """Deduplicate pages and add ``status_code``, ``continuation`` and a rejection ``reason``.

    The reason is null for a valid page, otherwise ``empty``, ``malformed``, ``bad_status`` or ``no_payload``.
    """
    payload_checks = [
        F.when((F.col("endpoint") == name) & _extract_payload(name).isNotNull(), True)
        for name in _PAYLOADS
    ]
    return _parse_and_validate(pages_df, F.coalesce(*payload_checks)).drop("payload")


def validate_points(
    pages_df: DataFrame, rejection_reason: Column | None = None
) -> DataFrame:
    """Extract valid points and rejected records from all data pages in one pass over the response bodies.

    Valid points have a null ``reason``. An invalid page produces one row with its body as ``rejected_text``,
    and a point without a parseable timestamp produces one with the point's JSON. ``rejection_reason`` is an
    optional expression for rejecting otherwise valid pages.
    """
    page_columns = (
        "page_id",
        "request_id",
        "server_name",
        "aggregate_name",
        "fetched_at",
    )
    is_valid = F.isnull("reason")
    points_by_tag = F.explode_outer(F.when(is_valid, F.col("payload"))).alias(
        "tag_name", "points"
    )
    points_df = (
        _validate_endpoint_pages(pages_df, "data")
        .withColumn("reason", F.coalesce("reason", F.lit(rejection_reason)))
        .select(
            *page_columns,
            "reason",
            F.when(~is_valid, F.col("body_text")).alias("rejected_text"),
            "payload",
        )
        .select("*", points_by_tag)
        .select(
            "*",
            F.posexplode_outer(_parse_points(F.col("points"))).alias(
                "point_no", "point"
            ),
        )
        .filter("reason is not null or point_no is not null")
        .withColumn("ts", _evaluate_once(parse_iso_time(F.col("point.t"))))
    )
    return points_df.select(
        *page_columns,
        "tag_name",
        "point_no",
        "ts",
        to_number("point.v").alias("point_value"),
        F.coalesce("reason", F.when(F.isnull("ts"), "unreadable_time")).alias("reason"),
        F.coalesce("rejected_text", F.when(F.isnull("ts"), F.to_json("point"))).alias(
            "rejected_text"
        ),
    )


def request_mismatch_reason(aggregate_name: str, aggregate_interval: str) -> Column:
    """Return the rejection reason for a page requested with a different interval or aggregate."""
    is_interval_mismatch = ~F.col("aggregate_interval").eqNullSafe(aggregate_interval)
    is_aggregate_mismatch = ~F.col("aggregate_name").eqNullSafe(aggregate_name)
    return F.when(is_interval_mismatch, "other_interval").when(
        is_aggregate_mismatch, "other_aggregate"
    )


def decode_pages(pages_df: DataFrame) -> DataFrame:
    """Return one row per valid point in the valid data pages, with a UTC timestamp and a numeric value."""
    return (
        validate_points(pages_df)
        .filter("reason is null")
        .drop("reason", "rejected_text")
    )


def decode_tag_context(pages_df: DataFrame) -> DataFrame:
    """Return one row per property in each tag's latest context item. Older items are not merged in."""
    items_df = (
        _get_valid_pages(pages_df, "context")
        .select(
            "server_name",
            "page_id",
            "fetched_at",
            F.posexplode("payload").alias("item_no", "item"),
        )
        .withColumn("item", _evaluate_once(F.from_json("item", _CONTEXT_ITEM)))
        .selectExpr(
            "* except (item)", "item.tagName as tag_name", "item.tagContext as context"
        )
        .filter("tag_name is not null")
    )
    latest_df = deduplicate_by_key(
        items_df,
        SERIES_KEY,
        *map(descending, (F.unix_micros("fetched_at"), "page_id", "item_no")),
    )
    return latest_df.select(
        *SERIES_KEY,
        F.explode("context").alias("context_key", "context_value"),
        "fetched_at",
    )


def decode_browsed_tags(pages_df: DataFrame) -> DataFrame:
    """Return each tag in the browse responses with its request count and first- and last-seen timestamps."""
    tags_df = (
        _get_valid_pages(pages_df, "browse")
        .withColumn("tag_name", F.explode("payload"))
        .filter("tag_name is not null")
    )
    return tags_df.groupBy(*SERIES_KEY).agg(
        F.count_distinct("request_id").alias("n_requests"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
    )


def _parse_and_validate(pages_df: DataFrame, payload: Column) -> DataFrame:
    deduped_df = (
        repartition_for_parallelism(pages_df, "page_id")
        if is_small(pages_df)
        else pages_df
    ).dropDuplicates(["page_id"])
    parsed = _evaluate_once(
        F.struct(_parse_envelope().alias("envelope"), payload.alias("payload"))
    )
    status = F.col("parsed.envelope.statusCode")
    reason = (
        F.when(~null_to_empty("body_text").rlike(r"\P{IsWhite_Space}"), "empty")
        .when(F.isnull("parsed.envelope"), "malformed")
        .when(~status.eqNullSafe(_GOOD_STATUS), "bad_status")
        .when(F.isnull("parsed.payload"), "no_payload")
    )
    return deduped_df.withColumn("parsed", parsed).select(
        *pages_df.columns,
        "parsed.payload",
        status.alias("status_code"),
        F.nullif(F.col("parsed.envelope.continuation"), F.lit("")).alias(
            "continuation"
        ),
        reason.alias("reason"),
    )


def _validate_endpoint_pages(pages_df: DataFrame, endpoint: str) -> DataFrame:
    return _parse_and_validate(
        pages_df.filter(F.col("endpoint") == endpoint), _extract_payload(endpoint)
    )


def _get_valid_pages(pages_df: DataFrame, endpoint: str) -> DataFrame:
    return _validate_endpoint_pages(pages_df, endpoint).filter("reason is null")


def _parse_envelope() -> Column:
    """Parse the status and continuation token, returning null unless the body is exactly one JSON object.

    Spark's parser ignores trailing content and returns partial results for truncated JSON. To detect both,
    the body is wrapped in an array with a sentinel and is accepted only if the second element is that sentinel.
    """
    sentinel = F.xxhash64("body_text").cast("string")
    wrapped_json = F.concat(
        F.lit("["), "body_text", F.lit(', {"closingMarker": "'), sentinel, F.lit('"}]')
    )
    # The single-element array lets transform bind the parsed value to a lambda variable.
    parsed = F.array(F.from_json(wrapped_json, f"array<{_ENVELOPE}>", _STRICT_JSON))
    return F.transform(
        parsed,
        lambda pair: F.when(
            F.get(pair, 1)["closingMarker"] == sentinel, F.get(pair, 0)
        ),
    )[0]


def _extract_payload(endpoint: str) -> Column:
    """Return the endpoint's payload, or null if it is missing or has the wrong JSON type."""
    field, schema = _PAYLOADS[endpoint]
    return F.from_json("body_text", f"{field} {schema}", _STRICT_JSON)[field]


def _parse_points(json_text: Column) -> Column:
    """Parse a JSON array of points, falling back to per-element parsing only if parsing the whole array fails."""
    fallback = F.transform(
        F.from_json(json_text, "array<string>"),
        lambda entry: F.from_json(entry, _POINT),
    )
    return F.when(
        json_text.startswith("["),
        F.coalesce(F.from_json(json_text, f"array<{_POINT}>"), fallback),
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-element explode so the optimizer does not inline it in every filter."""
    return F.explode(F.array(expr))
