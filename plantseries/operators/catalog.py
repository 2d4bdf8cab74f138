"""Tag catalog operations: resolving tag names to points, search, attributes and tag sets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.functions import names
from plantseries.functions.text import null_to_empty
from plantseries.operators.groups import with_group_aggregates
from plantseries.operators.joins import join_lookup, bloom_prefilter
from plantseries.operators.signals import find_boundary_samples
from plantseries.schemas import SERIES_KEY

# Historian point types, grouped by value type.
INTEGER_TYPES = ("Int16", "Int32")
FLOAT_TYPES = ("Float16", "Float32", "Float64")
STATE_TYPE = "Digital"
TEXT_TYPES = (STATE_TYPE, "String")
TIME_TYPES = ("Timestamp",)

_SEARCHES_PER_BLOCK = 1024


def with_catalog_points(
    tags: DataFrame, catalog: DataFrame, normalize: Callable[[str], Column] = F.lower
) -> DataFrame:
    """Add the catalog point matching each row's ``server_name`` and ``tag_name``.

    Tag names are compared after applying ``normalize`` (case-insensitively by default). If several points match, the
    one with the lowest ``point_id`` is used. The added columns ``point_id``, ``point_name``, ``point_type`` and
    ``n_matches`` are null for unmatched rows.
    """
    point = F.struct("point_id", F.col("tag_name").alias("point_name"), "point_type")
    points = (
        catalog.groupBy(normalize("tag_name").alias("_folded"), "server_name")
        .agg(
            F.min_by(point, "point_id").alias("point"), F.count("*").alias("n_matches")
        )
        .select("server_name", "_folded", "point.*", "n_matches")
    )
    resolved_tags = tags.withColumn("_folded", normalize("tag_name")).join(
        points, ["server_name", "_folded"], "left"
    )
    return resolved_tags.select(
        *tags.columns, "point_id", "point_name", "point_type", "n_matches"
    )


def with_exists_flag(
    tags: DataFrame, catalog: DataFrame, output_col: str = "tag_exists"
) -> DataFrame:
    """Add a boolean column indicating whether each tag exists in its server's catalog."""
    return with_catalog_points(tags, catalog).select(
        *tags.columns, F.isnotnull("point_id").alias(output_col)
    )


def distinct_tags(channels: DataFrame) -> DataFrame:
    """Return the distinct server and tag pairs in a channel list, replacing null servers with an empty string."""
    return channels.select(
        null_to_empty("server_name").alias("server_name"), "tag_name"
    ).distinct()


def resolve_tags(channels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct channel tags that exist in the catalog, with their matching points."""
    return with_catalog_points(channels.select(*SERIES_KEY).distinct(), catalog).filter(
        "point_id is not null"
    )


def resolve_paths(paths: DataFrame, catalog: DataFrame) -> DataFrame:
    r"""Look up each distinct ``path_text`` of the form ``\\server\tag``, accepting forward slashes or backslashes.

    ``lookup_status`` is ``found``, ``not_found``, or ``malformed`` if the server or the tag is missing. The point
    columns are null unless the status is ``found``.
    """
    server, tag = names.split_qualified_path(
        names.normalize_slashes(null_to_empty("path_text"))
    )
    parsed = (
        paths.select("path_text")
        .distinct()
        .withColumns({"server_name": server, "tag_name": tag})
    )
    resolved = with_catalog_points(
        parsed.filter("tag_name != ''"),
        catalog,
        lambda name: F.lower(names.normalize_slashes(name)),
    )
    malformed = parsed.filter("tag_name = ''").selectExpr(
        "path_text", "'malformed' as lookup_status"
    )
    return resolved.selectExpr(
        "path_text",
        "nvl2(point_id, 'found', 'not_found') as lookup_status",
        "point_id",
        "nvl2(point_id, server_name, null) as server_name",
        "point_name",
        "point_type",
    ).unionByName(malformed, allowMissingColumns=True)


def missing_tags(channels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct channel tags that are missing from their server's catalog."""
    return (
        with_catalog_points(distinct_tags(channels), catalog)
        .filter("point_id is null")
        .select(*SERIES_KEY)
    )


def filter_samples_by_points(samples: DataFrame, points: DataFrame) -> DataFrame:
    """Filter samples to the given catalog points, matching on exact server and tag name."""
    return join_lookup(
        samples, points.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
    )


def get_signal_for_points(
    signal: DataFrame, resolved_tags: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the signal for tags resolved by ``with_catalog_points``, keyed by ``point_id`` and ``extra_keys``.

    A point shared by many channels is read once, and the long server and tag names are dropped.
    """
    return join_lookup(
        signal,
        _get_referenced_series(resolved_tags, extra_keys),
        SERIES_KEY,
        sparse=True,
    ).drop(*SERIES_KEY)


def get_last_point_samples_before(
    signal: DataFrame,
    resolved_tags: DataFrame,
    start: datetime,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return each point's last sample before ``start``, keyed like ``get_signal_for_points``.

    Samples are reduced first, so the full history never enters the join.
    """
    series = _get_referenced_series(resolved_tags, extra_keys)
    return (
        find_boundary_samples(
            bloom_prefilter(signal, series, SERIES_KEY), SERIES_KEY, start
        )
        .join(series, list(SERIES_KEY))
        .drop(*SERIES_KEY)
    )


def with_continuity_flag(signal: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``is_continuous``, which is false for state series because state codes cannot be interpolated."""
    series_types = catalog.groupBy(*SERIES_KEY).agg(
        (F.min_by("point_type", "point_id") == STATE_TYPE).alias("_is_state")
    )
    state_series = series_types.filter("_is_state")
    flagged = join_lookup(signal, state_series, SERIES_KEY, "left", sparse=True)
    return flagged.withColumn("is_continuous", F.isnull("_is_state")).drop("_is_state")


def get_attribute(name: str) -> Column:
    """Return a point attribute by case-insensitive name, using the last entry if there are duplicates."""
    entries = F.filter(
        "point_attributes", lambda entry: F.lower(entry["attr_name"]) == name.lower()
    )
    return F.try_element_at(entries, F.lit(-1))["attr_value"]


def with_tag_attributes(
    resolved_tags: DataFrame, catalog: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add the unit, descriptors, requested attributes as ``attr_<name>``, and attribute count to each tag."""
    normalized_names = F.transform(
        "point_attributes", lambda entry: F.lower(entry["attr_name"])
    )
    metadata = catalog.select(
        "point_id",
        "eng_unit",
        "short_descriptor",
        "ext_descriptor",
        *[get_attribute(name).alias(f"attr_{name}") for name in attributes],
        F.coalesce(
            F.array_size(F.array_distinct(F.array_compact(normalized_names))), F.lit(0)
        ).alias("n_attributes"),
    )
    return (
        resolved_tags.select(*SERIES_KEY, "point_id")
        .join(metadata, "point_id")
        .select(*SERIES_KEY, *metadata.columns)
    )


def search_tags(catalog: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the points that match all criteria of each search. An empty criterion matches every point.

    ``server_name`` must match exactly. The other criteria are case-insensitive: ``name_pattern`` must match
    the full tag name with ``*`` as the only wildcard, ``under_path`` must be a dot-delimited prefix, and
    ``search_text`` must be a substring.

    Searches for an exact name or a path prefix are joined only to points with that name or path. Other searches
    must scan every point on their server, or on all servers. Searches are deduplicated and batched into blocks by
    join key, so the catalog is read once and points are not replicated for each search.
    """
    normalized_searches = searches.select(
        "search_id",
        null_to_empty("server_name").alias("server"),
        F.coalesce(F.nullif(F.lower("name_pattern"), F.lit("")), F.lit("*")).alias(
            "pattern"
        ),
        null_to_empty(
            F.concat(F.nullif(F.lower("under_path"), F.lit("")), F.lit("."))
        ).alias("prefix"),
        null_to_empty(F.lower("search_text")).alias("text"),
    )
    criteria = ["server", "pattern", "prefix", "text"]
    path_prefix = F.greatest("prefix", F.regexp_extract("pattern", r"\A[^*]*\.", 0))
    join_key = (
        F.when(~F.col("pattern").contains("*"), F.concat(F.lit("name "), "pattern"))
        .when(path_prefix != "", F.concat(F.lit("path "), path_prefix))
        .otherwise(F.concat(F.lit("server "), "server"))
    )
    keyed_searches = (
        normalized_searches.select(criteria).distinct().withColumn("handle", join_key)
    )
    search_blocks = (
        with_group_aggregates(
            keyed_searches,
            ["handle"],
            n_blocks=F.ceil(F.count("*") / _SEARCHES_PER_BLOCK),
        )
        .groupBy(
            "handle", F.pmod(F.xxhash64(*criteria), F.col("n_blocks")).alias("block")
        )
        .agg(
            F.collect_list(
                F.struct(*criteria, names.wildcard_to_like("pattern").alias("like"))
            ).alias("searches")
        )
    )

    def matches_search(search: Column) -> Column:
        name = F.col("name")
        matches_server = (search["server"] == "") | (
            search["server"] == F.col("server_name")
        )
        matches_prefix_and_text = name.startswith(search["prefix"]) & name.contains(
            search["text"]
        )
        return matches_server & matches_prefix_and_text & F.like(name, search["like"])

    point_join_keys = F.expr(
        """array_union(
            array('name ' || name, 'server ' || server_name, 'server '),
            transform(regexp_extract_all(name, '[.]', 0),
                      (dot, i) -> 'path ' || substring_index(name, dot, i + 1) || dot))"""
    )
    points = catalog.select("point_id", *SERIES_KEY, F.lower("tag_name").alias("name"))
    candidates = join_lookup(
        points.withColumn("handle", F.explode(point_join_keys)),
        search_blocks,
        ["handle"],
        split_by=["point_id"],
    )
    matches = candidates.select(
        "point_id", *SERIES_KEY, F.inline(F.filter("searches", matches_search))
    )
    return join_lookup(
        matches, normalized_searches, criteria, split_by=["point_id"]
    ).select("search_id", "point_id", *SERIES_KEY)


def tag_paths(search_results: DataFrame) -> DataFrame:
    """Return the qualified path, leaf name and display name of each search result.

    The display name includes the server if the search's results span multiple servers.
    """
    multi_server_flags = search_results.groupBy("search_id").agg(
        F.expr("min(server_name) != max(server_name) as spans_servers")
    )
    path = names.qualified_path(*SERIES_KEY)
    display_name = F.when(
        F.col("spans_servers"), names.server_prefixed(*SERIES_KEY)
    ).otherwise(F.col("tag_name"))
    return join_lookup(
        search_results, multi_server_flags, ["search_id"], split_by=["point_id"]
    ).select(
        "search_id",
        "point_id",
        path.alias("full_path"),
        names.leaf_name(path).alias("leaf_name"),
        display_name.alias("display_name"),
    )


def get_point_labels(catalog: DataFrame) -> DataFrame:
    """Return the display labels for each ``point_id``: its qualified ``full_path`` and its ``eng_unit``."""
    return catalog.select(
        "point_id", names.qualified_path(*SERIES_KEY).alias("full_path"), "eng_unit"
    )


def combine_tag_sets(
    listed: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Union two lists of ``point_id`` and subtract a third, with both multiset and set semantics.

    ``n_entries`` is the multiset count, where each removal deletes one occurrence. ``in_set`` is the set
    membership, where a single removal deletes all occurrences.
    """
    entries = (
        listed.selectExpr("point_id", "'listed' as list")
        .union(added.selectExpr("point_id", "'added'"))
        .union(removed.selectExpr("point_id", "'removed'"))
    )
    counts = [
        F.expr(f"count_if(list = '{name}') as n_{name}")
        for name in ("listed", "added", "removed")
    ]
    return (
        entries.groupBy("point_id")
        .agg(*counts)
        .filter("n_listed + n_added > 0")
        .selectExpr(
            "point_id",
            "n_listed",
            "n_added",
            "greatest(n_listed + n_added - n_removed, 0) as n_entries",
            "n_removed = 0 as in_set",
        )
    )


def _get_referenced_series(
    resolved_tags: DataFrame, extra_keys: Sequence[str]
) -> DataFrame:
    return resolved_tags.select(
        "server_name", F.col("point_name").alias("tag_name"), "point_id", *extra_keys
    ).distinct()
