"""URL allowlists and blocklists, matched by hash prefix using only native Spark expressions."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantseries.llm.corpus import null_to_empty
from plantseries.llm.expressions import array_literal, let, url_host, url_path
from plantseries.operators.joins import join_lookup
from plantseries.storage.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``evaluate_urls`` from a short list of (verdict, host, path) tuples."""
    records = [
        dict(zip(("verdict", "host", "path"), rule, strict=True)) for rule in rules
    ]
    rule_array = array_literal(
        records, "struct<verdict: string, host: string, path: string>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``page_id`` and ``url``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and may be any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. Precedence goes to the longest rule, then the longest
    host, then block over allow. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Each URL is expanded into the cross product of its host suffixes and path prefixes. These are joined to the rules
    on the first ``prefix_bytes`` bytes of their SHA-256 digests, and matches are verified against the full digest.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Rows are deduplicated by id
    and URL, treating null ids as equal. A null rule path is treated as empty, and rules without a host or a known
    verdict are ignored. Long URLs are not truncated, other columns are ignored, and empty input gives an empty result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default verdict must be {ALLOW!r} or {BLOCK!r}, not {default!r}."
        )
    is_folder = F.col("path").endswith("/")
    rule_index, rule_metrics = materialize_with_metrics(
        _hash_rules(rules, prefix_bytes),
        most_labels=F.max(_label_count(F.col("host"))),
        folder_lengths=F.collect_set(F.when(is_folder, F.length("path"))),
        other_lengths=F.collect_set(F.when(~is_folder, F.length("path"))),
    )
    url_digests = pages.select(
        "page_id",
        "url",
        F.explode_outer(_expression_digests(**rule_metrics)).alias("digest"),
    )
    candidates = join_lookup(
        url_digests.withColumn("prefix", F.substring("digest", 1, prefix_bytes)),
        rule_index.select("prefix", "rule_digest", "precedence"),
        ["prefix"],
        "left",
        split_by=["page_id", "url"],
        null_safe=True,
    )
    match_precedence = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("precedence")
    )
    best_matches = candidates.groupBy("page_id", "url").agg(
        F.max(match_precedence).alias("winner")
    )
    return best_matches.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
        "url",
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    rule = F.concat("host", "path")
    # "block" sorts after "allow", so it takes precedence when rules are otherwise equal.
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    digest = _digest(F.col("host"), F.col("path"))
    index_columns = {
        "prefix": F.substring(digest, 1, prefix_bytes),
        "rule_digest": digest,
        "precedence": precedence,
    }
    return (
        valid_rules.select(
            "verdict", host.alias("host"), null_to_empty("path").alias("path")
        )
        .distinct()
        .withColumns(index_columns)
    )


def _expression_digests(
    most_labels: int | None, folder_lengths: list[int], other_lengths: list[int]
) -> Column:
    """Hash a URL's (host suffix, path prefix) pairs, limiting fan-out to lengths that could match a rule."""

    def get_host_suffixes(host: Column) -> Column:
        label_counts = F.sequence(
            F.lit(1), F.least(_label_count(host), F.lit(most_labels or 1))
        )
        return F.transform(
            label_counts,
            lambda count: F.call_function("substring_index", host, F.lit("."), -count),
        )

    def get_path_prefixes(path: Column) -> Column:
        folder_ends = F.filter(
            array_literal(folder_lengths, "int"),
            lambda end: F.substring(path, end, 1) == "/",
        )
        other_ends = F.filter(
            array_literal(other_lengths, "int"), lambda end: end <= F.length(path)
        )
        return F.transform(
            F.array_union(folder_ends, other_ends),
            lambda end: F.substring(path, 1, end),
        )

    def hash_pairs(paths: Column) -> Column:
        hosts = let(url_host("url"), get_host_suffixes)
        return F.flatten(
            F.transform(
                hosts, lambda host: F.transform(paths, lambda path: _digest(host, path))
            )
        )

    return let(let(url_path("url"), get_path_prefixes), hash_pairs)


def _digest(host: Column, path: Column) -> Column:
    # "#" is an unambiguous delimiter because it cannot occur in a URL's host or path.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _label_count(host: Column) -> Column:
    return F.size(F.split(host, r"\."))
