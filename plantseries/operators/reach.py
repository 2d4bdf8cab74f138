"""The time bounds that a run has to read, expressed as predicates that can be pushed down to the scan."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from plantseries.functions.times import DAY, from_micros, as_timestamp_column, to_micros
from plantseries.operators.groups import with_row_number
from plantseries.session import limit_generated_methods

MAX_NAMED_TAGS = 2000
MAX_NAME_RANGES = 64
_PLAIN_NAME = re.compile(r"[\w .,/%:-]*", re.ASCII)


class NameRange(NamedTuple):
    """An inclusive range of tag names from ``first`` to ``last``, in byte order."""

    first: str
    last: str


@dataclass(frozen=True)
class ScanScope:
    """Scan bounds: all series are read from ``start`` to ``end``, and ``backfills`` maps earlier starts to their tags.

    Bounds and names are literals, so Parquet skips row groups that contain only old samples of other tags.
    """

    start: datetime
    end: datetime
    backfills: Mapping[datetime, Sequence[str | NameRange]] = field(
        default_factory=dict
    )

    @classmethod
    def of(
        cls,
        ranges: DataFrame,
        tag: str = "tag_name",
        max_named: int = MAX_NAMED_TAGS,
        max_ranges: int = MAX_NAME_RANGES,
    ) -> ScanScope | None:
        """Build a scope covering rows of ``tag``, ``range_start`` and ``range_end``; return ``None`` for empty input.

        The tags that start earliest are listed by name, capped at ``max_named`` and at half of all tags. If more lag,
        as when whole plants are onboarded, the ``max_ranges`` longest runs of consecutive names are first encoded as
        name ranges, regardless of their length. The common start only moves back for tags that exceed both limits.
        Tags whose lags are within a factor of two share a start.
        """
        tag_bounds = ranges.groupBy(F.col(tag).alias("tag_name")).agg(
            F.expr("unix_micros(min(range_start)) as since"),
            F.expr("unix_micros(max(range_end)) as until"),
        )
        ((min_start, median_start, max_start, end, n_tags),) = tag_bounds.selectExpr(
            "min(since)",
            "percentile_approx(since, 0.5)",
            "max(since)",
            "max(until)",
            "count(*)",
        ).collect()
        if not n_tags:
            return None
        if not max_named or max_start - min_start < to_micros(DAY):
            return cls(from_micros(min_start), from_micros(end))

        def take_earliest_tags(df: DataFrame, n_rows: int) -> list[Row]:
            return (
                df.select("since", "tag_name")
                .orderBy("since", "tag_name")
                .take(min(max_named, n_rows // 2) + 1)
            )

        *candidates, (common_start, _) = take_earliest_tags(tag_bounds, n_tags)
        if median_start - common_start >= to_micros(DAY):
            limit_generated_methods(ranges.sparkSession)
            tag_ranges = (
                _find_lagging_tag_ranges(tag_bounds, median_start)
                .orderBy(F.desc("n_tags"), "first")
                .take(max_ranges)
            )
            range_entries = [
                (row.since, NameRange(row.first, row.last)) for row in tag_ranges
            ]
            remaining = tag_bounds.filter(
                ~_build_tag_filter([names for _, names in range_entries])
            )
            *candidates, (common_start, _) = take_earliest_tags(
                remaining, n_tags - sum(row.n_tags for row in tag_ranges)
            )
            candidates = sorted(candidates + range_entries, key=itemgetter(0))

        lagging = [
            (start, names) for start, names in candidates if start < common_start
        ]
        grouped_by_lag = groupby(
            lagging,
            lambda entry: ((common_start - entry[0]) // to_micros(DAY)).bit_length(),
        )
        tiers = [list(entries) for _, entries in grouped_by_lag]
        backfills = {
            from_micros(tier[0][0]): [names for _, names in tier] for tier in tiers
        }
        return cls(from_micros(common_start), from_micros(end), backfills)

    @property
    def earliest(self) -> datetime:
        """The earliest start of any tag."""
        return min(self.backfills, default=self.start)

    def is_backfilled(self) -> Column:
        """Return a predicate for rows whose ``tag_name`` has a backfill start."""
        return _build_tag_filter(list(chain.from_iterable(self.backfills.values())))

    def from_own_start(self, condition: Callable[[datetime], Column]) -> Column:
        """Apply ``condition`` to each tag's start. An earlier start must match every row that a later one does."""
        backfill_filters = [
            _build_tag_filter(tags) & condition(start)
            for start, tags in self.backfills.items()
        ]
        return reduce(or_, backfill_filters, condition(self.start))

    def has_begun(self, ts_col: str = "ts") -> Column:
        """Return a predicate for rows whose timestamp is at or after their tag's start."""
        return self.from_own_start(
            lambda start: F.col(ts_col) >= as_timestamp_column(start)
        )

    def contains(self, ts_col: str = "ts") -> Column:
        """Return a predicate for rows whose timestamp is at or after their tag's start and before ``end``."""
        return self.has_begun(ts_col) & (F.col(ts_col) < as_timestamp_column(self.end))


def _find_lagging_tag_ranges(tag_bounds: DataFrame, median_start: int) -> DataFrame:
    """Find runs of two or more tags, consecutive by name, that lag ``median_start`` by a similar amount."""
    tier = F.expr(
        f"if(since < {median_start}, floor(log2((({median_start} - since) div {to_micros(DAY)}) + 0.5)), null)"
    )
    numbered = with_row_number(
        tag_bounds.withColumn("tier", tier), [], ["tag_name"], "place"
    )
    ranked = with_row_number(
        numbered.filter("tier is not null"), ["tier"], ["place"], "rank"
    )
    tag_ranges = ranked.groupBy("tier", F.col("place") - F.col("rank")).agg(
        F.expr("min(tag_name) as first"),
        F.expr("max(tag_name) as last"),
        F.expr("min(since) as since"),
        F.expr("count(*) as n_tags"),
    )
    return tag_ranges.filter("n_tags > 1")


def _build_tag_filter(tags: Sequence[str | NameRange]) -> Column:
    """Build the ``tag_name`` filter as a single SQL expression to avoid one JVM call per name."""
    literals = [_to_sql_literal(tag) for tag in tags if isinstance(tag, str)]
    bounds = [
        map(_to_sql_literal, names) for names in tags if isinstance(names, NameRange)
    ]
    predicates = [f"tag_name in ({', '.join(literals)})" if literals else "false"]
    return F.expr(
        " or ".join(
            predicates
            + [f"tag_name >= {first} and tag_name <= {last}" for first, last in bounds]
        )
    )


def _to_sql_literal(tag: str) -> str:
    """Return a SQL literal, hex-encoding names with special characters so that parser settings cannot affect them."""
    return (
        f"'{tag}'" if _PLAIN_NAME.fullmatch(tag) else f"string(x'{tag.encode().hex()}')"
    )
