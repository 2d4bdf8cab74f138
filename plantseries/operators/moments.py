"""Weighted statistics that can be merged from signal segments into buckets, then rolled up into larger buckets.

Energy counters reach the billions but change by only a few units, so raw sums of squares would suffer
catastrophic cancellation. Deviations are therefore measured from an *anchor*, one of the values being
summarized. A stored summary has the columns ``weight``, ``mean``, ``low``, ``high``, ``anchor``,
``offset`` (of the mean from the anchor) and ``variance``. Spark prunes the last three, and the window
functions that compute anchors, from any query that does not need a standard deviation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.operators.signals import series_window

COMMON_ANCHOR = "common_anchor"


@dataclass(frozen=True)
class PartialSummary:
    """SQL expressions that summarize a signal segment. By default they read a stored summary.

    A segment with no time coverage has weight 0 and null statistics.
    """

    weight: str = "weight"
    mean: str = "mean"
    low: str = "low"
    high: str = "high"
    anchor: str = "anchor"
    offset: str = "offset"
    variance: str = "variance"

    @classmethod
    def level(cls, value: str, weight: str) -> PartialSummary:
        """Summarize a constant value with a weight, such as its duration."""
        constant = f"if({weight} > 0, {value}, null)"
        zero = f"({constant} - {constant})"
        return cls(
            f"nvl2({constant}, {weight}, 0L)",
            constant,
            constant,
            constant,
            constant,
            zero,
            zero,
        )

    @classmethod
    def ramp(
        cls,
        start_value: str,
        end_value: str,
        weight: str,
        start_frac: str,
        end_frac: str,
    ) -> PartialSummary:
        """Summarize the linear interpolation of two values between the fractions ``start_frac`` and ``end_frac``."""
        baseline = cls.level(start_value, weight)
        delta = f"({end_value} - {baseline.anchor})"
        first = f"{baseline.anchor} + {delta} * {start_frac}"
        # Interpolate backwards from the end value so that the result is exact when end_frac is 1.
        last = f"{end_value} - {delta} * (1 - {end_frac})"
        offset = f"({delta} * ({start_frac} + {end_frac}) / 2)"
        return cls(
            weight=baseline.weight,
            mean=f"({baseline.anchor} + {offset})",
            low=f"least({first}, {last})",
            high=f"greatest({first}, {last})",
            anchor=baseline.anchor,
            offset=offset,
            variance=f"(pow({delta} * ({end_frac} - {start_frac}), 2) / 12)",
        )

    @classmethod
    def stored(cls, prefix: str) -> PartialSummary:
        """Return a summary that reads the columns produced by ``columns(prefix)``."""
        return cls(**{name: prefix + name for name in asdict(cls())})

    def columns(self, prefix: str = "") -> list[str]:
        """Return the select expressions that store this summary as columns."""
        return [
            f"{expression} as {prefix}{name}"
            for name, expression in asdict(self).items()
        ]

    def unless(self, condition: str, other: PartialSummary) -> PartialSummary:
        """Return a summary that evaluates to ``other`` where ``condition`` is true, and to this one otherwise."""
        return PartialSummary(
            **{
                name: f"if({condition}, {getattr(other, name)}, {expression})"
                for name, expression in asdict(self).items()
            }
        )


def merge_summaries(
    *partials: PartialSummary, across_rows: bool = True
) -> list[Column]:
    """Return the stored summary columns that merge ``partials``, relative to the ``common_anchor`` column.

    By default these are aggregates over a group whose rows must share that anchor. With
    ``across_rows=False`` they are row-level expressions.
    """
    sum_fn, min_fn, max_fn = ("sum", "min", "max") if across_rows else ("", "", "")
    weight = f"{sum_fn}({' + '.join(partial.weight for partial in partials)})"

    def weighted_mean(terms: Sequence[str]) -> str:
        weighted = [
            f"nvl({partial.weight} * ({term}), 0)"
            for partial, term in zip(partials, terms, strict=True)
        ]
        return f"try_divide({sum_fn}({' + '.join(weighted)}), {weight})"

    deviations = [
        f"({partial.anchor} - {COMMON_ANCHOR} + {partial.offset})"
        for partial in partials
    ]
    second_moments = [
        f"{d} * {d} + {partial.variance}"
        for partial, d in zip(partials, deviations, strict=True)
    ]
    offset = weighted_mean(deviations)
    low = f"{min_fn}(least({', '.join(partial.low for partial in partials)}, null))"
    high = (
        f"{max_fn}(greatest({', '.join(partial.high for partial in partials)}, null))"
    )
    merged = PartialSummary(
        weight=weight,
        # Clamp to [low, high] so that the mean of a constant signal has no rounding error.
        mean=f"least(greatest({weighted_mean([partial.mean for partial in partials])}, {low}), {high})",
        low=low,
        high=high,
        anchor=f"{max_fn}({COMMON_ANCHOR})",
        offset=offset,
        variance=f"abs({weighted_mean(second_moments)} - pow({offset}, 2))",
    )
    return [F.expr(column) for column in merged.columns()]


def merge(
    summaries: DataFrame, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Merge stored summaries by ``keys``, repartitioning by ``partition_by`` if given and by ``keys`` otherwise."""
    partitioned = summaries.repartition(*(partition_by or keys))
    anchored = partitioned.withColumn(
        COMMON_ANCHOR, F.max("anchor").over(series_window(keys))
    )
    return anchored.groupBy(*keys).agg(*merge_summaries(PartialSummary()))
