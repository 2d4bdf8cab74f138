"""Time ranges divided into fixed-width buckets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.functions.times import as_timestamp_column, to_micros
from plantseries.session import repartition_for_parallelism

_STEPS_PER_ARRAY = 1 << 16


@dataclass(frozen=True)
class TimeGrid:
    """Half-open buckets of width ``interval`` that cover ``[start, end)``, aligned to ``start``.

    Each bound is a fixed timestamp, or the name of a timestamp column when each series has its own range.
    """

    start: datetime | str
    end: datetime | str
    interval: timedelta

    def __post_init__(self) -> None:
        if self.interval <= timedelta(0):
            raise ValueError("The interval must be positive.")
        if not self.bound_columns:
            duration_micros = to_micros(self.end) - to_micros(self.start)
            if duration_micros <= 0 or duration_micros % to_micros(self.interval):
                raise ValueError(
                    "The range must hold a whole, positive number of intervals."
                )

    @classmethod
    def single(cls, start: datetime, end: datetime) -> TimeGrid:
        """Create a grid with a single bucket covering the whole range."""
        return cls(start, end, end - start)

    @property
    def bound_columns(self) -> tuple[str, ...]:
        """Names of the columns that hold bounds; they become part of the series key."""
        return tuple(
            bound for bound in (self.start, self.end) if isinstance(bound, str)
        )

    def contains(self, ts_col: str) -> Column:
        """Return whether the timestamp in ``ts_col`` falls within the range."""
        return (F.col(ts_col) >= as_timestamp_column(self.start)) & (
            F.col(ts_col) < as_timestamp_column(self.end)
        )

    def bucket_starts(self) -> Column:
        """Return an array of all bucket start timestamps."""
        first = F.unix_micros(as_timestamp_column(self.start))
        last = F.unix_micros(as_timestamp_column(self.end)) - 1
        return F.transform(
            F.sequence(first, last, F.lit(to_micros(self.interval))),
            lambda t: F.timestamp_micros(t),
        )


def explode_steps(
    df: DataFrame,
    first: str,
    last: str,
    step: int,
    output_col: str,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Explode each row over the inclusive range between the SQL expressions ``first`` and ``last``.

    Rows with an empty range are dropped. The sequence is generated in chunks, so even a gap of centuries never
    produces one huge array. If no grid bounds the range, pass columns that identify the rows as ``split_by`` to
    distribute long gaps across tasks.
    """
    chunk_span = step * _STEPS_PER_ARRAY if step * _STEPS_PER_ARRAY < 1 << 62 else step
    chunk_starts_expr = (
        f"explode(sequence(bigint({first}), bigint({last}), {chunk_span}L)) as _stretch"
    )
    chunks = df.filter(f"{first} <= {last}").selectExpr("*", chunk_starts_expr)
    if split_by:
        chunks = repartition_for_parallelism(chunks, *split_by, "_stretch")
    steps_expr = f"explode(sequence(_stretch, least({last}, _stretch + {chunk_span - 1}L), {step}L)) as {output_col}"
    return chunks.selectExpr("*", steps_expr).drop("_stretch")
