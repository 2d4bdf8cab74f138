"""Brute-force reference implementations of the signal rules, for series with whole-minute timestamps."""

from __future__ import annotations

import math
from statistics import fmean


def deduplicate_samples(points: list[tuple]) -> dict[int, float | None]:
    """Return the first sample per timestamp, sorted by time, with ``None`` for missing or non-finite values."""
    values_by_minute = {}
    for minute, value, *_ in points:
        values_by_minute.setdefault(
            minute, value if value is not None and math.isfinite(value) else None
        )
    return dict(sorted(values_by_minute.items()))


def value_at(
    points: list[tuple], minute: int, linear: bool = False, offset: float = 0.0
) -> float | None:
    """Evaluate the signal at ``minute + offset``, using the segment that covers ``minute``."""
    series = deduplicate_samples(points)
    prev_time = max((time for time in series if time <= minute), default=None)
    next_time = min((time for time in series if time > minute), default=None)
    value = series.get(prev_time)
    next_value = series.get(next_time)
    if not linear or value is None or next_value is None:
        return value
    return value + (next_value - value) * (minute + offset - prev_time) / (
        next_time - prev_time
    )


def statistics(
    points: list[tuple], start: int, end: int, linear: bool = False
) -> tuple:
    """Compute the time-weighted mean, minimum, maximum, standard deviation and coverage in one-minute steps."""
    segments = [
        (value_at(points, minute, linear), value_at(points, minute, linear, 1))
        for minute in range(start, end)
    ]
    covered = [segment for segment in segments if segment[0] is not None]
    if not covered:
        return None, None, None, None, 0.0
    mean = fmean((a + b) / 2 for a, b in covered)
    # Simpson's rule is exact for the square of a linear function.
    variance = fmean(
        ((a - mean) ** 2 + 4 * ((a + b) / 2 - mean) ** 2 + (b - mean) ** 2) / 6
        for a, b in covered
    )
    return (
        mean,
        min(map(min, covered)),
        max(map(max, covered)),
        math.sqrt(variance),
        len(covered) / (end - start),
    )
