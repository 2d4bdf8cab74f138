"""The reporting period used by the built-in queries."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from plantseries.operators.grid import TimeGrid
from plantseries.operators.pending import get_export_cutoff

AS_OF = datetime(2024, 3, 12, 6, tzinfo=UTC)
START = datetime(2024, 3, 4, tzinfo=UTC)
END = get_export_cutoff(AS_OF)


def reporting_grid(interval: timedelta) -> TimeGrid:
    """Return a time grid that splits the reporting period into buckets of length ``interval``."""
    return TimeGrid(START, END, interval)
