"""Cleaning of user-entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def strip(text: Column | str) -> Column:
    """Remove surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def clean_cell(text: Column | str) -> Column:
    """Strip a cell's text, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def clean_tag(text: Column | str, is_tracker: Column) -> Column:
    """Normalize a listed tag for lookup, removing the spurious backslashes found in tracker lists."""
    return clean_cell(F.replace(text, F.when(is_tracker, "\\").otherwise("")))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string, for use in key columns."""
    return F.coalesce(text, F.lit(""))
