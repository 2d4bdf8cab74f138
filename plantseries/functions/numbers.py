"""Numeric parsing and validation. Non-finite values become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"


def finite(number: Column) -> Column:
    """Replace infinity and NaN with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(number) < math.inf, number)


def to_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a double, returning null if invalid or non-finite.

    A plain cast would also accept Java-style literals such as ``1d``, ``0x1p3`` and ``NaN``.
    """
    return finite(F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double"))
