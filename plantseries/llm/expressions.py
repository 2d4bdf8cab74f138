"""Column expressions shared by several operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantseries.llm.corpus import null_to_empty

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Catalyst would otherwise inline the expression at every reference, even inside a loop.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array from a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def array_sum(values: Column, zero: float = 0) -> Column:
    """Sum an array whose elements have the same type as ``zero``."""
    return F.aggregate(values, F.lit(zero), lambda acc, x: acc + x)


def in_blocks(values: Column | str, size: int | None = None) -> Column:
    """Split a non-empty array into blocks of ``size`` elements, defaulting to the square root of its length."""
    block_size = F.lit(size) if size else F.ceil(F.sqrt(F.size(values))).cast("int")
    return F.transform(
        F.sequence(F.lit(1), F.size(values), block_size),
        lambda start: F.slice(values, start, block_size),
    )


def array_cumsum(values: Column) -> Column:
    """Return the cumulative sum of a non-empty integer array.

    ``aggregate`` copies its accumulator at every step, so collecting the sums there would take quadratic time.
    """

    def scan_block(block: Column, offset: Column) -> Column:
        return F.transform(
            block, lambda _, index: offset + array_sum(F.slice(block, 1, index + 1))
        )

    def scan_blocks(blocks: Column, block_sums: Column) -> Column:
        def scan_with_offset(block: Column, index: Column) -> Column:
            return let(
                array_sum(F.slice(block_sums, 1, index)), partial(scan_block, block)
            )

        return F.flatten(F.transform(blocks, scan_with_offset))

    def compute_prefix_sums(blocks: Column) -> Column:
        return let(
            F.transform(blocks, lambda block: array_sum(block)),
            partial(scan_blocks, blocks),
        )

    return let(let(values, in_blocks), compute_prefix_sums)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    host = F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, without the query or fragment; empty for a null URL or one without ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def url_section(url: Column | str) -> Column:
    """Extract the first directory of the path; empty for a top-level page."""
    return F.regexp_extract(url_path(url), r"^/([^/]*)/", 1)
