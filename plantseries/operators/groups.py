"""Skew-tolerant window computations over groups of any size.

A standard window sorts each group in one task, and a single workbook, plant or server can account for much of
a table. These functions split every group into ordered blocks, process the blocks in parallel, and
combine results across blocks using only one row per block. Null is treated as a regular key value.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from plantseries.operators.joins import join_lookup
from plantseries.session import shuffle_partitions
from plantseries.storage.scratch import materialize

_BLOCK_COLUMN = "_block"
_BLOCK_BITS = 12


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, replacing any existing columns with the same names."""
    df = materialize(df)
    aggregated = df.groupBy(*keys).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    detail_rows = df.drop(*aggregates)
    return join_lookup(
        detail_rows, aggregated, keys, split_by=detail_rows.columns, null_safe=True
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the bigint column ``output_col`` with 1-based row numbers per group, sorted ascending by ``order_by``."""
    blocks = _with_preceding_block_aggregates(
        df, keys, order_by, {output_col: F.count("*")}, F.sum
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(*order_by)
    )
    return blocks.withColumn(
        output_col, F.coalesce(output_col, F.lit(0)) + block_row_number
    ).drop(_BLOCK_COLUMN)


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``columns`` with the group's previous non-null value. ``order_by`` must have no ties."""
    last_values = {
        f"_inherited_{name}": F.last(name, ignorenulls=True) for name in columns
    }
    blocks = _with_preceding_block_aggregates(
        df, keys, [order_by], last_values, lambda name: F.last(name, ignorenulls=True)
    )
    running_window = (
        Window.partitionBy(*keys, _BLOCK_COLUMN)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = [
        F.coalesce(value.over(running_window), fallback_col)
        for fallback_col, value in last_values.items()
    ]
    return blocks.withColumns(dict(zip(columns, filled))).select(*df.columns)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row per key, sorted ascending by ``order_by``. Only exact duplicates may tie.

    Rows are partially aggregated before the shuffle, so hot keys are safe.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    if len(order_by) == 1:
        # Avoiding structs lets Spark use hash aggregation and prune unused columns.
        deduplicated = df.groupBy(*hash_prefixed_keys(keys)).agg(
            *[F.min_by(name, *order_by).alias(name) for name in value_cols]
        )
        return deduplicated.select(*df.columns)
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return (
        df.groupBy(*hash_prefixed_keys(keys))
        .agg(first_row)
        .select(*keys, "_first.*")
        .select(*df.columns)
    )


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash to the grouping keys, so sort-based aggregation can compare prefixes instead of long names."""
    return [F.xxhash64(*keys), *keys]


def descending(number: Column | str) -> Column:
    """Return an integer sort key that reverses the order of ``number`` without risk of overflow."""
    return F.bitwise_not(number)


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a block ID that is non-decreasing in ``order_by``.

    If the last sort column is an integer, it is bucketed arithmetically. Otherwise rows are range-partitioned.
    """
    *leading_cols, last_col = order_by
    if isinstance(df.schema[last_col].dataType, IntegralType):
        return df.withColumn(
            _BLOCK_COLUMN,
            F.struct(
                *leading_cols, F.shiftright(last_col, _BLOCK_BITS).alias("_stretch")
            ),
        )
    partitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    return partitioned.withColumn(_BLOCK_COLUMN, F.spark_partition_id())


def _with_preceding_block_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add each row's block ID and the per-block ``aggregates`` of all preceding blocks, merged with ``combine``.

    The first row of each block carries the block's aggregates into a window partition of first rows only (null
    ``_lane``). The merged result is then propagated to the rest of the block.
    """
    block_window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(*order_by)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = (
        Window.partitionBy(*keys, "_lane")
        .orderBy(_BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_key = F.when(F.row_number().over(block_window) > 1, F.col(_BLOCK_COLUMN))
    return (
        _assign_blocks(df, keys, order_by)
        .withColumns(
            {"_lane": partition_key}
            | {
                name: aggregate.over(full_block_window)
                for name, aggregate in aggregates.items()
            }
        )
        .withColumns(
            {
                name: F.when(F.isnull("_lane"), combine(name).over(preceding_window))
                for name in aggregates
            }
        )
        .withColumns(
            {
                name: F.first(name, ignorenulls=True).over(full_block_window)
                for name in aggregates
            }
        )
        .drop("_lane")
    )
