"""Helpers for comparing Spark results with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from plantseries.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for table in TABLES:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to a pandas DataFrame with naive UTC timestamps, sorted by all non-float, non-nested columns."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_columns = [
        name
        for name, dtype in fields
        if not (pa.types.is_floating(dtype) or pa.types.is_nested(dtype))
    ]
    sorted_table = table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
    return sorted_table.to_pandas(types_mapper=pd.ArrowDtype)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared within a tolerance."""
    left = to_pandas(actual)
    right = to_pandas(expected)
    assert list(left.dtypes.items()) == list(
        right.dtypes.items()
    ), f"{left.dtypes}\n{right.dtypes}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for name, dtype in left.dtypes.items():
        if pa.types.is_floating(dtype.pyarrow_dtype):
            arrays = [
                pdf[name].to_numpy(float, na_value=np.nan) for pdf in (left, right)
            ]
            equal = np.isclose(*arrays, rtol=1e-9, atol=tolerance)
        else:
            equal = (left[name] == right[name]).fillna(False).to_numpy(bool)
        mismatches = ~(equal | (left[name].isna() & right[name].isna()).to_numpy())
        assert not mismatches.any(), (
            f"{name} differs in {mismatches.sum()} rows:\n"
            f"{left[mismatches].head().to_string()}\n{right[mismatches].head().to_string()}"
        )


def count_scanned_rows(df: DataFrame, path: str) -> int:
    """Run a query and count the rows output by its file scans of ``path``, before any downstream filter."""

    def find_scans(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return (
                [node]
                if path in node.relation().location().rootPaths().toString()
                else []
            )
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return find_scans(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        return [
            scan
            for n in range(node.children().size())
            for scan in find_scans(node.children().apply(n))
        ]

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return sum(
        scan.metrics().apply("numOutputRows").value() for scan in find_scans(plan)
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def count_written(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return count_written(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        n_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return n_records + sum(
            count_written(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_written(df._jdf.queryExecution().executedPlan())


def approx_rows(rows) -> list:
    """Return the expected rows as tuples, in order, with numeric values wrapped in ``pytest.approx``."""

    def to_approx(value):
        return (
            pytest.approx(value, rel=1e-6, abs=1e-9)
            if type(value) in (int, float)
            else value
        )

    return [tuple(map(to_approx, row)) for row in rows]
