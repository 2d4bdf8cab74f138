"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from plantseries.storage.paths import SharedPath

_tables_in_scope: ContextVar[list[SharedPath]] = ContextVar("tables_in_scope")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    return f"{_get_scratch_root(spark)}/plantseries/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    The table survives executor loss, truncates the lineage, and gives Spark size statistics for choosing
    join strategies. It is deleted when the application or the enclosing ``scratch_scope`` exits.
    """
    spark = df.sparkSession
    path = SharedPath(spark, new_scratch_path(spark, "table"))
    df.write.parquet(str(path))
    path.discard_at_exit()
    _tables_in_scope.get([]).append(path)
    return spark.read.schema(df.schema).parquet(str(path))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits, for example after each micro-batch."""
    table_paths: list[SharedPath] = []
    token = _tables_in_scope.set(table_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in table_paths:
            path.discard_now()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with a dict of the named aggregates, computed over the whole table."""
    materialized_df = materialize(df)
    (metrics_row,) = materialized_df.agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    ).collect()
    return materialized_df, metrics_row.asDict()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="plantseries-"))
        root = sc.getCheckpointDir()
    return str(SharedPath(spark, root))
