"""Built-in queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The reporting period and other settings are fixed; to customize them, call the underlying operators and
jobs directly. Queries that write files or tables also take an ``out_dir``, which defaults to a new folder
under ``spark.checkpoint.dir``. The ``sql`` folder specifies each query's result in plain SQL.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module`` whose first parameter is named ``spark``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = [
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
