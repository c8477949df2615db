"""Predefined queries over a directory of Parquet tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run
a job write to a new directory under ``spark.checkpoint.dir`` and never modify ``data_dir``.

Where a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant holds the DuckDB
equivalent, over views named after the tables. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return every query in this package, keyed by name."""
    return {
        name: query
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        for name, query in get_module_queries(
            importlib.import_module(module.name)
        ).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return a module's public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
