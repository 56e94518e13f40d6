"""Built-in queries over a folder of Parquet tables (see `viewtrail.sources.tables.Tables`).

Each query takes a SparkSession and the folder path. Queries that can be expressed in plain SQL have a
matching ``<NAME>_SQL`` constant, a DuckDB reference query that the tests compare results against.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
