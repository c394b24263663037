"""Predefined queries over a folder of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. The `*_SQL` constant next to a query
is a straightforward reference implementation in DuckDB SQL, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name: the public functions of every submodule except `inputs`."""
    module_names = [
        info.name for info in pkgutil.iter_modules(__path__) if info.name != "inputs"
    ]
    modules = [importlib.import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
