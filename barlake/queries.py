"""Discovery of built-in queries: each reads a directory of input tables and returns a DataFrame.

A query is any function in ``_PACKAGES`` whose parameters start with ``(spark, data_dir)``, so
the CLI and the tests pick up new queries without explicit registration.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "analytics",
    "maintenance",
    "models",
    "monitoring",
    "operators",
    "plans",
    "quality",
    "sketches",
    "sources",
    "streaming",
)


def table_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    packages = (importlib.import_module(f"barlake.{name}") for name in _PACKAGES)
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
