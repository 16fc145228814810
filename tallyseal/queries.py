"""Discovery of the built-in queries.

Each package's ``queries`` module defines functions that take a session and an input directory and return a DataFrame.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "plans",
    "streaming",
    "feeds",
    "warehouse",
    "metrics",
    "golden",
    "quality",
    "certification",
    "evidence",
    "analytics",
    "learning",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every ``queries`` module, keyed by name. New queries need no registration."""
    modules = (import_module(f"tallyseal.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
