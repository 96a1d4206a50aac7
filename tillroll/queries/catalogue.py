"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries import (
    cleaning,
    customers,
    deliveries,
    estimates,
    loads,
    models,
    products,
    quality,
    revenue,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    cleaning,
    loads,
    deliveries,
    revenue,
    quality,
    customers,
    products,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
