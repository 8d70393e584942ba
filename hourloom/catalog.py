"""Catalog of built-in queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourloom.analytics import queries as analytics
from hourloom.models import queries as models
from hourloom.operators import queries as operators
from hourloom.plans import queries as plans
from hourloom.quality import queries as quality
from hourloom.sources import queries as sources
from hourloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each `queries` module by name. Each takes a data directory."""
    return {
        name: function
        for module in (plans, analytics, quality, models, streaming, sources, operators)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
