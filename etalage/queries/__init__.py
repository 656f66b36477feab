"""Named queries: each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory is read-only. Queries that write use their own working directory. Where a query can be expressed
in SQL, a companion ``_sql`` module holds its DuckDB reference implementation; the tests compare the two.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "pages",
    "cleaning",
    "files",
    "loads",
    "reports",
    "market",
    "responses",
    "models",
)


def named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
