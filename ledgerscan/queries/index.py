"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerscan.queries import (
    dashboard,
    detection,
    estimation,
    evaluation,
    exploration,
    ingestion,
    investigation,
    streams,
)

_QUERY_MODULES = (
    dashboard,
    detection,
    estimation,
    evaluation,
    exploration,
    ingestion,
    investigation,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
