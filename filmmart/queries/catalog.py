"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filmmart.queries import (
    analyses,
    dashboard,
    estimates,
    ingest,
    loading,
    models,
    quality,
    reports,
    streams,
)

_TOPIC_MODULES = (
    ingest,
    loading,
    quality,
    reports,
    dashboard,
    analyses,
    estimates,
    models,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in _TOPIC_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
