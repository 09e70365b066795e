"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationlake.plans import (
    climate,
    fitted,
    live,
    loading,
    lookups,
    stations,
    steps,
    subdaily,
    unified,
)

_QUERY_MODULES = (
    loading,
    stations,
    lookups,
    unified,
    subdaily,
    climate,
    fitted,
    live,
    steps,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
