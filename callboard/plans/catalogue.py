"""Discovery of the built-in queries for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callboard.plans import (
    changes,
    history,
    ingest,
    models,
    program,
    publishing,
    streams,
    sync,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions by name, so new queries need no registration."""
    return {
        name: function
        for module in (
            sync,
            ingest,
            changes,
            publishing,
            history,
            program,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
