"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardscore.queries import (
    audits,
    comparisons,
    curation,
    dashboard,
    ingestion,
    modelling,
    quality,
    refreshes,
    serving,
    storage,
    streams,
)

MODULES = (
    ingestion,
    curation,
    quality,
    serving,
    refreshes,
    dashboard,
    comparisons,
    audits,
    storage,
    streams,
    modelling,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
