"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stonetrade.plans import (
    analysis,
    dashboard,
    ingestion,
    predictions,
    quality,
    streams,
    tables,
    upkeep,
)

MODULES = (
    ingestion,
    tables,
    upkeep,
    dashboard,
    quality,
    analysis,
    predictions,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
