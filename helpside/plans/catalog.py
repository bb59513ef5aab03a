"""Catalog for discovering queries and looking them up by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from helpside.plans import (
    analysis,
    audits,
    estimates,
    learning,
    profiles,
    publishing,
    refreshing,
    scraping,
    steps,
    streams,
)

Query = Callable[..., DataFrame]

MODULES = (
    publishing,
    scraping,
    refreshing,
    audits,
    profiles,
    analysis,
    estimates,
    learning,
    streams,
    steps,
)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
