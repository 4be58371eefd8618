"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wellspark.queries import (
    audits,
    configs,
    declines,
    documents,
    models,
    production,
    reports,
    steps,
    surveys,
    wells,
)

QUERY_MODULES = (
    wells,
    production,
    declines,
    surveys,
    configs,
    documents,
    reports,
    audits,
    models,
    steps,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
