"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfsignal.queries import (
    cleaning,
    evaluation,
    features,
    fitting,
    loading,
    predictions,
    requests,
    splitting,
    streams,
)

QUERY_MODULES = (
    loading,
    cleaning,
    splitting,
    features,
    fitting,
    evaluation,
    requests,
    predictions,
    streams,
)


def queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public, DataFrame-returning functions defined in the query modules, keyed by name."""
    queries = {}
    for module in QUERY_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and inspect.signature(function).return_annotation is DataFrame
            ):
                queries[name] = function
    return queries
