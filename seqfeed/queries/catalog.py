"""Registry of predefined queries for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seqfeed.queries import batches, corpus, feed, predictions, runs, scoring, training


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in (corpus, batches, feed, training, scoring, predictions, runs)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
