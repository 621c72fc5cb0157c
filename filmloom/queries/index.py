"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filmloom.queries import (
    catalogue,
    loads,
    metadata,
    models,
    movies,
    ratings,
    streams,
    wiki,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (wiki, metadata, ratings, movies, catalogue, loads, streams, models)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
