"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)``.

Queries never modify the data directory. Those that run a job write its tables to a temporary
directory, which lasts for the lifetime of the Spark application, and return the stored result.

Most queries have a matching ``..._SQL`` constant: the equivalent in plain DuckDB SQL, written for
clarity rather than scale. It is the reference implementation that the query is tested against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return dict(sorted(queries.items()))
