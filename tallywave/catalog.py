"""Registry of the library's queries, keyed by name.

A query is a public function that takes a Spark session and a data directory, and returns a DataFrame.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallywave import jobs, models, operators, streaming
from tallywave.operators.consent import load_consents
from tallywave.operators.subscribers import load_allowances

Query = Callable[[SparkSession, str], DataFrame]

# Excluded from the registry: these match the query signature but only load input data.
_LOADERS = (load_allowances, load_consents)


def _is_query(member: object) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__name__.startswith("_")
        or member in _LOADERS
    ):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def all_queries() -> dict[str, Query]:
    """Discover all queries and return them sorted by name."""
    queries = {}
    for package in (jobs, models, operators, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return dict(sorted(queries.items()))


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring as plain text."""
    return (
        inspect.getdoc(function)
        .partition("\n")[0]
        .replace(":func:", "")
        .replace("`", "")
    )
