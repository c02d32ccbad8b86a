"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobtide.queries import (
    cleaning,
    collection,
    dashboard,
    estimates,
    market,
    publishing,
    reports,
    storage,
    vacancies,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    collection,
    cleaning,
    storage,
    reports,
    dashboard,
    publishing,
    vacancies,
    market,
    estimates,
)


def queries() -> dict[str, Query]:
    """Return the query modules' public functions that take `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
