"""Registry of built-in queries, discovered from the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session, a data directory and its :func:`get_required_options`."""
    packages = sorted(
        path.parent.name for path in Path(__file__).parent.glob("*/queries.py")
    )
    modules = [import_module(f"facetwise.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_required_options(query: Query) -> list[str]:
    """Return a query's required parameters other than the session and data directory, e.g. a language model."""
    parameters = list(inspect.signature(query).parameters.values())[2:]
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL used to test a query, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
