"""Discover the built-in queries and look them up by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from marginbook import queries


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every ``marginbook.queries`` subpackage, keyed by name."""
    packages = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        if module.ispkg
    )
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(
            import_module(package), inspect.isfunction
        )
        if function.__module__ == package and not name.startswith("_")
    }


def query_options(query: Callable) -> list[str]:
    """Return a query's parameter names, excluding the session and the source."""
    return list(inspect.signature(query).parameters)[2:]


def describe_queries() -> str:
    """Format a listing of all queries by subpackage, with each query's docstring summary and options."""
    lines = []
    for package, package_queries in groupby(
        all_queries().values(), attrgetter("__module__")
    ):
        lines += ["", f"{package.rpartition('.')[2]}:"]
        for query in package_queries:
            lines.append(
                f"  {query.__name__:<31}{inspect.getdoc(query).splitlines()[0]}"
            )
            if options := query_options(query):
                lines.append(f"  {'':<31}Options: {', '.join(options)}")
    return "\n".join(lines)
