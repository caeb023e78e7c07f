"""Registry of named queries, discovered from the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("cleaning", "quality", "reports", "stats", "models", "plans", "streaming")


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries, keyed by name. Each query takes a SparkSession and a data directory."""
    module = import_module(f"curbstone.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
