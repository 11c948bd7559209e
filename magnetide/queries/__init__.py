"""Predefined queries with the signature `query(spark, folder)` over a whole `Dataset`.

Queries never modify the dataset: any writes go to a copy in the scratch folder. Where a result
can be expressed in plain SQL, a reference statement is defined next to the query. It uses the
DuckDB dialect over views named after the tables, and the tests check that both results match.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    module_names = (
        entry.name for entry in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: member
        for module_name in module_names
        for name, member in vars(importlib.import_module(module_name)).items()
        if inspect.isfunction(member)
        and member.__module__ == module_name
        and name[0] != "_"
    }
