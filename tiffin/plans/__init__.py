"""Predefined queries. Each takes `(spark, source_dir)` and returns a DataFrame.

Queries that write data use their own scratch warehouse and run the same jobs as production. Next to each
subpackage's `queries.py` is one `.sql` file per query with the equivalent DuckDB SQL; see
`tiffin.plans.statements`.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of every subpackage's `queries` module, keyed by name."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    )
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{package}.queries") for package in packages
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
