"""Query entry points with the signature ``query(spark, data_dir)``.

``data_dir`` contains the input tables and is read-only. Queries that run a job use an isolated
store in the shared scratch directory. Each module has a companion ``_sql`` module with equivalent
DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

MODULES = (
    "loads",
    "derived",
    "views",
    "lists",
    "upkeep",
    "signals",
    "market",
    "intraday",
    "streams",
    "models",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions defined in ``MODULES``, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
