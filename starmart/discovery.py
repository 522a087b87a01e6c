"""Discovery of the named queries exposed by the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from starmart import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all batch and streaming `queries` modules, keyed by name."""
    queries = {}
    packages = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    for module_info in chain.from_iterable(packages):
        if module_info.name.endswith(".queries"):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries
