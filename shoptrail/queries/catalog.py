"""Query discovery for the command-line interface."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptrail import queries

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function in this package that takes ``(spark, data_dir, ...)``, keyed by name."""
    module_infos = pkgutil.iter_modules(queries.__path__, prefix=f"{queries.__name__}.")
    modules = [importlib.import_module(info.name) for info in module_infos]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
