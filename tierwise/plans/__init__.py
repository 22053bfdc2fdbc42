"""Query functions that take a SparkSession and an input directory and return a DataFrame without writing output."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable


def get_query_catalogue() -> dict[str, Callable]:
    """Return all public query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
