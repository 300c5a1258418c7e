"""Registry of all queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom import queries


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the subpackages of `queries`, keyed by name."""
    subpackages = [
        importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
        if module_info.ispkg
    ]
    return {
        name: function
        for subpackage in subpackages
        for name, function in inspect.getmembers(subpackage, inspect.isfunction)
        if function.__module__ == subpackage.__name__ and not name.startswith("_")
    }
