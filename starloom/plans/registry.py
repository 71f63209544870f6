"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from starloom import plans


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover this package's public functions that require only ``spark`` and ``folder`` and return a DataFrame."""
    jobs_by_name = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            if (
                function.__module__ == module.name
                and not name.startswith("_")
                and _is_job(function)
            ):
                jobs_by_name[name] = function
    return jobs_by_name


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "folder"]
        and signature.return_annotation == DataFrame.__name__
    )
