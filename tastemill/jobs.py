"""Discover the available jobs and index them by name."""

import inspect
from collections.abc import Callable, Iterator
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from tastemill import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Find public functions in `plans` and `streaming` that require only `spark` and `data_dir`."""
    return {
        name: function
        for module in _job_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _required_parameters(function) == ["spark", "data_dir"]
    }


def _job_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            yield import_module(module.name)


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
