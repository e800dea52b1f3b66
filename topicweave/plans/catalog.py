"""Job discovery: builds the catalog of jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from topicweave import plans


def find_jobs(package: ModuleType = plans) -> dict[str, Callable[..., DataFrame]]:
    """Find a package's public functions that take `(spark, data_dir)` and return a DataFrame."""
    jobs = {}
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        )
        jobs |= {
            name: function
            for name, function in members
            if function.__module__ == module_info.name and _is_job(function)
        }
    return jobs


def _is_job(function: Callable) -> bool:
    spec = inspect.getfullargspec(function)
    return (
        not function.__name__.startswith("_")
        and spec.args == ["spark", "data_dir"]
        and spec.annotations.get("return") is DataFrame
    )
