"""Job discovery. A job is a public function whose first two parameters are `spark` and `source`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from crewledger.sources import warehouse

JOB_PACKAGES = ("loads", "models", "plans", "reports", "sources", "streaming")


def list_job_modules() -> list[str]:
    """Return the names of the modules in the packages that contain workforce jobs."""
    packages = [importlib.import_module(f"crewledger.{name}") for name in JOB_PACKAGES]
    return [
        module_info.name
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the workforce jobs by name, in module and definition order."""
    modules = [
        importlib.import_module(name)
        for name in list_job_modules()
        if not name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        if module is not warehouse
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
