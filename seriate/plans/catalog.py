"""Discover the available jobs and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from seriate import plans
from seriate.plans import inputs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public job functions, which take `spark` and `data_dir` first."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                func.__module__ == module_info.name and not name.startswith("_")
            )
            has_job_signature = list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if is_public_definition and has_job_signature and module is not inputs:
                jobs[name] = func
    return jobs
