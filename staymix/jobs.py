"""Job discovery. A job is a public function in ``plans`` or ``streaming`` that takes a session and a directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from staymix import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters
    has_dir_param = "data_dir" in parameters or "output_dir" in parameters
    return "spark" in parameters and has_dir_param and not func.__name__.startswith("_")


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and _is_job(job)
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs in ``plans`` and ``streaming``, keyed by name and ordered by module."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return jobs
