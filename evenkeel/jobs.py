"""Job discovery.

A job is a public function that takes a session and a directory and returns a DataFrame.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "reports",
    "loads",
    "streaming",
    "estimates",
    "network",
    "models",
    "synthetic",
)

_LEADING_PARAMETERS = (
    ["spark", "data_dir"],
    ["spark", "export_dir"],
    ["spark", "table_dir"],
)

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in ``JOB_PACKAGES`` order."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"evenkeel.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    jobs = filter(_is_job, vars(module).values())
    return {job.__name__: job for job in jobs if job.__module__ == module.__name__}


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] in _LEADING_PARAMETERS
    )
