"""Discover the built-in jobs: public functions that take exactly `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "changes", "quality", "analytics", "models", "streaming")
_JOB_PARAMETERS = ("spark", "data_dir")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if not name.startswith("_") and _is_job(member):
                    jobs[name] = member
    return jobs


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and tuple(inspect.signature(member).parameters) == _JOB_PARAMETERS
    )
