"""Registry of jobs that can be run by name.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write data
also take an ``output`` directory; if it is omitted, they use a new scratch directory.
"""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
SomeJob = TypeVar("SomeJob", bound=Job)

_JOB_PACKAGES = ("cartlake.plans", "cartlake.streaming", "cartlake.models")
_job_registry: dict[str, Job] = {}


def job(function: SomeJob) -> SomeJob:
    """Register the function as a CLI job under its own name."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
