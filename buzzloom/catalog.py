"""Registry of jobs that can be run by name.

A job is a function `(spark, data_dir) -> DataFrame` over a directory of input tables. Jobs that write
output also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("buzzloom.plans", "buzzloom.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
