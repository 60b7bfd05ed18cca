"""Registry of named jobs that the CLI can list and run.

A job is a function ``(spark, data_dir) -> DataFrame`` over a folder of input tables. It is a thin
wrapper that passes those tables to DataFrame transformations, which can also be used directly.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

JobFunction = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("plans", "quality", "reports", "streaming", "models", "steps")


@dataclass(frozen=True)
class Job:
    """A runnable job and its DuckDB SQL equivalent, if an exact one exists."""

    run: JobFunction
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the job's docstring."""
        return self.run.__doc__.splitlines()[0]


_job_registry: dict[str, Job] = {}


def job(sql: str | None = None) -> Callable[[JobFunction], JobFunction]:
    """Register the decorated function as a job under its own name, leaving it unchanged."""

    def register(function: JobFunction) -> JobFunction:
        _job_registry[function.__name__] = Job(function, sql)
        return function

    return register


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module in pkgutil.iter_modules(package.__path__):
            importlib.import_module(f"{package.__name__}.{module.name}")
    return dict(sorted(_job_registry.items()))
