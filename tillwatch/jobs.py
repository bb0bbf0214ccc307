"""Registry of runnable jobs.

A job is a function ``(spark, data, ...) -> DataFrame``, where ``data`` is a directory of Parquet
source tables or a ``Sources`` instance. The ``@job`` decorator exposes it on the command line.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES_WITH_JOBS = (
    *("alerts", "deliveries", "estimates", "graph", "models"),
    *("plans", "quality", "reports", "streaming", "warehouse"),
)

_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    _job_registry[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover and return all sales data jobs, keyed by name."""
    for name in _PACKAGES_WITH_JOBS:
        package = importlib.import_module(f"tillwatch.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
