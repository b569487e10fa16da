"""Registry of the jobs that run on a directory of stored tables, indexed by category and by name.

A job is a function defined in one of the modules below whose first parameters are ``spark`` and ``data_dir``.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tachbook.plans import (
    buckets,
    corrections,
    estimates,
    events,
    log_quality,
    maintenance,
    reconciliation,
    status,
    steps,
    uploads,
    utilization,
)
from tachbook.streaming import archive, flights, inventory, notifier, runs

Job = Callable[..., DataFrame]

_FLEET_MODULES = (
    status,
    uploads,
    corrections,
    log_quality,
    reconciliation,
    utilization,
    maintenance,
    estimates,
)
_EVENT_MODULES = (notifier, events, archive, buckets, inventory, runs)


def _discover_jobs(module: ModuleType) -> list[Job]:
    return [
        function
        for function in vars(module).values()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    ]


def get_doc_summary(obj: object) -> str:
    """Return the first line of a job or module docstring."""
    return inspect.getdoc(obj).splitlines()[0]


JOBS_BY_CATEGORY = {
    get_doc_summary(module): _discover_jobs(module)
    for module in (*_FLEET_MODULES, flights, *_EVENT_MODULES, steps)
}
JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
