"""Registry of built-in jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from postpulse.plans import (
    authors,
    dashboard,
    estimates,
    ingest,
    learning,
    live,
    scoring,
    subjects,
    trends,
    upkeep,
)

_GROUPS = (
    ingest,
    scoring,
    dashboard,
    trends,
    subjects,
    authors,
    upkeep,
    live,
    estimates,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _GROUPS
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def jobs_taking(parameter: str) -> list[str]:
    """Return the names of jobs that accept the given parameter, such as ``folder`` or ``follow``."""
    return [
        name
        for name, job in JOBS.items()
        if parameter in inspect.signature(job).parameters
    ]
