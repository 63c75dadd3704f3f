"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hitmeter.plans import (
    capacity,
    connections,
    delivery,
    estimates,
    learning,
    limits,
    messages,
    metering,
    store,
    streams,
    usage,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    messages,
    metering,
    streams,
    connections,
    store,
    delivery,
    capacity,
    usage,
    limits,
    estimates,
    learning,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in `JOB_MODULES` by name, in definition order."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
