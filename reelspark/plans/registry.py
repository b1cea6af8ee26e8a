"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelspark.plans import (
    analytics,
    content,
    deliveries,
    recommendations,
    site,
    streams,
    trending,
    warehouse,
)

JOB_MODULES = (
    site,
    warehouse,
    deliveries,
    content,
    recommendations,
    trending,
    streams,
    analytics,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
