"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from nestflow.plans import (
    analytics,
    files,
    graph,
    loads,
    logs,
    maintenance,
    quality,
    reports,
    search,
    streams,
)

_MODULES = (
    loads,
    files,
    reports,
    analytics,
    maintenance,
    quality,
    streams,
    search,
    logs,
    graph,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
