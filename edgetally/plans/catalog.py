"""Plan discovery and lookup by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from edgetally.plans import (
    collection,
    maintenance,
    publishing,
    reports,
    sampling,
    scanners,
    streams,
    trends,
)

_PLAN_MODULES = (
    reports,
    publishing,
    collection,
    maintenance,
    sampling,
    scanners,
    trends,
    streams,
)


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in vars(module).items()
        if isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
