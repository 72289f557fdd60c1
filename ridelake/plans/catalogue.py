"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans import (
    exploration,
    gold,
    ingestion,
    learning,
    live,
    publishing,
    quality,
    reports,
    steps,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    steps,
    publishing,
    ingestion,
    quality,
    exploration,
    gold,
    reports,
    live,
    learning,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
