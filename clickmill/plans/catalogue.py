"""Registry of plans by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickmill.plans import (
    audits,
    daily,
    ingest,
    live,
    lookups,
    models,
    reports,
    results,
    serving,
    web_logs,
    windows,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    windows,
    ingest,
    results,
    lookups,
    serving,
    live,
    daily,
    audits,
    reports,
    web_logs,
    models,
)


def discover_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }


def summary(plan: Plan) -> str:
    """Return the first line of the plan's docstring."""
    return inspect.getdoc(plan).splitlines()[0]


def statement(plan: Plan) -> str | None:
    """Return the plan's reference SQL, or None for plans that use estimates, models or random keys."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
