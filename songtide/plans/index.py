"""Plan discovery and argument parsing for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import date, datetime
from types import NoneType

from pyspark.sql import DataFrame

from songtide.plans import (
    analytics,
    catalog,
    ingest,
    landing,
    master,
    models,
    network,
    streams,
)

Plan = Callable[..., DataFrame]

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat, NoneType: str}


def all_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: plan
        for module in (
            ingest,
            landing,
            catalog,
            master,
            streams,
            analytics,
            network,
            models,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and inspect.getmodule(plan) is module
        and name[0] != "_"
    }


def parse_arguments(plan: Plan, settings: Iterable[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into kwargs, inferring types from the plan's defaults."""
    parameters = inspect.signature(plan).parameters.values()
    param_types = {
        param.name: type(param.default)
        for param in parameters
        if param.default is not param.empty
    }
    arguments = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in param_types:
            raise ValueError(
                f"{plan.__name__} takes {sorted(param_types)}, not {name!r}"
            )
        arguments[name] = _PARSERS.get(param_types[name], param_types[name])(value)
    return arguments
