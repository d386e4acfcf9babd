"""Registry of predefined queries by name, used by the CLI."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from skyledger.plans import (
    alerting,
    consuming,
    enrichment,
    health,
    ingest,
    learning,
    live,
    serving,
    storage,
    trends,
)

MODULES = (
    ingest,
    enrichment,
    consuming,
    storage,
    serving,
    alerting,
    trends,
    health,
    live,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
