"""Catalog for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barsmith.plans import (
    actions,
    analytics,
    build,
    build_steps,
    decode_steps,
    estimates,
    golden,
    identity,
    ingest,
    learned,
    quality,
    recovery,
    streams,
    vendors,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    decode_steps,
    golden,
    actions,
    build,
    build_steps,
    recovery,
    quality,
    vendors,
    identity,
    analytics,
    estimates,
    learned,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by function name."""
    return {
        name: value
        for module in MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_of(query: Query) -> str | None:
    """Return the SQL equivalent of ``query``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
