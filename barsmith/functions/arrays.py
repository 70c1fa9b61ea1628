"""Small helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly.

    Spark does not eliminate common subexpressions inside higher-order function lambdas.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_of(items: Column | str, value: Column | str) -> Column:
    """Return the first zero-based index of ``value``, or -1 (null in ``F.get``) if not found."""
    return (F.array_position(items, value) - 1).cast("int")


def size_or_zero(items: Column | str) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0))
