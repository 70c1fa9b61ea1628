"""Derive corporate actions from a vendor's ``dividend`` and ``split_coeff`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendors use either ratio to indicate that there was no split.
NO_SPLIT_RATIOS = (0.0, 1.0)


def is_split() -> Column:
    return ~F.col("split_coeff").isin(*NO_SPLIT_RATIOS)


def has_dividend() -> Column:
    return F.col("dividend") != 0


def action_type() -> Column:
    """Return ``SPLIT``, ``DIV`` or null. A row with both a split and a dividend is a ``SPLIT``."""
    return F.when(is_split(), "SPLIT").when(has_dividend(), "DIV")


def cash_amount() -> Column:
    return F.when(has_dividend(), F.col("dividend"))


def effective_split() -> Column:
    return F.when(is_split(), F.col("split_coeff"))
