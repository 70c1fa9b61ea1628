"""Precedence rules for ranking bars with the same instrument and trade date."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.vendors import DEFAULT_PRIORITY, resolve_vendor_priority

# Rank for vendors missing from the priority list.
UNLISTED_RANK = 9

# Within a vendor, the latest load takes precedence. The value columns only ensure determinism.
TIE_BREAKERS = ("ingest_seq", "close", "open", "high", "low", "adj_close", "volume")


def source_priority(
    priority: Sequence[str] = DEFAULT_PRIORITY, source: str = "source"
) -> Column:
    """Return the vendor's one-based rank in ``priority``. Unlisted vendors rank last."""
    vendor = F.col(source)
    ranks = [
        F.when(vendor == name, rank) for rank, name in enumerate(priority, start=1)
    ]
    return F.coalesce(*ranks, F.lit(max(UNLISTED_RANK, len(priority) + 1)))


def newest_first() -> list[Column]:
    """Return the sort order within a vendor, latest load first."""
    return [F.desc_nulls_last(name) for name in TIE_BREAKERS]


def priority_order(priority: Sequence[str] = DEFAULT_PRIORITY) -> list[Column]:
    """Return the sort order across vendors, highest priority first."""
    return [source_priority(priority), F.col("source"), *newest_first()]


def precedence_key(
    priority: Sequence[str] = DEFAULT_PRIORITY,
    source: str = "source",
    tie_breakers: Sequence[str] = TIE_BREAKERS,
) -> Column:
    """Return a struct sort key that compares greater for bars with higher precedence."""
    negated_rank = -source_priority(resolve_vendor_priority(priority), source)
    return F.struct(
        negated_rank.alias("trust"), F.col(source).alias("source"), *tie_breakers
    )
