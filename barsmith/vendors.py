"""Vendor identifiers and priority order."""

from collections.abc import Sequence

ALPHAVANTAGE = "alphavantage"
STOOQ = "stooq"
YAHOO = "yahoo"

VENDORS = (ALPHAVANTAGE, STOOQ, YAHOO)

# Most trusted vendor first.
DEFAULT_PRIORITY = (ALPHAVANTAGE, STOOQ, YAHOO)


def resolve_vendor_priority(priority: Sequence[str]) -> list[str]:
    """Return ``priority`` followed by any unlisted vendors in alphabetical order."""
    return [*priority, *sorted(set(VENDORS) - set(priority))]


def priority_label(priority: Sequence[str]) -> str:
    """Format the vendor priority as it is stored in the instrument dimension."""
    return ">".join(priority)
