"""Date and time expressions, independent of the session time zone and the system clock."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LOOKBACK_YEARS = 2


def lookback_days(years: int) -> int:
    """Return the lookback window length in days: 365 per year plus a 10-day buffer."""
    return 365 * years + 10


def within_lookback(
    day: Column, as_of: Column, years: int = DEFAULT_LOOKBACK_YEARS
) -> Column:
    """Return true within the lookback window. Excludes ``as_of``, whose bar is not final yet."""
    return (day >= F.date_sub(as_of, lookback_days(years))) & (day < as_of)


def month_start(day: Column | str = "trade_date") -> Column:
    return F.trunc(day, "month").alias("month_start")


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC, comparable with the tables' timestamps."""
    if value.tzinfo is not None:
        value = (value - value.utcoffset()).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return F.timestamp_diff(
        "MICROSECOND", timestamp_literal(datetime(1970, 1, 1)), timestamp
    )
