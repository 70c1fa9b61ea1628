"""Row-level validation rules for daily bars."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.schemas import BAR_KEY, OHLC

REQUIRED_FIELDS = (*BAR_KEY, "close")


def is_positive(col_name: str) -> Column:
    """Return true for a finite number greater than zero."""
    value = F.col(col_name)
    return (value > 0) & (value < float("inf"))


def positive_or_null(col_name: str) -> Column:
    return F.when(is_positive(col_name), F.col(col_name))


def has_null_field(required_cols: Sequence[str] = REQUIRED_FIELDS) -> Column:
    return reduce(or_, map(F.isnull, required_cols))


def has_non_positive_price(price_cols: Sequence[str] = OHLC) -> Column:
    """Return true if any price is zero or negative. Ignores null prices and never returns null."""
    return F.least(*price_cols, F.lit(1.0)) <= 0


def is_bad_bar() -> Column:
    """Return true if the bar fails either row-level quality check."""
    return has_null_field() | has_non_positive_price()


def violated_rules() -> Column:
    """Return the violated rule names, comma-separated. Null comparisons are not violations."""
    low, high = F.col("low"), F.col("high")

    def is_outside_range(col_name: str) -> Column:
        return (low <= high) & ~F.col(col_name).between(low, high)

    rules = {
        "null_close": F.isnull("close"),
        "non_positive_ohlc": has_non_positive_price(),
        "high_below_low": high < low,
        "open_outside_range": is_outside_range("open"),
        "close_outside_range": is_outside_range("close"),
        "negative_volume": F.col("volume") < 0,
    }
    return F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
