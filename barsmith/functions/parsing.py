"""Strict parsers for vendor text. Each returns null for invalid input and never raises."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's own casts also accept "1d", "0x1p3", "Infinity" and the date "2024", hence the patterns.
_NOT_DECIMAL = "[^0-9.eE +-]"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

NAN_SPELLINGS = tuple(map("".join, product("nN", "aA", "nN")))


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(number) < float("inf")


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since NaN would pass every null and sign check."""
    return F.nanvl(number, F.lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional exponent and surrounding spaces. Overflows to infinity."""
    return F.when(~text.rlike(_NOT_DECIMAL), text.try_cast("double"))


def round_volume(text: Column) -> Column:
    """Parse a decimal as a 64-bit integer, rounding half away from zero."""
    return _to_integer(text, "decimal(38,0)")


def truncate_volume(text: Column) -> Column:
    """Parse a decimal as a 64-bit integer, truncating toward zero."""
    return _to_integer(text, "decimal(38,18)")


def _to_integer(text: Column, decimal_type: str) -> Column:
    # Casting via decimal preserves precision that a double would lose. Tiny values skip the cast
    # because rescaling something like 1e-999999999 is very slow.
    from_decimal = F.when(F.abs(text.try_cast("double")) < 0.1, 0).otherwise(
        text.try_cast(decimal_type).try_cast("long")
    )
    return F.when(
        ~text.rlike(_NOT_DECIMAL), F.coalesce(text.try_cast("long"), from_decimal)
    )


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def local_date(text: Column) -> Column:
    """Parse the date part of a timestamp, ignoring its offset and the session time zone."""
    return parse_date(F.substring(text, 1, 10))
