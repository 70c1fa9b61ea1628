"""Normalize symbols, CIKs and issuer names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a code, returning null if the result is empty."""
    return F.nullif(F.upper(F.trim(text)), F.lit(""))


def normalize_ticker(symbol: Column | str) -> Column:
    """Normalize a ticker to SEC format, with ``-`` before the share class."""
    return F.replace(normalize_code(symbol), F.lit("."), F.lit("-"))


def normalize_cik(cik: Column | str) -> Column:
    """Zero-pad a CIK to ten digits, returning null unless it consists of one to ten digits."""
    digits = F.trim(cik)
    return F.when(digits.rlike(r"^[0-9]{1,10}\z"), F.lpad(digits, 10, "0"))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, replace each run of non-alphanumeric characters with a space, and trim."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))


def trigrams(text: Column | str) -> Column:
    """Return the distinct substrings of three code points."""
    # Each match consumes a whole code point, so surrogate pairs are never split.
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))
