"""Column expressions shared by the text operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster, but is only equivalent for pure ASCII text."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def row_key() -> Column:
    """Return a compact join key that identifies a document even if its id is null or duplicated."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def wrap(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in an ``original`` struct and add ``temp_cols`` without collisions."""
    aliased_cols = (column.alias(name) for name, column in temp_cols.items())
    return df.select(F.struct("*").alias("original"), *aliased_cols)


def unwrap(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo ``wrap``. Each result column replaces the column of the same name, or is appended."""
    original = F.col("original")
    columns = [
        result_cols.pop(name.lower(), original[name]).alias(name)
        for name in df.schema["original"].dataType.names
    ]
    return df.select(
        *columns, *(column.alias(name) for name, column in result_cols.items())
    )
