"""Shared decoder helpers for parsing and validating payloads."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.arrays import index_of, size_or_zero
from barsmith.functions.parsing import is_finite, parse_decimal

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
HTTP_ERROR = "http_error"
BAD_HEADER = "bad_header"
VENDOR_ERROR = "vendor_error"
THROTTLED = "throttled"
UNREGISTERED = "unregistered"
MISNAMED = "misnamed"

PAYLOAD_KEY = ("payload_id", "vendor_symbol", "ingest_seq")
ERROR_DETAIL_COLUMNS = ("vendor_message", "bad_value", "detail")


@dataclass(frozen=True)
class Field:
    """A feed column with its parser and a validity check for the parsed value."""

    name: str
    parse: Callable[[Column], Column]
    is_usable: Callable[[Column], Column] = F.isnotnull


def number_fields(*names: str) -> list[Field]:
    return [Field(name, parse_decimal, is_finite) for name in names]


def validation_result(
    status: str,
    detail: Column | str | None,
    vendor_message: Column | None = None,
    bad_value: Column | None = None,
) -> Column:
    """Build a struct of a payload's status and its ``ERROR_DETAIL_COLUMNS``."""
    named_values = zip(
        ("status", *ERROR_DETAIL_COLUMNS), (status, vendor_message, bad_value, detail)
    )
    return F.struct(
        *(F.lit(value).cast("string").alias(name) for name, value in named_values)
    )


def with_typed_rows(payloads: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse ``texts``, which holds one array of cells per row in the order of ``fields``.

    Adds ``rows`` (an array of structs), ``bad_row`` (the index of the first row that fails to
    parse, or -1) and ``bad_fields`` (flags for that row's invalid cells). Null cells are treated
    as missing values, not parse errors.
    """

    def parse_row(cells: Column) -> Column:
        return F.struct(
            *(f.parse(cells[i]).alias(f.name) for i, f in enumerate(fields))
        )

    def validate_cells(cells: Column, row: Column) -> list[Column]:
        return [
            F.isnull(cells[i]) | f.is_usable(row[f.name]) for i, f in enumerate(fields)
        ]

    def is_valid_row(cells: Column, row: Column) -> Column:
        return reduce(and_, validate_cells(cells, row)).eqNullSafe(True)

    bad_row_checks = validate_cells(F.get("texts", "bad_row"), F.get("rows", "bad_row"))
    return (
        payloads.withColumn("rows", F.transform("texts", parse_row))
        .withColumn(
            "bad_row", index_of(F.zip_with("texts", "rows", is_valid_row), False)
        )
        .withColumn(
            "bad_fields",
            F.transform(
                F.array(*bad_row_checks), lambda is_valid: ~is_valid.eqNullSafe(True)
            ),
        )
    )


def first_bad_position() -> Column:
    """Return the position of the bad row's first invalid cell, using the field ``positions``."""
    return F.array_min(
        F.zip_with("bad_fields", "positions", lambda is_bad, pos: F.when(is_bad, pos))
    )


def cell_validation_result(label: Column, value: Column) -> Column:
    """Return a ``MALFORMED`` result with the bad cell's ``label`` and ``value``, or null if none."""
    detail = F.format_string("row %d: cannot read %s", F.col("bad_row") + 1, label)
    return F.when(
        F.col("bad_row") >= 0, validation_result(MALFORMED, detail, bad_value=value)
    )


def with_validation_result(
    payloads: DataFrame, rejection: Column, *extra_cols: str
) -> DataFrame:
    """Build the decoder output. ``rejection`` is a ``validation_result``, or null to accept."""
    # Use a generator to block predicate pushdown. Pushing a filter on the validation result
    # through a projection would duplicate the entire decoder expression.
    result_cols = F.inline(F.array(F.coalesce(rejection, validation_result(OK, None))))
    decoded = payloads.select(*PAYLOAD_KEY, result_cols, "rows", *extra_cols)
    return decoded.withColumn("rows", F.when(F.col("status") == OK, F.col("rows")))


def row_count() -> Column:
    """Return the number of rows in a decoded payload."""
    return size_or_zero("rows").cast("long")


def explode_rows(payloads: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode payloads into their decoded rows, retaining the payload columns in ``keep_cols``."""
    return payloads.select(*keep_cols, F.inline("rows"))
