"""Decode Stooq responses: CSV text with one daily bar per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.arrays import index_of
from barsmith.functions.csv_text import parse_csv_rows
from barsmith.functions.parsing import parse_date, round_volume
from barsmith.operators.decode.payloads import (
    BAD_HEADER,
    EMPTY,
    HTTP_ERROR,
    MALFORMED,
    Field,
    cell_validation_result,
    first_bad_position,
    number_fields,
    validation_result,
    with_typed_rows,
    with_validation_result,
)
from barsmith.schemas import OHLC

# The vendor's expected header and the tokens it uses for missing values.
HEADER = "Date,Open,High,Low,Close,Volume"
NULL_TOKENS = ("", "N/A", "NA", "NaN", "nan", "null", "NULL")

FIELDS = (
    Field("trade_date", parse_date),
    *number_fields(*OHLC),
    Field("volume", round_volume),
)


def precheck_status() -> Column:
    """Return the rejection status if a response fails the HTTP or header check, otherwise null."""
    return F.when(~F.col("status_code").eqNullSafe(200), HTTP_ERROR).when(
        F.isnull("body") | ~F.col("body").contains(HEADER), BAD_HEADER
    )


def decode_csv_responses(responses: DataFrame) -> DataFrame:
    """Decode each response using its own header, keeping only the six expected columns."""
    lines = F.col("lines")
    header = F.col("header")
    data = F.col("data")

    def extract_cells(line: Column) -> Column:
        cells = F.transform("positions", lambda idx: F.get(line, idx))
        return F.transform(cells, lambda cell: F.when(~cell.isin(*NULL_TOKENS), cell))

    payloads = (
        responses.withColumnRenamed("response_id", "payload_id")
        .withColumn("gate", precheck_status())
        .withColumn("lines", F.when(F.isnull("gate"), parse_csv_rows(F.col("body"))))
        .withColumns(
            {"header": F.get(lines, 0), "data": F.slice(lines, 2, F.array_size(lines))}
        )
        .withColumn(
            "positions",
            F.transform(F.lit(HEADER.split(",")), lambda name: index_of(header, name)),
        )
        .withColumn("texts", F.transform(data, extract_cells))
    )
    http_message = F.coalesce(
        F.concat(F.lit("HTTP status "), "status_code"), F.lit("no HTTP response")
    )
    wide_row_number = (
        index_of(F.transform(data, lambda line: F.size(line) > F.size(header)), True)
        + 1
    )
    wide_row_message = F.format_string(
        "row %d has more cells than the header", wide_row_number
    )
    position = first_bad_position()
    rejection = (
        F.when(F.col("gate") == HTTP_ERROR, validation_result(HTTP_ERROR, http_message))
        .when(
            F.col("gate") == BAD_HEADER,
            validation_result(BAD_HEADER, f"the body lacks {HEADER}"),
        )
        .when(
            F.array_size(data) == 0,
            validation_result(EMPTY, "no rows follow the header"),
        )
        .when(
            F.array_contains("positions", -1),
            validation_result(MALFORMED, f"line 1 is not {HEADER}"),
        )
        .when(wide_row_number > 0, validation_result(MALFORMED, wide_row_message))
        .otherwise(
            cell_validation_result(
                F.get(header, position), F.get(F.get(data, "bad_row"), position)
            )
        )
    )
    return with_validation_result(with_typed_rows(payloads, FIELDS), rejection)
