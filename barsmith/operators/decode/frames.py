"""Decode Yahoo downloads: tables of string cells with vendor-specific column labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.arrays import index_of, size_or_zero
from barsmith.functions.dates import DEFAULT_LOOKBACK_YEARS, within_lookback
from barsmith.functions.labels import (
    DROPPED,
    NUMBER_LABELS,
    map_fields_to_columns,
    normalize_labels,
)
from barsmith.functions.parsing import NAN_SPELLINGS, local_date, round_volume
from barsmith.operators.decode.payloads import (
    EMPTY,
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

PRICES = "prices"
ACTIONS = "actions"

PRICE_FIELDS = (
    Field("trade_date", local_date),
    *number_fields(*OHLC, "adj_close"),
    Field("volume", round_volume),
)
ACTION_FIELDS = (
    Field("action_date", local_date),
    *number_fields("dividend", "split_coeff"),
)

# Case-sensitive mapping from action frame labels to raw column names.
ACTION_LABELS = {
    "Date": "action_date",
    "Dividends": "dividend",
    "Stock Splits": "split_coeff",
}


def with_price_targets(
    frames: DataFrame, number_labels: Mapping[str, str] = NUMBER_LABELS
) -> DataFrame:
    """Add ``fields`` (the normalized labels) and ``targets`` (the raw columns they map to)."""
    return frames.withColumn("fields", normalize_labels("column_labels")).withColumn(
        "targets", map_fields_to_columns(F.col("fields"), number_labels)
    )


def with_action_targets(frames: DataFrame) -> DataFrame:
    """Add ``targets``: the raw column that each label maps to."""
    label_map = F.create_map(
        *(F.lit(text) for pair in ACTION_LABELS.items() for text in pair)
    )
    targets = F.transform(
        "column_labels", lambda label: F.coalesce(label_map[label], F.lit(DROPPED))
    )
    return frames.withColumn("targets", targets)


def decode_price_frames(
    frames: DataFrame,
    lookback_years: int = DEFAULT_LOOKBACK_YEARS,
    number_labels: Mapping[str, str] = NUMBER_LABELS,
) -> DataFrame:
    """Decode price frames and keep the bars within the lookback from each frame's fetch date.

    Missing numeric columns are null. An invalid row rejects its frame even outside the lookback.
    """
    decoded = _decode(
        with_price_targets(frames, number_labels), PRICE_FIELDS, pad_missing=True
    )
    fetch_date = F.col("fetched_at").cast("date")
    recent_rows = F.filter(
        "rows", lambda row: within_lookback(row.trade_date, fetch_date, lookback_years)
    )
    return decoded.withColumn("rows", recent_rows)


def decode_action_frames(frames: DataFrame) -> DataFrame:
    """Decode dividend and split frames, using the exchange's local date."""
    return _decode(with_action_targets(frames), ACTION_FIELDS, pad_missing=False)


def _decode(frames: DataFrame, fields: Sequence[Field], pad_missing: bool) -> DataFrame:
    """Decode frames that have ``targets``. The first field is the date, which is required."""
    field_names = F.lit([field.name for field in fields])

    def normalize_cell(cell: Column, idx: Column) -> Column:
        has_value = ~cell.isin("", *NAN_SPELLINGS)
        return F.when(idx == 0, F.coalesce(cell, F.lit(""))).when(has_value, cell)

    def extract_cells(row: Column) -> Column:
        return F.transform(
            F.transform("positions", lambda idx: F.get(row, idx)), normalize_cell
        )

    payloads = frames.select(
        "*",
        F.col("frame_id").alias("payload_id"),
        size_or_zero("cells").cast("long").alias("landed_rows"),
        F.transform(field_names, lambda name: index_of("targets", name)).alias(
            "positions"
        ),
    ).withColumn("texts", F.transform("cells", extract_cells))

    num_columns = size_or_zero("targets")
    num_matched = F.size(F.array_remove("positions", -1))
    has_invalid_labels = (
        (num_columns == 0)
        | (num_matched < (1 if pad_missing else len(fields)))
        | (num_matched < F.size(F.array_remove("targets", DROPPED)))
    )
    labels_message = F.format_string(
        "missing or clashing columns in [%s]", F.concat_ws(", ", "column_labels")
    )
    ragged_row_number = (
        index_of(
            F.transform("cells", lambda row: size_or_zero(row) != num_columns), True
        )
        + 1
    )
    position = first_bad_position()
    bad_row_cells = F.get("cells", "bad_row")
    rejection = (
        F.when(
            F.col("landed_rows") == 0, validation_result(EMPTY, "the frame has no rows")
        )
        .when(has_invalid_labels, validation_result(MALFORMED, labels_message))
        .when(
            ragged_row_number > 0,
            validation_result(
                MALFORMED,
                F.format_string("row %d has another width", ragged_row_number),
            ),
        )
        .otherwise(
            cell_validation_result(
                F.get("column_labels", position), F.get(bad_row_cells, position)
            )
        )
    )
    return with_validation_result(
        with_typed_rows(payloads, fields),
        rejection,
        "feed",
        "fetched_at",
        "landed_rows",
    )


def summarize_layouts(frames: DataFrame) -> DataFrame:
    """Count price frames per load and field-to-target mapping, including missing targets."""

    def make_pair(field: Column, target: Column) -> Column:
        return F.struct(field.alias("field"), target.alias("target"))

    missing_targets = F.array_except(
        F.lit([field.name for field in PRICE_FIELDS]), "targets"
    )
    pairs = F.array_union(
        F.zip_with("fields", "targets", make_pair),
        F.transform(
            missing_targets, lambda target: make_pair(F.lit("(missing)"), target)
        ),
    )
    return (
        with_price_targets(frames.filter(F.array_size("column_labels") > 0))
        .select("ingest_seq", F.inline(pairs))
        .groupBy("ingest_seq", "field", "target")
        .agg(F.count("*").alias("frames"))
    )
