"""Map price frame column labels, which vary between frames, to the raw schema."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.functions.arrays import bind, index_of

DROPPED = "dropped"

# Candidate labels for the date column, in order of preference.
DATE_LABELS = ("trade_date", "Date", "date", "index")

# Source label patterns for each numeric column. Only AdjClose is case-sensitive.
NUMBER_LABELS = {
    "open": "(?i:open)",
    "high": "(?i:high)",
    "low": "(?i:low)",
    "close": "(?i:close)",
    "adj_close": "(?i:adj close|adj_close)|AdjClose",
    "volume": "(?i:volume)",
}

_TWO_LEVEL_LABEL = r"(?s)^\('([^']*)',.*\)\z"


def normalize_labels(labels: Column | str) -> Column:
    """Each label reduced to its field: ``('Open', 'X')`` means ``Open``, and null means ``''``."""
    return F.transform(
        labels,
        lambda label: F.regexp_replace(
            F.coalesce(label, F.lit("")), _TWO_LEVEL_LABEL, "$1"
        ),
    )


def date_column_index(fields: Column) -> Column:
    """Return the zero-based index of the preferred ``DATE_LABELS`` match, defaulting to 0."""
    positions = F.transform(
        F.lit(list(DATE_LABELS)), lambda label: index_of(fields, label)
    )
    return F.coalesce(F.get(F.filter(positions, lambda i: i >= 0), 0), F.lit(0))


def map_fields_to_columns(
    fields: Column, number_labels: Mapping[str, str] = NUMBER_LABELS
) -> Column:
    """Map each field to its raw column name, or to ``DROPPED`` if it has no match."""

    def resolve_column(field: Column, is_date: Column) -> Column:
        matches = (
            F.when(field.rlike(rf"^(?:{pattern})\z"), name)
            for name, pattern in number_labels.items()
        )
        return F.coalesce(F.when(is_date, "trade_date"), *matches, F.lit(DROPPED))

    return bind(
        date_column_index(fields),
        lambda date_idx: F.transform(
            fields, lambda field, i: resolve_column(field, i == date_idx)
        ),
    )
