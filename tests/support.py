"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from barsmith.schemas import Table


def arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def frame(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(table, rows), table.schema)


def write_part(data_dir: str | Path, table: Table, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to a table in ``data_dir``."""
    target = Path(data_dir) / f"{table.name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows), target / f"part-{len(list(target.iterdir()))}.parquet"
    )


def make_daily_bars(instrument_id: str, closes: Iterable[float]) -> list[dict]:
    """Build valid daily bars with the given close prices, starting on 2000-01-01."""
    return [
        {
            "instrument_id": instrument_id,
            "trade_date": date(2000, 1, 1) + timedelta(days=day_offset),
            **{
                "open": close,
                "high": close * 1.01,
                "low": close * 0.99,
                "close": close,
            },
            "volume": 1000,
        }
        for day_offset, close in enumerate(closes)
    ]


def list_files(directory: str | Path) -> set[str]:
    return {str(path) for path in Path(directory).rglob("*")}


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that columns, types and rows match DuckDB's, ignoring order and float rounding."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert sorted(actual.column_names) == sorted(
        expected.column_names
    ), expected.column_names
    expected = expected.select(actual.column_names)
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type.id == expected_field.type.id, (
            actual_field,
            expected_field,
        )
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual, expected = (
        sorted(rows, key=_doubles_last_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: Sequence) -> list:
    return [(value is not None, value) for value in row]


def _doubles_last_sort_key(row: Sequence) -> tuple:
    exact_values = [None if isinstance(value, float) else value for value in row]
    return _sort_key(exact_values), [
        f"{v + 0.0:.9g}" if isinstance(v, float) else "" for v in row
    ]
