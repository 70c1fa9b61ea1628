"""Schema alignment and union helpers for DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from barsmith.functions.parsing import nan_to_null
from barsmith.schemas import DOUBLE, Table


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast ``df`` to the table's schema. Missing columns and NaN values become null."""
    existing_cols = set(df.columns)

    def conform_column(field: StructField) -> Column:
        value = (
            F.col(field.name) if field.name in existing_cols else F.lit(None)
        ).cast(field.dataType)
        return (nan_to_null(value) if field.dataType == DOUBLE else value).alias(
            field.name
        )

    return df.select(*map(conform_column, table.schema))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Apply ``union_by_name``, setting ``tag_col`` to each DataFrame's key in ``dfs``."""
    return union_by_name(
        df.withColumn(tag_col, F.lit(name)) for name, df in dfs.items()
    )


def union_tables(
    tables: Sequence[Table], read: Callable[[Table], DataFrame]
) -> DataFrame:
    """Union all ``tables``, adding ``table_name`` and renaming the date column to ``row_date``."""
    date_renames = dict.fromkeys(("trade_date", "action_date"), "row_date")
    combined = union_with_tag(
        {t.name: read(t).withColumnsRenamed(date_renames) for t in tables}, "table_name"
    )
    return combined.select(
        "table_name", *(name for name in combined.columns if name != "table_name")
    )
