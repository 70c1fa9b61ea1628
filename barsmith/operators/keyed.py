"""Skew-resistant helpers for per-key deduplication, joins and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.sources.scratch import materialize

HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key at the hot-key threshold.
_EXPECTED_SAMPLE_HITS = 50


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, with all its columns.

    Spark plans this as a window group limit on both sides of the shuffle, so each task shuffles
    at most one row per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner and left outer/semi/anti joins."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast through the driver.

    Spark estimates sizes from compressed files and ignores rows added by ``explode``, so it can
    mistake millions of rows for a small table. Skewed join partitions are still split.
    """
    return df.hint("merge")


def lookup_table(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key for joining to a table that may be skewed.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle. Grouping by a struct stops the join from reusing this aggregate's partitioning.
    """
    grouped = df.groupBy(F.struct(*keys).alias("_key")).agg(*aggregates)
    return grouped.select("_key.*", *grouped.columns[1:])


def lookup_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``df`` as a ``lookup_table``."""
    return lookup_table(df, keys, F.count("*")).select(*keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Sample ``df`` to find keys with approximately ``hot_rows`` rows or more.

    The estimate is only used to choose between plans that give the same result.
    """
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / hot_rows)
    counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return counts.filter(F.col("count") >= hot_rows * fraction).select(*keys)


def deduplicate_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Reduce each hot key to its first row, ahead of a step that deduplicates all keys."""
    hot_keys = find_hot_keys(df, keys, hot_rows)
    if hot_keys.isEmpty():
        return df
    hot_keys = materialize(hot_keys, "hot-keys")
    deduplicated = first_per_key(
        null_safe_join(df, hot_keys, keys, "left_semi"), keys, order_by
    )
    return null_safe_join(df, hot_keys, keys, "left_anti").unionByName(deduplicated)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Number each key's rows from 1. Hot keys are split across tasks; other keys use a window."""
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    hot_keys = find_hot_keys(df, keys, hot_rows)
    if hot_keys.isEmpty():
        return df.withColumn(output_col, row_number)
    hot_keys = materialize(hot_keys, "hot-keys")
    non_skewed_rows = null_safe_join(df, hot_keys, keys, "left_anti").withColumn(
        output_col, row_number
    )
    skewed_rows = null_safe_join(df, hot_keys, keys, "left_semi")
    return non_skewed_rows.unionByName(
        number_rows_distributed(skewed_rows, keys, order_by, output_col)
    )


def number_rows_distributed(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    run: int = 10_000,
) -> DataFrame:
    """Number each key's rows from 1 without shuffling all of them to a single task.

    Duplicate rows are collapsed into counts and range-partitioned. Each partition is numbered
    independently, then offset by the key's row count in earlier partitions. Duplicates are
    expanded again in batches of ``run``.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    partitioned = materialize(
        row_counts.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )

    def count_preceding_rows(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_copies").over(running_window) - F.col("_copies")

    partition_keys = [*keys, "_slice"]
    partition_offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum("_copies").alias("_copies"))
        .withColumn(
            "_offset", count_preceding_rows(Window.partitionBy(*keys).orderBy("_slice"))
        )
        .drop("_copies")
    )
    with_local_offsets = partitioned.withColumn(
        "_before",
        count_preceding_rows(Window.partitionBy(*partition_keys).orderBy(*order_by)),
    )
    row_offset = F.col("_offset") + F.col("_before")
    last_row_number = row_offset + F.col("_copies")
    return (
        null_safe_join(with_local_offsets, partition_offsets, partition_keys, "inner")
        .withColumn(
            "_start", F.explode(F.sequence(row_offset + 1, last_row_number, F.lit(run)))
        )
        .repartition(*keys, "_start")
        .select(
            *df.columns,
            F.explode(
                F.sequence(
                    "_start", F.least(F.col("_start") + run - 1, last_row_number)
                )
            ).alias(output_col),
        )
    )
