"""Data quality checks on bars: duplicate keys, null fields and invalid prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.bars import has_non_positive_price, has_null_field, is_bad_bar
from barsmith.schemas import BAR_KEY, CORE_PRICES

# Message prefix for each check, in reporting order.
CHECK_MESSAGES = {
    "duplicate_keys": "Duplicate keys in {table}: ",
    "null_fields": "Nulls in key fields: ",
    "non_positive_ohlc": "Non-positive OHLC rows: ",
}

QUALITY_METRICS = ("raw_rows", "null_fields", "non_positive_ohlc", "bad_rows")


def row_metrics(bars: DataFrame, *group_cols: str) -> DataFrame:
    """Select each bar's ``group_cols``, key and a 0/1 count for each of the ``QUALITY_METRICS``."""
    flags = (F.lit(True), has_null_field(), has_non_positive_price(), is_bad_bar())
    counts = (
        flag.cast("long").alias(name)
        for name, flag in zip(QUALITY_METRICS, flags, strict=True)
    )
    return bars.select(*group_cols, *BAR_KEY, *counts)


def sum_by_key(metrics: DataFrame, *group_cols: str) -> DataFrame:
    return metrics.groupBy(*group_cols, *BAR_KEY).agg(
        *(F.sum(name).alias(name) for name in QUALITY_METRICS)
    )


def key_metrics(bars: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the ``QUALITY_METRICS`` by ``group_cols`` and bar key."""
    return sum_by_key(row_metrics(bars, *group_cols), *group_cols)


def check_aggregates() -> list[Column]:
    """Return aggregate expressions that reduce per-key metrics to one count per check."""
    return [
        F.count_if(F.col("raw_rows") > 1).alias("duplicate_keys"),
        F.sum("null_fields").alias("null_fields"),
        F.sum("non_positive_ohlc").alias("non_positive_ohlc"),
    ]


def check_counts(bars: DataFrame) -> DataFrame:
    """Return one row with the violation count for each check, computed in a single scan."""
    return key_metrics(bars).agg(*check_aggregates()).fillna(0)


def quality_report(bars: DataFrame, table_name: str = CORE_PRICES.name) -> DataFrame:
    """Return one numbered message per failed check, or no rows if all checks pass."""
    check_results = (
        F.struct(
            F.lit(check_no).alias("check_no"),
            F.lit(name).alias("check_name"),
            F.col(name).alias("violations"),
            F.concat(F.lit(template.format(table=table_name)), name).alias("message"),
        )
        for check_no, (name, template) in enumerate(CHECK_MESSAGES.items(), start=1)
    )
    return (
        check_counts(bars)
        .select(F.inline(F.array(*check_results)))
        .filter("violations > 0")
    )


def load_quality(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Run the checks per vendor and load, to trace bad rows to the load that ingested them."""
    load_metrics = (
        key_metrics(bars, "source", "ingest_seq")
        .groupBy("source", "ingest_seq")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.count_distinct("instrument_id").alias("instruments"),
            *check_aggregates(),
        )
    )
    return load_metrics.join(runs, "ingest_seq", "left").select(
        "source", "ingest_seq", "started_at", "raw_rows", "instruments", *CHECK_MESSAGES
    )


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null or duplicate primary key values, with the row count for each."""
    has_null_key = has_null_field(keys)
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(has_null_key | (F.col("row_count") > 1))
        .withColumn(
            "violation", F.when(has_null_key, "null_key").otherwise("duplicate_key")
        )
        .select(*keys, "violation", "row_count")
    )
