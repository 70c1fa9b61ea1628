"""Table maintenance jobs. Each writes to a new directory and leaves its input unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barsmith.functions.bars import violated_rules
from barsmith.operators.actions import deduplicate_actions
from barsmith.schemas import (
    CORE_ACTIONS,
    CORE_PRICES,
    LONG,
    RAW_PRICE_TABLES,
    STRING,
    Table,
)
from barsmith.session import run_map_concurrently, run_concurrently
from barsmith.sources.tables import read_price_feeds, write_table

CLEAN_BARS = CORE_PRICES.extended("clean_bars")
QUARANTINED_BARS = CORE_PRICES.extended(
    "quarantined_bars", rule_names=ArrayType(STRING)
)
CLEANED_ACTIONS = CORE_ACTIONS.extended(CORE_ACTIONS.name, copies=LONG, variants=LONG)


def compact_raw_prices(
    spark: SparkSession, raw_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Deduplicate identical redeliveries and return the written tables, keyed by vendor.

    Each row keeps its latest ``ingest_seq``, so ``out_dir`` produces the same golden bars as
    ``raw_dir``. It also records its ``first_seq`` and number of ``copies``.
    """
    feeds = read_price_feeds(spark, raw_dir)

    def compact_vendor(vendor: str) -> tuple[str, DataFrame]:
        table = RAW_PRICE_TABLES[vendor]
        dedup_cols = [
            name for name in table.columns if name not in ("source", "ingest_seq")
        ]
        deduplicated = (
            feeds[vendor]
            .groupBy(*dedup_cols)
            .agg(
                F.lit(vendor).alias("source"),
                F.min("ingest_seq").alias("first_seq"),
                F.max("ingest_seq").alias("ingest_seq"),
                F.count("*").alias("copies"),
            )
        )
        compacted_table = table.extended(table.name, first_seq=LONG, copies=LONG)
        written = write_table(deduplicated, out_dir, compacted_table)
        actual = written.agg(F.sum("copies")).first()[0] or 0
        expected = feeds[vendor].count()
        if actual != expected:
            raise RuntimeError(
                f"compacted {table.name} stands for {actual} rows, not {expected}"
            )
        return vendor, written

    return dict(run_map_concurrently(spark, compact_vendor, feeds))


def clean_action_fact(actions: DataFrame, out_dir: str) -> DataFrame:
    """Deduplicate the corporate action fact table, write it and return the written table."""
    return write_table(deduplicate_actions(actions), out_dir, CLEANED_ACTIONS)


def quarantine_bars(bars: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid and invalid bars to separate tables and return ``(clean, quarantined)``."""
    violations = violated_rules()
    validated = bars.withColumn("rule_names", F.split(violations, ","))
    is_clean = violations == ""
    clean, quarantined = run_concurrently(
        bars.sparkSession,
        lambda: write_table(validated.filter(is_clean), out_dir, CLEAN_BARS),
        lambda: write_table(validated.filter(~is_clean), out_dir, QUARANTINED_BARS),
    )
    return clean, quarantined
