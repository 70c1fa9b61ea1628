"""Approximate aggregations that use mergeable sketches to avoid shuffling entire tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from barsmith.functions.dates import month_start
from barsmith.operators.survivorship import filter_dated_bars
from barsmith.operators.timeline import with_growth
from barsmith.schemas import BAR_KEY, DATE, LONG, STRING, define_table

FEED_SUMMARIES = define_table(
    "feed_summaries",
    source=STRING,
    month_start=DATE,
    raw_rows=LONG,
    instruments=BinaryType(),
    bars=BinaryType(),
)

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
_HLL_LOG_REGISTERS = 14


def summarize_feeds(bars: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of ids and bar keys per vendor and month."""
    return (
        filter_dated_bars(bars)
        .groupBy("source", month_start())
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg(F.xxhash64("instrument_id"), _HLL_LOG_REGISTERS).alias(
                "instruments"
            ),
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), _HLL_LOG_REGISTERS).alias("bars"),
        )
    )


def estimate_cardinality(summaries: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids and bars by vendor and month, with ``all`` totals.

    ``summaries`` may contain multiple rows per vendor and month, one from each load.
    """
    return (
        summaries.withColumn("trade_month", F.date_format("month_start", "yyyy-MM"))
        .cube("source", "trade_month")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("instruments")).alias("instruments"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("bars"),
        )
        .fillna("all")
    )


def growth_quantiles(
    bars: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate daily growth percentiles per month, with a rank error of about ``n / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        with_growth(bars)
        .groupBy(month_start())
        .agg(
            F.count("*").alias("observations"),
            F.percentile_approx("growth", probabilities, accuracy).alias("growth"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select("month_start", "observations", F.inline(F.arrays_zip("pct", "growth")))
        .select("month_start", "pct", "observations", "growth")
    )


def reload_heavy_hitters(
    bars: DataFrame, min_share: float = 0.02, max_error: float = 0.005
) -> DataFrame:
    """Find ids with at least ``min_share`` of a vendor's rows, using a frequent-items sketch.

    Counts are accurate to within ``max_error`` times the vendor's row count, so ids up to that
    margin below ``min_share`` may also be returned.
    """
    cutoff = min_share - max_error
    # The sketch error is at most 3.5 / num_counters, and at most top_k ids can exceed the cutoff.
    num_counters = int(8 / max_error)
    top_k = int(2 / cutoff)
    frequent_items = F.expr(f"approx_top_k(instrument_id, {top_k}, {num_counters})")
    return (
        bars.groupBy("source")
        .agg(frequent_items.alias("frequent"), F.count("*").alias("table_rows"))
        .select("source", F.inline("frequent"), "table_rows")
        .toDF("source", "instrument_id", "estimated_rows", "table_rows")
        .filter(F.col("estimated_rows") >= F.col("table_rows") * cutoff)
    )
