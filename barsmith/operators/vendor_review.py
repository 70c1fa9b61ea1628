"""Vendor data quality metrics from raw bars: agreement, coverage, restatements and timeliness.

Every operator starts with an aggregation that combines redelivered rows before the shuffle, so
an instrument that is reloaded many times does not cause skew.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.bars import is_bad_bar, positive_or_null
from barsmith.functions.dates import month_start
from barsmith.operators.registry import mapped_entries
from barsmith.operators.survivorship import filter_dated_bars
from barsmith.schemas import BAR_KEY
from barsmith.sources.scratch import materialize
from barsmith.vendors import DEFAULT_PRIORITY, VENDORS, resolve_vendor_priority


def vendor_closes(bars: DataFrame) -> DataFrame:
    """Pivot the latest closes into one column per vendor, for keys priced by at least two vendors.

    A latest close that is not finite and positive becomes null, with no fallback to older loads.
    """
    versioned_close = F.struct("ingest_seq", "close")
    latest_closes = (
        F.max(F.when(F.col("source") == v, versioned_close)).close.alias(v)
        for v in VENDORS
    )
    return (
        filter_dated_bars(bars)
        .groupBy(*BAR_KEY)
        .agg(*latest_closes)
        .withColumns({vendor: positive_or_null(vendor) for vendor in VENDORS})
        .dropna(thresh=2, subset=VENDORS)
    )


def price_breaks(bars: DataFrame, max_ratio: float = 1.005) -> DataFrame:
    """Return the bars whose highest vendor close exceeds ``max_ratio`` times the lowest."""
    max_close = F.greatest(*VENDORS)
    min_close = F.least(*VENDORS)
    sorted_closes = F.col("ordered")
    median_index = (F.size(sorted_closes) - 1) / 2
    median_low = sorted_closes[F.floor(median_index)]
    median_high = sorted_closes[F.ceil(median_index)]
    return (
        vendor_closes(bars)
        .filter(max_close > min_close * max_ratio)
        .withColumn("ordered", F.sort_array(F.array_compact(F.array(*VENDORS))))
        .select(
            *BAR_KEY,
            *(F.col(vendor).alias(f"{vendor}_close") for vendor in VENDORS),
            (median_low / 2 + median_high / 2).alias("median_close"),
            (max_close / min_close - 1).alias("spread"),
        )
    )


def trust_weights(bars: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each vendor's deviation from the weighted consensus and its resulting weight.

    Uses truth discovery based on Li et al., "Resolving Conflicts in Heterogeneous Data" (2014).
    Each iteration scans the shared log closes once and returns one result per vendor.
    """
    log_closes = materialize(
        vendor_closes(bars).select(
            *(F.log(vendor).alias(vendor) for vendor in VENDORS)
        ),
        "closes",
    )
    weights = dict.fromkeys(VENDORS, 1.0)
    for _ in range(iterations - 1):
        stats = _deviations(log_closes, weights).first()
        deviations = {v: stats[v].deviation for v in VENDORS if stats[v].shared_bars}
        weights |= {
            v: math.log(sum(deviations.values()) / dev) for v, dev in deviations.items()
        }

    total_deviation = reduce(
        add, (F.coalesce(f"{vendor}.deviation", F.lit(0.0)) for vendor in VENDORS)
    )
    return (
        _deviations(log_closes, weights)
        .withColumn("total", total_deviation)
        .unpivot("total", list(VENDORS), "source", "fit")
        .filter("fit.shared_bars > 0")
        .select(
            "source",
            "fit.*",
            F.log(F.col("total") / F.col("fit.deviation")).alias("weight"),
        )
    )


def _deviations(log_closes: DataFrame, weights: dict[str, float]) -> DataFrame:
    weighted_sum = reduce(
        add, (F.coalesce(v, F.lit(0.0)) * w for v, w in weights.items())
    )
    total_weight = reduce(
        add, (F.isnotnull(v).cast("int") * w for v, w in weights.items())
    )
    vendor_stats = (
        F.struct(
            F.count(vendor).alias("shared_bars"),
            (F.avg(F.abs(F.col(vendor) - F.col("consensus"))) + 1e-9).alias(
                "deviation"
            ),
        ).alias(vendor)
        for vendor in weights
    )
    return log_closes.withColumn("consensus", weighted_sum / total_weight).agg(
        *vendor_stats
    )


def scorecard(bars: DataFrame, priority: Sequence[str] = DEFAULT_PRIORITY) -> DataFrame:
    """Compute monthly quality and coverage metrics for each vendor.

    Counts raw rows, bad rows, bars covered, bars won on priority and bars no other vendor supplies.
    """
    vendors = resolve_vendor_priority(priority)

    def count_rows(vendor: str) -> Column:
        is_vendor = F.col("source") == vendor
        counts = F.count_if(is_vendor).alias("rows"), F.count_if(
            is_vendor & is_bad_bar()
        ).alias("bad")
        return F.struct(*counts).alias(vendor)

    def count_exclusive_bars(vendor: str, other_vendors: list[str]) -> Column:
        other_rows = reduce(
            add, (F.col(f"{other}.rows") for other in other_vendors), F.lit(0)
        )
        return F.count_if((F.col(f"{vendor}.rows") > 0) & (other_rows == 0))

    def build_metrics(rank: int, vendor: str) -> Column:
        return F.struct(
            F.sum(f"{vendor}.rows").alias("raw_rows"),
            F.sum(f"{vendor}.bad").alias("bad_rows"),
            count_exclusive_bars(vendor, []).alias("bars"),
            count_exclusive_bars(vendor, vendors[:rank]).alias("won_bars"),
            count_exclusive_bars(vendor, [v for v in vendors if v != vendor]).alias(
                "sole_bars"
            ),
            (count_exclusive_bars(vendor, []) / F.count("*")).alias("coverage"),
        ).alias(vendor)

    return (
        filter_dated_bars(bars)
        .groupBy(*BAR_KEY)
        .agg(*map(count_rows, vendors))
        .groupBy(month_start())
        .agg(*(build_metrics(rank, vendor) for rank, vendor in enumerate(vendors)))
        .unpivot("month_start", vendors, "source", "score")
        .filter("score.raw_rows > 0")
        .select("source", "month_start", "score.*")
    )


def restatements(bars: DataFrame) -> DataFrame:
    """Return one row for each change a vendor made to a previously delivered close."""
    load_window = Window.partitionBy(*BAR_KEY, "source").orderBy("ingest_seq")
    return (
        filter_dated_bars(bars)
        .groupBy("source", *BAR_KEY, "ingest_seq")
        .agg(F.max("close").alias("new_close"))
        .select(
            "source",
            *BAR_KEY,
            "ingest_seq",
            F.lag("ingest_seq").over(load_window).alias("previous_seq"),
            F.lag("new_close").over(load_window).alias("old_close"),
            "new_close",
        )
        .filter(F.isnotnull("previous_seq") & ~F.equal_null("old_close", "new_close"))
    )


def delivery_lag(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize the lag in days from trade date to first delivery, per vendor and month.

    The percentiles are exact, computed from a histogram with one row per whole day of lag.
    """
    lag_days = F.datediff(F.col("started_at").cast("date"), "trade_date")
    histogram = (
        filter_dated_bars(bars)
        .join(runs, "ingest_seq")
        .groupBy("source", *BAR_KEY)
        .agg(F.min(lag_days).alias("lag"))
        .groupBy("source", month_start(), "lag")
        .count()
    )
    month_window = Window.partitionBy("source", "month_start")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("arrived") * 100 >= F.col("total") * percent, F.col("lag"))
        )

    return (
        histogram.withColumn(
            "arrived", F.sum("count").over(month_window.orderBy("lag"))
        )
        .withColumn("total", F.sum("count").over(month_window))
        .groupBy("source", "month_start")
        .agg(
            F.sum("count").alias("bars"),
            (F.sum(F.col("lag") * F.col("count")) / F.sum("count")).alias("mean_lag"),
            percentile(50).alias("median_lag"),
            percentile(95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def freshness(
    bars: DataFrame, registry: DataFrame, stale_after_days: int = 14
) -> DataFrame:
    """Report how many days each mapped instrument lags behind its vendor's latest trade date."""
    last_dates = bars.groupBy("instrument_id", "source").agg(
        F.max("trade_date").alias("last_date")
    )
    # Small enough to broadcast: one row per vendor.
    vendor_dates = F.broadcast(
        bars.groupBy("source").agg(F.max("trade_date").alias("latest"))
    )
    days_behind = F.datediff("latest", "last_date")
    status = (
        F.when(F.isnull("last_date"), "never_loaded")
        .when(days_behind > stale_after_days, "stale")
        .otherwise("fresh")
    )
    return (
        mapped_entries(registry)
        .select("instrument_id", "source")
        .distinct()
        .join(last_dates, ["instrument_id", "source"], "left")
        .join(vendor_dates, "source", "left")
        .withColumns({"days_behind": days_behind, "status": status})
        .select("instrument_id", "source", "last_date", "days_behind", "status")
    )
