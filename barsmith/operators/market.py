"""Cross-instrument metrics: indices, betas, turnover and dual-listing spreads."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.dates import month_start
from barsmith.functions.identifiers import normalize_code
from barsmith.operators.registry import instrument_attribute
from barsmith.operators.timeline import (
    TRADING_DAYS_PER_YEAR,
    instrument_date_window,
    plausible_returns,
    filter_priced_bars,
    cumulative_window,
    split_adjusted_values,
)


def asset_class_index(
    bars: DataFrame, registry: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute an equal-weighted daily price index for each asset class."""
    running_window = cumulative_window(
        Window.partitionBy("asset_class").orderBy("trade_date")
    )
    return (
        plausible_returns(bars)
        .join(instrument_attribute(registry, "asset_class"), "instrument_id", "left")
        .fillna({"asset_class": "unknown"})
        .groupBy("asset_class", "trade_date")
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.col("log_return") > 0).alias("advancers"),
            F.avg("growth").alias("growth"),
        )
        .withColumn(
            "index_level", F.product("growth").over(running_window) * base_level
        )
    )


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add ``market_return``, the mean ``log_return`` of all instruments on each trade date."""
    # Safe to broadcast: one row per day, regardless of the number of instruments.
    market_returns = returns.groupBy("trade_date").agg(
        F.avg("log_return").alias("market_return")
    )
    return returns.join(F.broadcast(market_returns), "trade_date")


def market_beta(bars: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each instrument's annualized volatility, market beta and market correlation."""

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    both_have_variance = has_variance("market_return") & has_variance("log_return")
    covariance = F.covar_samp("log_return", "market_return")
    beta = F.try_divide(covariance, F.var_samp("market_return"))
    correlation = F.try_divide(
        covariance, F.stddev("log_return") * F.stddev("market_return")
    )
    return (
        with_market_return(plausible_returns(bars))
        .groupBy("instrument_id")
        .agg(
            F.count("*").alias("observations"),
            F.when(has_variance("market_return"), beta).alias("beta"),
            F.when(both_have_variance, correlation).alias("correlation"),
            (F.stddev("log_return") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "volatility"
            ),
        )
        .filter(F.col("observations") >= min_returns)
    )


def turnover_rollup(
    bars: DataFrame, dimension: DataFrame, registry: DataFrame
) -> DataFrame:
    """Roll up traded value by currency, venue and month. Subtotals never mix currencies."""
    monthly_turnover = (
        filter_priced_bars(bars)
        .filter(F.col("volume") >= 0)
        .groupBy("instrument_id", month_start())
        .agg(
            F.count("*").alias("bars"),
            F.sum(F.col("close") * F.col("volume")).alias("turnover"),
        )
    )
    currencies = dimension.select(
        "instrument_id", normalize_code("currency").alias("currency")
    )
    group_cols = ["currency", "venue", "month_start"]
    grain = (
        F.when(F.isnull("venue"), "currency")
        .when(F.isnull("month_start"), "venue")
        .otherwise("month")
    )
    return (
        monthly_turnover.join(currencies, "instrument_id", "left")
        .join(instrument_attribute(registry, "venue"), "instrument_id", "left")
        .fillna("UNKNOWN", ["currency", "venue"])
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            F.sum("bars").alias("bars"),
            F.count_distinct("instrument_id").alias("instruments"),
            F.sum("turnover").alias("turnover"),
        )
        .select(grain.alias("grain"), "*")
    )


def dual_listing_spread(
    bars: DataFrame,
    actions: DataFrame,
    registry: DataFrame,
    max_age_days: int = 5,
    baseline_rows: int = 20,
    expected_range: tuple[float, float] = (0.97, 1.03),
) -> DataFrame:
    """Compute each secondary listing's price ratio to its home listing, and flag drift.

    Each home bar is forward-filled for up to ``max_age_days``, which turns the as-of join into an
    equi-join on home id and date. Having the date in the join key avoids skew when a home listing
    has many secondary listings.
    """
    pairs = (
        registry.filter("instrument_id <> home_id")
        .select("instrument_id", "home_id")
        .distinct()
    )
    paired_ids = pairs.select(
        F.explode(F.array(*pairs.columns)).alias("instrument_id")
    ).distinct()
    prices = split_adjusted_values(
        bars.join(paired_ids, "instrument_id", "semi"), actions
    )
    valid_to = F.date_sub(F.lead("trade_date").over(instrument_date_window()), 1)
    daily_home_prices = (
        prices.withColumn(
            "good_until", F.least(valid_to, F.date_add("trade_date", max_age_days))
        )
        .withColumn("day", F.explode(F.sequence("trade_date", "good_until")))
        .select("instrument_id", "day", "trade_date", "value")
        .toDF("home_id", "trade_date", "home_date", "home_value")
    )
    pair_window = Window.partitionBy("instrument_id", "home_id").orderBy("trade_date")
    baseline = F.when(
        F.row_number().over(pair_window) > baseline_rows,
        F.avg("price_ratio").over(pair_window.rowsBetween(-baseline_rows, -1)),
    )
    return (
        prices.join(pairs, "instrument_id")
        .join(daily_home_prices, ["home_id", "trade_date"])
        .withColumn("price_ratio", F.try_divide("value", "home_value"))
        .select("instrument_id", "home_id", "trade_date", "home_date", "price_ratio")
        .withColumn("relative_ratio", F.try_divide("price_ratio", baseline))
        .withColumn(
            "alert", F.col("relative_ratio").between(*expected_range).eqNullSafe(False)
        )
    )
