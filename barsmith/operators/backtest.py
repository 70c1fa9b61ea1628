"""Backtest a momentum strategy on the golden history without look-ahead bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.keyed import number_rows
from barsmith.operators.timeline import (
    PLAUSIBLE_LOG_RETURN,
    filter_priced_bars,
    product_over,
    cumulative_window,
    total_growth,
    with_step_actions,
)
from barsmith.sources.scratch import materialize

# Round signals so that floating-point multiplication order cannot affect tie-breaking.
_SIGNAL_DECIMALS = 9


def monthly_growth(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute total ``growth`` per instrument and month with a bar. Implausible days count as 1."""
    is_plausible = F.abs(F.log(total_growth())) <= PLAUSIBLE_LOG_RETURN
    return (
        with_step_actions(filter_priced_bars(bars), actions)
        .groupBy("instrument_id", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.product(F.when(is_plausible, total_growth()).otherwise(1.0)).alias(
                "growth"
            )
        )
    )


def momentum_signals(monthly: DataFrame, lookback_months: int = 6) -> DataFrame:
    """Compute the ``signal`` (growth over the lookback) and the following month's ``growth``.

    An instrument needs bars in every lookback month. One that then stops trading is still held
    for the month, at a growth of 1, to avoid survivorship bias.
    """
    month = F.col("month_start")
    instrument_window = Window.partitionBy("instrument_id").orderBy(month)
    lookback_window = instrument_window.rowsBetween(
        1 - lookback_months, Window.currentRow
    )
    lookback_start = F.lag(month, lookback_months - 1).over(instrument_window)
    has_next_month = F.lead(month).over(instrument_window) == F.add_months(month, 1)
    signals = monthly.select(
        "instrument_id",
        F.add_months(month, 1).alias("held_in"),
        F.round(product_over("growth", lookback_window), _SIGNAL_DECIMALS).alias(
            "signal"
        ),
        F.when(has_next_month, F.lead("growth").over(instrument_window))
        .otherwise(1.0)
        .alias("next_growth"),
        (lookback_start == F.add_months(month, 1 - lookback_months)).alias(
            "is_unbroken"
        ),
    )
    last_month = monthly.agg(F.max(month)).scalar()
    return (
        signals.filter(F.col("is_unbroken") & (F.col("held_in") <= last_month))
        .drop("is_unbroken")
        .toDF("instrument_id", "month_start", "signal", "growth")
    )


def sort_into_portfolios(signals: DataFrame, portfolios: int = 5) -> DataFrame:
    """Add ``portfolio``: the instrument's signal quantile within its month, where 1 is the lowest.

    Each month contains every instrument, so large months are ranked across multiple tasks.
    """
    ranked = number_rows(
        signals, ["month_start"], [F.col("signal"), F.col("instrument_id")], "k"
    )
    # Small enough to broadcast: one row per month.
    monthly_counts = F.broadcast(
        signals.groupBy("month_start").agg(F.count("*").alias("n"))
    )
    portfolio = F.ceil(portfolios * F.col("k") / F.col("n")).cast("int")
    return ranked.join(monthly_counts, "month_start").select(
        *signals.columns, portfolio.alias("portfolio")
    )


def portfolio_performance(holdings: DataFrame) -> DataFrame:
    """Compute ``members``, ``entrants``, mean ``growth`` and ``wealth`` per month and portfolio."""
    instrument_window = Window.partitionBy("instrument_id").orderBy("month_start")
    is_retained = (F.lag("portfolio").over(instrument_window) == F.col("portfolio")) & (
        F.lag("month_start").over(instrument_window) == F.add_months("month_start", -1)
    )
    running_window = cumulative_window(
        Window.partitionBy("portfolio").orderBy("month_start")
    )
    return (
        holdings.withColumn("stays", is_retained)
        .groupBy("month_start", "portfolio")
        .agg(
            F.count("*").alias("members"),
            (F.count("*") - F.count_if("stays")).alias("entrants"),
            F.avg("growth").alias("growth"),
        )
        .withColumn("wealth", product_over("growth", running_window))
    )


def momentum_backtest(
    bars: DataFrame, actions: DataFrame, lookback_months: int = 6, portfolios: int = 5
) -> DataFrame:
    """Backtest monthly rebalanced momentum portfolios, ignoring transaction costs."""
    monthly = materialize(monthly_growth(bars, actions), "monthly-growth")
    signals = materialize(momentum_signals(monthly, lookback_months), "signals")
    return portfolio_performance(sort_into_portfolios(signals, portfolios))
