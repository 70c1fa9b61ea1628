"""Trailing dividend yields and ex-dividend price reactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.dates import month_start
from barsmith.operators.timeline import (
    instrument_date_window,
    union_bars_and_actions,
    last_closes,
    filter_priced_bars,
    with_step_actions,
)
from barsmith.schemas import BAR_KEY


def trailing_yield(
    bars: DataFrame, actions: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Compute split-adjusted trailing dividends per share and yield at each month's last bar."""
    month_ends = last_closes(filter_priced_bars(bars), month_start())
    trailing_window = (
        Window.partitionBy("instrument_id")
        .orderBy(F.unix_date("trade_date"))
        .rangeBetween(1 - lookback_days, Window.currentRow)
    )
    action_struct = F.when(~F.col("is_bar"), F.struct("trade_date", "cash", "ratio"))
    # Accumulate in date order so each split adjusts only the dividends paid before its date.
    trailing_cash = F.aggregate(
        "recent", F.lit(0.0), lambda acc, action: acc / action.ratio + action.cash
    )
    return (
        union_bars_and_actions(month_ends, actions)
        .withColumn("recent", F.collect_list(action_struct).over(trailing_window))
        .filter("is_bar")
        .select(
            *BAR_KEY,
            "close",
            F.size(F.filter("recent", lambda action: action.cash > 0))
            .cast("long")
            .alias("payments"),
            trailing_cash.alias("trailing_cash"),
        )
        .withColumn("dividend_yield", F.col("trailing_cash") / F.col("close"))
    )


def ex_dividend_reaction(
    bars: DataFrame, actions: DataFrame, volume_bars: int = 20
) -> DataFrame:
    """Compute the expected and actual price moves and the relative volume for each dividend."""
    positive_volume = F.when(F.col("volume") > 0, F.col("volume"))
    avg_volume = F.avg(positive_volume).over(
        instrument_date_window().rowsBetween(-volume_bars, -1)
    )
    cash = F.col("payment.cash")
    ratio = F.col("payment.ratio")
    previous_close = F.col("previous_close")
    return (
        with_step_actions(filter_priced_bars(bars), actions)
        .withColumn("relative_volume", positive_volume / avg_volume)
        .filter(F.isnotnull("previous_date"))
        .withColumn("payment", F.explode("payments"))
        .select(
            "instrument_id",
            "payment.action_date",
            cash,
            F.col("previous_date").alias("before_date"),
            F.col("trade_date").alias("ex_date"),
            (1 - cash * ratio / previous_close).alias("expected_growth"),
            (F.col("close") * ratio / previous_close).alias("actual_growth"),
            "relative_volume",
        )
    )
