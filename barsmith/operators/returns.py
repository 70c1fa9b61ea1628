"""Prices and returns adjusted for splits and dividends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.timeline import (
    instrument_date_window,
    union_bars_and_actions,
    last_closes,
    price_growth,
    filter_priced_bars,
    product_over,
    cumulative_window,
    filter_splits,
    total_growth,
    with_step_actions,
)
from barsmith.schemas import BAR_KEY, OHLC


def back_adjust(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust each bar for later splits and dividends, up to the instrument's last bar."""
    # Sort latest first, with bars before same-day actions, so only later actions adjust a bar.
    reverse_window = cumulative_window(
        Window.partitionBy("instrument_id").orderBy(
            F.desc("trade_date"), F.desc("is_bar")
        )
    )
    ex_close = F.col("ex_close")
    adjustment_factor = F.try_divide("dividend_factor", "split_factor")
    return (
        union_bars_and_actions(filter_priced_bars(bars), actions)
        .withColumn("ex_close", F.last("close", ignorenulls=True).over(reverse_window))
        .filter(F.isnotnull(ex_close))
        .withColumns(
            {
                "split_factor": product_over("ratio", reverse_window),
                "dividend_factor": product_over(
                    ex_close / (ex_close + F.col("cash")), reverse_window
                ),
            }
        )
        .filter("is_bar")
        .select(
            *BAR_KEY,
            "split_factor",
            "dividend_factor",
            *(
                (F.col(name) * adjustment_factor).alias(f"adjusted_{name}")
                for name in OHLC
            ),
            (F.col("volume") * F.col("split_factor")).alias("adjusted_volume"),
        )
    )


def total_returns(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each bar's growth with and without dividends, and a base-1 ``wealth`` index."""
    return with_step_actions(filter_priced_bars(bars), actions).select(
        *BAR_KEY,
        "previous_date",
        price_growth().alias("price_growth"),
        total_growth().alias("total_growth"),
        product_over(total_growth(), cumulative_window(instrument_date_window())).alias(
            "wealth"
        ),
    )


def performance(
    bars: DataFrame, actions: DataFrame, horizons: Sequence[int] = (30, 91, 365)
) -> DataFrame:
    """Compute trailing total growth per horizon, in days before the latest overall trade date.

    An instrument is included only for horizons that start within its history. Bars older than the
    longest horizon are reduced to the last one per instrument to limit the shuffle.
    """
    bars = filter_priced_bars(bars).select(*BAR_KEY, "close")
    snapshot_date = F.lit(bars.agg(F.max("trade_date")).first()[0]).cast("date")
    is_recent = F.col("trade_date") > F.date_sub(snapshot_date, max(horizons))
    lookback_bars = bars.filter(is_recent).unionByName(
        last_closes(bars.filter(~is_recent))
    )
    cutoff = F.date_sub(snapshot_date, "horizon_days")
    return (
        with_step_actions(lookback_bars, actions)
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .filter(F.col("trade_date") > cutoff)
        .groupBy("instrument_id", "horizon_days", cutoff.alias("cutoff"))
        .agg(
            F.min("previous_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count("*").alias("bars"),
            F.product(total_growth()).alias("total_growth"),
        )
        .filter("start_date <= cutoff")
        .drop("cutoff")
    )


def top_movers(bars: DataFrame, actions: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers. Each task shuffles only its local ``top_n``."""
    growth = F.col("growth")
    is_gain = growth > 1
    rank_window = Window.partitionBy("trade_date", "direction").orderBy(
        F.when(is_gain, -growth).otherwise(growth), "instrument_id"
    )
    return (
        with_step_actions(filter_priced_bars(bars), filter_splits(actions))
        .withColumn("growth", price_growth())
        .filter(growth != 1)
        .withColumn("direction", F.when(is_gain, "up").otherwise("down"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("trade_date", "direction", "place", "instrument_id", "close", "growth")
    )
