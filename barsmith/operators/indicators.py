"""Technical indicators over split-adjusted values."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.operators.timeline import (
    TRADING_DAYS_PER_YEAR,
    instrument_date_window,
    cumulative_window,
)
from barsmith.schemas import BAR_KEY


def rolling_indicators(values: DataFrame) -> DataFrame:
    """Compute moving averages, the one-year high and volatility. Windows count bars, not days.

    Spark rescans a sliding window frame for every row, so long-window aggregates are built by
    combining lagged short-window aggregates.
    """

    def require_min_bars(min_bars: int, value: Column) -> Column:
        return F.when(F.col("bar_no") >= min_bars, value)

    def moving_average(window_size: int) -> Column:
        return require_min_bars(
            window_size, sum(_tiles("sum_10", 10, window_size)) / window_size
        )

    numbered = values.withColumns(
        {
            "bar_no": F.row_number().over(instrument_date_window()),
            "log_return": F.log(
                F.try_divide("value", F.lag("value").over(instrument_date_window()))
            ),
            "sum_10": F.sum("value").over(_trailing_window(10)),
            "high_10": F.max("value").over(_trailing_window(10)),
        }
    )
    daily_volatility = F.stddev_samp("log_return").over(_trailing_window(20))
    indicators = numbered.withColumns(
        {
            "sma_20": moving_average(20),
            "sma_50": moving_average(50),
            "high_50": F.greatest(*_tiles("high_10", 10, 50)),
            "volatility_20": require_min_bars(
                21, daily_volatility * math.sqrt(TRADING_DAYS_PER_YEAR)
            ),
        }
    )
    return (
        _with_exponential_average(indicators, "ema_20", span=20)
        .withColumn("high_252", F.greatest(*_tiles("high_50", 50, 252)))
        .select(
            *BAR_KEY, "value", "sma_20", "sma_50", "ema_20", "high_252", "volatility_20"
        )
    )


def _tiles(col_name: str, tile_size: int, window_size: int) -> list[Column]:
    """Return lags of a ``tile_size``-bar aggregate that cover the last ``window_size`` bars.

    The oldest two overlap unless ``window_size`` is a multiple of ``tile_size``.
    """
    max_lag = window_size - tile_size
    return [
        F.lag(col_name, lag).over(instrument_date_window())
        for lag in (*range(0, max_lag, tile_size), max_lag)
    ]


def _trailing_window(window_size: int) -> WindowSpec:
    return instrument_date_window().rowsBetween(1 - window_size, Window.currentRow)


def _with_exponential_average(df: DataFrame, output_col: str, span: int) -> DataFrame:
    """Add the exponential moving average of ``value``, seeded with the first value.

    The recursion is unrolled into a running sum of values scaled by ``decay ** -position``. That
    factor would overflow on a long history, so positions reset in each block and the previous
    block's final value is carried forward. Older blocks are ignored, as they have decayed by a
    factor of 1e100.
    """
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    block_size = int(-100 / math.log10(decay))
    block_id = F.floor((F.col("bar_no") - 1) / block_size)
    position = F.col("bar_no") - block_id * block_size
    decay_weight = F.pow(F.lit(decay), position)
    weighted_value = F.col("value") * F.when(F.col("bar_no") == 1, 1.0).otherwise(alpha)
    block_window = cumulative_window(
        Window.partitionBy("instrument_id", block_id).orderBy("trade_date")
    )
    block_end_ema = F.when(position == block_size, F.col(output_col))
    prev_block_ema = F.last(block_end_ema, ignorenulls=True).over(
        instrument_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn(
        output_col,
        F.sum(weighted_value / decay_weight).over(block_window) * decay_weight,
    ).withColumn(
        output_col,
        F.col(output_col) + F.coalesce(prev_block_ema, F.lit(0.0)) * decay_weight,
    )


def max_drawdown(values: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown with its peak, trough and recovery dates."""
    trade_date = F.col("trade_date")
    value = F.col("value")
    trough = F.col("worst")
    drawdown = 1 - F.try_divide(value, "peak")
    trough_sort_key = F.struct(
        (-drawdown).alias("depth"), trade_date, drawdown.alias("fall"), "peak"
    )
    has_drawdown = trough.fall > 0
    is_recovered = (trade_date > trough.trade_date) & (value >= trough.peak)
    return (
        values.withColumn(
            "peak", F.max(value).over(cumulative_window(instrument_date_window()))
        )
        .withColumn(
            "worst", F.min(trough_sort_key).over(Window.partitionBy("instrument_id"))
        )
        .groupBy("instrument_id")
        .agg(
            F.max(trough.fall).alias("drawdown"),
            F.min(F.when(has_drawdown & (value == trough.peak), trade_date)).alias(
                "peak_date"
            ),
            F.min(F.when(has_drawdown, trough.trade_date)).alias("trough_date"),
            F.min(F.when(has_drawdown & is_recovered, trade_date)).alias(
                "recovery_date"
            ),
        )
    )
