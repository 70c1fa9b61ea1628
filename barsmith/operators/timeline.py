"""Align golden-copy price bars with corporate actions as the basis for all return calculations.

The price fact has one bar per instrument and day, and actions are aggregated to the same grain
before the two are combined. Each instrument's window partition is therefore bounded by the number
of calendar days, regardless of table size. Bars and actions are unioned into one sorted timeline,
which takes a single shuffle, whereas a range join would pair every bar with every action.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions.bars import is_positive, positive_or_null
from barsmith.operators.conform import union_by_name

# An absolute daily log return above this threshold is treated as a split or a bad bar.
PLAUSIBLE_LOG_RETURN = 0.25

TRADING_DAYS_PER_YEAR = 252


def instrument_date_window() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by trade date."""
    return Window.partitionBy("instrument_id").orderBy("trade_date")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` framed from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def product_over(factor: Column | str, window: WindowSpec) -> Column:
    """Return the product of the non-null factors over ``window``, or 1 if there are none."""
    return F.coalesce(F.product(factor).over(window), F.lit(1.0))


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Return the bars with a finite positive close."""
    return bars.filter(is_positive("close"))


def last_closes(bars: DataFrame, *periods: Column) -> DataFrame:
    """Return each instrument's latest trade date and close, optionally grouped by ``periods``."""
    return bars.groupBy("instrument_id", *periods).agg(
        F.max("trade_date").alias("trade_date"),
        F.max_by("close", "trade_date").alias("close"),
    )


def action_days(actions: DataFrame) -> DataFrame:
    """Aggregate actions to one row per instrument and day.

    ``cash`` and ``ratio`` are the maximum finite positive values, defaulting to 0 and 1.
    """
    return (
        actions.filter(F.isnotnull("instrument_id") & F.isnotnull("action_date"))
        .groupBy("instrument_id", "action_date")
        .agg(
            F.coalesce(F.max(positive_or_null("cash_amount")), F.lit(0.0)).alias(
                "cash"
            ),
            F.coalesce(F.max(positive_or_null("split_coeff")), F.lit(1.0)).alias(
                "ratio"
            ),
        )
    )


def filter_splits(actions: DataFrame) -> DataFrame:
    """Return the actions with a finite positive split ratio, regardless of action type."""
    return actions.filter(is_positive("split_coeff"))


def union_bars_and_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Union bars and daily actions, with a shared ``trade_date`` column and an ``is_bar`` flag."""
    daily_actions = action_days(actions).withColumnRenamed("action_date", "trade_date")
    return union_by_name(
        [
            bars.withColumn("is_bar", F.lit(True)),
            daily_actions.withColumn("is_bar", F.lit(False)),
        ]
    )


def with_step_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the actions in each bar's step: after the previous close, through the bar's own date.

    ``previous_date`` and ``previous_close`` describe that close, ``cash`` is the sum of dividends
    and ``ratio`` is the product of split ratios. ``payments`` has one entry per dividend date.
    """
    close_date = F.when(F.isnotnull("close"), F.col("trade_date"))
    preceding_window = (
        Window.partitionBy("instrument_id")
        .orderBy("trade_date", "is_bar")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    step_window = Window.partitionBy("instrument_id", "previous_date")
    payment = F.struct(F.col("trade_date").alias("action_date"), "cash", "ratio")
    return (
        union_bars_and_actions(bars, actions)
        .withColumns(
            {
                "previous_date": F.max(close_date).over(preceding_window),
                "previous_close": F.last("close", ignorenulls=True).over(
                    preceding_window
                ),
            }
        )
        .withColumns(
            {
                "payments": F.collect_list(F.when(F.col("cash") > 0, payment)).over(
                    step_window
                ),
                "cash": F.coalesce(F.sum("cash").over(step_window), F.lit(0.0)),
                "ratio": product_over("ratio", step_window),
            }
        )
        .filter("is_bar")
        .drop("is_bar")
    )


def price_growth() -> Column:
    """Return the split-adjusted growth factor for rows from ``with_step_actions``."""
    return F.col("close") * F.col("ratio") / F.col("previous_close")


def total_growth() -> Column:
    """Return the split-adjusted growth factor for a step, with dividends reinvested."""
    return (F.col("close") + F.col("cash")) * F.col("ratio") / F.col("previous_close")


def split_adjusted_values(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute, per priced bar, the ``value`` of one share held since before the first split."""
    running_window = cumulative_window(
        Window.partitionBy("instrument_id").orderBy("trade_date", "is_bar")
    )
    return (
        union_bars_and_actions(filter_priced_bars(bars), filter_splits(actions))
        .withColumn("value", F.col("close") * product_over("ratio", running_window))
        .filter("is_bar")
        .select("instrument_id", "trade_date", "value")
    )


def with_growth(bars: DataFrame) -> DataFrame:
    """Add unadjusted ``growth`` and its log to priced bars, dropping each instrument's first."""
    return (
        filter_priced_bars(bars)
        .withColumn(
            "growth", F.col("close") / F.lag("close").over(instrument_date_window())
        )
        .filter(F.isnotnull("growth"))
        .withColumn("log_return", F.log("growth"))
    )


def plausible_returns(bars: DataFrame) -> DataFrame:
    """Apply ``with_growth`` and filter out outlier returns that suggest splits or bad bars."""
    return with_growth(bars).filter(F.abs("log_return") <= PLAUSIBLE_LOG_RETURN)
