"""Estimate a close from the rest of its bar and from how other instruments closed that day.

The model is a linear regression on positions within the day's range, from -0.5 at the low to 0.5
at the high. A bar's own close is never used in its features.
"""

import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barsmith.functions.bars import is_positive
from barsmith.models.moments import second_moments
from barsmith.schemas import BAR_KEY
from barsmith.sources.scratch import materialize

logger = logging.getLogger(__name__)

FEATURES = ("open_position", "market_open_position", "others_close_position")

# Fixed-point scale. Subtracting a bar from an integer daily sum is exact, avoiding target leakage.
_POSITION_STEPS = 1_000_000


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(value, low), high)


def _position_in_range(price_col: str) -> Column:
    low, high = F.col("low"), F.col("high")
    fraction = (_clamp(F.col(price_col), low, high) - low) / (high - low)
    return F.when(high > low, fraction - 0.5).otherwise(0.0)


def _build_examples(bars: DataFrame) -> DataFrame:
    """Keep bars with a valid open, high and low; add ``FEATURES`` and nullable ``close_position``."""
    is_valid = (
        is_positive("low") & is_positive("high") & F.expr("open BETWEEN low AND high")
    )
    positions_df = bars.filter(is_valid).withColumns(
        {
            "open_position": _position_in_range("open"),
            "close_position": F.when(is_positive("close"), _position_in_range("close")),
        }
    )
    scaled_position = (F.col("close_position") * _POSITION_STEPS).cast("long")
    # Safe to broadcast: one row per day, regardless of the instrument count.
    daily_stats = positions_df.groupBy("trade_date").agg(
        F.avg("open_position").alias("market_open_position"),
        F.sum(scaled_position).alias("steps"),
        F.count(scaled_position).alias("closes"),
    )
    leave_one_out_mean = F.try_divide(
        F.col("steps") - F.coalesce(scaled_position, F.lit(0)),
        (F.col("closes") - F.isnotnull(scaled_position).cast("int")) * _POSITION_STEPS,
    )
    return positions_df.join(
        F.broadcast(materialize(daily_stats, "days")), "trade_date"
    ).withColumn("others_close_position", F.coalesce(leave_one_out_mean, F.lit(0.0)))


def _fit_close_position(train_df: DataFrame) -> Column:
    """Fit the model as an expression over ``FEATURES``; with no rows it predicts the midpoint."""
    inputs = [F.lit(1.0), *map(F.col, FEATURES)]
    moments = second_moments(train_df, [*inputs, F.col("close_position")])
    weights, *_ = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-10)
    return sum(value * float(weight) for value, weight in zip(inputs, weights))


def estimate_closes(bars: DataFrame, train_before: date) -> DataFrame:
    """Estimate ``missing`` closes, as well as ``held_out`` closes for validation."""
    examples = _build_examples(bars)
    has_close = F.isnotnull("close_position")
    is_training = has_close & (F.col("trade_date") < train_before)
    low, high = F.col("low"), F.col("high")
    estimate = low + (high - low) * (
        _fit_close_position(examples.filter(is_training)) + 0.5
    )
    estimates = examples.filter(~is_training).select(
        *BAR_KEY,
        F.when(has_close, "held_out").otherwise("missing").alias("row_role"),
        "close",
        _clamp(estimate, low, high).alias("estimated_close"),
        (low / 2 + high / 2).alias("midpoint"),
    )
    logger.info(
        "close estimates on held-out bars: %s", _held_out_errors(estimates).asDict()
    )
    return estimates.drop("midpoint")


def _held_out_errors(estimates: DataFrame) -> Row:
    def median_error(name: str) -> Column:
        return F.percentile_approx(F.abs(F.log(name) - F.log("close")), 0.5).alias(
            f"{name}_error"
        )

    held_out_df = estimates.filter("row_role = 'held_out'")
    return held_out_df.agg(
        median_error("estimated_close"), median_error("midpoint")
    ).first()
