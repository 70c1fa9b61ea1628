"""Predict asset classes from the trading behaviour of instruments.

The model is Gaussian naive Bayes. Its sufficient statistics are per-class sums, so subtracting an
instrument's contribution from its class gives an exact leave-one-out prediction without retraining.
"""

import logging

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from barsmith.functions.bars import positive_or_null
from barsmith.operators.market import with_market_return
from barsmith.operators.registry import instrument_attribute
from barsmith.operators.timeline import (
    PLAUSIBLE_LOG_RETURN,
    TRADING_DAYS_PER_YEAR,
    action_days,
    instrument_date_window,
    filter_priced_bars,
)
from barsmith.sources.scratch import materialize

logger = logging.getLogger(__name__)

FEATURES = (
    "log_volatility",
    "log_range",
    "correlation",
    "beta",
    "payment_rate",
    "liquidity",
)

_CLASSES_PER_BLOCK = 256

# Prior on each class's variance: a few pseudo-observations with half the overall variance.
_PRIOR_MEMBERS = 3.0
_PRIOR_VARIANCE = 0.5

# The features come in highly correlated pairs, so each log-likelihood gets half weight.
_EVIDENCE_WEIGHT = 0.5


def behaviour_features(
    bars: DataFrame, actions: DataFrame, min_bars: int = 30
) -> DataFrame:
    """Compute ``FEATURES`` for instruments with at least ``min_bars`` bars; null where unknown."""
    log_return = F.log(F.col("close") / F.lag("close").over(instrument_date_window()))
    returns = filter_priced_bars(bars).withColumn(
        "log_return", F.when(F.abs(log_return) <= PLAUSIBLE_LOG_RETURN, log_return)
    )
    day_range = F.log(positive_or_null("high")) - F.log(positive_or_null("low"))
    covariance = F.covar_samp("log_return", "market_return")
    trading_features = (
        with_market_return(returns)
        .groupBy("instrument_id")
        .agg(
            F.count("*").alias("bars"),
            F.log(F.stddev("log_return")).alias("log_volatility"),
            F.avg(F.log(day_range)).alias("log_range"),
            F.try_divide(
                covariance, F.stddev("log_return") * F.stddev("market_return")
            ).alias("correlation"),
            F.try_divide(covariance, F.var_samp("market_return")).alias("beta"),
            F.avg(F.log1p("volume")).alias("liquidity"),
        )
        .filter(F.col("bars") >= min_bars)
    )
    payment_counts = (
        action_days(actions).filter("cash > 0").groupBy("instrument_id").count()
    )
    payments_per_year = (
        F.coalesce("count", F.lit(0)) * TRADING_DAYS_PER_YEAR / F.col("bars")
    )
    return (
        trading_features.join(payment_counts, "instrument_id", "left")
        .withColumn("payment_rate", F.sqrt(payments_per_year))
        .select("instrument_id", *FEATURES)
    )


def classify_assets(
    bars: DataFrame, actions: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return each instrument's registered class and its leave-one-out predicted class."""
    labels = instrument_attribute(registry, "asset_class").toDF(
        "instrument_id", "known_class"
    )
    examples = materialize(
        behaviour_features(bars, actions).join(labels, "instrument_id", "left"),
        "examples",
    )
    predictions = materialize(_predict(_standardize(examples)), "predictions")
    logger.info(
        "asset classes on held-out instruments: %s",
        accuracy_report(predictions).asDict(),
    )
    return predictions


def accuracy_report(predictions: DataFrame) -> Row:
    """Return the prediction accuracy alongside the majority-class baseline."""
    num_labelled = F.sum("members")
    return (
        predictions.dropna(subset="known_class")
        .groupBy("known_class")
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.col("known_class") == F.col("predicted_class")).alias("right"),
        )
        .agg(
            num_labelled.alias("labelled"),
            (F.sum("right") / num_labelled).alias("accuracy"),
            (F.max("members") / num_labelled).alias("most_common_share"),
        )
        .first()
    )


def _standardize(examples: DataFrame) -> DataFrame:
    """Scale features to mean 0 and variance 1 across instruments, imputing nulls with the mean."""
    stats = examples.agg(
        *(F.struct(F.avg(name), F.stddev(name)).alias(name) for name in FEATURES)
    ).first()
    scaled = {
        name: (F.col(name) - stats[name][0]) / (stats[name][1] or 1.0)
        for name in FEATURES
    }
    return examples.withColumns(scaled).fillna(0.0, FEATURES)


def _predict(examples: DataFrame) -> DataFrame:
    class_stats = materialize(
        examples.dropna(subset="known_class")
        .groupBy(F.col("known_class").alias("name"))
        .agg(
            F.count("*").alias("members"),
            *(F.sum(name).alias(f"sum_{name}") for name in FEATURES),
            *(F.sum(F.col(name) ** 2).alias(f"squares_{name}") for name in FEATURES),
        ),
        "classes",
    )
    num_blocks = class_stats.count() // _CLASSES_PER_BLOCK + 1
    score = F.col("score")
    best_class = F.max(F.when(F.isnotnull(score), F.struct(score, "name")))
    return (
        examples.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .join(
            class_stats.withColumn("block", F.pmod(F.hash("name"), num_blocks)),
            "block",
            "left",
        )
        .withColumn("score", _log_posterior())
        .withColumn(
            "odds",
            F.exp(score - F.max(score).over(Window.partitionBy("instrument_id"))),
        )
        .groupBy("instrument_id", "known_class")
        .agg(
            best_class["name"].alias("predicted_class"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )


def _log_posterior() -> Column:
    """Return the unnormalized leave-one-out log posterior; null if no class members remain."""
    is_member = F.equal_null("known_class", "name").cast("int")
    class_size = F.nullif(F.col("members") - is_member, F.lit(0))

    def log_density(name: str) -> Column:
        value = F.col(name)
        mean = (F.col(f"sum_{name}") - is_member * value) / class_size
        scatter = F.col(f"squares_{name}") - is_member * value**2 - class_size * mean**2
        variance = (scatter + _PRIOR_MEMBERS * _PRIOR_VARIANCE) / (
            class_size - 1 + _PRIOR_MEMBERS
        )
        return -((value - mean) ** 2 / variance + F.log(variance)) / 2

    return F.log(class_size) + _EVIDENCE_WEIGHT * sum(map(log_density, FEATURES))
