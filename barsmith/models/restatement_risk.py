"""Estimate the probability that a vendor will restate a newly delivered close.

The features of a first delivery are its vendor, the bar's age and the bar's shape. They have low
cardinality, so the model is the restatement rate of each combination, shrunk toward the parent
group's rate where examples are scarce.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.dates import timestamp_literal
from barsmith.operators.survivorship import filter_dated_bars
from barsmith.schemas import BAR_KEY
from barsmith.sources.scratch import materialize

logger = logging.getLogger(__name__)

FEATURES = ("source", "age_days", "shape")

_MAX_AGE_DAYS = 10
_PRIOR_RISK = 0.05
_PRIOR_EXAMPLES = 20


def first_deliveries(bars: DataFrame, runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the first-load ``FEATURES`` and the ``restated`` label for each vendor and bar.

    ``is_training`` marks first loads before ``cutoff``, and ``restated_early`` is the label
    computed only from loads before ``cutoff``.
    """
    close = F.col("close")
    before_cutoff = F.col("started_at") < timestamp_literal(cutoff)

    def first_value(name: str) -> Column:
        return F.min_by(name, "ingest_seq")

    def has_close_changed(condition: Column) -> Column:
        filtered_close = F.when(condition, close)
        partially_null = F.count(filtered_close).between(1, F.count_if(condition) - 1)
        return partially_null | ~F.min(filtered_close).eqNullSafe(F.max(filtered_close))

    age = F.datediff(first_value("started_at").cast("date"), "trade_date")
    # A close equal to the day's high or low is often a last trade, not the official close.
    shape = (
        F.when(
            first_value("close").isin(first_value("high"), first_value("low")),
            "at_extreme",
        )
        .when(
            first_value("close").between(first_value("low"), first_value("high")),
            "inside",
        )
        .otherwise("broken")
    )
    return (
        filter_dated_bars(bars)
        .join(runs, "ingest_seq")
        .groupBy("source", *BAR_KEY, "ingest_seq", "started_at")
        .agg(
            F.max(close).alias("close"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
        )
        .groupBy("source", *BAR_KEY)
        .agg(
            F.greatest(F.least(age, F.lit(_MAX_AGE_DAYS)), F.lit(0)).alias("age_days"),
            shape.alias("shape"),
            F.min_by(before_cutoff, "ingest_seq").alias("is_training"),
            has_close_changed(before_cutoff).alias("restated_early"),
            has_close_changed(F.lit(True)).alias("restated"),
        )
    )


def restatement_risk(bars: DataFrame, runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on loads before ``cutoff`` and score the bars first delivered at or after it."""
    examples = materialize(first_deliveries(bars, runs, cutoff), "first-deliveries")
    is_training = F.col("is_training")
    # At most one row per feature combination, about a hundred in total.
    feature_counts = examples.groupBy(*FEATURES).agg(
        F.count_if(is_training).alias("seen"),
        F.count_if(is_training & F.col("restated_early")).alias("changed"),
    )
    risk = F.lit(_PRIOR_RISK)
    for depth in range(1, len(FEATURES) + 1):
        group_window = Window.partitionBy(*FEATURES[:depth])
        num_restated = F.sum("changed").over(group_window)
        num_examples = F.sum("seen").over(group_window)
        risk = (num_restated + _PRIOR_EXAMPLES * risk) / (
            num_examples + _PRIOR_EXAMPLES
        )
    model = materialize(
        feature_counts.select(*FEATURES, risk.alias("risk")), "restatement-rates"
    )
    scored = (
        examples.filter(~is_training)
        .join(F.broadcast(model), list(FEATURES))
        .select("source", *BAR_KEY, "restated", "risk")
    )
    logger.info("restatement risk: area under the ROC curve %s", area_under_roc(scored))
    return scored


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute exact ROC AUC from counts per distinct risk; return None if a class is missing."""
    class_counts = scored.groupBy("risk").agg(
        F.count_if("restated"), F.count_if(~F.col("restated"))
    )
    u_statistic = positives = negatives = 0
    for _, restated, unchanged in sorted(class_counts.collect()):
        u_statistic += restated * (negatives + unchanged / 2)
        positives = positives + restated
        negatives = negatives + unchanged
    return u_statistic / (positives * negatives) if positives and negatives else None
