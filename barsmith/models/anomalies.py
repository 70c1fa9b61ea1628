"""Anomaly scoring for stored bars.

Each bar has four measures, standardized per instrument. The model estimates their second moments
from inlier bars, along with the frequency of each combination of rule violations. Scores are in
standard deviations: the Mahalanobis distance of the measures, increased by a penalty for the
rarity of the bar's violations.
"""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.bars import violated_rules, positive_or_null
from barsmith.models.moments import second_moments
from barsmith.operators.keyed import number_rows_distributed
from barsmith.operators.timeline import (
    PLAUSIBLE_LOG_RETURN,
    total_growth,
    with_step_actions,
)
from barsmith.schemas import BAR_KEY, OHLC
from barsmith.sources.scratch import materialize

# The minimum scale of each measure, so that a one-tick change in an otherwise constant series is
# not flagged as an anomaly.
MEASURES = {"move": 1e-3, "opening_gap": 1e-3, "range": 0.1, "volume": 0.1}

_INLIER_SIGMAS = 4.0
_IQR_IN_SIGMAS = 1.349
_MAX_LOG_MOVE = 50.0
_MIN_RANGE = 0.002


def anomaly_scores(
    bars: DataFrame, actions: DataFrame, review_threshold: float = 6.0
) -> DataFrame:
    """Compute the ``anomaly_score`` and ``main_reason`` of every bar.

    Bars above ``review_threshold`` or violating a rule get a ``review_rank``, highest score first.
    """
    z_scores = materialize(
        _standardize(_compute_measures(bars, actions)), "bar-measures"
    )
    # Safe to collect: one row per combination of the six row-level rules.
    defect_counts = dict(z_scores.groupBy("defects").count().collect())
    num_bars = sum(defect_counts.values())
    rarity_penalty = F.coalesce(
        *(
            F.when(F.col("defects") == defects, float(-2 * np.log(count / num_bars)))
            for defects, count in defect_counts.items()
        ),
        F.lit(0.0),
    )
    has_defect = F.col("defects") != ""
    max_deviation = F.greatest(
        *(
            F.struct(F.abs(name).alias("size"), F.lit(name).alias("measure"))
            for name in MEASURES
        )
    )
    scored_df = z_scores.select(
        *BAR_KEY,
        F.sqrt(_squared_mahalanobis_distance(z_scores) + rarity_penalty).alias(
            "anomaly_score"
        ),
        F.when(has_defect, F.col("defects"))
        .otherwise(max_deviation.measure)
        .alias("main_reason"),
        has_defect.alias("has_defect"),
    )
    needs_review = F.col("has_defect") | (F.col("anomaly_score") > review_threshold)
    review_order = [F.desc("anomaly_score"), *map(F.col, BAR_KEY)]
    review_df = scored_df.filter(needs_review).withColumn("for_review", F.lit(True))
    ranked_df = number_rows_distributed(
        review_df, ["for_review"], review_order, "review_rank"
    )
    return ranked_df.unionByName(
        scored_df.filter(~needs_review), allowMissingColumns=True
    ).drop("has_defect", "for_review")


def _compute_measures(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each bar's rule violations and log-scale ``MEASURES``.

    ``move`` is the log return, adjusted for corporate actions and net of the market return.
    """
    cleaned_bars = bars.withColumn("defects", violated_rules()).withColumns(
        {name: positive_or_null(name) for name in OHLC}
    )
    log_return = F.log(total_growth())
    capped_return = F.when(
        F.abs(log_return) > _MAX_LOG_MOVE, F.signum(log_return) * _MAX_LOG_MOVE
    ).otherwise(log_return)
    measures = materialize(
        with_step_actions(cleaned_bars, actions).select(
            *BAR_KEY,
            "defects",
            capped_return.alias("move"),
            (capped_return + F.log("open") - F.log("close")).alias("opening_gap"),
            F.log(F.log("high") - F.log("low") + _MIN_RANGE).alias("range"),
            F.log1p("volume").alias("volume"),
        ),
        "bar-moves",
    )
    # Market returns are safe to broadcast: one row per day, regardless of the instrument count.
    plausible_return = F.when(F.abs("move") <= PLAUSIBLE_LOG_RETURN, F.col("move"))
    market_returns = measures.groupBy("trade_date").agg(
        F.coalesce(F.avg(plausible_return), F.lit(0.0)).alias("market")
    )
    return measures.join(F.broadcast(market_returns), "trade_date").withColumn(
        "move", F.col("move") - F.col("market")
    )


def _standardize(measures: DataFrame) -> DataFrame:
    """Convert each measure to a robust z-score per instrument, filling nulls with 0."""
    instrument_window = Window.partitionBy("instrument_id")

    def z_score(name: str, min_scale: float) -> Column:
        quartiles = F.col(f"quartiles.{name}")
        scale = (quartiles[2] - quartiles[0]) / _IQR_IN_SIGMAS
        score = (F.col(name) - quartiles[1]) / F.greatest(scale, F.lit(min_scale))
        return F.coalesce(score, F.lit(0.0)).alias(name)

    quartile_cols = (
        F.percentile(m, [0.25, 0.5, 0.75]).over(instrument_window).alias(m)
        for m in MEASURES
    )
    return measures.withColumn("quartiles", F.struct(*quartile_cols)).select(
        *BAR_KEY, "defects", *(z_score(*item) for item in MEASURES.items())
    )


def _squared_mahalanobis_distance(z_scores: DataFrame) -> Column:
    """Return the squared Mahalanobis distance, using the second moments of the inlier bars."""
    inliers = z_scores.filter(F.greatest(*map(F.abs, MEASURES)) <= _INLIER_SIGMAS)
    moments = second_moments(inliers, [F.col(name) for name in MEASURES])
    # Shrinkage towards the identity keeps the matrix invertible when a measure is constant.
    whitening = np.linalg.inv(
        np.linalg.cholesky(0.9 * moments + 0.1 * np.eye(len(MEASURES)))
    )

    def project(weights: np.ndarray) -> Column:
        return reduce(
            add, (F.col(name) * float(w) for name, w in zip(MEASURES, weights))
        )

    return reduce(add, (project(weights) ** 2 for weights in whitening))
