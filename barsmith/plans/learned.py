"""Queries that fit a machine learning model and return its results."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barsmith.models import factors
from barsmith.models.anomalies import anomaly_scores
from barsmith.models.asset_classes import classify_assets
from barsmith.models.close_estimates import estimate_closes
from barsmith.models.peers import correlated_peers
from barsmith.models.restatement_risk import restatement_risk
from barsmith.models.risk_clusters import risk_clusters
from barsmith.plans.inputs import Inputs


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instrument's five most correlated peers using an approximate search."""
    return correlated_peers(Inputs(spark, data_dir).prices())


def asset_class_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's registered asset class and the class predicted from market data."""
    inputs = Inputs(spark, data_dir)
    return classify_assets(inputs.prices(), inputs.actions(), inputs.registry())


def restatement_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return the predicted restatement risk and actual outcome for each recently loaded close."""
    inputs = Inputs(spark, data_dir)
    return restatement_risk(inputs.raw_bars(), inputs.runs(), cutoff)


def missing_close_estimates(
    spark: SparkSession, data_dir: str, train_before: date = date(2023, 10, 1)
) -> DataFrame:
    """Estimate missing or invalid closes, and predict holdout closes for validation."""
    return estimate_closes(Inputs(spark, data_dir).prices(), train_before)


def instrument_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instruments into five clusters by volatility and liquidity."""
    return risk_clusters(Inputs(spark, data_dir).prices())


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract three common factors from daily returns, with each instrument's factor loadings."""
    return factors.return_factors(Inputs(spark, data_dir).prices())


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and reason for each stored bar, ranking outliers for review."""
    inputs = Inputs(spark, data_dir)
    return anomaly_scores(inputs.prices(), inputs.actions())
