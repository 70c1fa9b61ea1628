"""Cluster instruments by volatility and liquidity."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.timeline import plausible_returns
from barsmith.sources.scratch import materialize


def risk_profiles(bars: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute the standard deviation of returns and the mean log volume per instrument."""
    return (
        plausible_returns(bars)
        .groupBy("instrument_id")
        .agg(
            F.count("*").alias("returns"),
            F.stddev("log_return").alias("volatility"),
            F.avg(F.log1p(F.greatest("volume", F.lit(0)))).alias("liquidity"),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )


def risk_clusters(bars: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Run k-means on standardized profiles, numbering clusters from 1 by ascending volatility."""
    profiles = materialize(risk_profiles(bars), "risk-profiles")
    if profiles.count() < 2:
        return profiles.withColumn("cluster_no", F.lit(1))

    stages = [
        VectorAssembler(inputCols=["volatility", "liquidity"], outputCol="profile"),
        StandardScaler(inputCol="profile", outputCol="features", withMean=True),
        KMeans(k=num_clusters, maxIter=100, tol=0.005, seed=0),
    ]
    predictions = Pipeline(stages=stages).fit(profiles).transform(profiles)
    volatilities = dict(
        predictions.groupBy("prediction").agg(F.avg("volatility")).collect()
    )
    clusters_by_volatility = sorted(volatilities, key=volatilities.get)
    cluster_no = F.array_position(
        F.lit(clusters_by_volatility), F.col("prediction")
    ).cast("int")
    return predictions.select(*profiles.columns, cluster_no.alias("cluster_no"))
