"""The instruments-by-days return matrix, stored as one sparse row per instrument.

The row count grows with the data, so rows stay distributed. The column count is bounded by the
calendar, so anything indexed only by day is small enough to collect or broadcast.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.models.blocks import Batches, dense_blocks
from barsmith.operators.timeline import plausible_returns


def return_vectors(bars: DataFrame, min_returns: int = 30) -> DataFrame:
    """Build each instrument's sparse vector: epoch ``days``, ``returns`` and their sum of squares."""
    entries = plausible_returns(bars).withColumn("day", F.unix_date("trade_date"))
    return _as_vectors(entries).filter(F.size("days") >= min_returns)


def collapse_unshared_days(vectors: DataFrame) -> DataFrame:
    """Collapse the days unique to each vector into one entry with the same sum of squares.

    This preserves all dot products and stops one very long history from widening the whole matrix.
    """
    entries = vectors.select(
        "instrument_id", F.inline(F.arrays_zip("days", "returns"))
    ).toDF("instrument_id", "day", "log_return")
    with_counts = entries.join(F.broadcast(entries.groupBy("day").count()), "day")
    collapsed = (
        with_counts.filter("count = 1")
        .groupBy("instrument_id")
        .agg(F.min("day").alias("day"), F.sqrt(_sum_of_squares()).alias("log_return"))
    )
    return _as_vectors(
        with_counts.filter("count > 1").drop("count").unionByName(collapsed)
    )


def _sum_of_squares() -> Column:
    return F.sum(F.col("log_return") * F.col("log_return"))


def _as_vectors(entries: DataFrame) -> DataFrame:
    history = F.collect_list(F.struct("day", "log_return"))
    return (
        entries.groupBy("instrument_id")
        .agg(history.alias("history"), _sum_of_squares().alias("energy"))
        .select("instrument_id", "history.day", "history.log_return", "energy")
        .toDF("instrument_id", "days", "returns", "energy")
    )


def day_axis(vectors: DataFrame, min_instruments: int = 1) -> np.ndarray:
    """Collect the sorted days on which at least ``min_instruments`` instruments have a return."""
    counts = vectors.select(F.explode("days").alias("day")).groupBy("day").count()
    days = counts.filter(F.col("count") >= min_instruments).select("day")
    return np.sort(days.toArrow()["day"].to_numpy())


def sum_over_blocks(
    vectors: DataFrame, axis: np.ndarray, term: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the matrices ``term(block)`` over all dense blocks of ``vectors``.

    Each task computes a partial sum, and Spark aggregates these by matrix row. Spark broadcasts a
    ``term`` that captures large arrays.
    """

    def compute_partial_sums(batches: Batches) -> Batches:
        total = sum(term(block) for _, block in dense_blocks(batches, axis))
        if np.ndim(total):
            yield pa.record_batch({"row": np.arange(len(total)), "values": list(total)})

    summed_rows = (
        vectors.select("days", "returns")
        .mapInArrow(compute_partial_sums, "row long, values array<double>")
        .groupBy("row")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("values")))).alias(
                "values"
            )
        )
        .toArrow()
        .sort_by("row")
    )
    return np.stack(summed_rows["values"].to_numpy())
