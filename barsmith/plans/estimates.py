"""Approximate counts and percentiles."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import sketches
from barsmith.plans.inputs import Inputs
from barsmith.sources.append_table import AppendTable
from barsmith.sources.scratch import new_scratch_path


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct instrument and bar counts by vendor and month from stored sketches.

    Later loads can update the estimate incrementally by appending sketches to the same table.
    """
    sketch_table = AppendTable(
        spark, new_scratch_path(spark, "summaries"), sketches.FEED_SUMMARIES
    )
    sketch_table.append(sketches.summarize_feeds(Inputs(spark, data_dir).raw_bars()))
    return sketches.estimate_cardinality(sketch_table.read())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily gross returns by month across all instruments."""
    return sketches.growth_quantiles(Inputs(spark, data_dir).prices())


def approx_reload_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: instruments that account for about 2% or more of a raw price table."""
    return sketches.reload_heavy_hitters(Inputs(spark, data_dir).raw_bars())
