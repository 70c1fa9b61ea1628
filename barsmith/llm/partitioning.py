"""Range partitioning, bounded sampling and sharded model fitting."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.arrays import bind
from barsmith.sources.scratch import materialize


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_id_range_bounds(docs: DataFrame, num_ranges: int) -> list[int]:
    """Return inclusive ``doc_id`` upper bounds for up to ``num_ranges`` similarly sized ranges."""
    quantiles = F.lit([i / num_ranges for i in range(1, num_ranges + 1)])
    upper_bounds = docs.agg(
        F.percentile_approx("doc_id", quantiles, max(10_000, 10 * num_ranges))
    ).first()[0]
    return sorted(set(upper_bounds or []))


def range_partition_index(
    key: Column, bounds: Sequence[int | str], or_equal: bool = False
) -> Column:
    """Count the sorted ``bounds`` that precede ``key`` using binary search; 0 for a null key.

    Bounds must be integers or strings without commas. They are embedded in the query plan as a
    single literal.
    """
    if not bounds:
        return F.lit(0)
    element_type = "string" if isinstance(bounds[0], str) else "long"
    bounds_array = F.split(F.lit(",".join(map(str, bounds))), ",").cast(
        f"array<{element_type}>"
    )
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            bound = F.get(bounds_array, count + step - 1)
            precedes_target = bound <= target if or_equal else bound < target
            return F.when(precedes_target, count + step).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    return bind(key, binary_search)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Materialize up to ``limit`` distinct rows, sampled by hash independently of partitioning."""
    hash_fraction = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    row_count = df.count()
    sample = materialize(
        df.filter(hash_fraction * row_count <= limit).distinct(), "sample"
    )
    if row_count <= limit:
        return sample
    smallest_hashes = (
        sample.select(hash_fraction.alias("draw")).orderBy("draw").limit(limit)
    )
    return sample.filter(
        hash_fraction <= F.lit(smallest_hashes.agg(F.max("draw")).first()[0])
    )


def fit_and_average_shards(
    sample: DataFrame,
    num_shards: int,
    fit: Callable[[pa.Table], np.ndarray],
    default: np.ndarray,
) -> np.ndarray:
    """Run ``fit`` on each shard independently and average the parameters (parameter mixing)."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        return pa.table({"parameters": [fit(shard.sort_by("draw"))]})

    row_hash = F.xxhash64(*sample.columns)
    sharded = sample.withColumns(
        {"draw": row_hash, "shard": F.pmod(row_hash, num_shards)}
    )
    shard_params = (
        sharded.groupBy("shard")
        .applyInArrow(fit_shard, "parameters array<double>")
        .collect()
    )
    return (
        np.mean(sorted(row.parameters for row in shard_params), axis=0)
        if shard_params
        else default
    )
