"""Deduplicate overlapping vendor feeds to one bar per instrument and trade date.

Survivorship is record-level: one vendor's row is selected, and no fields are filled from others.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.bars import is_bad_bar
from barsmith.functions.dates import timestamp_literal
from barsmith.functions.priority import priority_order, precedence_key
from barsmith.operators.conform import union_with_tag
from barsmith.operators.keyed import first_per_key
from barsmith.schemas import BAR_KEY, BAR_VALUES
from barsmith.vendors import DEFAULT_PRIORITY, priority_label


def union_vendor_bars(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw price tables, overwriting ``source`` with each table's vendor name."""
    return union_with_tag(feeds, "source")


def filter_dated_bars(bars: DataFrame) -> DataFrame:
    return bars.filter(F.isnotnull("trade_date"))


def select_best_bars(
    bars: DataFrame, priority: Sequence[str] = DEFAULT_PRIORITY
) -> DataFrame:
    """Select the highest-priority vendor's latest row per key, including its ``ingest_seq``."""
    return first_per_key(bars, BAR_KEY, priority_order(priority)).select(
        *BAR_KEY, *BAR_VALUES, F.col("source").alias("source_primary"), "ingest_seq"
    )


def golden_bars(
    bars: DataFrame, priority: Sequence[str] = DEFAULT_PRIORITY
) -> DataFrame:
    """Return the best bar per key, using the price fact table's schema."""
    return select_best_bars(bars, priority).drop("ingest_seq")


def upsert_best_bars(
    existing: DataFrame,
    incoming: DataFrame,
    partition_expr: Column,
    change_marker: str,
    priority: Sequence[str] = DEFAULT_PRIORITY,
) -> DataFrame:
    """Upsert the best ``incoming`` bars into ``existing`` and return only the changed partitions.

    ``partition_expr`` must be derived from the key and have low cardinality. ``existing`` must have
    unique keys and a ``mark`` column, which is set to ``change_marker`` for inserted and updated
    rows; ``was_changed`` flags the updated rows. A single shuffle ranks the incoming bars, compares
    them with the existing ones and leaves the result range-partitioned and sorted by ``part`` and
    key, ready to write.
    """
    inputs = {
        "old": existing.withColumnRenamed("source_primary", "source"),
        "new": incoming,
    }
    is_existing = F.col("side") == "old"
    bar = F.struct(*BAR_VALUES, "source")
    key_window = Window.partitionBy("part", *BAR_KEY).orderBy(
        F.desc("side"), *priority_order(priority)
    )
    was_changed = is_existing & F.isnotnull("next") & ~F.col("next").eqNullSafe(bar)
    merged = (
        union_with_tag(inputs, "side")
        .withColumn("part", partition_expr)
        .repartitionByRange("part", *BAR_KEY)
        .withColumns(
            {
                "place": F.row_number().over(key_window),
                "next": F.lead(bar).over(key_window),
            }
        )
        .filter("place = 1")
        .withColumn("chosen", F.when(was_changed, F.col("next")).otherwise(bar))
        .withColumn(
            "mark",
            F.when(was_changed | ~is_existing, change_marker).otherwise(F.col("mark")),
        )
        .select(
            "part",
            *BAR_KEY,
            *unpack_bar("chosen"),
            "mark",
            was_changed.alias("was_changed"),
        )
    )
    # Both sides need the same columns and reuse one shuffle. A semi join would be pushed below it.
    partitions = merged.groupBy("part").agg(
        F.bool_or(F.col("mark") == change_marker).alias("has_change")
    )
    return merged.join(
        F.broadcast(partitions.filter("has_change").select("part")), "part"
    )


def filter_loaded_before(
    bars: DataFrame, runs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return rows from loads that started before ``cutoff``."""
    prior_runs = runs.filter(F.col("started_at") < timestamp_literal(cutoff))
    # Unlike the join, this bound is pushed down to the scan and skips files from later loads.
    max_seq = prior_runs.agg(F.max("ingest_seq")).scalar()
    return bars.filter(F.col("ingest_seq") <= max_seq).join(
        prior_runs, "ingest_seq", "left_semi"
    )


def without_loads_since(
    bars: DataFrame, runs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the rows from ``filter_loaded_before``, plus rows from loads missing from ``runs``."""
    return bars.join(
        runs.filter(F.col("started_at") >= timestamp_literal(cutoff)),
        "ingest_seq",
        "left_anti",
    )


def unpack_bar(struct_col: str) -> list[Column]:
    """Extract the bar values and vendor from a struct, such as one built by ``precedence_key``."""
    values = [F.col(f"{struct_col}.{name}") for name in BAR_VALUES]
    return [*values, F.col(f"{struct_col}.source").alias("source_primary")]


def select_best_bars_prefer_valid(
    bars: DataFrame, priority: Sequence[str] = DEFAULT_PRIORITY
) -> DataFrame:
    """Select the best bar per key that passes the quality checks, or the best overall if none do.

    ``status`` is ``clean`` if the top-ranked bar is valid, ``repaired`` if a lower-ranked valid bar
    replaces it, and ``invalid`` if no bar is valid.
    """
    ranked_bar = precedence_key(priority)
    status = (
        F.when(F.isnull("best_valid"), "invalid")
        .when(F.col("best_bad") > F.col("best_valid"), "repaired")
        .otherwise("clean")
    )
    return (
        filter_dated_bars(bars)
        .groupBy(*BAR_KEY)
        .agg(
            F.max(F.when(~is_bad_bar(), ranked_bar)).alias("best_valid"),
            F.max(F.when(is_bad_bar(), ranked_bar)).alias("best_bad"),
        )
        .withColumn("chosen", F.coalesce("best_valid", "best_bad"))
        .select(*BAR_KEY, *unpack_bar("chosen"), status.alias("status"))
    )


def merge_best_bars(
    existing: DataFrame, incoming: DataFrame, priority: Sequence[str] = DEFAULT_PRIORITY
) -> DataFrame:
    """Merge two sets of best bars, equivalent to deduplicating their combined raw rows.

    Each key gets an ``outcome`` of ``untouched``, ``inserted``, ``replaced`` or ``kept``.
    """
    ranked_bar = precedence_key(priority, "source_primary")
    outcome = (
        F.when(F.isnull("new"), "untouched")
        .when(F.isnull("old"), "inserted")
        .when(F.col("new") > F.col("old"), "replaced")
        .otherwise("kept")
    )
    return (
        existing.select(*BAR_KEY, ranked_bar.alias("old"))
        .join(incoming.select(*BAR_KEY, ranked_bar.alias("new")), list(BAR_KEY), "full")
        .withColumn("winner", F.greatest("old", "new"))
        .select(
            *BAR_KEY,
            *unpack_bar("winner"),
            "winner.ingest_seq",
            outcome.alias("outcome"),
        )
    )


def instrument_universe(bars: DataFrame) -> DataFrame:
    """Return the distinct instrument ids that have raw prices."""
    return bars.select("instrument_id").distinct()


def incoming_instruments(
    bars: DataFrame, priority: Sequence[str] = DEFAULT_PRIORITY
) -> DataFrame:
    """Build a dimension row per id in the raw prices, with vendor priority and a null currency."""
    return instrument_universe(bars).withColumns(
        {
            "source_primary": F.lit(priority_label(priority)),
            "currency": F.lit(None).cast("string"),
        }
    )
