"""Golden copy lineage: candidate ranking, version history, change feeds and impact analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.priority import priority_order, precedence_key, source_priority
from barsmith.operators.keyed import HOT_KEY_ROWS, first_per_key, number_rows
from barsmith.operators.survivorship import filter_dated_bars, unpack_bar
from barsmith.schemas import BAR_KEY, BAR_VALUES
from barsmith.vendors import DEFAULT_PRIORITY


def rank_candidates(
    bars: DataFrame,
    priority: Sequence[str] = DEFAULT_PRIORITY,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Rank raw bars by priority within each instrument and trade date."""
    candidates = bars.select(*BAR_KEY, "source", "ingest_seq", *BAR_VALUES)
    ranked = number_rows(
        candidates, BAR_KEY, priority_order(priority), "candidate_rank", hot_rows
    )
    return ranked.select(
        *BAR_KEY,
        "candidate_rank",
        "source",
        source_priority(priority).alias("priority"),
        "ingest_seq",
        *BAR_VALUES,
    )


def version_history(
    bars: DataFrame, priority: Sequence[str] = DEFAULT_PRIORITY
) -> DataFrame:
    """Build the SCD Type 2 history of each golden bar, with validity ranges by ``ingest_seq``.

    Bars are first deduplicated by priority, so a key's window holds at most one row per load.
    """
    load_window = Window.partitionBy(*BAR_KEY).orderBy("ingest_seq")
    running_window = load_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        first_per_key(
            filter_dated_bars(bars), [*BAR_KEY, "ingest_seq"], priority_order(priority)
        )
        .select(
            *BAR_KEY,
            "ingest_seq",
            F.max(precedence_key(priority)).over(running_window).alias("winner"),
        )
        .withColumn("version", F.struct(*unpack_bar("winner")))
        .withColumn(
            "is_new", ~F.col("version").eqNullSafe(F.lag("version").over(load_window))
        )
        .filter("is_new")
        .select(
            *BAR_KEY,
            F.row_number().over(load_window).alias("version_no"),
            F.col("ingest_seq").alias("valid_from_seq"),
            F.lead("ingest_seq").over(load_window).alias("valid_to_seq"),
            "version.*",
        )
    )


def change_feed(stored: DataFrame, golden: DataFrame) -> DataFrame:
    """Return the inserts and updates that upserting ``golden`` into ``stored`` would produce."""
    compare_cols = (*BAR_VALUES, "source_primary")
    changed_cols = (
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in compare_cols
    )
    is_update = F.isnotnull("old")
    return (
        golden.select(*BAR_KEY, F.struct(*compare_cols).alias("new"))
        .join(
            stored.select(*BAR_KEY, F.struct(*compare_cols).alias("old")),
            list(BAR_KEY),
            "left",
        )
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select(
            *BAR_KEY,
            F.when(is_update, "update").otherwise("insert").alias("change_type"),
            F.when(is_update, F.concat_ws(",", *changed_cols)).alias("changed_columns"),
            F.col("old.source_primary").alias("old_source"),
            F.col("new.source_primary").alias("new_source"),
            F.col("old.close").alias("old_close"),
            F.col("new.close").alias("new_close"),
        )
    )


def priority_change_impact(
    bars: DataFrame,
    proposed_priority: Sequence[str],
    current_priority: Sequence[str] = DEFAULT_PRIORITY,
    tolerance: float = 0.001,
) -> DataFrame:
    """Summarize the impact of ``proposed_priority`` by instrument, old source and new source."""
    old, new = F.col("old"), F.col("new")
    close_changed = (F.isnull(old.close) != F.isnull(new.close)) | (
        (old.close != new.close) & (F.abs(old.close - new.close) > tolerance)
    )
    had_adj = F.isnotnull(old.adj_close)
    has_adj = F.isnotnull(new.adj_close)
    return (
        filter_dated_bars(bars)
        .groupBy(*BAR_KEY)
        .agg(
            F.max(precedence_key(current_priority)).alias("old"),
            F.max(precedence_key(proposed_priority)).alias("new"),
        )
        .groupBy(
            "instrument_id",
            old.source.alias("old_source"),
            new.source.alias("new_source"),
        )
        .agg(
            F.count("*").alias("bars"),
            F.count_if(close_changed).alias("closes_changed"),
            F.count_if(has_adj & ~had_adj).alias("adj_gained"),
            F.count_if(had_adj & ~has_adj).alias("adj_lost"),
        )
    )
