"""Classify, append, deduplicate and reconcile corporate actions (dividends and splits)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import actions as rules
from barsmith.operators.conform import union_with_tag
from barsmith.operators.keyed import first_per_key
from barsmith.operators.merge import absent_rows
from barsmith.schemas import ACTION_KEY, ACTION_VALUES
from barsmith.vendors import ALPHAVANTAGE, YAHOO


def filter_effective_actions(raw: DataFrame) -> DataFrame:
    """Keep raw rows with a split or dividend, including reverse splits and negative amounts."""
    return raw.filter(rules.is_split() | rules.has_dividend())


def action_events(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one typed event per raw row with a split or dividend, passing ``extra_cols`` through."""
    return filter_effective_actions(raw).select(
        "instrument_id",
        "action_date",
        rules.action_type().alias("action_type"),
        rules.cash_amount().alias("cash_amount"),
        rules.effective_split().alias("split_coeff"),
        *extra_cols,
    )


def new_actions(
    stored: DataFrame, raw: DataFrame, keys: Sequence[str] | None = ACTION_KEY
) -> DataFrame:
    """Return the earliest delivered version of each event missing from the action fact table."""
    earliest_first = [F.asc_nulls_last(name) for name in ("ingest_seq", *ACTION_VALUES)]
    return absent_rows(stored, action_events(raw, "ingest_seq"), keys, earliest_first)


def add_new_actions(
    stored: DataFrame, raw: DataFrame, keys: Sequence[str] | None = ACTION_KEY
) -> DataFrame:
    """Return the action fact table with ``new_actions`` appended."""
    return stored.unionByName(new_actions(stored, raw, keys))


def deduplicate_actions(stored: DataFrame) -> DataFrame:
    """Return one row per action with its most frequent amounts, breaking ties by lowest value."""
    nulls_last = [
        sort_key for name in ACTION_VALUES for sort_key in (F.isnull(name), F.col(name))
    ]
    return (
        stored.groupBy(*ACTION_KEY, *ACTION_VALUES)
        .count()
        .groupBy(*ACTION_KEY)
        .agg(
            F.min(F.struct(-F.col("count"), *nulls_last)).alias("usual"),
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
        )
        .select(
            *ACTION_KEY, "usual.cash_amount", "usual.split_coeff", "copies", "variants"
        )
    )


def reconcile_actions(
    alphavantage_bars: DataFrame,
    yahoo_actions: DataFrame,
    max_shift_days: int = 3,
    tolerance: float = 0.00005,
) -> DataFrame:
    """Match each event to the other vendor's nearest by date and assign a reconciliation status."""
    actions_by_source = {
        ALPHAVANTAGE: alphavantage_bars.withColumnRenamed("trade_date", "action_date"),
        YAHOO: yahoo_actions,
    }
    latest = first_per_key(
        union_with_tag(actions_by_source, "source").filter(F.isnotnull("action_date")),
        ["instrument_id", "action_date", "source"],
        [F.desc_nulls_last(name) for name in ("ingest_seq", "dividend", "split_coeff")],
    )

    # Each instrument now has at most two rows per day, so its window partitions are bounded.
    day = F.col("action_date")
    cash = F.col("cash")
    ratio = F.col("ratio")
    instrument_window = Window.partitionBy("instrument_id")
    covered_day = F.when(F.col("source") == ALPHAVANTAGE, day)
    is_covered = day.between(
        F.min(covered_day).over(instrument_window),
        F.max(covered_day).over(instrument_window),
    )
    events = latest.select(
        "source",
        "instrument_id",
        "action_date",
        F.coalesce("dividend", F.lit(0.0)).alias("cash"),
        F.coalesce(rules.effective_split(), F.lit(1.0)).alias("ratio"),
        is_covered.alias("covered"),
    ).filter((cash != 0) | (ratio != 1))

    match_window = instrument_window.orderBy(F.unix_date(day)).rangeBetween(
        -max_shift_days, max_shift_days
    )
    nearby = F.collect_list(F.struct("action_date", "source", "cash", "ratio")).over(
        match_window
    )
    other_vendor_events = F.filter(
        "nearby", lambda event: event.source != F.col("source")
    )
    by_distance = F.transform(
        other_vendor_events,
        lambda event: F.struct(
            F.abs(F.datediff(event.action_date, day)), event.alias("event")
        ),
    )
    other = F.col("other")
    amount_differs = F.greatest(
        *(
            (F.col(name) != other[name])
            & (F.abs(F.col(name) - other[name]) > tolerance)
            for name in ("cash", "ratio")
        )
    )
    status = (
        F.when(
            F.isnull(other),
            F.when(F.col("covered"), "unmatched").otherwise("not_covered"),
        )
        .when(amount_differs, "amount_differs")
        .when(other.action_date != day, "date_differs")
        .otherwise("agreed")
    )
    return (
        events.withColumn("nearby", nearby)
        .withColumn("other", F.array_min(by_distance).event)
        .withColumns({"other_date": other.action_date, "status": status})
        .drop("covered", "nearby", "other")
    )
