"""Trading calendars, gap detection and resampling for the golden bars."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions.bars import is_positive, positive_or_null
from barsmith.operators.conform import union_by_name
from barsmith.operators.registry import instrument_attribute
from barsmith.operators.timeline import (
    instrument_date_window,
    filter_priced_bars,
    cumulative_window,
)
from barsmith.sources.scratch import materialize


def _interval_end_date(window: WindowSpec) -> Column:
    """Return the day before the next ``trade_date``, or the row's own date for the last row."""
    return F.coalesce(F.date_sub(F.lead("trade_date").over(window), 1), "trade_date")


def _is_session() -> Column:
    return F.col("quoted") * 2 > F.col("active")


def _daily_venue_counts(bars: DataFrame, venues: DataFrame) -> DataFrame:
    """Count the ``quoted``, ``active`` and ``leaving`` instruments per venue and day with bars.

    The active count is a running sum of first-bar and last-bar events, which avoids exploding
    each instrument into one row per day.
    """
    venue_bars = bars.join(venues, "instrument_id")
    quoted_counts = venue_bars.groupBy("venue", "trade_date").agg(
        F.count("*").alias("quoted")
    )
    lifecycle_events = (
        venue_bars.groupBy("instrument_id", "venue")
        .agg(
            F.min("trade_date").alias("arriving"), F.max("trade_date").alias("leaving")
        )
        .unpivot("venue", ["arriving", "leaving"], "event", "trade_date")
    )
    running_window = cumulative_window(
        Window.partitionBy("venue").orderBy("trade_date")
    )
    remaining_count = F.sum(F.col("arriving") - F.col("leaving")).over(running_window)
    return (
        union_by_name([quoted_counts, lifecycle_events])
        .groupBy("venue", "trade_date")
        .agg(
            F.sum("quoted").alias("quoted"),
            F.count_if(F.col("event") == "arriving").alias("arriving"),
            F.count_if(F.col("event") == "leaving").alias("leaving"),
        )
        .withColumn("active", remaining_count + F.col("leaving"))
    )


def trading_calendar(bars: DataFrame, registry: DataFrame) -> DataFrame:
    """Build a daily calendar per venue. A day is a session if most active instruments have a bar."""
    venue_window = Window.partitionBy("venue").orderBy("trade_date")
    has_bars = F.col("calendar_date") == F.col("trade_date")
    return (
        _daily_venue_counts(bars, instrument_attribute(registry, "venue"))
        .withColumn("until", _interval_end_date(venue_window))
        .withColumn("calendar_date", F.explode(F.sequence("trade_date", "until")))
        .select(
            "venue",
            "calendar_date",
            (F.col("active") - F.when(has_bars, 0).otherwise(F.col("leaving"))).alias(
                "active"
            ),
            F.when(has_bars, F.col("quoted")).otherwise(0).alias("quoted"),
        )
        .withColumn("is_session", _is_session())
    )


def missing_bar_gaps(bars: DataFrame, registry: DataFrame) -> DataFrame:
    """Find the ranges of missing sessions between consecutive bars of each instrument.

    A gap's size is the difference between the venue's cumulative session counts at its two ends.
    """
    venues = instrument_attribute(registry, "venue")
    session_date = F.when(_is_session(), F.col("trade_date"))
    venue_window = Window.partitionBy("venue").orderBy("trade_date")
    preceding_window = venue_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(F.desc("trade_date"))
    venue_days = materialize(_daily_venue_counts(bars, venues), "venue-days")
    gap_starts = venue_days.select(
        "venue",
        F.col("trade_date").alias("previous_date"),
        F.count(session_date)
        .over(cumulative_window(venue_window))
        .alias("sessions_through"),
        F.min(session_date).over(following_window).alias("gap_start"),
    )
    gap_ends = venue_days.select(
        "venue",
        "trade_date",
        F.count(session_date).over(preceding_window).alias("sessions_before"),
        F.max(session_date).over(preceding_window).alias("gap_end"),
    )
    return (
        bars.withColumn(
            "previous_date", F.lag("trade_date").over(instrument_date_window())
        )
        .filter(F.datediff("trade_date", "previous_date") > 1)
        .join(venues, "instrument_id")
        .join(gap_starts, ["venue", "previous_date"])
        .filter("gap_start < trade_date")
        .join(gap_ends, ["venue", "trade_date"])
        .withColumn(
            "missing_sessions", F.col("sessions_before") - F.col("sessions_through")
        )
        .select("instrument_id", "gap_start", "gap_end", "venue", "missing_sessions")
    )


def off_session_bars(bars: DataFrame, registry: DataFrame) -> DataFrame:
    """Return bars dated on days when at most half of the venue's active instruments have a bar."""
    venues = instrument_attribute(registry, "venue")
    closed_days = materialize(
        _daily_venue_counts(bars, venues).filter(~_is_session()), "closed-days"
    )
    # At most one row per day. The broadcast semi join drops most bars before the venue join.
    distinct_closed_dates = F.broadcast(closed_days.select("trade_date").distinct())
    return (
        bars.join(distinct_closed_dates, "trade_date", "left_semi")
        .join(venues, "instrument_id")
        .join(closed_days, ["venue", "trade_date"])
        .select(
            "instrument_id", "trade_date", "venue", "source_primary", "quoted", "active"
        )
    )


def weekday_panel(bars: DataFrame) -> DataFrame:
    """Return each instrument's close for every weekday, forward-filling holidays and bad bars."""
    return (
        filter_priced_bars(bars)
        .withColumn(
            "days_carried",
            F.datediff(_interval_end_date(instrument_date_window()), "trade_date"),
        )
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "days_carried")))
        .select(
            "instrument_id",
            F.date_add("trade_date", "age_days").alias("panel_date"),
            F.col("trade_date").alias("price_date"),
            "close",
            "age_days",
        )
        .filter(F.weekday("panel_date") < 5)
    )


def period_bars(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to each of ``periods``: week, month, quarter or year."""
    day = F.col("trade_date")
    period_keys = (
        F.struct(
            F.lit(period).alias("period_type"),
            F.trunc(day, period).alias("period_start"),
        )
        for period in periods
    )
    return (
        filter_priced_bars(bars)
        .select("*", F.inline(F.array(*period_keys)))
        .groupBy("instrument_id", "period_type", "period_start")
        .agg(
            F.max(day).alias("last_date"),
            F.min_by("open", F.when(is_positive("open"), day)).alias("open"),
            F.max(positive_or_null("high")).alias("high"),
            F.min(positive_or_null("low")).alias("low"),
            F.max_by("close", day).alias("close"),
            F.try_sum(F.when(F.col("volume") >= 0, F.col("volume"))).alias("volume"),
            F.count("*").alias("bars"),
        )
    )
