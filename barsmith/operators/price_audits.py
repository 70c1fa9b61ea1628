"""Time-series price checks: stale prices, unexplained jumps and outliers."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.bars import is_positive
from barsmith.functions.vectorized import sigma_clip
from barsmith.operators.timeline import (
    instrument_date_window,
    price_growth,
    filter_priced_bars,
    cumulative_window,
    filter_splits,
    total_growth,
    with_growth,
    with_step_actions,
)
from barsmith.schemas import BAR_KEY, OHLC

# Common split ratios, in new shares per old share. Reverse splits use the reciprocals.
USUAL_SPLIT_RATIOS = (1.5, 2, 2.5, 3, 4, 5, 6, 7, 8, 9, 10, 12, 15, 20, 25, 30, 40, 50)


def stale_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of consecutive bars with the same close, which suggest a halt or a stale feed."""
    close_changed = ~F.col("close").eqNullSafe(
        F.lag("close").over(instrument_date_window())
    )
    return (
        bars.withColumn("moved_on", F.when(close_changed, F.col("trade_date")))
        .filter(F.isnotnull("close"))
        .withColumn(
            "run_start",
            F.max("moved_on").over(cumulative_window(instrument_date_window())),
        )
        .groupBy("instrument_id", "run_start")
        .agg(
            F.max("trade_date").alias("run_end"),
            F.max("close").alias("close"),
            F.count("*").alias("bars"),
            F.count_if(F.col("volume") > 0).alias("traded_bars"),
        )
        .filter(F.col("bars") >= min_bars)
    )


def split_jumps(
    bars: DataFrame,
    actions: DataFrame,
    expected_range: tuple[float, float] = (0.7, 1.4),
) -> DataFrame:
    """Find price jumps with no recorded split, and recorded splits that do not match the prices."""
    finding = F.when(F.col("ratio") == 1, "unexplained_jump").otherwise(
        "split_mismatch"
    )
    return (
        with_step_actions(filter_priced_bars(bars), filter_splits(actions))
        .select(
            *BAR_KEY,
            "previous_date",
            F.col("ratio").alias("split_ratio"),
            price_growth().alias("growth"),
            finding.alias("finding"),
        )
        .filter(~F.col("growth").between(*expected_range))
    )


def _matching_factor(
    columns: Sequence[str], factors: Sequence[float], tolerance: float
) -> Column:
    """Return the first factor or reciprocal within ``tolerance`` of all ``columns``, or null."""

    def matches(factor: float) -> Column:
        low = factor / (1 + tolerance)
        high = factor * (1 + tolerance)
        return reduce(and_, (F.col(name).between(low, high) for name in columns))

    candidates = [*factors, *(1 / factor for factor in factors)]
    return F.coalesce(*(F.when(matches(factor), factor) for factor in candidates))


def unit_errors(
    bars: DataFrame,
    actions: DataFrame,
    unit_factor: float = 100.0,
    tolerance: float = 0.25,
) -> DataFrame:
    """Find and repair isolated bars quoted in the wrong unit, such as pence instead of pounds.

    A bar is flagged when its split-adjusted close is about ``scale`` times both adjacent closes.
    Its other prices are rescaled only if they are closer, on a log scale, to the original close
    than to the repaired close.
    """

    def repair_price(name: str) -> Column:
        price = F.col(name)
        is_misscaled = F.abs(F.log(price / F.col("close"))) < F.abs(F.log("scale")) / 2
        return (
            F.when(is_misscaled, price / F.col("scale"))
            .otherwise(price)
            .alias(f"repaired_{name}")
        )

    scale = _matching_factor(["over_previous", "over_next"], [unit_factor], tolerance)
    return (
        with_step_actions(filter_priced_bars(bars), filter_splits(actions))
        .withColumn("over_previous", price_growth())
        .withColumn(
            "over_next",
            F.try_divide(
                F.lit(1.0), F.lead("over_previous").over(instrument_date_window())
            ),
        )
        .withColumn("scale", scale)
        .dropna(subset="scale")
        .select(*BAR_KEY, "source_primary", "scale", *map(repair_price, OHLC))
    )


def unrecorded_splits(
    bars: DataFrame,
    actions: DataFrame,
    ratios: Sequence[float] = USUAL_SPLIT_RATIOS,
    tolerance: float = 0.08,
    window_size: int = 5,
) -> DataFrame:
    """Detect likely splits missing from the action fact table, and propose a ratio for each.

    Both the one-day change in the close and the change in the median close must be near a common
    split ratio. The medians cover ``window_size`` bars before the date and ``window_size`` bars
    from that date onward; at least two of the former and most of the latter must exist. The median
    check distinguishes a lasting level shift from the start or end of a temporary spike.
    """

    def collect_closes(offsets: range) -> Column:
        return F.array_compact(
            F.array(
                *(
                    F.lead("close", offset).over(instrument_date_window())
                    for offset in offsets
                )
            )
        )

    def median(array_col: str) -> Column:
        return F.get(F.sort_array(array_col), F.shiftright(F.size(array_col), 1))

    def matches_proposed(observed: Column) -> Column:
        return observed.between(proposed / (1 + tolerance), proposed * (1 + tolerance))

    implied = F.col("implied_ratio")
    proposed = F.col("proposed_ratio")
    candidate_ratios = F.lit([*map(float, ratios), *(1 / ratio for ratio in ratios)])
    ratio_distances = F.transform(
        candidate_ratios,
        lambda ratio: F.struct(F.abs(F.log(implied / ratio)), ratio.alias("it")),
    )
    min_jump = min(ratios) / (1 + tolerance)
    return (
        with_step_actions(filter_priced_bars(bars), filter_splits(actions))
        .withColumn("implied_ratio", F.col("previous_close") / F.col("close"))
        .withColumns(
            {
                "before": collect_closes(range(-window_size, 0)),
                "after": collect_closes(range(window_size)),
            }
        )
        .filter(
            (F.col("ratio") == 1) & ((implied >= min_jump) | (implied * min_jump <= 1))
        )
        .filter((F.size("before") > 1) & (2 * F.size("after") > window_size))
        .withColumn("proposed_ratio", F.array_min(ratio_distances)["it"])
        .filter(
            matches_proposed(implied)
            & matches_proposed(median("before") / median("after"))
        )
        .select(*BAR_KEY, "previous_date", "implied_ratio", "proposed_ratio")
    )


def adjustment_breaks(
    bars: DataFrame,
    actions: DataFrame,
    expected_range: tuple[float, float] = (0.998, 1.002),
) -> DataFrame:
    """Find bars where growth in the vendor's adjusted close disagrees with the stored actions."""
    vendor_growth = F.col("adj_close") / F.lag("adj_close").over(
        instrument_date_window()
    )
    return (
        with_step_actions(
            filter_priced_bars(bars).filter(is_positive("adj_close")), actions
        )
        .select(
            *BAR_KEY,
            "previous_date",
            "source_primary",
            total_growth().alias("own_growth"),
            vendor_growth.alias("vendor_growth"),
        )
        .filter(~F.try_divide("vendor_growth", "own_growth").between(*expected_range))
    )


def clipped_outliers(
    bars: DataFrame, sigmas: float = 4.0, min_returns: int = 20
) -> DataFrame:
    """Find outlier returns by iterative sigma clipping, so large errors do not mask smaller ones.

    All iterations for an instrument run in a single task, with no additional shuffle. Instruments
    with no outliers in the first iteration are filtered out in the JVM and skip the Python UDF.
    """
    log_return = F.col("log_return")
    max_deviation = F.greatest(
        F.max(log_return) - F.avg(log_return), F.avg(log_return) - F.min(log_return)
    )
    suspect_histories = (
        with_growth(bars)
        .groupBy("instrument_id")
        .agg(
            F.collect_list(F.struct("trade_date", "log_return")).alias("history"),
            # Allow for rounding error so that borderline cases still reach the exact check.
            (max_deviation > F.stddev(log_return) * sigmas * 0.999).alias("is_suspect"),
        )
        .filter("is_suspect")
    )
    return suspect_histories.select(
        "instrument_id", F.inline(sigma_clip(F.col("history"), sigmas, min_returns))
    )
