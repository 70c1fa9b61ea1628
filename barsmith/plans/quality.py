"""Data quality checks and audits for raw and stored bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.jobs.maintenance import quarantine_bars
from barsmith.operators import calendars, price_audits, quality
from barsmith.plans.common_sql import (
    ACTION_DAYS,
    NON_POSITIVE,
    INSTRUMENT_ATTRIBUTES,
    NULL_FIELD,
    PRICED,
    RAW_BARS,
    STEPS,
    findings,
)
from barsmith.plans.inputs import Inputs
from barsmith.schemas import BAR_KEY
from barsmith.sources.scratch import new_scratch_path


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed data quality checks on the price fact table, with violation counts."""
    return quality.quality_report(Inputs(spark, data_dir).prices())


DQ_REPORT_SQL = findings("core_fact_prices_eod")


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate raw bar keys that would violate the price fact table's primary key."""
    return quality.key_violations(Inputs(spark, data_dir).raw_bars(), BAR_KEY)


PRIMARY_KEY_VIOLATIONS_SQL = f"""
WITH {RAW_BARS}
SELECT instrument_id, trade_date, if(trade_date IS NULL, 'null_key', 'duplicate_key') AS violation,
       count(*) AS row_count
FROM raw_bars GROUP BY instrument_id, trade_date HAVING trade_date IS NULL OR count(*) > 1
"""


def raw_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per vendor and load."""
    inputs = Inputs(spark, data_dir)
    return quality.load_quality(inputs.raw_bars(), inputs.runs())


RAW_LOAD_QUALITY_SQL = f"""
WITH {RAW_BARS}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source, ingest_seq, instrument_id, trade_date) AS nth
    FROM raw_bars
)
SELECT source, ingest_seq, started_at, count(*) AS raw_rows,
       count(DISTINCT instrument_id) AS instruments, count(*) FILTER (nth = 2) AS duplicate_keys,
       count(*) FILTER ({NULL_FIELD}) AS null_fields,
       count(*) FILTER ({NON_POSITIVE}) AS non_positive_ohlc
FROM numbered LEFT JOIN ingest_runs USING (ingest_seq) GROUP BY ALL
"""


def bar_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stored bars into clean and quarantine tables and return one row per rule violation."""
    prices_df = Inputs(spark, data_dir).prices()
    _, invalid_df = quarantine_bars(prices_df, new_scratch_path(spark, "validated"))
    return invalid_df.select(
        *BAR_KEY, F.explode("rule_names").alias("rule_name"), "source_primary"
    )


BAR_RULE_VIOLATIONS_SQL = f"""
SELECT instrument_id, trade_date, rule_name, source_primary
FROM core_fact_prices_eod, LATERAL (VALUES
    ('null_close', close IS NULL),
    ('non_positive_ohlc', {NON_POSITIVE}),
    ('high_below_low', high < low),
    ('open_outside_range', low <= high AND (open < low OR open > high)),
    ('close_outside_range', low <= high AND (close < low OR close > high)),
    ('negative_volume', volume < 0)) rules(rule_name, broken)
WHERE broken
"""

_CALENDAR = f"""{INSTRUMENT_ATTRIBUTES}, located AS (
    SELECT instrument_id, trade_date, venue
    FROM core_fact_prices_eod JOIN notes USING (instrument_id) WHERE venue IS NOT NULL
), spans AS (
    SELECT instrument_id, venue, min(trade_date) AS first_day, max(trade_date) AS last_day
    FROM located GROUP BY ALL
), days AS (
    SELECT venue, unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM spans GROUP BY venue
), calendar AS (
    SELECT d.venue, calendar_date, count(s.instrument_id) AS active, count(trade_date) AS quoted,
           quoted > active / 2 AS is_session
    FROM days d LEFT JOIN spans s
      ON s.venue = d.venue AND calendar_date BETWEEN first_day AND last_day
    LEFT JOIN located b ON b.instrument_id = s.instrument_id AND trade_date = calendar_date
    GROUP BY d.venue, calendar_date
)"""


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each venue's trading sessions and holidays from the stored bars."""
    inputs = Inputs(spark, data_dir)
    return calendars.trading_calendar(inputs.prices(), inputs.registry())


TRADING_CALENDAR_SQL = f"WITH {_CALENDAR} SELECT * FROM calendar"


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges where an instrument has no bars although its venue was trading."""
    inputs = Inputs(spark, data_dir)
    return calendars.missing_bar_gaps(inputs.prices(), inputs.registry())


MISSING_BAR_GAPS_SQL = f"""
WITH {_CALENDAR}, neighbours AS (
    SELECT *, lag(trade_date) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS previous_date
    FROM located
)
SELECT instrument_id, min(calendar_date) AS gap_start, max(calendar_date) AS gap_end, venue,
       count(*) AS missing_sessions
FROM neighbours JOIN calendar USING (venue)
WHERE is_session AND calendar_date > previous_date AND calendar_date < trade_date
GROUP BY instrument_id, venue, trade_date
"""


def off_session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars dated on their venue's non-trading days (weekends or holidays)."""
    inputs = Inputs(spark, data_dir)
    return calendars.off_session_bars(inputs.prices(), inputs.registry())


OFF_SESSION_BARS_SQL = f"""
WITH {_CALENDAR}
SELECT instrument_id, trade_date, c.venue, source_primary, quoted, active
FROM core_fact_prices_eod JOIN notes n USING (instrument_id)
JOIN calendar c ON c.venue = n.venue AND calendar_date = trade_date
WHERE NOT is_session
"""


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive bars with an unchanged close."""
    return price_audits.stale_runs(Inputs(spark, data_dir).prices())


STALE_PRICE_RUNS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date)
            - row_number() OVER (PARTITION BY instrument_id, close ORDER BY trade_date) AS island
    FROM core_fact_prices_eod
)
SELECT instrument_id, min(trade_date) AS run_start, max(trade_date) AS run_end, close,
       count(*) AS bars, count(*) FILTER (volume > 0) AS traded_bars
FROM numbered WHERE close IS NOT NULL GROUP BY instrument_id, close, island HAVING count(*) >= 5
"""


def split_jump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price jumps with no matching split, and splits not reflected in prices."""
    inputs = Inputs(spark, data_dir)
    return price_audits.split_jumps(inputs.prices(), inputs.actions())


SPLIT_JUMP_AUDIT_SQL = f"""
WITH {STEPS}
SELECT instrument_id, trade_date, previous_date, ratio AS split_ratio,
       close * ratio / previous_close AS growth,
       if(ratio = 1, 'unexplained_jump', 'split_mismatch') AS finding
FROM steps WHERE growth < 0.7 OR growth > 1.4
"""


def price_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars quoted 100x too high or too low and propose corrected prices."""
    inputs = Inputs(spark, data_dir)
    return price_audits.unit_errors(inputs.prices(), inputs.actions())


_REPAIRED_PRICES = ", ".join(
    f"""CASE WHEN {price} / close > 0.1 AND {price} / close < 10 THEN {price} / scale
        ELSE {price} END AS repaired_{price}"""
    for price in ("open", "high", "low", "close")
)

PRICE_UNIT_ERRORS_SQL = f"""
WITH {STEPS}, compared AS (
    SELECT instrument_id, trade_date, close * ratio / previous_close AS over_previous,
           1 / lead(over_previous) OVER bars AS over_next
    FROM steps WINDOW bars AS (PARTITION BY instrument_id ORDER BY trade_date)
)
SELECT instrument_id, trade_date, source_primary, scale, {_REPAIRED_PRICES}
FROM compared JOIN priced USING (instrument_id, trade_date), unnest([1e2, 1e-2]) units(scale)
WHERE over_previous BETWEEN scale / 1.25 AND scale * 1.25
  AND over_next BETWEEN scale / 1.25 AND scale * 1.25
"""


def unrecorded_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persistent price shifts that suggest an unrecorded split and propose its ratio."""
    inputs = Inputs(spark, data_dir)
    return price_audits.unrecorded_splits(inputs.prices(), inputs.actions())


UNRECORDED_SPLITS_SQL = f"""
WITH {STEPS}, compared AS (
    SELECT *, previous_close / close AS implied_ratio,
           list_sort(list(close) OVER (bars ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) AS earlier,
           list_sort(list(close) OVER (bars ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)) AS later
    FROM steps WINDOW bars AS (PARTITION BY instrument_id ORDER BY trade_date)
), usual AS (
    SELECT unnest([shares, 1 / shares]) AS proposed_ratio
    FROM unnest({list(price_audits.USUAL_SPLIT_RATIOS)}::DOUBLE[]) splits(shares)
)
SELECT instrument_id, trade_date, previous_date, implied_ratio, proposed_ratio
FROM compared JOIN usual ON implied_ratio BETWEEN proposed_ratio / 1.08 AND proposed_ratio * 1.08
WHERE ratio = 1 AND len(earlier) >= 2 AND len(later) >= 3
QUALIFY row_number() OVER (
        PARTITION BY instrument_id, trade_date ORDER BY abs(ln(implied_ratio / proposed_ratio))) = 1
    AND earlier[len(earlier) // 2 + 1] / later[len(later) // 2 + 1]
        BETWEEN proposed_ratio / 1.08 AND proposed_ratio * 1.08
"""


def adj_close_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjusted closes that are inconsistent with the stored dividends and splits."""
    inputs = Inputs(spark, data_dir)
    return price_audits.adjustment_breaks(inputs.prices(), inputs.actions())


ADJ_CLOSE_AUDIT_SQL = f"""
WITH {ACTION_DAYS}, pairs AS (
    SELECT *, lag(trade_date) OVER bars AS previous_date, lag(close) OVER bars AS previous_close,
           adj_close / lag(adj_close) OVER bars AS vendor_growth
    FROM core_fact_prices_eod
    WHERE close > 0 AND isfinite(close) AND adj_close > 0 AND isfinite(adj_close)
    WINDOW bars AS (PARTITION BY instrument_id ORDER BY trade_date)
)
SELECT b.instrument_id, trade_date, previous_date, source_primary, vendor_growth,
       (close + coalesce(sum(cash), 0)) * coalesce(product(ratio), 1) / previous_close AS own_growth
FROM pairs b LEFT JOIN action_days a ON a.instrument_id = b.instrument_id
 AND action_date > previous_date AND action_date <= trade_date
GROUP BY b.instrument_id, trade_date, previous_date, source_primary, vendor_growth, close,
         previous_close
HAVING vendor_growth / own_growth NOT BETWEEN 0.998 AND 1.002
"""


def clipped_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instrument's return outliers using iterative four-sigma clipping."""
    return price_audits.clipped_outliers(Inputs(spark, data_dir).prices())


CLIPPED_RETURN_OUTLIERS_SQL = f"""
WITH RECURSIVE {PRICED}, passes AS (
    SELECT instrument_id, trade_date, ln(close / previous_close) AS log_return, 0 AS round_no,
           0::DOUBLE AS z_score, true AS goes_on
    FROM priced WHERE previous_close IS NOT NULL
    UNION ALL
    SELECT *, bool_or(abs(z_score) > 4) OVER (PARTITION BY instrument_id) FROM (
        SELECT instrument_id, trade_date, log_return, round_no + 1,
               (log_return - avg(log_return) OVER kept) / stddev(log_return) OVER kept AS z_score
        FROM passes p WHERE goes_on AND abs(p.z_score) <= 4
        WINDOW kept AS (PARTITION BY instrument_id)
        QUALIFY count(*) OVER kept >= 20 AND min(log_return) OVER kept < max(log_return) OVER kept)
)
SELECT * EXCLUDE (goes_on) FROM passes WHERE abs(z_score) > 4
"""
