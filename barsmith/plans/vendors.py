"""Data quality reports on vendors and their feeds."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import vendor_review
from barsmith.plans.common_sql import MONTH_START, NON_POSITIVE, RAW_BARS, XREF
from barsmith.plans.inputs import Inputs

_LOAD_CLOSES = f"""{RAW_BARS}, load_closes AS (
    SELECT source, instrument_id, trade_date, ingest_seq, max(close) AS close
    FROM dated_bars GROUP BY ALL
)"""

_SHARED_CLOSES = f"""{_LOAD_CLOSES}, latest_closes AS (
    FROM load_closes
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY source, instrument_id, trade_date)
), shared_closes AS (
    FROM latest_closes WHERE close > 0 AND isfinite(close)
    QUALIFY count(*) OVER (PARTITION BY instrument_id, trade_date) >= 2
)"""


def vendor_price_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instruments and dates where vendor closes differ by more than 0.5%."""
    return vendor_review.price_breaks(Inputs(spark, data_dir).raw_bars())


VENDOR_PRICE_BREAKS_SQL = f"""
WITH {_SHARED_CLOSES}
SELECT instrument_id, trade_date,
       max(close) FILTER (source = 'alphavantage') AS alphavantage_close,
       max(close) FILTER (source = 'stooq') AS stooq_close,
       max(close) FILTER (source = 'yahoo') AS yahoo_close,
       median(close) AS median_close, max(close) / min(close) - 1 AS spread
FROM shared_closes GROUP BY ALL HAVING max(close) > min(close) * 1.005::DOUBLE
"""


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's monthly coverage, share of the golden copy and invalid row count."""
    return vendor_review.scorecard(Inputs(spark, data_dir).raw_bars())


VENDOR_SCORECARD_SQL = f"""
WITH {RAW_BARS}, marked AS (
    SELECT *, {MONTH_START} AS month_start, (instrument_id, trade_date) AS bar,
           min(priority) OVER rivals AS best, max(priority) OVER rivals AS worst
    FROM dated_bars WINDOW rivals AS (PARTITION BY instrument_id, trade_date)
), months AS (SELECT month_start, count(DISTINCT bar) AS all_bars FROM marked GROUP BY ALL)
SELECT source, month_start, count(*) AS raw_rows,
       count(*) FILTER (close IS NULL OR {NON_POSITIVE}) AS bad_rows, count(DISTINCT bar) AS bars,
       count(DISTINCT bar) FILTER (priority = best) AS won_bars,
       count(DISTINCT bar) FILTER (best = worst) AS sole_bars, bars / all_bars AS coverage
FROM marked JOIN months USING (month_start) GROUP BY source, month_start, all_bars
"""


def vendor_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vendor restatement of a previously delivered close."""
    return vendor_review.restatements(Inputs(spark, data_dir).raw_bars())


VENDOR_RESTATEMENTS_SQL = f"""
WITH {_LOAD_CLOSES}
SELECT source, instrument_id, trade_date, ingest_seq, lag(ingest_seq) OVER loads AS previous_seq,
       lag(close) OVER loads AS old_close, close AS new_close
FROM load_closes
WINDOW loads AS (PARTITION BY source, instrument_id, trade_date ORDER BY ingest_seq)
QUALIFY previous_seq IS NOT NULL AND old_close IS DISTINCT FROM new_close
"""


def vendor_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days from trade date to first delivery, per vendor and month."""
    inputs = Inputs(spark, data_dir)
    return vendor_review.delivery_lag(inputs.raw_bars(), inputs.runs())


VENDOR_DELIVERY_LAG_SQL = f"""
WITH {RAW_BARS}, lags AS (
    SELECT source, trade_date, (min(started_at)::DATE - trade_date)::INT AS days
    FROM dated_bars JOIN ingest_runs USING (ingest_seq) GROUP BY source, instrument_id, trade_date
)
SELECT source, {MONTH_START} AS month_start, count(*) AS bars, avg(days) AS mean_lag,
       quantile_disc(days, 0.5) AS median_lag, quantile_disc(days, 0.95) AS p95_lag,
       max(days) AS max_lag
FROM lags GROUP BY ALL
"""


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each registered instrument and vendor pair as fresh, stale or never loaded."""
    inputs = Inputs(spark, data_dir)
    return vendor_review.freshness(inputs.raw_bars(), inputs.registry())


FEED_FRESHNESS_SQL = f"""
WITH {RAW_BARS}, {XREF}, feeds AS (
    SELECT source, max(trade_date) AS latest FROM raw_bars GROUP BY ALL
)
SELECT instrument_id, source, max(trade_date) AS last_date,
       (latest - last_date)::INT AS days_behind,
       CASE WHEN last_date IS NULL THEN 'never_loaded' WHEN days_behind > 14 THEN 'stale'
            ELSE 'fresh' END AS status
FROM xref LEFT JOIN raw_bars USING (instrument_id, source) LEFT JOIN feeds USING (source)
GROUP BY instrument_id, source, latest
"""


def vendor_trust_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a trust weight for each vendor from its agreement with the other vendors."""
    return vendor_review.trust_weights(Inputs(spark, data_dir).raw_bars())


VENDOR_TRUST_WEIGHTS_SQL = f"""
WITH RECURSIVE {_SHARED_CLOSES}, fits AS (
    SELECT DISTINCT 0 AS iteration, source, 0::BIGINT AS shared_bars, 0::DOUBLE AS deviation,
           1::DOUBLE AS weight
    FROM shared_closes
    UNION ALL
    SELECT iteration + 1, source, count(*), 1e-9 + avg(miss),
           ln(sum(1e-9 + avg(miss)) OVER () / (1e-9 + avg(miss)))
    FROM (SELECT iteration, source,
                 abs(ln(close) - sum(weight * ln(close)) OVER bar / sum(weight) OVER bar) AS miss
          FROM shared_closes JOIN fits USING (source) WHERE iteration < 10
          WINDOW bar AS (PARTITION BY instrument_id, trade_date))
    GROUP BY iteration, source
)
SELECT * EXCLUDE (iteration) FROM fits WHERE iteration = 10
"""
