"""Corporate action queries: dividends and splits."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.jobs.maintenance import clean_action_fact
from barsmith.operators.actions import action_events, reconcile_actions
from barsmith.plans.common_sql import ACTION_EVENTS
from barsmith.plans.inputs import Inputs
from barsmith.schemas import RAW_ALPHAVANTAGE
from barsmith.sources.scratch import new_scratch_path


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw dividend and split rows to typed ``DIV`` and ``SPLIT`` events."""
    return action_events(Inputs(spark, data_dir).raw_actions())


CORPORATE_ACTIONS_SQL = (
    f"WITH {ACTION_EVENTS} SELECT * EXCLUDE (ingest_seq) FROM action_events"
)


def action_fact_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated action fact table, keeping each action's most frequent amounts."""
    return clean_action_fact(
        Inputs(spark, data_dir).actions(), new_scratch_path(spark, "cleaned")
    )


ACTION_FACT_CLEANUP_SQL = """
WITH counted AS (SELECT *, count(*) AS times FROM core_fact_corporate_actions GROUP BY ALL)
SELECT * EXCLUDE (times), (sum(times) OVER event)::BIGINT AS copies, count(*) OVER event AS variants
FROM counted WINDOW event AS (PARTITION BY instrument_id, action_date, action_type)
QUALIFY row_number() OVER (
    event ORDER BY times DESC, cash_amount NULLS LAST, split_coeff NULLS LAST) = 1
"""


def action_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile corporate actions between the two vendors that report them."""
    inputs = Inputs(spark, data_dir)
    return reconcile_actions(inputs.raw(RAW_ALPHAVANTAGE), inputs.raw_actions())


ACTION_RECONCILIATION_SQL = """
WITH reports AS (
    SELECT 'alphavantage' AS source, instrument_id, trade_date AS action_date, ingest_seq,
           dividend, split_coeff FROM raw_av_adjusted
    UNION ALL SELECT 'yahoo', instrument_id, action_date, ingest_seq, dividend, split_coeff
    FROM raw_yf_actions
), latest AS (
    SELECT source, instrument_id, action_date, coalesce(dividend, 0) AS cash,
           coalesce(nullif(split_coeff, 0), 1) AS ratio
    FROM reports WHERE action_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source, instrument_id, action_date
        ORDER BY ingest_seq DESC, dividend DESC NULLS LAST, split_coeff DESC NULLS LAST) = 1
), reported AS (
    FROM latest WHERE cash <> 0 OR ratio <> 1
), spans AS (
    SELECT instrument_id, min(trade_date) AS first_day, max(trade_date) AS last_day
    FROM raw_av_adjusted GROUP BY ALL
)
SELECT e.*, o.action_date AS other_date, CASE
    WHEN o.source IS NULL AND e.action_date BETWEEN first_day AND last_day THEN 'unmatched'
    WHEN o.source IS NULL THEN 'not_covered'
    WHEN (e.cash <> o.cash AND abs(e.cash - o.cash) > 0.00005)
      OR (e.ratio <> o.ratio AND abs(e.ratio - o.ratio) > 0.00005) THEN 'amount_differs'
    WHEN e.action_date <> o.action_date THEN 'date_differs' ELSE 'agreed' END AS status
FROM reported e LEFT JOIN spans USING (instrument_id)
LEFT JOIN reported o ON o.instrument_id = e.instrument_id AND o.source <> e.source
 AND abs(o.action_date - e.action_date) <= 3
QUALIFY row_number() OVER (PARTITION BY e.source, e.instrument_id, e.action_date
                           ORDER BY abs(o.action_date - e.action_date), o.action_date) = 1
"""
