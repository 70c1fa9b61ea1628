"""Common table expressions (CTEs) shared by the SQL equivalents of the queries."""

BAR_VALUES = "open, high, low, close, adj_close, volume"

LATEST_FIRST_ORDER = """ingest_seq DESC, close DESC NULLS LAST, open DESC NULLS LAST,
    high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST"""

NON_POSITIVE = "coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, false)"
NULL_FIELD = "(instrument_id IS NULL OR trade_date IS NULL OR close IS NULL)"
MONTH_START = "date_trunc('month', trade_date)::DATE"

RAW_BARS = """raw_bars AS (
    SELECT * REPLACE ('alphavantage' AS source), 1 AS priority FROM raw_av_adjusted
    UNION ALL BY NAME SELECT * REPLACE ('stooq' AS source), 2 AS priority FROM raw_stooq_prices
    UNION ALL BY NAME SELECT * REPLACE ('yahoo' AS source), 3 AS priority FROM raw_yf_prices
), dated_bars AS (SELECT * FROM raw_bars WHERE trade_date IS NOT NULL)"""

WINNERS = f"""{RAW_BARS}, ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY instrument_id, trade_date ORDER BY priority, {LATEST_FIRST_ORDER}) AS candidate_rank
    FROM raw_bars
), winners AS (
    SELECT instrument_id, trade_date, {BAR_VALUES}, source AS source_primary, ingest_seq
    FROM ranked WHERE candidate_rank = 1
)"""

ACTION_EVENTS = """typed_actions AS (
    SELECT instrument_id, action_date, ingest_seq,
           CASE WHEN split_coeff NOT IN (0, 1) THEN split_coeff END AS ratio,
           nullif(dividend, 0) AS cash_amount,
           CASE WHEN ratio IS NOT NULL THEN 'SPLIT' WHEN cash_amount IS NOT NULL THEN 'DIV' END
               AS action_type
    FROM raw_yf_actions
), action_events AS (
    SELECT instrument_id, action_date, action_type, cash_amount, ratio AS split_coeff, ingest_seq
    FROM typed_actions WHERE action_type IS NOT NULL
)"""

PRICED = """priced AS (
    SELECT *, lag(trade_date) OVER bars AS previous_date, lag(close) OVER bars AS previous_close
    FROM core_fact_prices_eod WHERE close > 0 AND isfinite(close)
    WINDOW bars AS (PARTITION BY instrument_id ORDER BY trade_date)
)"""

RETURNS = f"""{PRICED}, returns AS (
    SELECT *, ln(close / previous_close) AS log_return FROM priced
    WHERE ln(close / previous_close) BETWEEN -0.25 AND 0.25
)"""

ACTION_DAYS = """action_days AS (
    SELECT instrument_id, action_date,
           coalesce(max(cash_amount) FILTER (cash_amount > 0 AND isfinite(cash_amount)), 0) AS cash,
           coalesce(max(split_coeff) FILTER (split_coeff > 0 AND isfinite(split_coeff)), 1) AS ratio
    FROM core_fact_corporate_actions WHERE action_date IS NOT NULL GROUP BY ALL
)"""

STEPS = f"""{PRICED}, {ACTION_DAYS}, steps AS (
    SELECT b.instrument_id, trade_date, previous_date, close, previous_close,
           coalesce(sum(cash), 0) AS cash, coalesce(product(ratio ORDER BY action_date), 1) AS ratio
    FROM priced b LEFT JOIN action_days a ON a.instrument_id = b.instrument_id
     AND action_date > previous_date AND action_date <= trade_date
    GROUP BY ALL
)"""

SHARE_VALUES = f"""{PRICED}, {ACTION_DAYS}, share_values AS (
    SELECT b.instrument_id, trade_date,
           close * coalesce(product(ratio ORDER BY action_date), 1) AS value
    FROM priced b LEFT JOIN action_days a
      ON a.instrument_id = b.instrument_id AND action_date <= trade_date
    GROUP BY b.instrument_id, trade_date, close
)"""

INSTRUMENT_ATTRIBUTES = """notes AS (
    SELECT instrument_id, min(venue) AS venue, min(asset_class) AS asset_class
    FROM instrument_registry GROUP BY ALL
)"""

XREF = """entries AS (
    SELECT instrument_id, unnest(['yahoo', 'stooq', 'alphavantage']) AS source,
           unnest([yahoo, stooq, alphavantage]) AS vendor_symbol
    FROM instrument_registry
), xref AS (SELECT DISTINCT * FROM entries WHERE vendor_symbol <> '')"""


def findings(table: str) -> str:
    """Return the final ``SELECT`` of a data quality report for ``table``."""
    return f"""
    SELECT check_no, check_name, violations, prefix || violations AS message FROM (
        SELECT 1, 'duplicate_keys', 'Duplicate keys in core_fact_prices_eod: ', count(*)
        FROM (SELECT 1 FROM {table} GROUP BY instrument_id, trade_date HAVING count(*) > 1)
        UNION ALL SELECT 2, 'null_fields', 'Nulls in key fields: ', count(*)
        FROM {table} WHERE {NULL_FIELD}
        UNION ALL SELECT 3, 'non_positive_ohlc', 'Non-positive OHLC rows: ', count(*)
        FROM {table} WHERE {NON_POSITIVE}
    ) checks(check_no, check_name, prefix, violations) WHERE violations > 0"""
