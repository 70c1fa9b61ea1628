"""Run the streaming jobs over a replay of the stored tables, restarting them during the replay."""

from pyspark.sql import DataFrame, SparkSession

from barsmith import schemas
from barsmith.operators.feeds import (
    ALPHAVANTAGE_PRICES,
    STOOQ_PRICES,
    YAHOO_ACTIONS,
    YAHOO_PRICES,
)
from barsmith.plans.common_sql import (
    ACTION_EVENTS,
    BAR_VALUES,
    NON_POSITIVE,
    NULL_FIELD,
    RAW_BARS,
    WINNERS,
)
from barsmith.plans.decode_sql import ALL_FEEDS
from barsmith.plans.inputs import Inputs
from barsmith.sources.core_store import CoreStore
from barsmith.sources.scratch import new_scratch_path
from barsmith.streaming.actions import ActionNotifier
from barsmith.streaming.fetches import FailureEpisodes, FeedHealth, RetryPairing
from barsmith.streaming.ingest import StreamingIngest
from barsmith.streaming.prices import LiveGolden, QuoteBoard
from barsmith.streaming.quality import QualityMonitor
from barsmith.streaming.replay import replay
from barsmith.streaming.runner import LiveTable


def _replay_and_read(spark: SparkSession, data_dir: str, table: LiveTable) -> DataFrame:
    replay(spark, data_dir, table.inputs, lambda source: [table.start(source)])
    return table.read()


def stream_ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a stream of price payloads into the raw price tables and return their rows."""
    raw_dir = new_scratch_path(spark, "raw")
    feeds = (YAHOO_PRICES, STOOQ_PRICES, ALPHAVANTAGE_PRICES)
    job = StreamingIngest(spark, raw_dir, Inputs(spark, data_dir).registry(), feeds)
    replay(
        spark, data_dir, (schemas.LANDED_RESPONSES, schemas.LANDED_FRAMES), job.start
    )
    job.log_rejections()
    bars_df = Inputs(spark, raw_dir).raw_bars()
    return bars_df.select(*schemas.RAW_YAHOO.columns).drop("currency")


STREAM_INGEST_PRICES_SQL = f"""
WITH {ALL_FEEDS}
SELECT source, instrument_id, vendor_symbol, trade_date, {BAR_VALUES}, ingest_seq
FROM landed_rows WHERE feed <> 'yahoo_actions'
"""


def stream_ingest_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a stream of dividend and split frames into the raw actions table and return it."""
    raw_dir = new_scratch_path(spark, "raw")
    job = StreamingIngest(
        spark, raw_dir, Inputs(spark, data_dir).registry(), [YAHOO_ACTIONS]
    )
    replay(spark, data_dir, [schemas.LANDED_FRAMES], job.start)
    job.log_rejections()
    return Inputs(spark, raw_dir).raw_actions()


STREAM_INGEST_ACTIONS_SQL = f"WITH {ALL_FEEDS} SELECT * FROM yahoo_actions"


def stream_golden_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the golden bars from the stream of raw bars."""
    return _replay_and_read(
        spark, data_dir, LiveGolden(spark, new_scratch_path(spark, "golden"))
    )


STREAM_GOLDEN_PRICES_SQL = (
    f"WITH {WINNERS} SELECT * FROM winners WHERE trade_date IS NOT NULL"
)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each instrument's latest golden close and its change from the previous close."""
    return _replay_and_read(
        spark, data_dir, QuoteBoard(spark, new_scratch_path(spark, "board"))
    )


STREAM_LATEST_QUOTES_SQL = f"""
WITH {WINNERS}, quotes AS (
    SELECT instrument_id, trade_date, close, source AS source_primary
    FROM ranked WHERE trade_date IS NOT NULL AND close > 0 AND isfinite(close)
    QUALIFY candidate_rank = min(candidate_rank) OVER (PARTITION BY instrument_id, trade_date)
)
SELECT *, lag(trade_date) OVER past AS previous_date, lag(close) OVER past AS previous_close,
       close / previous_close AS growth
FROM quotes WINDOW past AS (PARTITION BY instrument_id ORDER BY trade_date)
QUALIFY lead(trade_date) OVER past IS NULL
"""


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain data quality counts per vendor and trading day, and quarantine invalid bars."""
    return _replay_and_read(
        spark, data_dir, QualityMonitor(spark, new_scratch_path(spark, "quality"))
    )


STREAM_QUALITY_COUNTS_SQL = f"""
WITH {RAW_BARS}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source, instrument_id, trade_date) AS nth
    FROM raw_bars
)
SELECT source, trade_date, count(*) AS raw_rows, count(*) FILTER (nth = 2) AS duplicate_keys,
       count(*) FILTER ({NULL_FIELD}) AS null_fields,
       count(*) FILTER ({NON_POSITIVE}) AS non_positive_ohlc,
       count(*) FILTER ({NULL_FIELD} OR {NON_POSITIVE}) AS quarantined
FROM numbered GROUP BY ALL
"""


def stream_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one notification for each new or corrected dividend or split."""
    notifier = ActionNotifier(
        spark, new_scratch_path(spark, "notices"), CoreStore(spark, data_dir)
    )
    return _replay_and_read(spark, data_dir, notifier)


STREAM_CORPORATE_ACTIONS_SQL = f"""
WITH {ACTION_EVENTS}, unseen AS (
    SELECT * EXCLUDE (ingest_seq) FROM action_events EXCEPT FROM core_fact_corporate_actions
)
SELECT *, if(EXISTS (
    FROM core_fact_corporate_actions s
    WHERE s.instrument_id = e.instrument_id AND s.action_type = e.action_type
      AND s.action_date IS NOT DISTINCT FROM e.action_date), 'correction', 'new') AS notice
FROM unseen e
"""


def stream_retry_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each throttled request to its first retry within ten minutes."""
    return _replay_and_read(
        spark, data_dir, RetryPairing(spark, new_scratch_path(spark, "retries"))
    )


STREAM_RETRY_PAIRING_SQL = """
WITH attempts AS (
    SELECT *, coalesce(json_keys(try_cast(body AS JSON)), []) AS keys,
           list_has_any(keys, ['Note', 'Information'])
               AND NOT list_contains(keys, 'Error Message') AS throttled
    FROM landed_responses WHERE source = 'alphavantage'
)
SELECT c.response_id, c.vendor_symbol, c.ingest_seq, r.response_id AS retry_id,
       epoch(r.fetched_at - c.fetched_at) AS wait_seconds, r.throttled AS throttled_again
FROM attempts c LEFT JOIN attempts r
  ON r.attempt = 2 AND r.vendor_symbol = c.vendor_symbol AND r.ingest_seq = c.ingest_seq
 AND r.fetched_at BETWEEN c.fetched_at AND c.fetched_at + INTERVAL 10 MINUTE
WHERE c.attempt = 1 AND c.throttled
QUALIFY row_number() OVER (PARTITION BY c.response_id ORDER BY r.fetched_at, r.response_id) = 1
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each text feed's traffic and failures over sliding 30-minute windows and flag outages."""
    return _replay_and_read(
        spark, data_dir, FeedHealth(spark, new_scratch_path(spark, "health"))
    )


STREAM_FEED_HEALTH_SQL = """
SELECT source, time_bucket(INTERVAL 10 MINUTE, fetched_at) - to_minutes(back) AS window_start,
       count(*) AS responses, count(*) FILTER (status_code IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (attempt > 1) AS retries,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, failures > responses / 2 AS outage
FROM landed_responses, unnest([0, 10, 20]) w(back) GROUP BY source, window_start
"""


def stream_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's failed fetches so that each incident is reported once."""
    return _replay_and_read(
        spark, data_dir, FailureEpisodes(spark, new_scratch_path(spark, "episodes"))
    )


STREAM_FAILURE_EPISODES_SQL = """
WITH failed AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (
        PARTITION BY source, vendor_symbol ORDER BY fetched_at) + INTERVAL 36 HOUR AS after_pause
    FROM landed_responses WHERE status_code IS DISTINCT FROM 200
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY source, vendor_symbol ORDER BY fetched_at) AS episode
    FROM failed
)
SELECT source, vendor_symbol, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
       count(*) AS failures, count(*) - count(status_code) AS timeouts
FROM numbered GROUP BY source, vendor_symbol, episode
"""
