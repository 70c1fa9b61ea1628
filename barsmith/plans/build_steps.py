"""Individual build steps as standalone queries, for tracing how a raw row is transformed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import actions as action_rules
from barsmith.functions import priority
from barsmith.functions.bars import has_non_positive_price, has_null_field
from barsmith.functions.dates import DEFAULT_LOOKBACK_YEARS, within_lookback
from barsmith.operators import survivorship
from barsmith.operators.actions import filter_effective_actions
from barsmith.operators.conform import conform_to_schema
from barsmith.operators.quality import check_counts
from barsmith.plans.common_sql import (
    ACTION_EVENTS,
    BAR_VALUES,
    NON_POSITIVE,
    NULL_FIELD,
    RAW_BARS,
    WINNERS,
)
from barsmith.plans.inputs import Inputs
from barsmith.sources.append_table import AppendTable
from barsmith.sources.scratch import new_scratch_path


def table_scan(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (*schemas.BAR_KEY, "close"),
) -> DataFrame:
    """Scan the price fact table with column pruning, reading only ``columns`` from storage."""
    return Inputs(spark, data_dir).prices().select(*columns)


TABLE_SCAN_SQL = "SELECT instrument_id, trade_date, close FROM core_fact_prices_eod"


def raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw Stooq bars to a new raw table and read them back, including duplicates."""
    table = AppendTable(spark, new_scratch_path(spark, "raw"), schemas.RAW_STOOQ)
    table.append(Inputs(spark, data_dir).raw(schemas.RAW_STOOQ))
    return table.read()


RAW_APPEND_SQL = "SELECT * FROM raw_stooq_prices"


def lookback_filter(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 4, 1),
    years: int = DEFAULT_LOOKBACK_YEARS,
) -> DataFrame:
    """Return raw Yahoo bars in the lookback window, which a fetch on ``as_of`` can still update."""
    bars = Inputs(spark, data_dir).raw(schemas.RAW_YAHOO)
    return bars.filter(within_lookback(F.col("trade_date"), F.lit(as_of), years))


LOOKBACK_FILTER_SQL = """
SELECT * FROM raw_yf_prices WHERE DATE '2024-04-01' - trade_date BETWEEN 1 AND 740
"""


def pad_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the Stooq bars to the Yahoo schema, filling missing columns with typed nulls."""
    return conform_to_schema(
        Inputs(spark, data_dir).raw(schemas.RAW_STOOQ), schemas.RAW_YAHOO
    )


PAD_MISSING_COLUMNS_SQL = """
SELECT *, NULL::DOUBLE AS adj_close, NULL::VARCHAR AS currency FROM raw_stooq_prices
"""


def union_vendor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all raw bars, tagging each with the vendor of its source table."""
    bars = Inputs(spark, data_dir).raw_bars()
    return bars.select(*schemas.BAR_KEY, *schemas.BAR_VALUES, "source")


UNION_VENDOR_PRICES_SQL = f"""
WITH {RAW_BARS} SELECT instrument_id, trade_date, {BAR_VALUES}, source FROM raw_bars
"""


def source_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw bar's source priority, used to deduplicate by instrument and trade date."""
    bars = Inputs(spark, data_dir).raw_bars()
    return bars.select(
        *schemas.BAR_KEY, "source", priority.source_priority().alias("priority")
    )


SOURCE_PRIORITY_SQL = f"""
WITH {RAW_BARS} SELECT instrument_id, trade_date, source, priority FROM raw_bars
"""


def best_source_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source vendor and ingest sequence number of each golden bar."""
    return survivorship.select_best_bars(Inputs(spark, data_dir).raw_bars()).drop(
        *schemas.BAR_VALUES
    )


BEST_SOURCE_PER_KEY_SQL = f"WITH {WINNERS} SELECT * EXCLUDE ({BAR_VALUES}) FROM winners"


def instrument_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct instrument IDs that have raw prices."""
    return survivorship.instrument_universe(Inputs(spark, data_dir).raw_bars())


INSTRUMENT_UNIVERSE_SQL = f"WITH {RAW_BARS} SELECT DISTINCT instrument_id FROM raw_bars"


def priority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming instrument dimension rows, labelled with the vendor priority order."""
    return survivorship.incoming_instruments(Inputs(spark, data_dir).raw_bars())


PRIORITY_LABEL_SQL = f"""
SELECT *, 'alphavantage>stooq>yahoo' AS source_primary, NULL::VARCHAR AS currency
FROM ({INSTRUMENT_UNIVERSE_SQL})
"""


def filter_real_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw corporate actions with an effective split or a non-zero dividend."""
    return filter_effective_actions(Inputs(spark, data_dir).raw_actions())


FILTER_REAL_ACTIONS_SQL = """
SELECT * FROM raw_yf_actions WHERE split_coeff NOT IN (0, 1) OR dividend <> 0
"""


def _apply_action_rule(spark: SparkSession, data_dir: str, rule: Column) -> DataFrame:
    raw_actions = Inputs(spark, data_dir).raw_actions()
    return raw_actions.select("instrument_id", "action_date", "ingest_seq", rule)


def _action_rule_sql(rule: str) -> str:
    return f"""
    WITH {ACTION_EVENTS} SELECT instrument_id, action_date, ingest_seq, {rule} FROM typed_actions"""


def action_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw corporate action as ``SPLIT``, ``DIV`` or null."""
    return _apply_action_rule(
        spark, data_dir, action_rules.action_type().alias("action_type")
    )


ACTION_TYPE_SQL = _action_rule_sql("action_type")


def cash_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cash amount of each raw corporate action, mapping zero to null."""
    return _apply_action_rule(
        spark, data_dir, action_rules.cash_amount().alias("cash_amount")
    )


CASH_AMOUNT_SQL = _action_rule_sql("cash_amount")


def effective_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split ratio of each raw corporate action, mapping 0 and 1 to null."""
    return _apply_action_rule(
        spark, data_dir, action_rules.effective_split().alias("split_coeff")
    )


EFFECTIVE_SPLIT_SQL = _action_rule_sql("ratio AS split_coeff")


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct keys that have more than one raw bar."""
    return check_counts(Inputs(spark, data_dir).raw_bars()).select("duplicate_keys")


DQ_DUPLICATE_KEYS_SQL = f"""
WITH {RAW_BARS}, sizes AS (SELECT count(*) AS n FROM raw_bars GROUP BY instrument_id, trade_date)
SELECT count(*) AS duplicate_keys FROM sizes WHERE n > 1
"""


def dq_null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw bars with a null instrument ID, trade date or close."""
    return (
        Inputs(spark, data_dir)
        .raw_bars()
        .agg(F.count_if(has_null_field()).alias("null_fields"))
    )


DQ_NULL_FIELDS_SQL = f"""
WITH {RAW_BARS} SELECT count(*) AS null_fields FROM raw_bars WHERE {NULL_FIELD}
"""


def dq_non_positive_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw bars with a non-positive OHLC price."""
    bars = Inputs(spark, data_dir).raw_bars()
    return bars.agg(F.count_if(has_non_positive_price()).alias("non_positive_ohlc"))


DQ_NON_POSITIVE_OHLC_SQL = f"""
WITH {RAW_BARS} SELECT count(*) AS non_positive_ohlc FROM raw_bars WHERE {NON_POSITIVE}
"""
