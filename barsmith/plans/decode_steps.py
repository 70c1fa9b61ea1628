"""Read-only queries that expose individual ingestion steps for debugging payload processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import parsing
from barsmith.functions.arrays import bind, index_of
from barsmith.functions.json_text import parse_json_object
from barsmith.functions.labels import date_column_index
from barsmith.operators import feeds, registry
from barsmith.operators.conform import union_by_name, union_with_tag
from barsmith.operators.decode import csv_responses, frames, json_responses
from barsmith.operators.decode.payloads import (
    EMPTY,
    ERROR_DETAIL_COLUMNS,
    PAYLOAD_KEY,
    explode_rows,
)
from barsmith.plans.common_sql import BAR_VALUES, XREF
from barsmith.plans.decode_sql import ALL_FEEDS, CSV, FRAMES, JSON
from barsmith.plans.inputs import Inputs


def instrument_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the registry to one row per entry and vendor, including unmapped pairs."""
    return registry.registry_entries(Inputs(spark, data_dir).registry())


INSTRUMENT_REGISTRY_SQL = f"WITH {XREF} SELECT * FROM entries"


def mapped_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (registry entry, vendor) pairs that have a vendor symbol to fetch."""
    return registry.mapped_entries(Inputs(spark, data_dir).registry())


MAPPED_INSTRUMENTS_SQL = f"WITH {XREF} SELECT * FROM entries WHERE vendor_symbol <> ''"


def resolve_instrument_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each landed response to every canonical instrument ID mapped to its symbol."""
    inputs = Inputs(spark, data_dir)
    resolved_df = union_by_name(
        registry.resolve_instruments(
            inputs.payloads(feed), inputs.registry(), feed.vendor
        )
        for feed in (feeds.STOOQ_PRICES, feeds.ALPHAVANTAGE_PRICES)
    )
    return resolved_df.select("response_id", "source", "vendor_symbol", "instrument_id")


RESOLVE_INSTRUMENT_ID_SQL = f"""
WITH {XREF} SELECT response_id, source, vendor_symbol, instrument_id
FROM landed_responses JOIN xref USING (source, vendor_symbol) WHERE source <> 'yahoo'
"""


def _raw_rows(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return feed.raw_rows(inputs.decoded(feed), inputs.registry())


def stooq_csv_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that ingesting the landed Stooq CSV responses would append."""
    return _raw_rows(spark, data_dir, feeds.STOOQ_PRICES)


STOOQ_CSV_PRICES_SQL = f"WITH {XREF}, {CSV} SELECT * FROM stooq_prices"


def alphavantage_json_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that ingesting the landed Alpha Vantage JSON responses would append."""
    return _raw_rows(spark, data_dir, feeds.ALPHAVANTAGE_PRICES)


ALPHAVANTAGE_JSON_PRICES_SQL = f"WITH {XREF}, {JSON} SELECT * FROM alphavantage_prices"


def yahoo_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that ingesting the landed Yahoo price frames would append."""
    return _raw_rows(spark, data_dir, feeds.YAHOO_PRICES)


YAHOO_PRICES_SQL = f"WITH {XREF}, {FRAMES} SELECT * FROM yahoo_prices"


def yahoo_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that ingesting the landed Yahoo corporate action frames would append."""
    return _raw_rows(spark, data_dir, feeds.YAHOO_ACTIONS)


YAHOO_ACTIONS_SQL = f"WITH {XREF}, {FRAMES} SELECT * FROM yahoo_actions"


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's new rows by source, instrument ID and vendor symbol."""
    raw_df = union_with_tag(
        {f.name: _raw_rows(spark, data_dir, f) for f in feeds.FEEDS}, "feed"
    )
    grouped = raw_df.groupBy("feed", "source", "instrument_id", "vendor_symbol")
    return grouped.agg(F.count("*").alias("raw_rows"))


STAMP_PROVENANCE_SQL = f"""
WITH {ALL_FEEDS} SELECT feed, source, instrument_id, vendor_symbol, count(*) AS raw_rows
FROM landed_rows GROUP BY ALL
"""


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that ingestion would append per feed, reporting 0 for empty feeds."""
    counts_by_feed = {
        feed.name: _raw_rows(spark, data_dir, feed).agg(F.count("*").alias("raw_rows"))
        for feed in feeds.FEEDS
    }
    return union_with_tag(counts_by_feed, "feed").select("feed", "raw_rows")


INGEST_SUMMARY_SQL = f"""
WITH {ALL_FEEDS} SELECT feed, count(source) AS raw_rows
FROM unnest({[feed.name for feed in feeds.FEEDS]}) f(feed) LEFT JOIN landed_rows USING (feed)
GROUP BY feed
"""


def isolate_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads that ingestion would reject across all feeds, with the reason."""
    inputs = Inputs(spark, data_dir)
    rejections = (
        feed.rejections(inputs.decoded(feed), inputs.registry()) for feed in feeds.FEEDS
    )
    return union_by_name(rejections).drop(*ERROR_DETAIL_COLUMNS)


ISOLATE_BAD_PAYLOADS_SQL = f"""
WITH {ALL_FEEDS}
SELECT DISTINCT feed, payload_id, vendor_symbol, ingest_seq,
       if(instrument_id IS NULL, 'unregistered', status) AS reason
FROM verdicts LEFT JOIN xref USING (source, vendor_symbol) WHERE reason <> 'ok'
"""


def skip_empty_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads that are skipped because they contain no rows."""
    inputs = Inputs(spark, data_dir)
    dfs_by_feed = {
        f.name: inputs.decoded(f).select(*PAYLOAD_KEY, "status") for f in feeds.FEEDS
    }
    status_df = union_with_tag(dfs_by_feed, "feed")
    return status_df.filter(F.col("status") == EMPTY).select("feed", *PAYLOAD_KEY)


SKIP_EMPTY_PAYLOADS_SQL = f"""
WITH {ALL_FEEDS}
SELECT feed, payload_id, vendor_symbol, ingest_seq FROM verdicts WHERE status = 'empty'
"""


def csv_payload_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason each CSV response fails pre-parse validation, or null if it passes."""
    responses_df = Inputs(spark, data_dir).payloads(feeds.STOOQ_PRICES)
    return responses_df.select(
        "response_id", csv_responses.precheck_status().alias("gate")
    )


CSV_PAYLOAD_GATE_SQL = f"WITH {XREF}, {CSV} SELECT response_id, gate FROM csv_bodies"


def json_series_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series key selected for each JSON response: daily, digital currency or null."""
    responses_df = Inputs(spark, data_dir).payloads(feeds.ALPHAVANTAGE_PRICES)
    series_key = bind(parse_json_object(F.col("body")), json_responses.series_key)
    return responses_df.select("response_id", series_key.alias("series_key"))


JSON_SERIES_FALLBACK_SQL = f"""
WITH {XREF}, {JSON}
SELECT response_id, min(key) FILTER (member = series AND key LIKE 'Time Series (%') AS series_key
FROM json_responses LEFT JOIN json_members USING (response_id) GROUP BY ALL
"""


def _json_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_responses.choose_series(
        Inputs(spark, data_dir).payloads(feeds.ALPHAVANTAGE_PRICES)
    )


def json_payload_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON API call's matching retry and terminal vendor notice, if any."""
    return _json_calls(spark, data_dir).select("response_id", "retry_id", "notice")


JSON_PAYLOAD_TRIAGE_SQL = f"""
WITH {XREF}, {JSON} SELECT response_id, retry_id, notice FROM json_calls
"""


def _json_days(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded_df = Inputs(spark, data_dir).decoded(feeds.ALPHAVANTAGE_PRICES)
    return explode_rows(
        decoded_df.withColumnRenamed("payload_id", "response_id"), "response_id"
    )


_JSON_DAYS = f"""{XREF}, {JSON}, accepted_days AS (
    SELECT l.* FROM json_lines l JOIN json_verdicts USING (response_id) WHERE status = 'ok'
)"""


def explode_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the date-keyed time series of each accepted API call into one row per bar."""
    return _json_days(spark, data_dir)


EXPLODE_TIME_SERIES_SQL = f"""
WITH {_JSON_DAYS} SELECT * EXCLUDE (date_text, is_bad) FROM accepted_days
"""


def numeric_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON bar's double columns; prices default to null, dividend to 0, split to 1."""
    return _json_days(spark, data_dir).drop("volume")


NUMERIC_DEFAULTS_SQL = f"SELECT * EXCLUDE (volume) FROM ({EXPLODE_TIME_SERIES_SQL})"


def truncate_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON bar's volume, truncated toward zero and defaulting to 0 if missing."""
    return _json_days(spark, data_dir).select("response_id", "trade_date", "volume")


TRUNCATE_VOLUME_SQL = (
    f"WITH {_JSON_DAYS} SELECT response_id, trade_date, volume FROM accepted_days"
)


def parse_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON series date key with its parsed trade date, or null if invalid."""
    date_text = F.explode(F.array_distinct(F.json_object_keys("series"))).alias(
        "date_text"
    )
    keys_df = (
        _json_calls(spark, data_dir)
        .filter(F.isnull("notice"))
        .select("response_id", date_text)
    )
    return keys_df.withColumn("trade_date", parsing.parse_date(F.col("date_text")))


PARSE_TRADE_DATE_SQL = f"""
WITH {XREF}, {JSON} SELECT response_id, date_text, trade_date
FROM json_lines JOIN json_calls USING (response_id) WHERE json_type(chosen) = 'OBJECT'
"""


def _price_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.with_price_targets(
        Inputs(spark, data_dir).payloads(feeds.YAHOO_PRICES)
    )


def _action_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.with_action_targets(
        Inputs(spark, data_dir).payloads(feeds.YAHOO_ACTIONS)
    )


def _explode_labels(layouts_df: DataFrame, **array_columns: str) -> DataFrame:
    exploded = F.inline(F.arrays_zip(*array_columns.values()))
    return layouts_df.select("frame_id", exploded).toDF("frame_id", *array_columns)


def _extract_target_cells(layouts_df: DataFrame, target: str) -> DataFrame:
    return (
        layouts_df.withColumn("at", index_of("targets", target))
        .select(
            "frame_id",
            "at",
            F.explode(F.when(F.col("at") >= 0, F.col("cells"))).alias("row"),
        )
        .select("frame_id", F.get("row", "at").alias("cell"))
    )


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map price frame column labels to field names, dropping the ticker from two-level labels."""
    return _explode_labels(
        _price_layouts(spark, data_dir), label="column_labels", field="fields"
    )


FLATTEN_HEADERS_SQL = f"""
WITH {XREF}, {FRAMES} SELECT frame_id, label, field FROM frame_labels WHERE feed = 'prices'
"""


def standardize_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each price frame field to its target column in the raw table."""
    return _explode_labels(
        _price_layouts(spark, data_dir), field="fields", target="targets"
    )


STANDARDIZE_OHLCV_SQL = f"""
WITH {XREF}, {FRAMES} SELECT frame_id, field, target FROM frame_labels WHERE feed = 'prices'
"""


def resolve_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the trade date column of each price frame that has column labels."""
    date_index = date_column_index(F.col("fields"))
    layouts_df = _price_layouts(spark, data_dir).filter(
        F.array_size("column_labels") > 0
    )
    field = F.get("fields", date_index)
    return layouts_df.select(
        "frame_id", (date_index + 1).alias("label_no"), field.alias("field")
    )


RESOLVE_TRADE_DATE_SQL = f"""
WITH {XREF}, {FRAMES}
SELECT frame_id, label_no::INT AS label_no, field FROM frame_labels
WHERE feed = 'prices' AND target = 'trade_date'
"""


def rename_vendor_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each corporate action frame label to its target column in the raw table."""
    return _explode_labels(
        _action_layouts(spark, data_dir), label="column_labels", target="targets"
    )


RENAME_VENDOR_COLUMNS_SQL = f"""
WITH {XREF}, {FRAMES} SELECT frame_id, label, target FROM frame_labels WHERE feed = 'actions'
"""


def local_action_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corporate action frame timestamp with its exchange-local date."""
    cells_df = _extract_target_cells(_action_layouts(spark, data_dir), "action_date")
    return cells_df.withColumn("action_date", parsing.local_date(F.col("cell")))


_FIRST_OF_TARGET = "QUALIFY label_no = min(label_no) OVER (PARTITION BY frame_id)"

LOCAL_ACTION_DATE_SQL = f"""
WITH {XREF}, {FRAMES} SELECT frame_id, cell, day AS action_date
FROM frame_cells WHERE target = 'action_date' {_FIRST_OF_TARGET}
"""


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price frame close with its parsed value, converting NaN to null."""
    cells_df = _extract_target_cells(_price_layouts(spark, data_dir), "close")
    return cells_df.withColumn(
        "close", parsing.nan_to_null(F.col("cell").try_cast("double"))
    )


NAN_TO_NULL_SQL = f"""
WITH {XREF}, {FRAMES} SELECT frame_id, cell, nullif(try_cast(cell AS DOUBLE), 'nan') AS close
FROM frame_cells WHERE feed = 'prices' AND target = 'close' {_FIRST_OF_TARGET}
"""


def concat_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the retained bars of all accepted price frames, regardless of column layout."""
    decoded_df = Inputs(spark, data_dir).decoded(feeds.YAHOO_PRICES)
    return explode_rows(
        decoded_df.withColumnRenamed("payload_id", "frame_id"), "frame_id"
    )


CONCAT_BATCHES_SQL = f"""
WITH {XREF}, {FRAMES}
SELECT frame_id, day AS trade_date, {BAR_VALUES} FROM kept_lines WHERE feed = 'prices'
"""
