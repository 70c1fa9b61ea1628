"""Explicit schemas of the input, raw and core tables. No job relies on schema inference."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from barsmith.vendors import ALPHAVANTAGE, STOOQ, YAHOO

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

OHLC = ("open", "high", "low", "close")
BAR_KEY = ("instrument_id", "trade_date")
BAR_VALUES = (*OHLC, "adj_close", "volume")
ACTION_KEY = ("instrument_id", "action_date", "action_type")
ACTION_VALUES = ("cash_amount", "split_coeff")


@dataclass(frozen=True)
class Table:
    """A table's name and schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def only(self, *columns: str) -> "Table":
        """Return this table definition with its schema pruned to ``columns``."""
        return Table(
            self.name, StructType([f for f in self.schema if f.name in columns])
        )

    def extended(self, name: str, /, **columns: DataType) -> "Table":
        """Return a new table definition with ``columns`` appended to this schema."""
        return define_table(
            name, **{field.name: field.dataType for field in self.schema}, **columns
        )


def define_table(name: str, /, **columns: DataType) -> Table:
    """Define a table whose columns are the keyword arguments, in order."""
    return Table(name, StructType([StructField(*column) for column in columns.items()]))


_PROVENANCE = dict.fromkeys(("source", "instrument_id", "vendor_symbol"), STRING)
_OHLC = dict.fromkeys(OHLC, DOUBLE)

# Inputs: the manually maintained registry, the ingest run log, and the fetcher's raw payloads.
REGISTRY = define_table(
    "instrument_registry",
    instrument_id=STRING,
    yahoo=STRING,
    stooq=STRING,
    alphavantage=STRING,
    venue=STRING,
    asset_class=STRING,
    home_id=STRING,
)
INGEST_RUNS = define_table("ingest_runs", ingest_seq=LONG, started_at=TIMESTAMP)
LANDED_RESPONSES = define_table(
    "landed_responses",
    response_id=LONG,
    source=STRING,
    vendor_symbol=STRING,
    ingest_seq=LONG,
    attempt=INT,
    status_code=INT,
    fetched_at=TIMESTAMP,
    body=STRING,
)
LANDED_FRAMES = define_table(
    "landed_frames",
    frame_id=LONG,
    feed=STRING,
    vendor_symbol=STRING,
    ingest_seq=LONG,
    fetched_at=TIMESTAMP,
    column_labels=ArrayType(STRING),
    cells=ArrayType(ArrayType(STRING)),
)

# Raw layer: append-only with no primary keys, one table per feed.
RAW_ALPHAVANTAGE = define_table(
    "raw_av_adjusted",
    **_PROVENANCE,
    trade_date=DATE,
    **_OHLC,
    adj_close=DOUBLE,
    volume=LONG,
    dividend=DOUBLE,
    split_coeff=DOUBLE,
    ingest_seq=LONG,
)
RAW_STOOQ = define_table(
    "raw_stooq_prices",
    **_PROVENANCE,
    trade_date=DATE,
    **_OHLC,
    volume=LONG,
    ingest_seq=LONG,
)
RAW_YAHOO = define_table(
    "raw_yf_prices",
    **_PROVENANCE,
    trade_date=DATE,
    **_OHLC,
    adj_close=DOUBLE,
    volume=LONG,
    currency=STRING,
    ingest_seq=LONG,
)
RAW_ACTIONS = define_table(
    "raw_yf_actions",
    **_PROVENANCE,
    action_date=DATE,
    dividend=DOUBLE,
    split_coeff=DOUBLE,
    ingest_seq=LONG,
)
RAW_FILERS = define_table("raw_sec_ticker_cik", symbol=STRING, cik=STRING, title=STRING)
REJECTED_PAYLOADS = define_table(
    "rejected_payloads",
    feed=STRING,
    payload_id=LONG,
    vendor_symbol=STRING,
    ingest_seq=LONG,
    reason=STRING,
    vendor_message=STRING,
    bad_value=STRING,
    detail=STRING,
)

# Core layer: the golden copy.
CORE_INSTRUMENTS = define_table(
    "core_dim_instrument", instrument_id=STRING, source_primary=STRING, currency=STRING
)
CORE_PRICES = define_table(
    "core_fact_prices_eod",
    instrument_id=STRING,
    trade_date=DATE,
    **_OHLC,
    adj_close=DOUBLE,
    volume=LONG,
    source_primary=STRING,
)
CORE_ACTIONS = define_table(
    "core_fact_corporate_actions",
    instrument_id=STRING,
    action_date=DATE,
    action_type=STRING,
    cash_amount=DOUBLE,
    split_coeff=DOUBLE,
)

RAW_PRICE_TABLES = {ALPHAVANTAGE: RAW_ALPHAVANTAGE, STOOQ: RAW_STOOQ, YAHOO: RAW_YAHOO}
RAW_FEED_TABLES = (*RAW_PRICE_TABLES.values(), RAW_ACTIONS)
RAW_TABLES = (*RAW_FEED_TABLES, RAW_FILERS)
CORE_TABLES = (CORE_PRICES, CORE_INSTRUMENTS, CORE_ACTIONS)
PRIMARY_KEYS = {CORE_PRICES: BAR_KEY, CORE_INSTRUMENTS: ("instrument_id",)}
# Join keys for merges. The corporate actions fact table may contain duplicate keys.
MERGE_KEYS = {**PRIMARY_KEYS, CORE_ACTIONS: ACTION_KEY}
