"""Define the four vendor feeds and convert their decoded payloads to raw rows and rejections."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.operators.conform import conform_to_schema
from barsmith.operators.decode import frames
from barsmith.operators.decode.csv_responses import decode_csv_responses
from barsmith.operators.decode.json_responses import decode_json_responses
from barsmith.operators.decode.payloads import (
    EMPTY,
    ERROR_DETAIL_COLUMNS,
    OK,
    PAYLOAD_KEY,
    UNREGISTERED,
    explode_rows,
)
from barsmith.operators.registry import (
    mapped_entries,
    resolve_instruments,
    with_registered,
)
from barsmith.schemas import Table
from barsmith.vendors import ALPHAVANTAGE, STOOQ, YAHOO


@dataclass(frozen=True)
class Feed:
    """A vendor feed with its landing table, decoder and target raw table."""

    name: str
    vendor: str
    landed: Table
    landed_as: tuple[str, str]
    decode: Callable[[DataFrame], DataFrame]
    raw: Table

    def select(self, landed: DataFrame) -> DataFrame:
        """Filter the landing table to this feed's rows."""
        column, value = self.landed_as
        return landed.filter(F.col(column) == value)

    def raw_rows(self, decoded: DataFrame, registry: DataFrame) -> DataFrame:
        """Return accepted rows with canonical instrument IDs, conformed to the raw table schema."""
        resolved = resolve_instruments(decoded, registry, self.vendor)
        rows = explode_rows(resolved, "instrument_id", "vendor_symbol", "ingest_seq")
        return conform_to_schema(
            rows.withColumn("source", F.lit(self.vendor)), self.raw
        )

    def verdicts(self, decoded: DataFrame, registry: DataFrame) -> DataFrame:
        """Mark decoded payloads as ``unregistered`` if their symbol maps to no instrument ID."""
        status = F.when(F.col("registered"), F.col("status")).otherwise(UNREGISTERED)
        detail = F.when(F.col("registered"), F.col("detail")).otherwise(
            "no id has this symbol"
        )
        flagged = with_registered(decoded, registry, self.vendor)
        return flagged.withColumns({"status": status, "detail": detail}).drop(
            "registered"
        )

    def rejections(
        self, decoded: DataFrame, registry: DataFrame | None = None
    ) -> DataFrame:
        """Return rejected payloads with reasons. Symbols are checked only if given a registry."""
        validated = decoded if registry is None else self.verdicts(decoded, registry)
        feed = F.lit(self.name).alias("feed")
        reason = F.col("status").alias("reason")
        return validated.filter(F.col("status") != OK).select(
            feed, *PAYLOAD_KEY, reason, *ERROR_DETAIL_COLUMNS
        )

    def to_refetch(self, decoded: DataFrame, registry: DataFrame) -> DataFrame:
        """Return registered symbols that were never fetched or whose latest load failed.

        A load succeeds if any of its payloads is OK or empty. ``reason`` is the status of the
        load's last payload.
        """
        is_success = F.col("status").isin(OK, EMPTY)
        latest_loads = decoded.groupBy("vendor_symbol").agg(
            F.max("ingest_seq").alias("last_seq"),
            F.max(F.when(is_success, F.col("ingest_seq"))).alias("last_answered_seq"),
            F.max_by("status", F.struct("ingest_seq", "payload_id")).alias("reason"),
        )
        symbols = (
            mapped_entries(registry, [self.vendor]).select("vendor_symbol").distinct()
        )
        return (
            symbols.join(latest_loads, "vendor_symbol", "left")
            .filter("last_answered_seq IS NULL OR last_answered_seq < last_seq")
            .fillna({"reason": "never_fetched"})
            .select(F.lit(self.name).alias("feed"), "*")
        )


YAHOO_PRICES = Feed(
    name="yahoo_prices",
    vendor=YAHOO,
    landed=schemas.LANDED_FRAMES,
    landed_as=("feed", frames.PRICES),
    decode=frames.decode_price_frames,
    raw=schemas.RAW_YAHOO,
)
STOOQ_PRICES = Feed(
    name="stooq_prices",
    vendor=STOOQ,
    landed=schemas.LANDED_RESPONSES,
    landed_as=("source", STOOQ),
    decode=decode_csv_responses,
    raw=schemas.RAW_STOOQ,
)
YAHOO_ACTIONS = Feed(
    name="yahoo_actions",
    vendor=YAHOO,
    landed=schemas.LANDED_FRAMES,
    landed_as=("feed", frames.ACTIONS),
    decode=frames.decode_action_frames,
    raw=schemas.RAW_ACTIONS,
)
ALPHAVANTAGE_PRICES = Feed(
    name="alphavantage_prices",
    vendor=ALPHAVANTAGE,
    landed=schemas.LANDED_RESPONSES,
    landed_as=("source", ALPHAVANTAGE),
    decode=decode_json_responses,
    raw=schemas.RAW_ALPHAVANTAGE,
)

FEEDS = (YAHOO_PRICES, STOOQ_PRICES, YAHOO_ACTIONS, ALPHAVANTAGE_PRICES)


def feeds_with_lookback(years: int) -> tuple[Feed, ...]:
    """Return ``FEEDS`` with Yahoo prices limited to ``years``. Other feeds have no date limit."""
    decode = partial(frames.decode_price_frames, lookback_years=years)
    return tuple(
        replace(feed, decode=decode) if feed is YAHOO_PRICES else feed for feed in FEEDS
    )
