"""Incrementally update golden bars and the quote board from streaming raw bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from barsmith.functions.priority import source_priority
from barsmith.operators.conform import union_by_name
from barsmith.operators.keyed import first_per_key
from barsmith.operators.survivorship import filter_dated_bars, select_best_bars
from barsmith.operators.timeline import filter_priced_bars
from barsmith.schemas import (
    BAR_KEY,
    BAR_VALUES,
    CORE_PRICES,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    define_table,
)
from barsmith.sources.merged_table import MergedTable
from barsmith.sources.versioned_store import BY_MONTH
from barsmith.streaming.runner import (
    BAR_INPUTS,
    LiveTable,
    union_bar_streams,
    make_idempotent_merge_handler,
)
from barsmith.vendors import DEFAULT_PRIORITY, priority_label

LIVE_GOLDEN = CORE_PRICES.extended("live_golden", ingest_seq=LONG)
_QUOTE = define_table(
    "quote", trade_date=DATE, close=DOUBLE, source=STRING, ingest_seq=LONG
)
QUOTE_BOARD = define_table(
    "quote_board", instrument_id=STRING, quotes=ArrayType(_QUOTE.schema)
)


class LiveGolden(LiveTable):
    """Maintains a golden table by applying survivorship rules to existing and incoming bars."""

    inputs = tuple(
        table.only(*BAR_KEY, *BAR_VALUES, "ingest_seq") for table in BAR_INPUTS
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        priority: Sequence[str] = DEFAULT_PRIORITY,
    ):
        super().__init__(spark, folder, LIVE_GOLDEN.name, priority_label(priority))
        self._priority = priority
        self._table = MergedTable(spark, folder, LIVE_GOLDEN, BY_MONTH)

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        bars = filter_dated_bars(union_bar_streams(streams))
        return bars.writeStream.foreachBatch(
            make_idempotent_merge_handler(self._table, self._combine)
        )

    def _combine(self, existing: DataFrame, new_bars: DataFrame) -> DataFrame:
        existing_bars = existing.withColumnRenamed("source_primary", "source")
        return select_best_bars(
            union_by_name([existing_bars, new_bars]), self._priority
        )


class QuoteBoard(LiveTable):
    """Tracks each instrument's golden close for its two latest trading days.

    Only two days are retained, since an evicted date can never be among the latest two again.
    """

    inputs = tuple(table.only(*BAR_KEY, "close", "ingest_seq") for table in BAR_INPUTS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        priority: Sequence[str] = DEFAULT_PRIORITY,
    ):
        super().__init__(spark, folder, QUOTE_BOARD.name, priority_label(priority))
        self._priority = priority
        self._table = MergedTable(spark, folder, QUOTE_BOARD)

    def read(self) -> DataFrame:
        latest = F.get("quotes", 0)
        previous = F.get("quotes", 1)
        return self._table.read().select(
            "instrument_id",
            latest.trade_date.alias("trade_date"),
            latest.close.alias("close"),
            latest.source.alias("source_primary"),
            previous.trade_date.alias("previous_date"),
            previous.close.alias("previous_close"),
            (latest.close / previous.close).alias("growth"),
        )

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        quotes = filter_priced_bars(filter_dated_bars(union_bar_streams(streams)))
        return quotes.writeStream.foreachBatch(
            make_idempotent_merge_handler(self._table, self._combine)
        )

    def _combine(self, existing: DataFrame, new_quotes: DataFrame) -> DataFrame:
        order_by = [
            source_priority(self._priority),
            "source",
            F.desc("ingest_seq"),
            F.desc("close"),
        ]
        candidates = existing.select("instrument_id", F.inline("quotes")).unionByName(
            new_quotes
        )
        recency_window = Window.partitionBy("instrument_id").orderBy(
            F.desc("trade_date")
        )
        return (
            first_per_key(candidates, BAR_KEY, order_by)
            .withColumn("recency", F.row_number().over(recency_window))
            .filter("recency <= 2")
            .groupBy("instrument_id")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(*_QUOTE.columns)), asc=False
                ).alias("quotes")
            )
        )
