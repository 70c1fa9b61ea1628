"""Streaming data quality checks for raw bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barsmith.functions.bars import is_bad_bar
from barsmith.operators.keyed import null_safe_join
from barsmith.operators.quality import (
    CHECK_MESSAGES,
    QUALITY_METRICS,
    check_aggregates,
    row_metrics,
    sum_by_key,
)
from barsmith.schemas import DATE, LONG, RAW_ALPHAVANTAGE, STRING, define_table
from barsmith.session import run_concurrently
from barsmith.sources.append_table import AppendTable
from barsmith.sources.merged_table import MergedTable
from barsmith.sources.versioned_store import BY_MONTH
from barsmith.streaming.runner import (
    BAR_INPUTS,
    LiveTable,
    union_bar_streams,
    make_idempotent_merge_handler,
)

QUARANTINED_RAW_BARS = RAW_ALPHAVANTAGE.extended(
    "quarantined_raw_bars", currency=STRING
)
KEY_COUNTS = define_table(
    "key_tallies",
    source=STRING,
    instrument_id=STRING,
    trade_date=DATE,
    **dict.fromkeys(QUALITY_METRICS, LONG),
)
DAILY_QUALITY = define_table(
    "daily_quality",
    source=STRING,
    trade_date=DATE,
    raw_rows=LONG,
    **dict.fromkeys(CHECK_MESSAGES, LONG),
    quarantined=LONG,
)

_DAY_KEY = ("source", "trade_date")


class QualityMonitor(LiveTable):
    """Quarantines invalid bars and maintains running counts per vendor and trading day.

    A duplicate may arrive any number of batches after its original, so counts are stored per key.
    """

    inputs = BAR_INPUTS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, DAILY_QUALITY.name)
        self._quarantine = AppendTable(spark, folder, QUARANTINED_RAW_BARS)
        self._tallies = MergedTable(spark, folder, KEY_COUNTS, BY_MONTH)
        self._counts = MergedTable(spark, folder, DAILY_QUALITY)

    def read(self) -> DataFrame:
        return self._counts.read()

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        return union_bar_streams(streams).writeStream.foreachBatch(self._check_batch)

    def _check_batch(self, bars: DataFrame, batch_id: int) -> None:
        def update_counts() -> None:
            make_idempotent_merge_handler(self._tallies, _merge_key_counts)(
                bars, batch_id
            )
            affected_days = F.broadcast(bars.select(*_DAY_KEY).distinct())
            key_counts = null_safe_join(
                self._tallies.read_last_merged(), affected_days, _DAY_KEY, "left_semi"
            )
            make_idempotent_merge_handler(self._counts, _recompute_daily_counts)(
                key_counts, batch_id
            )

        def quarantine_bad_bars() -> None:
            self._quarantine.append(bars.filter(is_bad_bar()), str(batch_id))

        run_concurrently(self._spark, update_counts, quarantine_bad_bars)


def _merge_key_counts(stored: DataFrame, bars: DataFrame) -> DataFrame:
    return sum_by_key(stored.unionByName(row_metrics(bars, "source")), "source")


def _recompute_daily_counts(stored: DataFrame, tallies: DataFrame) -> DataFrame:
    daily_counts = tallies.groupBy(*_DAY_KEY).agg(
        F.sum("raw_rows").alias("raw_rows"),
        *check_aggregates(),
        F.sum("bad_rows").alias("quarantined"),
    )
    return null_safe_join(
        stored, daily_counts.select(*_DAY_KEY), _DAY_KEY, "left_anti"
    ).unionByName(daily_counts)
