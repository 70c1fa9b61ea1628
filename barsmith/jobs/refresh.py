"""Incrementally refresh a golden table from new loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.jobs.loads import (
    filter_bars_by_loads,
    count_rows_per_load,
    find_new_loads,
)
from barsmith.operators.survivorship import (
    merge_best_bars,
    filter_dated_bars,
    select_best_bars,
)
from barsmith.schemas import CORE_PRICES, LONG, STRING
from barsmith.sources.merged_table import MergedTable
from barsmith.sources.versioned_store import BY_MONTH
from barsmith.vendors import DEFAULT_PRIORITY

INCREMENTAL_GOLDEN = CORE_PRICES.extended(
    "incremental_golden", ingest_seq=LONG, outcome=STRING, refresh_no=LONG
)


class IncrementalGolden:
    """A golden table that matches a full rebuild without re-ranking historical raw rows.

    Each bar stores its vendor and load, which is enough to rank it against incoming rows. The
    table is partitioned by month, and only partitions affected by new loads are read or written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        priority: Sequence[str] = DEFAULT_PRIORITY,
    ):
        self._table = MergedTable(spark, folder, INCREMENTAL_GOLDEN, BY_MONTH)
        self._priority = list(priority)

    def refresh(self, bars: DataFrame) -> int:
        """Merge each vendor's loads in ``bars`` that are new or have grown since the last refresh.

        Load metadata is committed together with the bars, so the refresh is idempotent.
        Returns the latest refresh number.
        """
        base = self._table.current()
        if base.notes.get("priority", self._priority) != self._priority:
            raise ValueError("the vendor order has changed; rebuild into a new folder")
        applied_counts = base.notes.get("load_sizes", {})
        load_counts = count_rows_per_load(bars)
        if not (new_loads := find_new_loads(load_counts, applied_counts)):
            return base.number
        new_bars = filter_dated_bars(
            filter_bars_by_loads(bars, new_loads) if applied_counts else bars
        )

        def merge_bars(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            merged = merge_best_bars(
                existing, select_best_bars(incoming, self._priority), self._priority
            )
            return merged.withColumn("refresh_no", F.lit(base.number + 1))

        metadata = {
            "priority": self._priority,
            "load_sizes": applied_counts | load_counts,
        }
        return self._table.merge(base, new_bars, merge_bars, metadata).number

    def read(self, since_refresh: int = 0) -> DataFrame:
        """Return the golden bars with their outcome in the latest refresh after ``since_refresh``."""
        latest = self._table.current().number
        in_latest_refresh = F.col("refresh_no") == (
            latest if latest > since_refresh else None
        )
        outcome = F.when(in_latest_refresh, F.col("outcome")).otherwise("untouched")
        return self._table.read().select(*CORE_PRICES.columns, outcome.alias("outcome"))
