"""Recovery tests: inject a failure into a job, restart it, and report what readers see."""

import logging
from collections.abc import Sequence
from contextlib import suppress
from threading import Lock
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.jobs.build import build_core
from barsmith.jobs.resume import LoadLedger, ingest_new_loads
from barsmith.operators.conform import union_with_tag
from barsmith.operators.feeds import FEEDS, Feed
from barsmith.operators.merge import compare_versions
from barsmith.plans.build import BUILD_CHANGES
from barsmith.plans.decode_sql import ALL_FEEDS
from barsmith.plans.inputs import Inputs
from barsmith.schemas import CORE_ACTIONS, CORE_TABLES, Table
from barsmith.sources.core_store import CoreStore
from barsmith.sources.paths import StoragePath
from barsmith.sources.scratch import new_scratch_path
from barsmith.sources.tables import read_or_empty
from barsmith.sources.versioned_store import PartitionPaths

logger = logging.getLogger(__name__)


class _InjectedFailure(Exception):
    """Raised to simulate a job failure in a recovery test."""


class _FailingLedger(LoadLedger):
    """A ledger that stores the first (feed, load) unit and fails on all the others."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        super().__init__(spark, raw_dir)
        self._first_unit = Lock()

    def store_unit(self, feed: Feed, load: int, staging_path: StoragePath) -> None:
        if not self._first_unit.acquire(blocking=False):
            logger.info("drill: stopping %s before load %d is stored", feed.name, load)
            raise _InjectedFailure
        super().store_unit(feed, load, staging_path)


class _FailingStore(CoreStore):
    """A store that stages prices and instruments, but fails on staging actions or publishing."""

    def stage(
        self, table: Table, df: DataFrame, partitions: Sequence[int] | None = None
    ) -> PartitionPaths:
        if table.name == CORE_ACTIONS.name:
            logger.info("drill: stopping before %s is written", table.name)
            raise _InjectedFailure
        return super().stage(table, df, partitions)

    def publish(self, *_) -> NoReturn:
        raise _InjectedFailure


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt, resume and rerun an ingest, then count rows and instruments per feed and load."""
    raw_dir = new_scratch_path(spark, "raw")
    with suppress(_InjectedFailure):
        ingest_new_loads(
            spark, data_dir, raw_dir, ledger=_FailingLedger(spark, raw_dir)
        )
    for _ in range(2):
        ingest_new_loads(spark, data_dir, raw_dir)
    raw_dfs = {feed.name: read_or_empty(spark, raw_dir, feed.raw) for feed in FEEDS}
    grouped_by_load = union_with_tag(raw_dfs, "feed").groupBy("feed", "ingest_seq")
    return grouped_by_load.agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("instrument_id").alias("instruments"),
    )


INGEST_RESUME_SQL = f"""
WITH {ALL_FEEDS}
SELECT feed, ingest_seq, count(*) AS stored_rows, count(DISTINCT instrument_id) AS instruments
FROM landed_rows GROUP BY ALL
"""


def build_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a build between writes, restart and rerun it, and compare the tables after each run."""
    core_store = Inputs(spark, data_dir).core_copy()
    baseline_dfs = {table: core_store.read(table) for table in CORE_TABLES}
    snapshots = {table: [] for table in CORE_TABLES}
    for store in (_FailingStore(spark, str(core_store.folder)), core_store, core_store):
        with suppress(_InjectedFailure):
            build_core(data_dir, store)
        for table, table_snapshots in snapshots.items():
            table_snapshots.append(core_store.read(table))
    comparison_dfs = {
        table.name: compare_versions(baseline_dfs[table], snapshots[table])
        for table in CORE_TABLES
    }
    return union_with_tag(comparison_dfs, "table_name").select(
        F.col("version_no").alias("run_no"), "table_name", "row_count", "new_rows"
    )


BUILD_RESTART_SQL = f"""
WITH {BUILD_CHANGES}
SELECT 1 AS run_no, table_name, rows_before AS row_count, 0 AS new_rows FROM published
UNION ALL SELECT unnest([2, 3]), table_name, rows_after, new_rows FROM published
"""
