"""Resumable, idempotent ingestion that stores each payload exactly once.

Each pass decodes the payloads missing from the ledger, including late arrivals, and commits their
rows, rejections and ids with a single rename. It then publishes them one unit at a time, where a
unit is one feed's data for one load. A restart completes the last pass before starting a new one.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.decode.json_responses import AWAITING_RETRY
from barsmith.operators.feeds import ALPHAVANTAGE_PRICES, FEEDS, Feed
from barsmith.schemas import (
    BOOLEAN,
    LONG,
    REGISTRY,
    REJECTED_PAYLOADS,
    Table,
    define_table,
)
from barsmith.session import cached, run_map_concurrently
from barsmith.sources.append_table import AppendTable
from barsmith.sources.paths import StagingFolder, StoragePath
from barsmith.sources.tables import read_or_empty, read_table, repartition_small_scan

logger = logging.getLogger(__name__)

# Retries and calls awaiting a retry are not settled: they are reprocessed if their load grows.
SEEN_PAYLOADS = define_table(
    "seen_payloads", ingest_seq=LONG, payload_id=LONG, settled=BOOLEAN
)

_PAYLOAD_KEY = ["ingest_seq", "payload_id"]


class LoadLedger:
    """Persistent record of each feed's passes and processed payloads, stored with the raw tables."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self._spark = spark
        self._raw_dir = raw_dir

    def seen(self, feed: Feed) -> DataFrame:
        return self._table(feed).read()

    def finished(self, feed: Feed) -> set[int]:
        """Return the ids of loads with at least one stored payload."""
        return {
            row.ingest_seq
            for row in self.seen(feed).select("ingest_seq").distinct().collect()
        }

    def commit_pass(
        self, feed: Feed, pass_number: int, outputs: dict[Table, DataFrame]
    ) -> None:
        """Write the outputs partitioned by load. A second commit of ``pass_number`` fails."""
        with StagingFolder(self._passes(feed)) as staging:
            for table, df in outputs.items():
                writer = df.withColumn("load", F.col("ingest_seq")).write.partitionBy(
                    "load"
                )
                writer.parquet(str(staging / table.name))
            staging.move_to(self._passes(feed) / f"{pass_number:010d}")

    def last_pass(self, feed: Feed) -> int:
        return max(map(int, self._passes(feed).names()), default=0)

    def finish_pass(self, feed: Feed, pass_number: int) -> list[int]:
        """Publish the remaining units of a committed pass and return their load ids."""
        pass_dir = self._passes(feed) / f"{pass_number:010d}"
        partition_names = (pass_dir / SEEN_PAYLOADS.name).names()
        load_ids = sorted(int(name.removeprefix("load=")) for name in partition_names)
        for load_id in load_ids:
            self.store_unit(feed, load_id, pass_dir)
        return load_ids

    def store_unit(self, feed: Feed, load_id: int, pass_dir: StoragePath) -> None:
        """Move a unit's partitions into their tables. The ids move last to mark it complete."""
        ledger_table = self._table(feed)
        batch_id = f"{feed.name}-load-{load_id}"
        if (ledger_table.path / f"batch={batch_id}").exists():
            batch_id += f"-late-{self.last_pass(feed)}"
        tables = (
            AppendTable(self._spark, self._raw_dir, t)
            for t in (feed.raw, REJECTED_PAYLOADS)
        )
        for target in (*tables, ledger_table):
            if (
                partition_dir := pass_dir / target.table.name / f"load={load_id}"
            ).exists():
                target.adopt(partition_dir, batch_id)

    def _passes(self, feed: Feed) -> StoragePath:
        return self._table(feed).path.parent / "passes"

    def _table(self, feed: Feed) -> AppendTable:
        return AppendTable(
            self._spark, f"{self._raw_dir}/_ledger/{feed.name}", SEEN_PAYLOADS
        )


def ingest_new_loads(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    registry: DataFrame | None = None,
    ledger: LoadLedger | None = None,
) -> dict[str, list[int]]:
    """Ingest the payloads missing from the ledger and return their load ids by feed."""
    ledger = ledger or LoadLedger(spark, raw_dir)
    if registry is None:
        registry = read_table(spark, landing_dir, REGISTRY)

    def ingest_feed(feed: Feed) -> tuple[str, list[int]]:
        last_pass = ledger.last_pass(feed)
        recovered_loads = ledger.finish_pass(feed, last_pass)
        payloads = feed.select(read_table(spark, landing_dir, feed.landed))
        _decode_new_payloads(feed, payloads, registry, ledger, last_pass + 1)
        load_ids = sorted({*recovered_loads, *ledger.finish_pass(feed, last_pass + 1)})
        logger.info("%s: stored loads %s", feed.name, load_ids)
        return feed.name, load_ids

    return dict(run_map_concurrently(spark, ingest_feed, feeds))


def get_unresolved_rejections(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the rejected payloads, excluding throttled calls resolved by a late-arriving retry."""
    settled = LoadLedger(spark, raw_dir).seen(ALPHAVANTAGE_PRICES).filter("settled")
    resolved = settled.select(*_PAYLOAD_KEY, F.lit(AWAITING_RETRY).alias("detail"))
    rejections = read_or_empty(spark, raw_dir, REJECTED_PAYLOADS)
    return rejections.join(resolved, resolved.columns, "left_anti").select(
        *rejections.columns
    )


def _decode_new_payloads(
    feed: Feed,
    payloads: DataFrame,
    registry: DataFrame,
    ledger: LoadLedger,
    pass_number: int,
) -> None:
    """Decode and commit a pass for the loads with new payloads, detected by scanning only ids."""
    payloads = payloads.withColumn("payload_id", F.col(feed.landed.columns[0]))
    seen = ledger.seen(feed)
    # Safe to collect: one value per fetcher run, regardless of data volume.
    pending_loads = (
        payloads.join(seen, _PAYLOAD_KEY, "left_anti")
        .agg(F.collect_set("ingest_seq"))
        .first()[0]
    )
    if not pending_loads:
        return
    payloads, seen = (
        df.filter(F.col("ingest_seq").isin(pending_loads)) for df in (payloads, seen)
    )
    pending = payloads.join(seen.filter("settled"), _PAYLOAD_KEY, "left_anti")
    awaits_retry = F.col("detail").eqNullSafe(AWAITING_RETRY)
    with cached(
        feed.decode(repartition_small_scan(pending.drop("payload_id")))
    ) as decoded:
        already_logged = seen.select(
            *_PAYLOAD_KEY, F.lit(AWAITING_RETRY).alias("detail")
        )
        rejections = feed.rejections(decoded, registry)
        statuses = feed.verdicts(decoded, registry).select(
            *_PAYLOAD_KEY, (~awaits_retry).alias("settled")
        )
        outputs = {
            feed.raw: feed.raw_rows(decoded, registry),
            REJECTED_PAYLOADS: rejections.join(
                already_logged, already_logged.columns, "left_anti"
            ),
            SEEN_PAYLOADS: pending.select(*_PAYLOAD_KEY).join(
                statuses, _PAYLOAD_KEY, "left"
            ),
        }
        ledger.commit_pass(
            feed, pass_number, {t: df.to(t.schema) for t, df in outputs.items()}
        )
