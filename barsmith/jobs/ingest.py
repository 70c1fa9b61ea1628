"""Ingest landed payloads into the raw tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.jobs.resume import ingest_new_loads
from barsmith.operators.conform import union_by_name
from barsmith.operators.feeds import FEEDS, Feed
from barsmith.schemas import (
    LANDED_FRAMES,
    LONG,
    REGISTRY,
    REJECTED_PAYLOADS,
    STRING,
    define_table,
)
from barsmith.session import cached, run_map_concurrently
from barsmith.sources.append_table import AppendTable
from barsmith.sources.landing import (
    read_frame_files,
    read_response_files,
    find_invalid_files,
)
from barsmith.sources.paths import StagingFolder, StoragePath
from barsmith.sources.tables import create_dataframe, read_table, repartition_small_scan

logger = logging.getLogger(__name__)

INGEST_REPORT = define_table(
    "ingest_report",
    feed=STRING,
    status=STRING,
    rows_before=LONG,
    rows_inserted=LONG,
    rows_after=LONG,
)


def read_payloads(spark: SparkSession, landing_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's landed payloads for decoding."""
    return repartition_small_scan(
        feed.select(read_table(spark, landing_dir, feed.landed))
    )


def write_decoded(
    feed: Feed,
    decoded: DataFrame,
    registry: DataFrame,
    raw_dir: str,
    batch_id: str | None = None,
    undecodable: Sequence[DataFrame] = (),
) -> int:
    """Append accepted rows to the feed's raw table and rejected payloads to the rejection log.

    Returns the number of rows appended. Nothing is visible until both outputs are staged, and
    writes with the same ``batch_id`` are idempotent. ``undecodable`` holds additional rejections.
    """
    spark = decoded.sparkSession
    raw, log = (
        AppendTable(spark, raw_dir, table) for table in (feed.raw, REJECTED_PAYLOADS)
    )
    log_batch_id = batch_id and f"{feed.name}-{batch_id}"
    with cached(decoded), StagingFolder(StoragePath(spark, raw_dir)) as staging:
        appended = raw.stage(
            feed.raw_rows(decoded, registry), staging / "rows", batch_id
        )
        rejections = union_by_name([feed.rejections(decoded, registry), *undecodable])
        rejected = log.stage(rejections, staging / "rejections", log_batch_id)
        if appended:
            raw.adopt(staging / "rows", batch_id)
        if rejected:
            log.adopt(staging / "rejections", log_batch_id)
    logger.info(
        "%s: %d rows appended, %d payloads rejected in %s",
        feed.name,
        appended,
        rejected,
        raw_dir,
    )
    return appended


def ingest_feed(
    spark: SparkSession,
    feed: Feed,
    landing_dir: str,
    raw_dir: str,
    registry: DataFrame | None = None,
) -> int:
    """Ingest one feed from the landing tables and return the number of rows appended.

    ``registry`` defaults to the registry table in ``landing_dir``.
    """
    if registry is None:
        registry = read_table(spark, landing_dir, REGISTRY)
    decoded = feed.decode(read_payloads(spark, landing_dir, feed))
    return write_decoded(feed, decoded, registry, raw_dir)


def ingest_files(
    spark: SparkSession, feed: Feed, input_dir: str, registry: DataFrame, raw_dir: str
) -> int:
    """Ingest one feed from downloaded files and return the number of rows appended."""
    read_files = (
        read_frame_files if feed.landed is LANDED_FRAMES else read_response_files
    )
    _, kind = feed.landed_as
    decoded = feed.decode(read_files(spark, input_dir, kind))
    invalid_files = find_invalid_files(spark, input_dir).withColumn(
        "feed", F.lit(feed.name)
    )
    return write_decoded(feed, decoded, registry, raw_dir, undecodable=[invalid_files])


def ingest_all(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    registry: DataFrame | None = None,
    new_only: bool = False,
) -> DataFrame:
    """Ingest each feed atomically and return a report of status and row counts per feed.

    A feed whose input cannot be read or whose table cannot be written is reported as ``failed``
    and does not stop the others. Invalid payloads never fail a feed. With ``new_only``, payloads
    ingested by earlier incremental runs are skipped, and writes are atomic per load, not per feed.
    """

    def ingest_and_report(feed: Feed) -> tuple:
        table = AppendTable(spark, raw_dir, feed.raw)
        rows_before = None
        try:
            rows_before = table.read().count()
            if new_only:
                ingest_new_loads(spark, landing_dir, raw_dir, [feed], registry)
                rows_inserted = table.read().count() - rows_before
            else:
                rows_inserted = ingest_feed(spark, feed, landing_dir, raw_dir, registry)
        except Exception:
            logger.exception("%s: ingest failed", feed.name)
            # Incremental runs commit per load, so an unknown number of rows may have been written.
            rows_inserted, rows_after = (None, None) if new_only else (0, rows_before)
            return feed.name, "failed", rows_before, rows_inserted, rows_after
        status = "loaded" if rows_inserted else "no_data"
        return feed.name, status, rows_before, rows_inserted, table.read().count()

    return create_dataframe(
        spark, INGEST_REPORT, run_map_concurrently(spark, ingest_and_report, feeds)
    )
