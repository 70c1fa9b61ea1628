"""Decode payloads as they land and append their rows to the raw tables exactly once."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.jobs.ingest import write_decoded
from barsmith.operators.decode.json_responses import (
    AWAITING_RETRY,
    CALL_KEY,
    is_throttled,
)
from barsmith.operators.feeds import ALPHAVANTAGE_PRICES, FEEDS, Feed
from barsmith.operators.keyed import lookup_keys
from barsmith.schemas import LANDED_RESPONSES, LONG, REJECTED_PAYLOADS
from barsmith.sources.append_table import AppendTable
from barsmith.sources.paths import StoragePath
from barsmith.sources.scratch import materialize
from barsmith.sources.tables import repartition_small_scan
from barsmith.streaming.runner import read_stream, start

logger = logging.getLogger(__name__)

# Throttled calls and their retries are persisted because they may land in different micro-batches.
RETRY_LOG = LANDED_RESPONSES.extended("retry_log", batch_id=LONG)


class StreamingIngest:
    """Runs one streaming query per feed, using the same decoders and raw tables as batch ingest.

    Responses must land in ``response_id`` order, so that a call's first retry is seen first.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        registry: DataFrame,
        feeds: Sequence[Feed] = FEEDS,
    ):
        self._spark = spark
        self._raw_dir = raw_dir
        self._registry = registry
        self._feeds = feeds
        self._retry_log = AppendTable(spark, raw_dir, RETRY_LOG)

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> list[StreamingQuery]:
        def start_feed(feed: Feed) -> StreamingQuery:
            payloads = feed.select(
                read_stream(self._spark, landing_dir, feed.landed, max_files)
            )
            writer = payloads.writeStream.foreachBatch(partial(self._store_batch, feed))
            return start(
                writer,
                StoragePath(self._spark, self._raw_dir),
                feed.name,
                trigger_interval,
            )

        return [start_feed(feed) for feed in self._feeds]

    def rejections(self) -> DataFrame:
        """Return rejected payloads, plus calls still awaiting a retry, marked as ``throttled``."""
        feed = ALPHAVANTAGE_PRICES
        pending_calls = feed.rejections(
            feed.decode(_calls_without_retry(self._retry_log.read()))
        )
        return (
            AppendTable(self._spark, self._raw_dir, REJECTED_PAYLOADS)
            .read()
            .union(pending_calls)
        )

    def log_rejections(self) -> None:
        for feed, reason, count in (
            self.rejections().groupBy("feed", "reason").count().collect()
        ):
            logger.info(
                "%s: %d payloads are %s in %s", feed, count, reason, self._raw_dir
            )

    def _store_batch(self, feed: Feed, payloads: DataFrame, batch_id: int) -> None:
        if feed.name == ALPHAVANTAGE_PRICES.name:
            decoded = feed.decode(
                repartition_small_scan(self._with_earlier_attempts(payloads, batch_id))
            )
            decoded = decoded.filter(~F.col("detail").eqNullSafe(AWAITING_RETRY))
        else:
            decoded = feed.decode(repartition_small_scan(payloads))
        write_decoded(
            feed, decoded, self._registry, self._raw_dir, f"stream-{batch_id}"
        )

    def _with_earlier_attempts(self, responses: DataFrame, batch_id: int) -> DataFrame:
        """Union ``responses`` with earlier retries and pending calls that share their call keys.

        Also appends this batch's retries and throttled calls to the retry log.
        """
        min_ingest_seq = responses.agg(F.min("ingest_seq")).first()[0]
        prior_attempts = (
            self._retry_log.read()
            .filter(
                (F.col("batch_id") < batch_id) & (F.col("ingest_seq") >= min_ingest_seq)
            )
            .join(lookup_keys(responses, CALL_KEY), list(CALL_KEY), "semi")
            .select(*responses.columns)
        )
        attempt = F.col("attempt")
        retry_state = materialize(
            prior_attempts.filter(attempt == 2).unionByName(
                _calls_without_retry(prior_attempts)
            ),
            "open",
        )
        attempts_to_log = responses.filter(
            (attempt == 2) | ((attempt == 1) & is_throttled())
        )
        self._retry_log.append(
            attempts_to_log.withColumn("batch_id", F.lit(batch_id)), str(batch_id)
        )
        return responses.unionByName(retry_state)


def _calls_without_retry(attempts: DataFrame) -> DataFrame:
    retried_keys = lookup_keys(attempts.filter("attempt = 2"), CALL_KEY)
    return attempts.filter("attempt = 1").join(retried_keys, list(CALL_KEY), "anti")
