"""Monitor fetch responses for outages, persistent failures and retries."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barsmith.functions.dates import epoch_micros
from barsmith.operators.conform import union_by_name
from barsmith.operators.decode.json_responses import CALL_KEY, is_throttled
from barsmith.operators.feeds import ALPHAVANTAGE_PRICES
from barsmith.operators.merge import upsert
from barsmith.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LANDED_RESPONSES,
    LONG,
    STRING,
    TIMESTAMP,
    define_table,
)
from barsmith.session import setting
from barsmith.sources.merged_table import MergedTable
from barsmith.sources.versioned_store import Partitioning
from barsmith.streaming.runner import (
    LiveTable,
    with_materialized_batch,
    make_idempotent_merge_handler,
)

FEED_HEALTH = define_table(
    "feed_health",
    source=STRING,
    window_start=TIMESTAMP,
    responses=LONG,
    failures=LONG,
    retries=LONG,
    body_bytes=LONG,
    outage=BOOLEAN,
)
FAILURE_EPISODES = define_table(
    "failure_episodes",
    source=STRING,
    vendor_symbol=STRING,
    first_failure=TIMESTAMP,
    last_failure=TIMESTAMP,
    failures=LONG,
    timeouts=LONG,
)
_ATTEMPTS = define_table(
    "attempts",
    response_id=LONG,
    vendor_symbol=STRING,
    ingest_seq=LONG,
    attempt=INT,
    micros=LONG,
    throttled=BOOLEAN,
)
RETRY_PAIRS = _ATTEMPTS.extended(
    "retry_pairs", retry_id=LONG, wait_seconds=DOUBLE, throttled_again=BOOLEAN
)

_SYMBOL_KEY = ("source", "vendor_symbol")
_MICROSECOND = timedelta(microseconds=1)
_MICROS_PER_SECOND = 1_000_000


def _is_failure() -> Column:
    return ~F.col("status_code").eqNullSafe(200)


class FeedHealth(LiveTable):
    """Traffic and failures per source in sliding windows. A failure rate above 50% is an outage."""

    inputs = (LANDED_RESPONSES,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "30 minutes",
        slide: str = "10 minutes",
    ):
        super().__init__(
            spark, folder, FEED_HEALTH.name, f"windows of {length} every {slide}"
        )
        self._window = F.window("fetched_at", length, slide)
        self._table = MergedTable(spark, folder, FEED_HEALTH)

    def start(
        self,
        source_dir: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        # State is one row per source and window, regardless of traffic. Use few shuffle partitions,
        # since Spark creates a state store for each and writes all of them in every micro-batch.
        with setting(self._spark, "spark.sql.shuffle.partitions", "4"):
            return super().start(source_dir, trigger_interval, max_files)

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, responses: DataFrame) -> DataStreamWriter:
        window_metrics = (
            responses.withColumn("bytes", F.coalesce(F.octet_length("body"), F.lit(0)))
            .groupBy("source", self._window)
            .agg(
                F.count("*").alias("responses"),
                F.count_if(_is_failure()).alias("failures"),
                F.count_if(F.col("attempt") > 1).alias("retries"),
                F.sum("bytes").alias("body_bytes"),
            )
            .withColumn("window_start", F.col("window.start"))
            .withColumn("outage", F.col("failures") * 2 > F.col("responses"))
        )
        merge_batch = make_idempotent_merge_handler(
            self._table, partial(upsert, keys=["source", "window_start"])
        )
        return window_metrics.writeStream.outputMode("update").foreachBatch(
            with_materialized_batch(merge_batch)
        )


class FailureEpisodes(LiveTable):
    """Sessionizes failed fetches per symbol. A gap longer than ``max_gap`` starts a new episode."""

    inputs = (
        LANDED_RESPONSES.only("response_id", *_SYMBOL_KEY, "status_code", "fetched_at"),
    )

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: timedelta = timedelta(hours=36)
    ):
        super().__init__(
            spark, folder, FAILURE_EPISODES.name, f"gaps of up to {max_gap}"
        )
        self._gap_micros = max_gap // _MICROSECOND
        self._table = MergedTable(spark, folder, FAILURE_EPISODES)

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, responses: DataFrame) -> DataStreamWriter:
        failures = responses.filter(_is_failure())
        return failures.writeStream.foreachBatch(
            make_idempotent_merge_handler(self._table, self._combine)
        )

    def _combine(self, episodes: DataFrame, failures: DataFrame) -> DataFrame:
        """Merge episodes and new failures as intervals, so a late failure can connect two episodes.

        Failures in the same ``max_gap``-wide time bucket always share an episode. Pre-aggregating
        them yields one row per symbol and bucket, regardless of the number of failures.
        """
        time_bucket = F.floor(epoch_micros("fetched_at") / self._gap_micros)
        new_intervals = failures.groupBy(*_SYMBOL_KEY, time_bucket).agg(
            F.min("fetched_at").alias("first_failure"),
            F.max("fetched_at").alias("last_failure"),
            F.count("*").alias("failures"),
            F.count_if(F.isnull("status_code")).alias("timeouts"),
        )
        symbol_window = Window.partitionBy(*_SYMBOL_KEY).orderBy("first_failure")
        previous_end = F.max("last_failure").over(
            symbol_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            episodes.unionByName(new_intervals.select(*episodes.columns))
            .withColumn(
                "quiet", epoch_micros("first_failure") - epoch_micros(previous_end)
            )
            .withColumn(
                "episode",
                F.count_if(F.col("quiet") > self._gap_micros).over(symbol_window),
            )
            .groupBy(*_SYMBOL_KEY, "episode")
            .agg(
                F.min("first_failure").alias("first_failure"),
                F.max("last_failure").alias("last_failure"),
                F.sum("failures").alias("failures"),
                F.sum("timeouts").alias("timeouts"),
            )
        )


class RetryPairing(LiveTable):
    """Matches each throttled call to its first retry within ``max_wait``, if any.

    Calls and retries are partitioned by load, so a batch recomputes only the affected loads.
    """

    inputs = (LANDED_RESPONSES,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_wait: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder, RETRY_PAIRS.name, f"waits of up to {max_wait}")
        self._patience_micros = max_wait // _MICROSECOND
        self._table = MergedTable(
            spark, folder, RETRY_PAIRS, Partitioning("part", "ingest_seq")
        )

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter("attempt = 1")
            .drop("attempt", "micros", "throttled")
        )

    def _writer(self, responses: DataFrame) -> DataStreamWriter:
        attempts = (
            ALPHAVANTAGE_PRICES.select(responses)
            .withColumn("throttled", is_throttled())
            .withColumn("micros", epoch_micros("fetched_at"))
            .filter("attempt = 2 OR (attempt = 1 AND throttled)")
            .select(*_ATTEMPTS.columns)
        )
        merge_batch = with_materialized_batch(
            make_idempotent_merge_handler(self._table, self._combine)
        )
        return attempts.writeStream.foreachBatch(merge_batch)

    def _combine(self, existing: DataFrame, new_attempts: DataFrame) -> DataFrame:
        attempts = existing.select(*_ATTEMPTS.columns).unionByName(new_attempts)
        wait_micros = F.col("retry.micros") - F.col("micros")
        calls = (
            _join_next_retry(attempts)
            .withColumn(
                "retry", F.when(wait_micros <= self._patience_micros, F.col("retry"))
            )
            .select(
                *_ATTEMPTS.columns,
                F.col("retry.response_id").alias("retry_id"),
                (wait_micros / _MICROS_PER_SECOND).alias("wait_seconds"),
                F.col("retry.throttled").alias("throttled_again"),
            )
        )
        return union_by_name([calls, attempts.filter("attempt = 2")])


def _join_next_retry(attempts: DataFrame) -> DataFrame:
    """Join each call to the first ``retry`` with the same key at or after it, with no time limit.

    This forward as-of join has two steps: search the rest of the call's second, then later seconds.
    Both windows run over pre-aggregated rows, so a hot symbol's raw rows never all go to one task.
    """
    retry = F.when(
        F.col("attempt") == 2, F.struct("micros", "response_id", "throttled")
    )
    bucketed = attempts.withColumn(
        "second", F.floor(F.col("micros") / _MICROS_PER_SECOND)
    )
    second_key = [*CALL_KEY, "second"]
    micros_key = [*CALL_KEY, "second", "micros"]
    same_second_window = Window.partitionBy(*second_key).orderBy(F.desc("micros"))
    later_seconds_window = (
        Window.partitionBy(*CALL_KEY)
        .orderBy(F.desc("second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    same_second_retries = bucketed.groupBy(micros_key).agg(
        F.min(F.min(retry)).over(same_second_window).alias("soon")
    )
    later_retries = bucketed.groupBy(second_key).agg(
        F.min(F.min(retry)).over(later_seconds_window).alias("later")
    )
    calls = (
        bucketed.filter("attempt = 1")
        .join(same_second_retries, micros_key)
        .join(later_retries, second_key)
    )
    return calls.withColumn("retry", F.coalesce("soon", "later"))
