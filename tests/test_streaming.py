"""Test that streaming results are unaffected by arrival order or crashes, using synthetic data."""

import shutil
from datetime import date, datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barsmith import schemas
from barsmith.operators.feeds import ALPHAVANTAGE_PRICES
from barsmith.plans import streams
from barsmith.sources.append_table import AppendTable
from barsmith.sources.core_store import CoreStore
from barsmith.sources.merged_table import MergedTable
from barsmith.sources.tables import read_or_empty, table_path
from barsmith.streaming.actions import ActionNotifier
from barsmith.streaming.fetches import FailureEpisodes, FeedHealth, RetryPairing
from barsmith.streaming.ingest import StreamingIngest
from barsmith.streaming.prices import LiveGolden, QuoteBoard
from barsmith.streaming.quality import QualityMonitor
from barsmith.streaming.runner import (
    LiveTable,
    await_all,
    make_idempotent_merge_handler,
)
from tests.support import assert_matches_sql, frame, collect_sorted_tuples, write_part


def crash_after(
    monkeypatch, target_class: type, method_name: str, start_stream
) -> None:
    """Run a stream and fail it after ``method_name`` writes a batch, before Spark commits it."""
    original = getattr(target_class, method_name)

    def write_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(target_class, method_name, write_then_crash)
        start_stream().awaitTermination()


def shuffle_into_parts(
    source_dir: str, input_dir, table: schemas.Table, num_files: int = 3
) -> None:
    rows = pq.read_table(table_path(source_dir, table)).to_pylist()
    Random(1).shuffle(rows)
    for offset in range(num_files):
        write_part(input_dir, table, rows[offset::num_files])


@pytest.fixture
def run_shuffled_with_crash(awkward_dir, tmp_path, monkeypatch):
    def run(
        job: LiveTable, target_class: type = MergedTable, method_name: str = "merge"
    ) -> None:
        input_dir = str(tmp_path / "inbox")
        for table in job.inputs:
            shuffle_into_parts(awkward_dir, input_dir, table)
        crash_after(
            monkeypatch,
            target_class,
            method_name,
            lambda: job.start(input_dir, max_files=1),
        )
        job.start(input_dir, max_files=1).awaitTermination()

    return run


@pytest.mark.parametrize(
    "job_type, sql",
    [
        pytest.param(LiveGolden, streams.STREAM_GOLDEN_PRICES_SQL, id="golden"),
        pytest.param(QuoteBoard, streams.STREAM_LATEST_QUOTES_SQL, id="quotes"),
        pytest.param(FeedHealth, streams.STREAM_FEED_HEALTH_SQL, id="health"),
        pytest.param(
            FailureEpisodes, streams.STREAM_FAILURE_EPISODES_SQL, id="episodes"
        ),
        pytest.param(RetryPairing, streams.STREAM_RETRY_PAIRING_SQL, id="retries"),
    ],
)
def test_out_of_order_stream_matches_sql(
    spark, awkward_dir, tmp_path, run_shuffled_with_crash, job_type, sql
):
    job = job_type(spark, str(tmp_path / "out"))
    run_shuffled_with_crash(job)
    assert_matches_sql(job.read(), awkward_dir, sql)


def test_invalid_bars_are_counted_and_quarantined_exactly_once(
    spark, awkward_dir, tmp_path, run_shuffled_with_crash
):
    job = QualityMonitor(spark, str(tmp_path / "out"))
    run_shuffled_with_crash(job)
    assert_matches_sql(job.read(), awkward_dir, streams.STREAM_QUALITY_COUNTS_SQL)
    assert job.quarantined().count() == sum(
        row.quarantined for row in job.read().collect()
    )


def test_corporate_actions_are_emitted_exactly_once(
    spark, awkward_dir, tmp_path, run_shuffled_with_crash
):
    job = ActionNotifier(spark, str(tmp_path / "out"), CoreStore(spark, awkward_dir))
    run_shuffled_with_crash(job, AppendTable, "append")
    assert_matches_sql(job.read(), awkward_dir, streams.STREAM_CORPORATE_ACTIONS_SQL)


def test_retry_is_matched_to_first_attempt_in_any_arrival_order(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    raw_dir = str(tmp_path / "raw")
    entries = (
        {"instrument_id": name, "alphavantage": name}
        for name in ("EARLY", "LATE", "NEVER")
    )
    registry = frame(spark, schemas.REGISTRY, entries)
    job = StreamingIngest(spark, raw_dir, registry, [ALPHAVANTAGE_PRICES])
    response_ids = iter(range(100))

    def write_responses(*responses: tuple[str, float | None]) -> None:
        rows = [
            {
                "response_id": next(response_ids),
                "source": "alphavantage",
                "vendor_symbol": symbol,
                "ingest_seq": 1,
                "attempt": 2 if close else 1,
                "body": (
                    f'{{"Time Series (Daily)": {{"2024-01-02": {{"4. close": {close}}}}}}}'
                    if close
                    else '{"Note": "slow down"}'
                ),
            }
            for symbol, close in responses
        ]
        write_part(input_dir, schemas.LANDED_RESPONSES, rows)

    write_responses(("EARLY", 1.0), ("LATE", None), ("NEVER", None))
    job.start(input_dir)[0].awaitTermination()
    write_responses(("EARLY", None), ("EARLY", 9.0), ("LATE", 2.0))
    crash_after(
        monkeypatch, StreamingIngest, "_store_batch", lambda: job.start(input_dir)[0]
    )
    write_responses(("LATE", 9.0))
    for _ in range(2):
        job.start(input_dir)[0].awaitTermination()

    stored_df = read_or_empty(spark, raw_dir, schemas.RAW_ALPHAVANTAGE)
    day = date(2024, 1, 2)
    assert collect_sorted_tuples(stored_df, *schemas.BAR_KEY, "close") == [
        ("EARLY", day, 1.0),
        ("LATE", day, 2.0),
    ]
    assert collect_sorted_tuples(job.rejections(), "vendor_symbol", "reason") == [
        ("NEVER", "throttled")
    ]


def test_late_arriving_failure_merges_two_episodes(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job = FailureEpisodes(spark, str(tmp_path / "out"))

    def ingest_and_get_episode_sizes(*hours: int) -> list[tuple]:
        failure = {"source": "stooq", "vendor_symbol": "a"}
        times = (datetime(2024, 4, 1) + timedelta(hours=hour) for hour in hours)
        write_part(
            input_dir,
            schemas.LANDED_RESPONSES,
            (failure | {"fetched_at": t} for t in times),
        )
        job.start(input_dir).awaitTermination()
        return collect_sorted_tuples(job.read(), "failures")

    assert ingest_and_get_episode_sizes(0, 72) == [(1,), (1,)]
    assert ingest_and_get_episode_sizes(36) == [(3,)]


def test_merge_handler_skips_replayed_batch_and_raises_on_lost_checkpoint(
    spark, tmp_path
):
    table_def = schemas.define_table("numbers", id=schemas.LONG)
    table = MergedTable(spark, str(tmp_path), table_def)
    merge = make_idempotent_merge_handler(
        table, lambda stored_df, batch_df: stored_df.union(batch_df)
    )
    for batch_id in (0, 1, 1):
        merge(spark.range(1), batch_id)
    with pytest.raises(RuntimeError, match="checkpoint"):
        merge(spark.range(1), 0)
    assert table.read().count() == 2


def test_ingest_restart_fails_when_checkpoint_is_missing(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    registry = frame(spark, schemas.REGISTRY, [])
    write_part(input_dir, schemas.LANDED_RESPONSES, [])
    job = StreamingIngest(spark, str(tmp_path / "raw"), registry, [ALPHAVANTAGE_PRICES])
    await_all(job.start(input_dir))
    shutil.rmtree(tmp_path / "raw/_checkpoints")
    with pytest.raises(RuntimeError, match="is gone"):
        job.start(input_dir)


def test_live_table_restart_fails_when_vendor_priority_changes(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    for table in LiveGolden.inputs:
        write_part(input_dir, table, [])
    LiveGolden(spark, output_dir).start(input_dir).awaitTermination()
    with pytest.raises(ValueError, match="alphavantage>stooq>yahoo"):
        LiveGolden(spark, output_dir, ["yahoo"]).start(input_dir)


def test_await_all_stops_remaining_queries_on_failure(spark, tmp_path):
    write_part(tmp_path / "good", schemas.LANDED_RESPONSES, [])
    (tmp_path / "bad/landed_responses.parquet").mkdir(parents=True)
    (tmp_path / "bad/landed_responses.parquet/part-0.parquet").write_text("not Parquet")
    queries = [
        FailureEpisodes(spark, str(tmp_path / f"{name}-out")).start(
            str(tmp_path / name), "1 hour"
        )
        for name in ("good", "bad")
    ]
    with pytest.raises(StreamingQueryException):
        await_all(queries)
    assert not any(query.isActive for query in queries)
