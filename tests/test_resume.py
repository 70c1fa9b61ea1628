"""Tests that incremental ingestion after each batch stores the same rows as one full ingest."""

import shutil
from contextlib import suppress

import pyarrow.parquet as pq
import pytest

from barsmith import schemas
from barsmith.jobs.daily import run_daily
from barsmith.jobs.ingest import ingest_all
from barsmith.jobs.resume import (
    SEEN_PAYLOADS,
    ingest_new_loads,
    get_unresolved_rejections,
)
from barsmith.operators.decode.csv_responses import HEADER
from barsmith.operators.feeds import ALPHAVANTAGE_PRICES, STOOQ_PRICES
from barsmith.plans import recovery
from barsmith.sources.append_table import AppendTable
from barsmith.sources.tables import read_or_empty, table_path
from tests.support import collect_sorted_tuples, write_part

# Synthetic response bodies.
THROTTLE_RESPONSE = '{"Note": "slow down"}'
SERIES = '{"Time Series (Daily)": {"2024-01-02": {"4. close": %d}}}'
CSV = f"{HEADER}\n2024-01-02,1,1,1,1,1"


def land_responses(
    landing_dir, *responses: tuple[int, str, int, str], source: str = "alphavantage"
) -> None:
    columns = "response_id", "vendor_symbol", "attempt", "body"
    common_fields = {"source": source, "ingest_seq": 1, "status_code": 200}
    write_part(
        landing_dir,
        schemas.LANDED_RESPONSES,
        [dict(zip(columns, r)) | common_fields for r in responses],
    )


@pytest.fixture
def data(tmp_path) -> str:
    entries = [
        {"instrument_id": name, "alphavantage": name, "stooq": name} for name in "ABCD"
    ]
    write_part(tmp_path, schemas.REGISTRY, entries)
    return str(tmp_path)


def test_late_payloads_and_retries_are_ingested_exactly_once_after_crash(
    spark, data, monkeypatch
):
    def ingest_pending() -> None:
        ingest_new_loads(spark, data, data, [ALPHAVANTAGE_PRICES])

    def fail_ledger_commit(table, *args, original_adopt=AppendTable.adopt) -> None:
        if table.table == SEEN_PAYLOADS:
            raise OSError("crash")
        original_adopt(table, *args)

    land_responses(
        data,
        (1, "A", 1, SERIES % 1),
        (2, "B", 1, THROTTLE_RESPONSE),
        (3, "C", 2, SERIES % 3),
        (4, "D", 1, THROTTLE_RESPONSE),
    )
    with monkeypatch.context() as patch, suppress(OSError):
        patch.setattr(AppendTable, "adopt", fail_ledger_commit)
        ingest_pending()
    land_responses(
        data,
        (5, "A", 1, SERIES % 5),
        (6, "B", 2, SERIES % 6),
        (7, "C", 1, THROTTLE_RESPONSE),
    )
    ingest_pending()
    land_responses(data, (8, "B", 2, SERIES % 8))
    ingest_pending()
    stored = read_or_empty(spark, data, schemas.RAW_ALPHAVANTAGE)
    assert collect_sorted_tuples(stored, "instrument_id", "close") == [
        ("A", 1),
        ("A", 5),
        ("B", 6),
        ("C", 3),
    ]
    assert collect_sorted_tuples(
        get_unresolved_rejections(spark, data), "payload_id", "reason"
    ) == [(4, "throttled")]


def test_injected_failure_interrupts_ingest_with_one_load_per_feed(spark, data):
    land_responses(data, (1, "A", 1, SERIES % 1))
    land_responses(data, (2, "A", 1, CSV), source="stooq")
    feeds = [ALPHAVANTAGE_PRICES, STOOQ_PRICES]
    with pytest.raises(recovery._InjectedFailure):
        ingest_new_loads(
            spark, data, data, feeds, ledger=recovery._FailingLedger(spark, data)
        )
    assert sum(read_or_empty(spark, data, feed.raw).count() for feed in feeds) == 1


def test_incremental_ingest_in_arrival_order_matches_full_ingest(
    spark, sample_dir, tmp_path
):
    incremental_dir = str(tmp_path / "inbox")
    full_dir = str(tmp_path / "whole")
    registry = read_or_empty(spark, sample_dir, schemas.REGISTRY)
    for batch_idx in (0, 1):
        for table in (schemas.LANDED_RESPONSES, schemas.LANDED_FRAMES):
            rows = pq.read_table(table_path(sample_dir, table)).to_pylist()
            write_part(
                incremental_dir,
                table,
                rows[len(rows) * batch_idx // 2 : len(rows) * (batch_idx + 1) // 2],
            )
        ingest_new_loads(spark, incremental_dir, incremental_dir, registry=registry)
    ingest_all(spark, sample_dir, full_dir)
    for table in schemas.RAW_FEED_TABLES:
        assert collect_sorted_tuples(
            read_or_empty(spark, incremental_dir, table)
        ) == collect_sorted_tuples(read_or_empty(spark, full_dir, table))
    assert collect_sorted_tuples(
        get_unresolved_rejections(spark, incremental_dir)
    ) == collect_sorted_tuples(get_unresolved_rejections(spark, full_dir))


def test_daily_run_supports_copied_single_file_tables(spark, sample_dir, tmp_path):
    input_tables = schemas.REGISTRY, schemas.LANDED_RESPONSES, schemas.LANDED_FRAMES
    for table in (*input_tables, *schemas.RAW_TABLES, *schemas.CORE_TABLES):
        shutil.copyfile(table_path(sample_dir, table), table_path(tmp_path, table))
    run = run_daily(spark, *[str(tmp_path)] * 3)
    assert (
        run.build.committed
        and collect_sorted_tuples(run.ingested, "status") == [("loaded",)] * 4
    )
    assert run.ingested.filter(
        "rows_before = 0 OR rows_after <> rows_before + rows_inserted"
    ).isEmpty()
