"""Tests for batch job outputs, reports and failure handling. Payloads are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.jobs.daily import run_daily
from barsmith.jobs.ingest import ingest_all, ingest_feed, ingest_files
from barsmith.jobs.maintenance import compact_raw_prices, quarantine_bars
from barsmith.jobs.refresh import IncrementalGolden
from barsmith.jobs.resume import LoadLedger, ingest_new_loads
from barsmith.operators import feeds
from barsmith.operators.decode.csv_responses import HEADER
from barsmith.plans.golden import golden_prices
from barsmith.plans.inputs import Inputs
from barsmith.sources.append_table import AppendTable
from barsmith.sources.core_store import CoreStore
from barsmith.sources.tables import read_or_empty
from tests.support import list_files, frame, collect_sorted_tuples, write_part

DAY = date(2024, 1, 2)
GOOD_BODY = f"{HEADER}\n2024-01-02,10,12,9,11,100"


def land_csv(
    landing_dir: Path, response_id: int, body: str, symbol: str = "a.us", load: int = 1
) -> None:
    response = {
        "response_id": response_id,
        "source": "stooq",
        "attempt": 1,
        "status_code": 200,
    }
    details = {"vendor_symbol": symbol, "ingest_seq": load, "body": body}
    write_part(landing_dir, schemas.LANDED_RESPONSES, [response | details])


def make_bar(
    instrument_id: str = "A", day: date | None = DAY, close: float = 1.0, load: int = 1
) -> dict:
    return {
        "instrument_id": instrument_id,
        "trade_date": day,
        "close": close,
        "ingest_seq": load,
    }


@pytest.fixture
def landing(tmp_path) -> Path:
    write_part(
        tmp_path / "landing",
        schemas.REGISTRY,
        [{"instrument_id": "A", "stooq": "a.us"}],
    )
    return tmp_path / "landing"


@pytest.fixture
def raw(tmp_path) -> str:
    return str(tmp_path / "raw")


def test_ingest_appends_rows_and_reports_each_rejection(spark, landing, raw):
    land_csv(landing, 1, GOOD_BODY)
    land_csv(landing, 2, "No data")
    land_csv(landing, 3, GOOD_BODY, symbol="A.US")
    assert [
        ingest_feed(spark, feeds.STOOQ_PRICES, str(landing), raw) for _ in range(2)
    ] == [1, 1]
    assert read_or_empty(spark, raw, schemas.RAW_STOOQ).count() == 2
    rejected = read_or_empty(spark, raw, schemas.REJECTED_PAYLOADS).distinct()
    assert collect_sorted_tuples(rejected, "payload_id", "reason") == [
        (2, "bad_header"),
        (3, "unregistered"),
    ]


def test_failing_feed_does_not_stop_other_feeds(spark, landing, raw):
    land_csv(landing, 1, GOOD_BODY)
    write_part(raw, schemas.RAW_YAHOO, [make_bar()])
    assert collect_sorted_tuples(ingest_all(spark, str(landing), raw)) == [
        ("alphavantage_prices", "no_data", 0, 0, 0),
        ("stooq_prices", "loaded", 0, 1, 1),
        ("yahoo_actions", "failed", 0, 0, 0),
        ("yahoo_prices", "failed", 1, 0, 1),
    ]


def test_staged_load_is_not_visible_until_committed(spark, landing, raw, monkeypatch):
    def ingest_pending() -> list[int]:
        return ingest_new_loads(spark, str(landing), raw, [feeds.STOOQ_PRICES])[
            "stooq_prices"
        ]

    def fail_commit(*_) -> None:
        raise OSError("lost the file system")

    land_csv(landing, 1, GOOD_BODY, load=1)
    land_csv(landing, 2, HEADER, load=2)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "adopt", fail_commit)
        ingest_pending()
    assert read_or_empty(spark, raw, schemas.RAW_STOOQ).count() == 0

    assert ingest_pending() == [1, 2]
    assert LoadLedger(spark, raw).finished(feeds.STOOQ_PRICES) == {1, 2}
    committed_files = list_files(raw)
    assert ingest_pending() == [] and list_files(raw) == committed_files
    land_csv(landing, 3, GOOD_BODY, load=3)
    assert ingest_pending() == [3]
    assert collect_sorted_tuples(
        read_or_empty(spark, raw, schemas.RAW_STOOQ), "ingest_seq"
    ) == [(1,), (3,)]


def test_ingest_files_supports_every_download_format(spark, tmp_path, raw):
    downloads = {
        feeds.STOOQ_PRICES: {
            "1@0005+%2F.csv": GOOD_BODY,
            "2@0005+%2F.csv": "junk",
            "a.txt": "x",
        },
        feeds.ALPHAVANTAGE_PRICES: {
            "1@0005.json": '{"Note": ""}',
            "2.retry@0005.json": '{"Time Series (Daily)": {"2024-01-02": {}}}',
        },
        feeds.YAHOO_ACTIONS: {
            "1@0005.HK.csv": "Stock Splits,Date,Dividends\n0,2024-01-02,1"
        },
    }
    entry = {
        "instrument_id": "A",
        "stooq": "0005 /",
        "alphavantage": "0005",
        "yahoo": "0005.HK",
    }
    registry = frame(spark, schemas.REGISTRY, [entry])
    for feed, files in downloads.items():
        (tmp_path / feed.name / "load-7").mkdir(parents=True)
        for name, body in files.items():
            (tmp_path / feed.name / "load-7" / name).write_text(body)
        assert ingest_files(spark, feed, str(tmp_path / feed.name), registry, raw) == 1
        stored = collect_sorted_tuples(
            read_or_empty(spark, raw, feed.raw), "vendor_symbol", "ingest_seq"
        )
        assert stored == [(entry[feed.vendor], 7)]


def test_daily_run_is_idempotent_for_core_tables(spark, sample_dir, tmp_path, raw):
    core = CoreStore(spark, str(tmp_path / "core"))
    snapshots = []
    for _ in range(2):
        assert run_daily(spark, sample_dir, raw, str(core.folder)).build.committed
        snapshots.append(
            [collect_sorted_tuples(core.read(table)) for table in schemas.CORE_TABLES]
        )
    assert all(snapshots[0]) and snapshots[0] == snapshots[1]


def test_incremental_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, raw
):
    golden = IncrementalGolden(spark, str(tmp_path / "golden"))
    write_part(
        raw,
        schemas.RAW_STOOQ,
        [make_bar(day=date(2020, 1, 2)), make_bar(), make_bar("B")],
    )
    golden.refresh(Inputs(spark, raw).raw_bars())
    initial_files = list_files(tmp_path / "golden")

    write_part(raw, schemas.RAW_STOOQ, [make_bar("B", close=2.0, load=2)])
    write_part(raw, schemas.RAW_YAHOO, [make_bar(close=3.0), make_bar("C", close=4.0)])
    assert golden.refresh(Inputs(spark, raw).raw_bars()) == 2
    refreshed_files = list_files(tmp_path / "golden")
    assert not any("month=2020" in name for name in refreshed_files - initial_files)
    assert collect_sorted_tuples(
        golden.read(), "instrument_id", "close", "outcome"
    ) == [
        ("A", 1.0, "kept"),
        ("A", 1.0, "untouched"),
        ("B", 2.0, "replaced"),
        ("C", 4.0, "inserted"),
    ]
    assert golden.refresh(Inputs(spark, raw).raw_bars()) == 2
    assert list_files(tmp_path / "golden") == refreshed_files
    with pytest.raises(ValueError, match="vendor order"):
        reordered = IncrementalGolden(spark, str(tmp_path / "golden"), ["yahoo"])
        reordered.refresh(Inputs(spark, raw).raw_bars())


def test_compaction_preserves_golden_prices(spark, awkward_dir, raw):
    compact_raw_prices(spark, awkward_dir, raw)
    assert collect_sorted_tuples(golden_prices(spark, raw)) == collect_sorted_tuples(
        golden_prices(spark, awkward_dir)
    )


def test_every_bar_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    bars = Inputs(spark, awkward_dir).prices()
    clean, quarantined = quarantine_bars(bars, str(tmp_path))
    assert not clean.isEmpty() and not quarantined.isEmpty()
    assert collect_sorted_tuples(
        clean.union(quarantined.drop("rule_names"))
    ) == collect_sorted_tuples(bars)


def test_misnamed_and_empty_files_are_rejected_with_their_path(
    spark, landing, tmp_path, raw
):
    load_dir = tmp_path / "down loads" / "load-7"
    load_dir.mkdir(parents=True)
    for name, body in {
        "1@a.us.csv": GOOD_BODY,
        "a+%20.csv": GOOD_BODY,
        "3@a.us.csv": "",
    }.items():
        (load_dir / name).write_text(body)
    registry = Inputs(spark, str(landing)).registry()
    assert (
        ingest_files(spark, feeds.STOOQ_PRICES, str(load_dir.parent), registry, raw)
        == 1
    )
    rejected = read_or_empty(spark, raw, schemas.REJECTED_PAYLOADS)
    assert collect_sorted_tuples(rejected, "payload_id", "reason", "detail") == [
        (None, "misnamed", f"{load_dir}/a+%20.csv"),
        (3, "empty", f"{load_dir}/3@a.us.csv"),
    ]


def test_rejections_are_not_recorded_when_raw_write_fails(
    spark, landing, raw, monkeypatch
):
    land_csv(landing, 1, "No data")
    failing_df = frame(spark, schemas.RAW_STOOQ, [{}]).filter(
        F.raise_error("disk full").isNull()
    )
    monkeypatch.setattr(feeds.Feed, "raw_rows", lambda *_: failing_df)
    with pytest.raises(PySparkException):
        ingest_feed(spark, feeds.STOOQ_PRICES, str(landing), raw)
    assert read_or_empty(spark, raw, schemas.REJECTED_PAYLOADS).isEmpty()
