"""Tests for append tables, versioned stores, scratch paths, settings files and databases."""

import math
import shutil
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barsmith.schemas import CORE_PRICES, LONG, define_table
from barsmith.sources.append_table import AppendTable
from barsmith.sources.database import SETTING_PREFIX, Database
from barsmith.sources.scratch import new_scratch_path
from barsmith.sources.settings import load_settings
from barsmith.sources.versioned_store import VersionedStore
from barsmith.streaming.runner import read_stream
from tests.support import arrow_table, list_files, frame, collect_sorted_tuples

NUMBERS = define_table("numbers", id=LONG)


def make_fake_session(master: str, settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = SimpleNamespace(get=settings.get, getAll=settings)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_empty_append_writes_no_files(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), NUMBERS)
    assert [table.append(None), table.append(spark.range(0))] == [0, 0]
    assert list_files(tmp_path) == set() and table.read().count() == 0


def test_named_batch_append_is_idempotent_and_readable_as_plain_parquet(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), NUMBERS)
    assert [
        table.append(spark.range(3), batch_id) for batch_id in ("a", "a", None)
    ] == [3, 0, 3]
    assert spark.read.parquet(str(table.path)).count() == 6


def test_single_file_table_supports_append_sharing_and_streaming(spark, tmp_path):
    pq.write_table(arrow_table(NUMBERS, [{"id": 7}]), tmp_path / "numbers.parquet")
    table, copy = (
        AppendTable(spark, str(path), NUMBERS) for path in (tmp_path, tmp_path / "copy")
    )
    assert table.append(spark.range(1)) == 1
    table.share_with(copy.folder)
    assert not any(name.endswith(".parquet") for name in list_files(copy.folder))
    copy.append(spark.range(3, 4))
    assert (
        collect_sorted_tuples(table.read()),
        collect_sorted_tuples(copy.read()),
    ) == ([(0,), (7,)], [(0,), (3,), (7,)])

    writer = read_stream(spark, str(tmp_path), NUMBERS).writeStream.trigger(
        availableNow=True
    )
    writer.format("memory").queryName("numbers").start().awaitTermination()
    assert collect_sorted_tuples(spark.table("numbers")) == [(0,), (7,)]


def test_append_is_atomic_on_task_failure(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), NUMBERS)
    failing_df = spark.range(0, 100, 1, 4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.append(failing_df)
    assert table.read().count() == 0


def test_second_publish_from_same_base_release_fails(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path), {})
    base = store.current()
    first, second = (store.stage(NUMBERS, spark.range(size)) for size in (1, 2))
    store.publish(base, {NUMBERS: first})
    with pytest.raises(FileExistsError):
        store.publish(base, {NUMBERS: second})
    assert store.read(NUMBERS).count() == 1


def test_copied_store_reads_its_own_files(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "original"), {})
    store.publish(store.current(), {NUMBERS: store.stage(NUMBERS, spark.range(3))})
    shutil.copytree(tmp_path / "original", tmp_path / "copy")
    copy = VersionedStore(spark, str(tmp_path / "copy"), {})
    assert copy.read(NUMBERS).count() == 3
    assert all(str(copy.folder) in path for path in copy.read(NUMBERS).inputFiles())


def test_scratch_path_requires_shared_storage_on_cluster():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "work").startswith(
        "hdfs:///shared/barsmith/work-"
    )
    assert new_scratch_path(make_fake_session("local[2]", {}), "work").startswith(
        "file:"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {}), "work")


def test_load_settings_preserves_symbols_without_type_coercion(spark, tmp_path):
    (tmp_path / "settings.yml").write_text(
        "instruments:\n"
        "  - {instrument_id: 0005, yahoo: 1.10, stooq: ON, alphavantage: null}\n"
        "source_priority: [yahoo, stooq]\n"
        "lookback_years: 5\n"
    )
    settings = load_settings(spark, str(tmp_path / "settings.yml"))
    assert (settings.priority, settings.lookback_years) == (("yahoo", "stooq"), 5)
    assert collect_sorted_tuples(settings.registry(spark)) == [
        ("0005", "1.10", "ON", None, None, None, None)
    ]


def test_database_roundtrip_preserves_edge_case_values(spark):
    closes = [
        0.1 + 0.2,
        -0.0,
        0.0,
        math.inf,
        -math.inf,
        math.nan,
        5e-324,
        1.7976931348623157e308,
    ]
    days = [date(1, 1, 1), date(1900, 1, 1), date(2024, 3, 31), date(9999, 12, 31)] * 2
    rows = [
        {
            "instrument_id": f" é𝐗{i} ",
            "trade_date": day,
            "close": close,
            "volume": 2**63 - 1 - i,
        }
        for i, (day, close) in enumerate(zip(days, closes))
    ]
    database = Database.in_memory(spark)
    batches = [rows[:3], [], rows[3:]]
    assert [
        database.append(frame(spark, CORE_PRICES, batch), "gold.bars")
        for batch in batches
    ] == [3, 0, 5]
    stored_df = database.read(spark, "gold.bars", CORE_PRICES, split_by="trade_date")
    assert repr(collect_sorted_tuples(stored_df)) == repr(
        collect_sorted_tuples(frame(spark, CORE_PRICES, rows))
    )
    assert stored_df.filter(F.col("instrument_id") == " é𝐗1 ").count() == 1


def test_repeated_task_commit_does_not_duplicate_rows(spark, monkeypatch):
    original_write, repeats = Database._write, [2]

    def write_with_duplicate_commit(self, df, name, mode):
        for _ in range(repeats.pop() if repeats and mode == "append" else 1):
            original_write(self, df, name, mode)

    monkeypatch.setattr(Database, "_write", write_with_duplicate_commit)
    database = Database.in_memory(spark)
    assert database.append(spark.range(3), "numbers") == 3 and not repeats
    assert collect_sorted_tuples(database.read(spark, "numbers", NUMBERS)) == [
        (0,),
        (1,),
        (2,),
    ]


def test_cluster_requires_external_database():
    # The JDBC URL and user are dummy values.
    url = "jdbc:postgresql://db.example/market"
    session = make_fake_session(
        "yarn", {f"{SETTING_PREFIX}url": url, f"{SETTING_PREFIX}user": "ann"}
    )
    assert Database.from_session(session) == Database(url, {"user": "ann"})
    with pytest.raises(ValueError, match="all executors"):
        Database.in_memory(make_fake_session("yarn", {}))
