"""Tests that incrementally merging new loads produces the same tables as a full merge."""

from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from barsmith.functions.priority import priority_order
from barsmith.jobs.loads import (
    filter_bars_by_loads,
    count_rows_per_load,
    find_new_loads,
)
from barsmith.jobs.refresh import IncrementalGolden
from barsmith.operators.keyed import deduplicate_hot_keys
from barsmith.plans.build import UPSERT_INSTRUMENTS_SQL, UPSERT_PRICES_SQL
from barsmith.plans.inputs import Inputs
from barsmith.schemas import BAR_KEY, CORE_PRICES, RAW_STOOQ, RAW_YAHOO
from barsmith.sources.core_store import CoreStore
from tests.support import collect_sorted_tuples, write_part

OLD_DAY, DAY = date(2020, 1, 2), date(2024, 1, 2)


def make_bar(instrument_id="A", day=DAY, close=1.0, load=1) -> dict:
    return {
        "instrument_id": instrument_id,
        "trade_date": day,
        "close": close,
        "ingest_seq": load,
    }


@pytest.fixture
def raw(tmp_path) -> str:
    return str(tmp_path / "raw")


@pytest.fixture
def core(spark, tmp_path) -> CoreStore:
    return CoreStore(spark, str(tmp_path / "core"))


def test_deduplicate_hot_keys_keeps_top_row_and_leaves_other_keys_unchanged(spark, raw):
    write_part(
        raw,
        RAW_STOOQ,
        [*(make_bar(load=load) for load in range(30)), make_bar("B"), make_bar("B")],
    )
    deduplicated = deduplicate_hot_keys(
        Inputs(spark, raw).raw_bars(), BAR_KEY, priority_order(), hot_rows=20
    )
    assert collect_sorted_tuples(deduplicated, "instrument_id", "ingest_seq") == [
        ("A", 29),
        ("B", 1),
        ("B", 1),
    ]


def test_rows_with_null_ingest_seq_form_a_separate_load(spark, raw):
    write_part(
        raw, RAW_STOOQ, [make_bar(load=None), make_bar(load=-1), make_bar(load=5)]
    )
    bars = Inputs(spark, raw).raw_bars()
    pending_loads = find_new_loads(count_rows_per_load(bars), {"stooq/5": 1})
    assert collect_sorted_tuples(
        filter_bars_by_loads(bars, pending_loads), "ingest_seq"
    ) == [(None,), (-1,)]


def test_refresh_merges_late_arriving_rows_from_already_applied_load(
    spark, tmp_path, raw
):
    golden = IncrementalGolden(spark, str(tmp_path / "golden"))
    for instrument_id in "AB":
        write_part(raw, RAW_STOOQ, [make_bar(instrument_id)])
        golden.refresh(Inputs(spark, raw).raw_bars())
    assert collect_sorted_tuples(golden.read(), "instrument_id", "outcome") == [
        ("A", "kept"),
        ("B", "inserted"),
    ]


def test_stage_writes_one_sorted_file_per_small_month_partition(spark, core):
    trade_date = F.date_from_unix_date(F.col("id") % 50).alias("trade_date")
    keys_df = spark.range(0, 2000, 1, 20).select(
        F.md5(F.bin("id")).alias("instrument_id"), trade_date
    )
    core.stage(CORE_PRICES, keys_df)
    files = sorted(Path(str(core.folder)).glob("versions/*/month=*/*.parquet"))
    partitions = [pq.read_table(file, columns=list(BAR_KEY)) for file in files]
    assert [len(partition) for partition in partitions] == [1240, 760]
    assert all(
        partition.equals(partition.sort_by("instrument_id")) for partition in partitions
    )
