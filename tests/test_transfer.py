"""Tests for exporting to a relational database and importing a warehouse from one."""

import math
from datetime import date

import pytest
from barsmith.plans.build import database_roundtrip
from barsmith.schemas import (
    CORE_ACTIONS,
    CORE_INSTRUMENTS,
    CORE_PRICES,
    CORE_TABLES,
    RAW_STOOQ,
)
from barsmith.sources.database import SETTING_PREFIX, Database
from tests.support import frame, collect_sorted_tuples, write_part

BAR = {
    "instrument_id": "A",
    "trade_date": date(2024, 1, 2),
    "open": math.nan,
    "close": 2.0,
}


@pytest.fixture
def database(spark):
    database = Database.in_memory(spark)
    spark.conf.set(f"{SETTING_PREFIX}url", database.url)
    yield database
    spark.conf.unset(f"{SETTING_PREFIX}url")


def test_repeated_database_roundtrips_do_not_duplicate_rows(spark, database, tmp_path):
    write_part(tmp_path, CORE_PRICES, [BAR])
    results = [
        database_roundtrip(spark, str(tmp_path), name=name)
        for name in (None, None, "a.b")
    ]
    assert [df.count() for df in results] == [1, 1, 1]
    with pytest.raises(ValueError, match="has rows already"):
        database_roundtrip(spark, str(tmp_path), name="a.b")
