"""Test load withdrawal and instrument ID merges on tables small enough to verify by hand."""

from datetime import date

import pytest
from barsmith.jobs.id_merge import ID_MAPPING, merge_ids, with_former_id
from barsmith.jobs.setup import shallow_clone_tables
from barsmith.jobs.withdrawal import read_changed_rows, withdraw_loads
from barsmith.schemas import (
    CORE_ACTIONS,
    CORE_INSTRUMENTS,
    CORE_PRICES,
    RAW_ACTIONS,
    RAW_STOOQ,
    RAW_YAHOO,
    REGISTRY,
)
from barsmith.sources.core_store import CoreStore
from barsmith.sources.tables import read_table
from tests.support import frame, collect_sorted_tuples, write_part

OLD_DAY, DAY = date(2020, 1, 2), date(2024, 1, 2)

# B shares its Yahoo symbol with A and its Stooq symbol with C. D uses C's symbol at another vendor.
ENTRIES = [
    {"instrument_id": "A", "yahoo": "X", "stooq": ""},
    {"instrument_id": "B", "yahoo": "X", "stooq": "y"},
    {"instrument_id": "C", "stooq": "y"},
    {"instrument_id": "D", "yahoo": "y", "stooq": ""},
]


def make_bar(
    instrument_id: str, close: float, load: int = 1, day: date = DAY, **overrides
) -> dict:
    key = {"instrument_id": instrument_id, "trade_date": day}
    return {**key, "close": close, "ingest_seq": load, **overrides}


@pytest.fixture
def data(tmp_path) -> str:
    return str(tmp_path / "data")


def test_merge_ids_combines_instrument_histories(spark, data):
    write_part(
        data,
        CORE_PRICES,
        [
            make_bar("A", 1.0, source_primary="yahoo"),
            make_bar("B", 2.0),
            make_bar("C", 3.0, source_primary="stooq"),
            make_bar("A", 4.0, day=OLD_DAY),
            make_bar("D", 5.0),
        ],
    )
    currencies = {"A": "", "B": "EUR", "C": "USD", "D": None}.items()
    write_part(
        data,
        CORE_INSTRUMENTS,
        [{"instrument_id": i, "currency": c} for i, c in currencies],
    )
    dividends = [("B", 1.0), ("B", 1.0), ("C", 2.0), (None, 3.0)]
    write_part(
        data,
        CORE_ACTIONS,
        [{"instrument_id": i, "cash_amount": c} for i, c in dividends],
    )
    core = CoreStore(spark, data)
    audit_dir = merge_ids(frame(spark, REGISTRY, ENTRIES), core)

    assert collect_sorted_tuples(read_table(spark, audit_dir, ID_MAPPING)) == [
        ("B", "A"),
        ("C", "A"),
    ]
    assert collect_sorted_tuples(core.read(CORE_PRICES), "instrument_id", "close") == [
        ("A", 3.0),
        ("A", 4.0),
        ("D", 5.0),
    ]
    assert collect_sorted_tuples(core.read(CORE_INSTRUMENTS)) == [
        ("A", None, "EUR"),
        ("D", None, None),
    ]
    assert collect_sorted_tuples(
        core.read(CORE_ACTIONS), "instrument_id", "cash_amount"
    ) == [
        (None, 3.0),
        ("A", 1.0),
        ("A", 1.0),
    ]
    superseded_df = read_table(spark, audit_dir, with_former_id(CORE_PRICES))
    assert collect_sorted_tuples(superseded_df, "former_id", "close") == [
        ("A", 1.0),
        ("B", 2.0),
    ]
    assert core.rewritten_partitions(CORE_PRICES, core.release(0), core.current()) == [
        202401
    ]


def test_merge_with_duplicate_keys_publishes_no_tables(spark, data):
    write_part(data, CORE_PRICES, [make_bar("B", 1.0), make_bar("B", 2.0)])
    write_part(data, CORE_INSTRUMENTS, [{"instrument_id": "B"}])
    core = CoreStore(spark, data)
    with pytest.raises(ValueError, match="bad keys"):
        merge_ids(frame(spark, REGISTRY, ENTRIES[:2]), core)
    assert collect_sorted_tuples(core.read(CORE_INSTRUMENTS), "instrument_id") == [
        ("B",)
    ]
