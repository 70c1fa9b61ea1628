"""Tests for survivorship, merges, corporate actions and data quality with hand-computed results."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions.priority import TIE_BREAKERS, source_priority
from barsmith.operators.actions import action_events, add_new_actions
from barsmith.operators.conform import conform_to_schema
from barsmith.operators.quality import quality_report
from barsmith.operators.survivorship import (
    merge_best_bars,
    golden_bars,
    incoming_instruments,
    select_best_bars,
)
from barsmith.vendors import VENDORS
from tests.support import frame, collect_sorted_tuples

JAN2, JAN3 = date(2024, 1, 2), date(2024, 1, 3)
BAR_COLUMNS = ("source", *schemas.BAR_KEY, *schemas.BAR_VALUES, "ingest_seq")
RAW = [
    ("alphavantage", "AAA", JAN2, 10, 12, 9, 11, 10.5, 100, 1),
    ("stooq", "AAA", JAN2, 10, 12, 9, 11.1, None, 101, 1),
    ("yahoo", "AAA", JAN2, 10, 12, 9, 11.2, 10.7, 102, 2),
    ("stooq", "AAA", JAN3, 11, 13, 10, 12, None, 200, 1),
    ("yahoo", "AAA", JAN3, 11, 13, 10, 12.1, 11.6, 201, 1),
    ("yahoo", "0001.HK", JAN2, 50, 52, 49, 51.5, 51.5, 300, 1),
    ("yahoo", "0001.HK", JAN2, 50, 52, 49, 51, 51, 310, 2),
    ("alphavantage", "BBB", JAN2, 20, 22, 0, None, None, 0, 1),
    ("yahoo", "BBB", JAN2, 20, 22, 19, 21, 21, 400, 1),
]
GOLDEN = [
    ("0001.HK", JAN2, 50, 52, 49, 51, 51, 310, "yahoo"),
    ("AAA", JAN2, 10, 12, 9, 11, 10.5, 100, "alphavantage"),
    ("AAA", JAN3, 11, 13, 10, 12, None, 200, "stooq"),
    ("BBB", JAN2, 20, 22, 0, None, None, 0, "alphavantage"),
]


def make_df(spark, table, rows, columns=None):
    return frame(
        spark, table, (dict(zip(columns or table.columns, row)) for row in rows)
    )


def make_bars_df(spark, rows):
    return make_df(spark, schemas.RAW_YAHOO, rows, BAR_COLUMNS)


def test_survivorship_selects_latest_row_from_top_priority_vendor_even_if_invalid(
    spark,
):
    assert collect_sorted_tuples(golden_bars(make_bars_df(spark, RAW))) == GOLDEN


def test_unlisted_vendors_rank_last(spark):
    bars = make_bars_df(spark, RAW)
    golden_rows = collect_sorted_tuples(
        golden_bars(bars, ["stooq"]), "instrument_id", "source_primary"
    )
    assert [vendor for _, vendor in golden_rows] == [
        "yahoo",
        "stooq",
        "stooq",
        "alphavantage",
    ]
    ranks = dict(bars.select("source", source_priority(["stooq"])).collect())
    assert ranks == {"stooq": 1, "alphavantage": 9, "yahoo": 9}


PRICES = st.sampled_from([None, -1.0, 1.0, float("inf")])
RAW_ROWS = st.lists(
    st.tuples(
        st.sampled_from(VENDORS),
        st.sampled_from(["A", "a"]),
        st.sampled_from([JAN2, JAN3]),
        *[PRICES] * 5,
        st.sampled_from([None, 1]),
        st.integers(1, 2),
    ),
    min_size=8,
    max_size=40,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(old=RAW_ROWS, new=RAW_ROWS, priority=st.permutations(VENDORS))
def test_full_and_incremental_survivorship_match_python_reference(
    spark, old, new, priority
):
    def sort_key(row: tuple) -> tuple:
        values = (row[BAR_COLUMNS.index(name)] for name in TIE_BREAKERS)
        return -priority.index(row[0]), [(value is not None, value) for value in values]

    best_by_key = {
        row[1:3]: (*row[1:9], row[0]) for row in sorted(old + new, key=sort_key)
    }
    expected = [best_by_key[key] for key in sorted(best_by_key)]
    assert (
        collect_sorted_tuples(
            golden_bars(make_bars_df(spark, new + old + new), priority)
        )
        == expected
    )
    batches = (
        select_best_bars(make_bars_df(spark, rows), priority) for rows in (old, new)
    )
    assert (
        collect_sorted_tuples(
            merge_best_bars(*batches, priority), *schemas.CORE_PRICES.columns
        )
        == expected
    )


def raw_actions(spark):
    amounts = [
        (0.25, 0),
        (0, 4),
        (0.5, 2),
        (None, 0.1),
        (-0.1, 1),
        (0, 0),
        (0, 1),
        (None, None),
    ]
    rows = [
        ("AAA", date(2024, 2, day), *pair) for day, pair in enumerate(amounts, start=1)
    ]
    columns = ("instrument_id", "action_date", "dividend", "split_coeff")
    return make_df(
        spark, schemas.RAW_ACTIONS, [*rows, ("AAA", None, 0.3, None)], columns
    )


def test_split_with_dividend_is_one_event_and_rows_with_neither_are_dropped(spark):
    assert [
        event[2:] for event in collect_sorted_tuples(action_events(raw_actions(spark)))
    ] == [
        ("DIV", 0.3, None),
        ("DIV", 0.25, None),
        ("SPLIT", None, 4),
        ("SPLIT", 0.5, 2),
        ("SPLIT", None, 0.1),
        ("DIV", -0.1, None),
    ]


def test_add_new_actions_is_idempotent_unless_keys_is_none(spark):
    raw_df = raw_actions(spark)
    merged_df = add_new_actions(frame(spark, schemas.CORE_ACTIONS, []), raw_df)
    assert merged_df.count() == add_new_actions(merged_df, raw_df).count() == 6
    assert add_new_actions(merged_df, raw_df, keys=None).count() == 12


def test_quality_report_counts_each_failing_key_or_row_once_per_check(spark):
    rows = [
        *[("AAA", JAN2, 1, 1, 1, 1)] * 3,
        (None, JAN2, 1, 1, 1, None),
        ("BBB", None, 1, 1, 1, 1),
        ("CCC", JAN2, 0, 1, -1, 1),
        ("DDD", JAN2, None, 1, 1, 1),
        ("EEE", JAN2, None, 1, 0, 1),
    ]
    assert collect_sorted_tuples(
        quality_report(make_df(spark, schemas.CORE_PRICES, rows))
    ) == [
        (1, "duplicate_keys", 1, "Duplicate keys in core_fact_prices_eod: 1"),
        (2, "null_fields", 2, "Nulls in key fields: 2"),
        (3, "non_positive_ohlc", 2, "Non-positive OHLC rows: 2"),
    ]


def test_conform_to_schema_adds_missing_columns_and_converts_nan_to_null(spark):
    df = spark.range(1).select(
        F.lit(float("nan")).alias("close"), F.lit(2).alias("open")
    )
    conformed = conform_to_schema(df, schemas.RAW_STOOQ)
    assert conformed.dtypes == frame(spark, schemas.RAW_STOOQ, []).dtypes
    assert collect_sorted_tuples(conformed, "open", "close", "volume") == [
        (2.0, None, None)
    ]
