"""Test that audits distinguish injected errors from real events in synthetic price histories."""

from barsmith.operators.price_audits import unit_errors, unrecorded_splits
from barsmith.schemas import CORE_ACTIONS, CORE_PRICES
from tests.support import make_daily_bars, frame, collect_sorted_tuples

HISTORIES = {
    "PENCE": [10, 10, 1100, 10, 10],
    "POUNDS": [900, 900, 9, 900, 900],
    "SPIKE": [10, 10, 20, 10, 10],
    "BLIP": [10, 10, 10, 20, 20, 10, 10, 10],
    "SEVENFOLD": [70, 70, 70, 10, 10, 10],
    "HALVED": [10, 10, 5.1, 5, 5],
    "MERGED": [1, 1, 10, 10, 10],
    "RECORDED": [10, 10, 5, 5, 5],
    "LAST": [10, 10, 1000],
}


def bars_and_actions(spark):
    bars = [
        bar
        for name, closes in HISTORIES.items()
        for bar in make_daily_bars(name, closes)
    ]
    split = {
        "instrument_id": "RECORDED",
        "action_date": bars[2]["trade_date"],
        "split_coeff": 2.0,
    }
    return frame(spark, CORE_PRICES, bars), frame(
        spark, CORE_ACTIONS, [split, split, {}]
    )


def test_repairs_unit_errors_in_both_directions(spark):
    result = unit_errors(*bars_and_actions(spark))
    assert collect_sorted_tuples(
        result, "instrument_id", "scale", "repaired_close"
    ) == [
        ("PENCE", 100.0, 11.0),
        ("POUNDS", 0.01, 900.0),
    ]


def test_proposes_splits_only_for_persistent_unrecorded_price_changes(spark):
    result = unrecorded_splits(*bars_and_actions(spark))
    assert collect_sorted_tuples(result, "instrument_id", "proposed_ratio") == [
        ("HALVED", 2.0),
        ("MERGED", 0.1),
        ("SEVENFOLD", 7.0),
    ]


def test_unit_repair_preserves_valid_prices_in_same_bar(spark):
    bars = make_daily_bars("A", [10, 10, 1000, 10])
    bars[2] |= {"open": 10.0, "high": 1100.0, "low": None}
    result = unit_errors(
        frame(spark, CORE_PRICES, bars), frame(spark, CORE_ACTIONS, [])
    )
    assert [row[-4:] for row in result.collect()] == [(10.0, 11.0, None, 10.0)]
