"""Test the momentum backtest against hand-calculated results."""

from datetime import date

from barsmith.operators.backtest import momentum_backtest
from barsmith.schemas import CORE_ACTIONS, CORE_PRICES
from tests.support import assert_same_rows, frame


def test_portfolios_rank_by_momentum_and_retain_delisted_instruments(spark):
    # UP stops trading after March, and DOWN's April jump is an implausible return.
    closes = {
        "UP": [100, 110, 121],
        "DOWN": [100, 90, 99, 990],
        "GAP": [100, None, 100, 100],
    }
    rows = [
        {
            "instrument_id": instrument_id,
            "trade_date": date(2024, month, 15),
            "close": close,
        }
        for instrument_id, history in closes.items()
        for month, close in enumerate(history, 1)
    ]
    bars = frame(spark, CORE_PRICES, rows)
    actions = frame(spark, CORE_ACTIONS, [])
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    assert_same_rows(
        momentum_backtest(bars, actions, lookback_months=2, portfolios=2).collect(),
        [
            (march, 1, 1, 1, 1.1, 1.1),
            (march, 2, 1, 1, 1.1, 1.1),
            (april, 1, 1, 0, 1.0, 1.1),
            (april, 2, 1, 0, 1.0, 1.1),
        ],
    )
