"""Analytics queries on the golden copy: returns, indicators, dividends and liquidity."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import (
    backtest,
    calendars,
    dividends,
    indicators,
    market,
    returns,
)
from barsmith.operators.timeline import split_adjusted_values
from barsmith.plans.common_sql import (
    ACTION_DAYS,
    MONTH_START,
    INSTRUMENT_ATTRIBUTES,
    PRICED,
    RETURNS,
    SHARE_VALUES,
    STEPS,
)
from barsmith.plans.inputs import Inputs


def back_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust golden-copy bars for later splits and dividends to form a continuous series."""
    inputs = Inputs(spark, data_dir)
    return returns.back_adjust(inputs.prices(), inputs.actions())


BACK_ADJUSTED_PRICES_SQL = f"""
WITH {PRICED}, {ACTION_DAYS}, effects AS (
    SELECT a.instrument_id, action_date, ratio, close / (close + cash) AS multiplier
    FROM action_days a ASOF JOIN priced b
      ON a.instrument_id = b.instrument_id AND action_date <= trade_date
), factors AS (
    SELECT b.*, coalesce(product(ratio), 1) AS split_factor,
           coalesce(product(multiplier), 1) AS dividend_factor
    FROM priced b LEFT JOIN effects e
      ON e.instrument_id = b.instrument_id AND action_date > trade_date
    GROUP BY ALL
)
SELECT instrument_id, trade_date, split_factor, dividend_factor,
       open * dividend_factor / split_factor AS adjusted_open,
       high * dividend_factor / split_factor AS adjusted_high,
       low * dividend_factor / split_factor AS adjusted_low,
       close * dividend_factor / split_factor AS adjusted_close,
       volume * split_factor AS adjusted_volume
FROM factors
"""


def daily_total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-adjusted daily and cumulative returns with dividends reinvested."""
    inputs = Inputs(spark, data_dir)
    return returns.total_returns(inputs.prices(), inputs.actions())


DAILY_TOTAL_RETURNS_SQL = f"""
WITH {STEPS}
SELECT instrument_id, trade_date, previous_date, close * ratio / previous_close AS price_growth,
       (close + cash) * ratio / previous_close AS total_growth,
       coalesce(product(total_growth) OVER (PARTITION BY instrument_id ORDER BY trade_date), 1)
           AS wealth
FROM steps
"""


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly and monthly bars."""
    return calendars.period_bars(Inputs(spark, data_dir).prices())


PERIOD_BARS_SQL = f"""
WITH {PRICED}
SELECT instrument_id, period_type, date_trunc(period_type, trade_date)::DATE AS period_start,
       max(trade_date) AS last_date,
       arg_min(open, trade_date) FILTER (open > 0 AND isfinite(open)) AS open,
       max(high) FILTER (high > 0 AND isfinite(high)) AS high,
       min(low) FILTER (low > 0 AND isfinite(low)) AS low, arg_max(close, trade_date) AS close,
       try_cast(sum(volume) FILTER (volume >= 0) AS BIGINT) AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS period_type FROM priced) GROUP BY ALL
"""


def filled_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price for every instrument and weekday, forward-filling the last valid close."""
    return calendars.weekday_panel(Inputs(spark, data_dir).prices())


FILLED_PRICE_PANEL_SQL = f"""
WITH {PRICED}, days AS (
    SELECT instrument_id,
           unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE
               AS panel_date
    FROM priced GROUP BY instrument_id
)
SELECT d.instrument_id, panel_date, trade_date AS price_date, close,
       (panel_date - trade_date)::INT AS age_days
FROM days d ASOF JOIN priced b ON b.instrument_id = d.instrument_id AND panel_date >= trade_date
WHERE isodow(panel_date) <= 5
"""


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, the one-year high and rolling volatility, adjusted for splits."""
    inputs = Inputs(spark, data_dir)
    return indicators.rolling_indicators(
        split_adjusted_values(inputs.prices(), inputs.actions())
    )


ROLLING_INDICATORS_SQL = f"""
WITH {SHARE_VALUES}, numbered AS (
    SELECT *, row_number() OVER bars AS n, ln(value / lag(value) OVER bars) AS log_return
    FROM share_values WINDOW bars AS (PARTITION BY instrument_id ORDER BY trade_date)
)
SELECT instrument_id, trade_date, value,
       CASE WHEN n >= 20 THEN avg(value) OVER (past ROWS 19 PRECEDING) END AS sma_20,
       CASE WHEN n >= 50 THEN avg(value) OVER (past ROWS 49 PRECEDING) END AS sma_50,
       list_reduce(list(value) OVER past, lambda ema, v: v * 2 / 21 + ema * 19 / 21) AS ema_20,
       max(value) OVER (past ROWS 251 PRECEDING) AS high_252,
       CASE WHEN n >= 21 THEN stddev(log_return) OVER (past ROWS 19 PRECEDING) * sqrt(252) END
           AS volatility_20
FROM numbered WINDOW past AS (PARTITION BY instrument_id ORDER BY trade_date)
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's maximum drawdown and recovery date."""
    inputs = Inputs(spark, data_dir)
    return indicators.max_drawdown(
        split_adjusted_values(inputs.prices(), inputs.actions())
    )


MAX_DRAWDOWN_SQL = f"""
WITH {SHARE_VALUES}, falls AS (
    SELECT *, max(value) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS peak,
           1 - value / peak AS drawdown
    FROM share_values
), troughs AS (
    SELECT instrument_id, drawdown, peak, CASE WHEN drawdown > 0 THEN trade_date END AS trough_date
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY instrument_id ORDER BY drawdown DESC, trade_date) = 1
)
SELECT instrument_id, drawdown, min(trade_date) FILTER (drawdown > 0 AND value = peak) AS peak_date,
       trough_date,
       min(trade_date) FILTER (trade_date > trough_date AND value >= peak) AS recovery_date
FROM troughs JOIN share_values USING (instrument_id) GROUP BY ALL
"""


def performance_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's total return over the trailing month, quarter and year."""
    inputs = Inputs(spark, data_dir)
    return returns.performance(inputs.prices(), inputs.actions())


PERFORMANCE_SNAPSHOT_SQL = f"""
WITH {STEPS}, spans AS (
    SELECT *, trade_date > (SELECT max(trade_date) FROM priced) - horizon_days AS inside
    FROM steps, unnest([30, 91, 365]) h(horizon_days)
)
SELECT instrument_id, horizon_days, max(trade_date) FILTER (NOT inside) AS start_date,
       max(trade_date) AS end_date, count(*) FILTER (inside) AS bars,
       product((close + cash) * ratio / previous_close) FILTER (inside) AS total_growth
FROM spans GROUP BY ALL HAVING bars > 0 AND start_date IS NOT NULL
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers by split-adjusted return."""
    inputs = Inputs(spark, data_dir)
    return returns.top_movers(inputs.prices(), inputs.actions())


TOP_MOVERS_SQL = f"""
WITH {STEPS}, moves AS (
    SELECT trade_date, instrument_id, close, close * ratio / previous_close AS growth,
           if(growth > 1, 'up', 'down') AS direction
    FROM steps WHERE growth <> 1
)
SELECT *, row_number() OVER (PARTITION BY trade_date, direction
    ORDER BY if(growth > 1, -growth, growth), instrument_id)::INT AS place
FROM moves QUALIFY place <= 10
"""


def asset_class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted daily price index for each asset class."""
    inputs = Inputs(spark, data_dir)
    return market.asset_class_index(inputs.prices(), inputs.registry())


ASSET_CLASS_INDEX_SQL = f"""
WITH {RETURNS}, {INSTRUMENT_ATTRIBUTES}, days AS (
    SELECT coalesce(asset_class, 'unknown') AS asset_class, trade_date, count(*) AS members,
           count(*) FILTER (log_return > 0) AS advancers, avg(exp(log_return)) AS growth
    FROM returns LEFT JOIN notes USING (instrument_id) GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (PARTITION BY asset_class ORDER BY trade_date) AS index_level
FROM days
"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's volatility, beta and correlation with the market."""
    return market.market_beta(Inputs(spark, data_dir).prices())


MARKET_BETA_SQL = f"""
WITH {RETURNS}, compared AS (
    SELECT instrument_id, log_return AS own, avg(own) OVER (PARTITION BY trade_date) AS market
    FROM returns
)
SELECT instrument_id, count(*) AS observations,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END
           AS correlation,
       stddev(own) * sqrt(252) AS volatility
FROM compared GROUP BY instrument_id HAVING count(*) >= 30
"""


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded value by currency, venue and month, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return market.turnover_rollup(
        inputs.prices(), inputs.instruments(), inputs.registry()
    )


TURNOVER_ROLLUP_SQL = f"""
WITH {PRICED}, {INSTRUMENT_ATTRIBUTES}, traded AS (
    SELECT instrument_id, coalesce(nullif(upper(trim(currency, ' ')), ''), 'UNKNOWN') AS currency,
           coalesce(venue, 'UNKNOWN') AS venue, {MONTH_START} AS month_start,
           close * volume AS worth
    FROM priced LEFT JOIN core_dim_instrument USING (instrument_id)
    LEFT JOIN notes USING (instrument_id) WHERE volume >= 0
)
SELECT CASE grouping(venue, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'venue'
            ELSE 'currency' END AS grain,
       currency, venue, month_start, count(*) AS bars,
       count(DISTINCT instrument_id) AS instruments, sum(worth) AS turnover
FROM traded GROUP BY currency, ROLLUP (venue, month_start)
"""


def dual_listing_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare secondary listings with their primary listings and flag price divergence."""
    inputs = Inputs(spark, data_dir)
    return market.dual_listing_spread(
        inputs.prices(), inputs.actions(), inputs.registry()
    )


DUAL_LISTING_SPREAD_SQL = f"""
WITH {SHARE_VALUES}, listed AS (
    SELECT DISTINCT instrument_id, home_id, trade_date, value
    FROM instrument_registry JOIN share_values USING (instrument_id) WHERE home_id <> instrument_id
), ratios AS (
    SELECT l.instrument_id, home_id, l.trade_date, h.trade_date AS home_date,
           l.value / h.value AS price_ratio
    FROM listed l ASOF JOIN share_values h
      ON h.instrument_id = home_id AND l.trade_date >= h.trade_date
    WHERE l.trade_date - h.trade_date <= 5
)
SELECT *, CASE WHEN count(*) OVER past = 20 THEN price_ratio / avg(price_ratio) OVER past END
              AS relative_ratio,
       coalesce(relative_ratio < 0.97 OR relative_ratio > 1.03, false) AS alert
FROM ratios WINDOW past AS (PARTITION BY instrument_id, home_id ORDER BY trade_date
                            ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
"""


def trailing_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's trailing one-year dividend yield at every month end."""
    inputs = Inputs(spark, data_dir)
    return dividends.trailing_yield(inputs.prices(), inputs.actions())


TRAILING_DIVIDEND_YIELD_SQL = f"""
WITH {PRICED}, {ACTION_DAYS}, month_ends AS (
    SELECT instrument_id, trade_date, close FROM priced
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY instrument_id, {MONTH_START})
), paid AS (
    SELECT m.*, p.cash / coalesce(product(s.ratio), 1) AS per_share
    FROM month_ends m LEFT JOIN action_days p ON p.instrument_id = m.instrument_id AND p.cash > 0
     AND p.action_date BETWEEN trade_date - 364 AND trade_date
    LEFT JOIN action_days s ON s.instrument_id = m.instrument_id
     AND s.action_date > p.action_date AND s.action_date <= trade_date
    GROUP BY m.instrument_id, trade_date, close, p.action_date, p.cash
)
SELECT instrument_id, trade_date, close, count(per_share) AS payments,
       coalesce(sum(per_share), 0) AS trailing_cash, trailing_cash / close AS dividend_yield
FROM paid GROUP BY instrument_id, trade_date, close
"""


def ex_dividend_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual and expected price change and the relative volume for each dividend."""
    inputs = Inputs(spark, data_dir)
    return dividends.ex_dividend_reaction(inputs.prices(), inputs.actions())


EX_DIVIDEND_DROP_SQL = f"""
WITH {PRICED}, {ACTION_DAYS}, traded AS (
    SELECT *, if(volume > 0, volume, NULL) AS shares, shares / avg(shares) OVER (
        PARTITION BY instrument_id ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    ) AS relative_volume FROM priced
)
SELECT instrument_id, action_date, cash, previous_date AS before_date, trade_date AS ex_date,
       1 - cash * ratio / previous_close AS expected_growth,
       close * ratio / previous_close AS actual_growth, relative_volume
FROM action_days JOIN traded USING (instrument_id)
WHERE cash > 0 AND action_date > previous_date AND action_date <= trade_date
"""


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quintile portfolios rebalanced monthly on the previous six months' returns."""
    inputs = Inputs(spark, data_dir)
    return backtest.momentum_backtest(inputs.prices(), inputs.actions())


MOMENTUM_BACKTEST_SQL = f"""
WITH monthly AS (
    SELECT instrument_id, {MONTH_START} AS month_start,
           product(if(abs(ln(nullif(total_growth, 0))) <= 0.25, total_growth, 1)) AS growth
    FROM ({DAILY_TOTAL_RETURNS_SQL}) GROUP BY ALL
), signals AS (
    SELECT instrument_id, (m.month_start + to_months(ahead::INT))::DATE AS month_start,
           round(product(growth), 9) AS signal
    FROM monthly m, range(1, 7) AS later(ahead) GROUP BY 1, 2 HAVING count(*) = 6
), holdings AS (
    SELECT *, ceil(5 * row_number() OVER (PARTITION BY month_start ORDER BY signal, instrument_id)
                   / count(*) OVER (PARTITION BY month_start))::INT AS portfolio
    FROM signals WHERE month_start <= (SELECT max(month_start) FROM monthly)
), results AS (
    SELECT h.month_start, h.portfolio, count(*) AS members,
           count(*) - count(earlier.portfolio) AS entrants, avg(coalesce(growth, 1)) AS growth
    FROM holdings h LEFT JOIN monthly USING (instrument_id, month_start)
    LEFT JOIN holdings earlier ON earlier.instrument_id = h.instrument_id
     AND earlier.portfolio = h.portfolio AND earlier.month_start + INTERVAL 1 MONTH = h.month_start
    GROUP BY ALL
)
SELECT *, product(growth) OVER (PARTITION BY portfolio ORDER BY month_start) AS wealth FROM results
"""
