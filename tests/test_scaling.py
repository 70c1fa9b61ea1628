"""Tests for physical plans and code paths specific to hot keys, deep chains and long histories."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.operators.graphs import connected_components, resolve_roots
from barsmith.operators.indicators import rolling_indicators
from barsmith.operators.keyed import (
    find_hot_keys,
    lookup_table,
    number_rows_distributed,
)
from barsmith.operators.lineage import rank_candidates
from barsmith.plans import actions, analytics, build_steps, golden, quality
from barsmith.plans.inputs import Inputs
from barsmith.schemas import BAR_KEY, CORE_PRICES, LONG, define_table
from barsmith.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    make_daily_bars,
    frame,
    collect_sorted_tuples,
)

LINKS = define_table("links", node=LONG, parent=LONG)


def make_links_df(spark, edges):
    return frame(spark, LINKS, (dict(zip(LINKS.columns, edge)) for edge in edges))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_distributed_ranking_of_hot_keys_matches_sql(spark, awkward_dir):
    bars = Inputs(spark, awkward_dir).raw_bars()
    assert (
        not find_hot_keys(bars, BAR_KEY, hot_rows=20)
        .where("trade_date IS NULL")
        .isEmpty()
    )
    assert_matches_sql(
        rank_candidates(bars, hot_rows=20), awkward_dir, golden.RANK_CANDIDATES_SQL
    )


def test_distributed_row_numbers_are_consecutive_for_duplicate_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).select(
        F.lit("k").alias("key"), F.least("id", F.lit(600)).alias("v")
    )
    numbered = number_rows_distributed(df, ["key"], [F.col("v")], "number", run=7)
    assert collect_sorted_tuples(numbered, "number", "v") == [
        (n + 1, min(n, 600)) for n in range(1000)
    ]


def test_lookup_table_join_allows_aqe_skew_optimization(spark, plan_of):
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(name, value)
    df = session.range(0, 100_000, 1, 8).withColumn("key", F.least("id", F.lit(1000)))
    joined = df.join(lookup_table(df, ["key"], F.min("id").alias("first")), "key")
    assert len(joined.collect()) == 100_000
    assert "skew=true" in plan_of(joined)


def test_connected_components_handles_long_paths_stars_and_cycles(spark):
    nodes = Random(0).sample(range(10_000), 700)
    path = nodes[:400]
    star = nodes[400:650]
    cycle = nodes[650:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], n) for n in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    expected = [
        (n, min(component))
        for component in (path, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert collect_sorted_tuples(
        connected_components(make_links_df(spark, edges))
    ) == sorted(expected)


def test_resolve_roots_follows_deep_chains_and_detects_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    cycle_with_tail = [
        (100, 101),
        (101, 102),
        (102, 100),
        *((n, n - 1) for n in range(103, 300)),
    ]
    assert collect_sorted_tuples(
        resolve_roots(make_links_df(spark, chain + cycle_with_tail))
    ) == [
        *((node, 0, node) for node in range(1, 70)),
        *((node, None, None) for node in range(100, 300)),
    ]


def test_rolling_indicators_match_pandas_on_long_history(spark):
    closes = pd.Series(
        np.exp(np.random.default_rng(0).normal(0, 0.05, 25_000).cumsum())
    )
    bars = frame(spark, CORE_PRICES, make_daily_bars("A", closes)).withColumnRenamed(
        "close", "value"
    )
    result = (
        rolling_indicators(bars.select(*BAR_KEY, "value"))
        .orderBy("trade_date")
        .toPandas()
    )
    assert np.allclose(
        result.ema_20, closes.ewm(span=20, adjust=False).mean(), rtol=1e-11, atol=0
    )
    assert result.high_252.equals(closes.rolling(252, min_periods=1).max())


@pytest.mark.parametrize(
    "query, shuffles, scans",
    [
        (golden.golden_prices, 1, 3),
        (golden.golden_change_feed, 2, 4),
        (actions.corporate_actions, 0, 1),
        (quality.dq_report, 2, 1),
        (quality.stale_price_runs, 1, 1),
        (analytics.daily_total_returns, 2, 2),
        (analytics.max_drawdown, 2, 2),
    ],
)
def test_plans_limit_shuffles_and_scans_and_avoid_expensive_operators(
    spark, sample_dir, plan_of, query, shuffles, scans
):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("- Exchange ") <= shuffles
    assert plan.count("FileScan") <= scans
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_survivorship_deduplicates_before_shuffle_and_pushes_down_key_filters(
    spark, sample_dir, plan_of
):
    plan = plan_of(golden.golden_prices(spark, sample_dir).where("instrument_id = 'X'"))
    assert "1, Partial" in plan and plan.count("EqualTo(instrument_id,X)") == 3


def test_table_scan_prunes_unselected_columns(spark, sample_dir, plan_of):
    assert "struct<close:double>" in plan_of(
        build_steps.table_scan(spark, sample_dir, ["close"])
    )


def test_lookback_filter_pushes_down_both_date_bounds(spark, sample_dir, capsys):
    build_steps.lookback_filter(spark, sample_dir).explain("formatted")
    pushed_filters = (
        "GreaterThanOrEqual(trade_date,2022-03-23), LessThan(trade_date,2024-04-01)"
    )
    assert pushed_filters in capsys.readouterr().out
