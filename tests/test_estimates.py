"""Test that approximate queries stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from barsmith.operators import sketches
from barsmith.operators.similarity import BLOCK_ITEMS, similar_sets
from barsmith.plans import estimates, identity
from barsmith.plans.common_sql import MONTH_START, PRICED, RAW_BARS
from barsmith.plans.inputs import Inputs
from barsmith.schemas import LONG, STRING, define_table
from tests.support import connect, frame

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["large_sample_dir", "awkward_dir"], indirect=True
)


def assert_cardinalities(estimates_df, data_dir: str) -> None:
    exact = connect(data_dir).sql(f"""
        WITH {RAW_BARS}, bars AS (SELECT *, strftime(trade_date, '%Y-%m') AS m FROM dated_bars)
        SELECT coalesce(source, 'all'), coalesce(m, 'all'), count(*),
               count(DISTINCT instrument_id), count(DISTINCT (instrument_id, trade_date))
        FROM bars GROUP BY CUBE (source, m)""").fetchall()
    for estimate, expected in zip(
        sorted(estimates_df.collect()), sorted(exact), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


@parametrize_datasets
def test_approx_feed_cardinality(spark, folder):
    assert_cardinalities(estimates.approx_feed_cardinality(spark, folder), folder)


def test_sketches_merge_across_incremental_loads(spark, sample_dir):
    bars = Inputs(spark, sample_dir).raw_bars()
    earlier_bars, later_bars = (
        bars.filter(f"ingest_seq {op} 760") for op in ("<", ">=")
    )
    summaries = sketches.summarize_feeds(earlier_bars).union(
        sketches.summarize_feeds(later_bars)
    )
    assert_cardinalities(sketches.estimate_cardinality(summaries), sample_dir)


@parametrize_datasets
def test_approx_return_quantiles(spark, folder):
    returns_by_month = dict(connect(folder).sql(f"""
        WITH {PRICED} SELECT {MONTH_START}, list_sort(list(close / previous_close))
        FROM priced WHERE previous_close IS NOT NULL GROUP BY ALL""").fetchall())
    rows = estimates.approx_return_quantiles(spark, folder).collect()
    assert len(rows) == 7 * len(returns_by_month)
    for month, percentile, count, estimate in rows:
        returns = returns_by_month[month]
        rank_tolerance = 0.001 * count + 1
        assert count == len(returns) and estimate in returns
        min_rank = bisect_left(returns, estimate) + 1
        max_rank = bisect_right(returns, estimate)
        assert (
            min_rank - rank_tolerance
            <= count * percentile / 100
            <= max_rank + rank_tolerance
        )


@parametrize_datasets
def test_approx_reload_heavy_hitters(spark, folder):
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_reload_hitters(spark, folder).collect()
    }
    exact = connect(folder).sql(
        f"""
        WITH {RAW_BARS} SELECT source, instrument_id, count(*), sum(count(*)) OVER vendor
        FROM raw_bars GROUP BY source, instrument_id WINDOW vendor AS (PARTITION BY source)"""
    )
    for source, instrument, count, total in exact.fetchall():
        if (source, instrument) in actual:
            assert count >= 0.01 * total
            assert actual[source, instrument] == (
                pytest.approx(count, abs=0.005 * total),
                total,
            )
        else:
            assert count < 0.02 * total


@parametrize_datasets
@pytest.mark.parametrize(
    "query, sql",
    [
        (identity.duplicate_series_search, identity.ALL_DUPLICATE_SERIES_SQL),
        (identity.similar_issuer_names, identity.ALL_SIMILAR_NAMES_SQL),
    ],
    ids=["series", "names"],
)
def test_similarity_search_has_high_recall_and_no_false_positives(
    spark, folder, query, sql
):
    actual = [tuple(row) for row in query(spark, folder).collect()]
    expected = set(connect(folder).sql(sql).fetchall())
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= int(0.95 * len(expected))


@pytest.mark.parametrize("block_items", [BLOCK_ITEMS, 7])
def test_similar_sets_handles_duplicates_and_high_frequency_tokens(spark, block_items):
    rng = Random(0)
    overlapping = {
        f"crowd{n}": {*range(13), *rng.sample(range(100, 160), 4)} for n in range(300)
    }
    duplicates = {f"copy{n}": set(range(200, 220)) for n in range(30)}
    sets = overlapping | duplicates | {"near": set(range(201, 221)), "lone": {999}}
    rows = (
        {"name": name, "token": token}
        for name, tokens in sets.items()
        for token in tokens
    )
    tokens = frame(spark, define_table("tokens", name=STRING, token=LONG), rows)

    result = similar_sets(tokens, "name", ["token"], 0.7, 3, block_items=block_items)
    actual = [tuple(row) for row in result.collect()]
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    expected = {pair for pair in pairs if pair[3] >= 0.7}
    assert len(set(actual)) == len(actual) >= 0.99 * len(expected)
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected


def test_pairs_from_large_duplicate_group_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tokens = session.range(600).select("id", F.explode(F.lit([1, 2, 3])).alias("token"))
    pairs = similar_sets(tokens, "id", ["token"], 0.5, 1, block_items=10)
    partition_sizes = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 * 599 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 3
