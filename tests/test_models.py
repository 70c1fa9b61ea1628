"""Tests that validate models against brute-force results or held-out rows and check for leakage."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.models import factors
from barsmith.models.anomalies import anomaly_scores
from barsmith.models.asset_classes import accuracy_report, classify_assets
from barsmith.models.close_estimates import estimate_closes
from barsmith.models.factors import return_factors
from barsmith.models.peers import _share_lower_bounds, correlated_peers
from barsmith.models.restatement_risk import area_under_roc, restatement_risk
from barsmith.models.risk_clusters import risk_clusters
from barsmith.operators import listings
from barsmith.plans import learned
from barsmith.plans.common_sql import RAW_BARS, RETURNS
from barsmith.plans.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    make_daily_bars,
    frame,
    collect_sorted_tuples,
    write_part,
)

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["sample_dir", "large_sample_dir", "awkward_dir"], indirect=True
)
parametrize_samples = pytest.mark.parametrize(
    "folder", ["sample_dir", "large_sample_dir"], indirect=True
)


def return_matrix(data_dir: str) -> pd.DataFrame:
    returns = connect(data_dir).sql(f"""
        WITH {RETURNS}
        FROM returns QUALIFY count(*) OVER (PARTITION BY instrument_id) >= 30""").df()
    return returns.pivot(
        index="instrument_id", columns="trade_date", values="log_return"
    ).fillna(0)


def random_walk(seed: int, num_days: int = 60) -> np.ndarray:
    return 50 * np.exp(np.random.default_rng(seed).normal(0, 0.01, num_days).cumsum())


@parametrize_datasets
def test_approximate_peers_have_exact_similarities_and_are_near_optimal(spark, folder):
    matrix = return_matrix(folder)
    normalized = matrix.div(np.linalg.norm(matrix, axis=1), axis=0).dropna()
    exact_similarity = normalized @ normalized.T - 2 * np.eye(len(normalized))
    peers = learned.approx_correlated_peers(spark, folder).toPandas()
    for instrument_id, group in peers.sort_values("place").groupby("instrument_id"):
        assert list(group.place) == list(range(1, len(group) + 1)) and len(group) <= 5
        assert group.peer_id.is_unique and group.similarity.is_monotonic_decreasing
        assert np.allclose(
            group.similarity, exact_similarity.loc[instrument_id, group.peer_id]
        )
    assert (
        peers.similarity.sum()
        >= 0.95 * np.sort(exact_similarity.clip(lower=0))[:, -5:].sum()
    )


def test_tiling_large_cells_preserves_peer_similarities(spark, sample_dir):
    bars = Inputs(spark, sample_dir).prices()
    untiled, tiled = (
        correlated_peers(bars, tile_rows=size).drop("peer_id") for size in (None, 7)
    )
    assert_same_rows(tiled.collect(), untiled.collect())


def test_peer_ties_are_broken_by_lowest_id(spark):
    rows = [
        bar for n in range(40) for bar in make_daily_bars(f"C{n:02}", random_walk(0))
    ]
    peers = correlated_peers(frame(spark, schemas.CORE_PRICES, rows)).toPandas()
    assert len(peers) == 200 and np.allclose(peers.similarity, 1)
    assert set(peers.peer_id) == {f"C{n:02}" for n in range(6)}


def sector_returns(num_instruments: int, num_days: int = 250) -> np.ndarray:
    """Generate noisy returns with a weak market factor and one sector factor per 40 instruments."""
    rng = np.random.default_rng(0)
    sectors = rng.normal(0, 0.006, (num_instruments // 40, num_days)).repeat(40, axis=0)
    return rng.normal(0, 0.003, num_days) + sectors + rng.normal(0, 0.01, sectors.shape)


def bars_from_returns(returns: np.ndarray) -> pa.Table:
    closes = 50 * np.exp(np.insert(returns, 0, 0, axis=1).cumsum(axis=1))
    instrument_idx, day_idx = np.indices(closes.shape, np.int32).reshape(2, -1)
    return pa.table(
        {
            "instrument_id": pa.array(instrument_idx).cast("string"),
            "trade_date": pa.array(day_idx).cast("date32"),
            "close": closes.ravel(),
        }
    )


def test_fraction_of_pairs_scored_decreases_with_instrument_count(spark, caplog):
    def measure_percent_scored(num_instruments: int) -> float:
        returns = sector_returns(num_instruments)
        with caplog.at_level("INFO", "barsmith.models.peers"):
            peers = correlated_peers(
                spark.createDataFrame(bars_from_returns(returns))
            ).toPandas()
        normalized = returns / np.linalg.norm(returns, axis=1, keepdims=True)
        exact_similarity = normalized @ normalized.T - np.eye(num_instruments)
        pairs = peers.instrument_id.astype(int), peers.peer_id.astype(int)
        assert np.allclose(peers.similarity, exact_similarity[pairs])
        assert not peers.duplicated(["instrument_id", "peer_id"]).any()
        assert (
            peers.similarity.sum()
            >= 0.95 * np.partition(exact_similarity, -5)[:, -5:].sum()
        )
        return caplog.records[-1].args[-1]

    small_input_pct = measure_percent_scored(600)
    large_input_pct = measure_percent_scored(4800)
    assert large_input_pct < small_input_pct / 2 and large_input_pct < 5


def assert_leading_singular_vectors(
    loadings: pd.DataFrame, matrix: pd.DataFrame
) -> None:
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    actual = loadings.pivot(
        index="instrument_id", columns="factor_no", values="loading"
    )
    assert list(actual.index) == list(matrix.index)
    assert np.allclose(
        np.abs(actual.to_numpy().T @ left_vectors[:, :3]), np.eye(3), atol=1e-6
    )
    explained_ratios = loadings.groupby("factor_no").explained_share.first()
    assert np.allclose(
        explained_ratios, singular_values[:3] ** 2 / (singular_values**2).sum()
    )


@parametrize_datasets
def test_factors_are_the_leading_singular_vectors(spark, folder):
    loadings = learned.return_factors(spark, folder).toPandas()
    assert_leading_singular_vectors(loadings, return_matrix(folder))


def test_factors_converge_when_date_range_requires_multiple_passes(spark, sample_dir):
    loadings = return_factors(
        Inputs(spark, sample_dir).prices(), max_cells=20_000
    ).toPandas()
    assert_leading_singular_vectors(loadings, return_matrix(sample_dir))


def test_factor_basis_is_expanded_when_too_small_for_pure_noise(
    spark, tmp_path, monkeypatch
):
    rows = (
        bar
        for seed in range(40)
        for bar in make_daily_bars(f"N{seed:02}", random_walk(seed))
    )
    write_part(tmp_path, schemas.CORE_PRICES, rows)
    pass_results = []
    original_sum_over_blocks = factors.sum_over_blocks

    def spy_sum_over_blocks(*args) -> np.ndarray:
        pass_results.append(original_sum_over_blocks(*args))
        return pass_results[-1]

    monkeypatch.setattr(factors, "sum_over_blocks", spy_sum_over_blocks)
    loadings = return_factors(
        Inputs(spark, str(tmp_path)).prices(), max_cells=1
    ).toPandas()
    assert (len(pass_results[0]), len(pass_results[-1])) == (12, 24)
    assert_leading_singular_vectors(loadings, return_matrix(str(tmp_path)))


def test_factors_handle_skewed_history_lengths(spark, tmp_path):
    lengths = {"LONG": 3000, "A": 60, "B": 80, "C": 90, "D": 40}
    rows = (
        bar
        for name, n in lengths.items()
        for bar in make_daily_bars(name, random_walk(n, n))
    )
    write_part(tmp_path, schemas.CORE_PRICES, rows)
    loadings = learned.return_factors(spark, str(tmp_path)).toPandas()
    assert_leading_singular_vectors(loadings, return_matrix(str(tmp_path)))


def test_rank_one_matrix_has_one_factor(spark):
    rows = [bar for name in "ABCD" for bar in make_daily_bars(name, random_walk(0))]
    loadings = return_factors(frame(spark, schemas.CORE_PRICES, rows)).toPandas()
    assert set(loadings.factor_no) == {1} and np.allclose(loadings.loading.abs(), 0.5)


@parametrize_samples
def test_clusters_are_compact_converged_and_ordered_by_volatility(spark, folder):
    clusters = learned.instrument_risk_clusters(spark, folder)
    assert_matches_sql(
        clusters.drop("cluster_no"),
        folder,
        f"""
        WITH {RETURNS} SELECT instrument_id, stddev(log_return) AS volatility,
               avg(ln(1 + greatest(volume, 0))) AS liquidity
        FROM returns GROUP BY ALL HAVING count(*) >= 30""",
    )
    points = clusters.toPandas().set_index("cluster_no")[["volatility", "liquidity"]]
    points = (points - points.mean()) / points.std()
    centroids = points.groupby("cluster_no").mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.volatility.is_monotonic_increasing
    )
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) + 1 == points.index).mean() >= 0.95
    inertia = squared_distances[np.arange(len(points)), points.index - 1].sum()
    assert inertia <= 0.4 * (points**2).to_numpy().sum()


@pytest.mark.parametrize(
    "query, verdict, rows",
    [
        (learned.instrument_risk_clusters, "cluster_no BETWEEN 1 AND 5", "returns"),
        (learned.asset_class_classifier, "confidence BETWEEN 0 AND 1", "priced"),
    ],
)
def test_every_edge_case_instrument_with_enough_history_gets_a_prediction(
    spark, awkward_dir, query, verdict, rows
):
    predicted_ids = query(spark, awkward_dir).where(verdict).select("instrument_id")
    eligible_sql = f"WITH {RETURNS} SELECT instrument_id FROM {rows} GROUP BY 1 HAVING count(*) >= 30"
    assert_matches_sql(predicted_ids, awkward_dir, eligible_sql)


def test_identical_instruments_form_one_cluster(spark):
    rows = [bar for name in "ABC" for bar in make_daily_bars(name, random_walk(0))]
    clusters = risk_clusters(frame(spark, schemas.CORE_PRICES, rows))
    assert collect_sorted_tuples(clusters, "cluster_no") == [(1,)] * 3


@parametrize_samples
def test_asset_classifier_beats_majority_class_baseline(spark, folder):
    predictions = learned.asset_class_classifier(spark, folder)
    pdf = predictions.toPandas()
    labelled = pdf.dropna(subset="known_class")
    accuracy = (labelled.known_class == labelled.predicted_class).mean()
    assert accuracy >= labelled.known_class.value_counts(normalize=True).max() + 0.1
    assert accuracy_report(predictions).accuracy == pytest.approx(accuracy)
    assert pdf.instrument_id.is_unique and pdf.confidence.between(0, 1).all()


def test_instrument_label_does_not_leak_into_its_own_prediction(spark):
    rows = [bar for n in range(4) for bar in make_daily_bars(f"I{n}", random_walk(n))]
    bars = frame(spark, schemas.CORE_PRICES, rows)
    actions = frame(spark, schemas.CORE_ACTIONS, [])

    def predict(*labels: str) -> list[tuple]:
        entries = (
            {"instrument_id": f"I{n}", "asset_class": c} for n, c in enumerate(labels)
        )
        result = classify_assets(bars, actions, frame(spark, schemas.REGISTRY, entries))
        return [row[2:] for row in collect_sorted_tuples(result)]

    assert predict("x") == [(None, None), *[("x", 1.0)] * 3]
    assert predict("x", "x", "y", "y")[0] == pytest.approx(
        predict("z", "x", "y", "y")[0]
    )


@parametrize_datasets
def test_restatement_examples_and_labels_match_sql(spark, folder):
    scored = learned.restatement_risk_model(spark, folder)
    assert scored.where("risk IS NULL OR risk NOT BETWEEN 0 AND 1").isEmpty()
    assert_matches_sql(
        scored.drop("risk"),
        folder,
        f"""
        WITH {RAW_BARS}, loads AS (
            SELECT source, instrument_id, trade_date, ingest_seq, started_at, max(close) AS close
            FROM dated_bars JOIN ingest_runs USING (ingest_seq) GROUP BY ALL)
        SELECT source, instrument_id, trade_date, count(DISTINCT [close]) > 1 AS restated
        FROM loads GROUP BY ALL HAVING arg_min(started_at, ingest_seq) >= '2024-03-01'""",
    )


def test_restatement_risk_is_predictive_without_lookahead_bias(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    cutoff = datetime(2024, 3, 1)
    scored = restatement_risk(inputs.raw_bars(), inputs.runs(), cutoff)
    pdf = scored.toPandas()
    margins = (
        pdf.risk[pdf.restated].to_numpy()[:, None] - pdf.risk[~pdf.restated].to_numpy()
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc > 0.75 and area_under_roc(scored) == pytest.approx(auc)

    earlier_runs = inputs.runs().where("started_at < TIMESTAMP_NTZ '2024-03-10'")
    earlier_scores = restatement_risk(inputs.raw_bars(), earlier_runs, cutoff).drop(
        "restated"
    )
    assert (
        not earlier_scores.isEmpty()
        and earlier_scores.exceptAll(scored.drop("restated")).isEmpty()
    )


@parametrize_datasets
def test_close_estimates_are_within_daily_range_and_beat_midpoint_baseline(
    spark, folder
):
    estimates = learned.missing_close_estimates(spark, folder)
    assert_matches_sql(
        estimates.drop("estimated_close"),
        folder,
        """
        SELECT instrument_id, trade_date, close,
               if(close > 0 AND isfinite(close), 'held_out', 'missing') AS row_role
        FROM core_fact_prices_eod WHERE low > 0 AND isfinite(high) AND open BETWEEN low AND high
         AND (row_role = 'missing' OR trade_date >= '2023-10-01')""",
    )
    bars = Inputs(spark, folder).prices().drop("close")
    pdf = estimates.join(bars, list(schemas.BAR_KEY)).toPandas()
    assert pdf.estimated_close.between(pdf.low, pdf.high).all()
    held_out = pdf[pdf.row_role == "held_out"]
    if len(held_out) >= 2000:
        model_error, midpoint_error = (
            np.log(estimate / held_out.close).abs().median()
            for estimate in (
                held_out.estimated_close,
                (held_out.high + held_out.low) / 2,
            )
        )
        assert model_error < midpoint_error


def test_bar_close_does_not_leak_into_its_own_estimate(spark, sample_dir):
    bars = Inputs(spark, sample_dir).prices()
    target = bars.where(
        "trade_date = '2023-12-01' AND low < close AND close < high"
    ).first()
    is_target = (F.col("instrument_id") == target[0]) & (
        F.col("trade_date") == target[1]
    )
    perturbed = bars.withColumn(
        "close", F.when(is_target, target.high).otherwise(F.col("close"))
    )
    original_estimate, perturbed_estimate = (
        estimate_closes(df, date(2023, 10, 1)).where(is_target).first().estimated_close
        for df in (bars, perturbed)
    )
    assert original_estimate == pytest.approx(perturbed_estimate, rel=1e-12)


def test_review_queue_includes_injected_anomalies_but_not_recorded_split(spark):
    histories = {
        f"I{n}": make_daily_bars(f"I{n}", random_walk(n, 120)) for n in range(8)
    }
    histories["I0"][-1] |= {
        name: histories["I0"][-1][name] * 100 for name in schemas.OHLC
    }
    histories["I1"][50]["volume"] *= 1000
    histories["I2"][50]["high"] *= 1.5
    histories["I3"][50]["close"] = None
    for bar in histories["I4"][50:]:
        bar |= {name: bar[name] / 4 for name in schemas.OHLC}
    split = {"instrument_id": "I4", "action_date": histories["I4"][50]["trade_date"]}
    scores = anomaly_scores(
        frame(spark, schemas.CORE_PRICES, sum(histories.values(), [])),
        frame(spark, schemas.CORE_ACTIONS, [split | {"split_coeff": 4.0}]),
    )
    queue = collect_sorted_tuples(
        scores.dropna(), "review_rank", "instrument_id", "main_reason"
    )
    assert [rank for rank, *_ in queue] == [1, 2, 3, 4] and queue[0][1] == "I0"
    assert dict(row[1:] for row in queue[1:]) == {
        "I1": "volume",
        "I2": "range",
        "I3": "null_close",
    }


def test_return_after_split_on_null_close_date_is_not_flagged(spark):
    closes = random_walk(0, 120) / np.where(np.arange(120) < 50, 1, 4)
    bars = [*make_daily_bars("A", closes), *make_daily_bars("B", random_walk(1, 120))]
    bars[50]["close"] = None
    split = {
        "instrument_id": "A",
        "action_date": bars[50]["trade_date"],
        "split_coeff": 4.0,
    }
    scores = anomaly_scores(
        frame(spark, schemas.CORE_PRICES, bars),
        frame(spark, schemas.CORE_ACTIONS, [split]),
    )
    assert collect_sorted_tuples(scores.dropna(), "main_reason") == [("null_close",)]


def test_every_edge_case_bar_gets_a_finite_anomaly_score(spark, awkward_dir):
    scores = learned.bar_anomaly_scores(spark, awkward_dir).toPandas()
    assert len(scores) == Inputs(spark, awkward_dir).prices().count()
    assert np.isfinite(scores.anomaly_score).all()


def test_classifier_returns_one_row_per_instrument_with_high_cardinality_labels(spark):
    names = [f"I{n}" for n in range(1001)]
    rows = [
        bar
        for n, name in enumerate(names)
        for bar in make_daily_bars(name, random_walk(n, 30))
    ]
    registry = frame(
        spark, schemas.REGISTRY, ({"instrument_id": n, "asset_class": n} for n in names)
    )
    bars = frame(spark, schemas.CORE_PRICES, rows)
    actions = frame(spark, schemas.CORE_ACTIONS, [])
    predictions = collect_sorted_tuples(classify_assets(bars, actions, registry))
    assert len(predictions) == 1001
    assert all(
        label != predicted and 0 < confidence <= 1
        for _, label, predicted, confidence in predictions
    )


def test_noisy_or_small_calibration_sample_reduces_lower_bounds():
    sample_shares = np.array([[0.9, 0.9, 0.9, 0.9], [0.6, 1, 1, 1], [1, 1, 1, 1]])
    assert _share_lower_bounds(sample_shares, population=10**12) == pytest.approx(
        [0.9, 0.6, 1]
    )
    assert _share_lower_bounds(sample_shares, population=4) == pytest.approx(
        [0.9, 0.9, 1]
    )
    assert not _share_lower_bounds(sample_shares[:, :1], population=10).any()


def test_duplicate_filer_rows_do_not_change_lsh_band_width(spark, monkeypatch):
    def fake_similar_sets(grams, band_width, **_):
        return spark.range(1).select("id", "id", F.lit(band_width))

    monkeypatch.setattr(listings, "similar_sets", fake_similar_sets)
    filers = spark.range(100_000).select(
        F.concat(F.lit("name"), F.col("id") % 10).alias("title")
    )
    assert listings.similar_issuer_names(filers).first().similarity == 3
