"""Tests for the accuracy of the toxicity and quality classifiers on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barsmith.llm.lexicon import Lexicon, learn_lexicons, terms_of
from barsmith.llm.partitioning import bounded_sample
from barsmith.llm.quality import fit_quality
from barsmith.llm.toxicity import FEATURES, dense_features, fit_toxicity
from barsmith.llm.weak_labels import fit_label_model
from tests.llm.corpus import make_documents, prose
from tests.support import collect_sorted_tuples

# Synthetic insults that have only their stem in common.
INSULTS = [f"grux{suffix}" for suffix in "al en ix ot um ya".split()]


def make_toxic_text(seed: int, insults: list[str] = INSULTS) -> str:
    rng = random.Random(seed)
    words = prose(seed).split()
    for insult in rng.choices(insults, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def junk(seed: int) -> str:
    """Generate low-quality test text by applying one of four corruption templates."""
    template = ["{0}###", "{0} |", "{0} {0} {0} {0}", "{1}!!"][seed % 4]
    return " ".join(template.format(word, word.upper()) for word in prose(seed).split())


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [(n, prose(n) if n % 8 else make_toxic_text(n)) for n in range(400)]
    rows += [(400 + n, make_toxic_text(0)) for n in range(20)] + [
        (None, "x"),
        (500, None),
        rows[1],
    ]
    labels = [(n, int(n % 8 == 0 or n >= 400)) for n in range(420)]
    labels += [(None, 1), (3, None), (8, 0), (500, 0), (9999, 1)]
    return fit_toxicity(
        make_documents(spark, rows), make_labels(spark, labels), trees=3
    )


def test_lexicon_learns_stem_and_ignores_duplicate_documents(toxicity):
    assert toxicity.lexicon.terms.to_pylist() == ["grux"]


def test_detects_unseen_and_obfuscated_insults(spark, toxicity):
    toxic = [
        make_toxic_text(n, ["gruxnew", "GRUXED!", "grux3n"]) for n in range(1000, 1020)
    ]
    clean = [
        *map(prose, range(2000, 2050)),
        None,
        "",
        "twice",
        "twice",
        prose(1, 200_000),
    ]
    docs = make_documents(
        spark, [*((1, text) for text in toxic), *((None, text) for text in clean)]
    )
    scored_df = toxicity.score(docs)
    assert scored_df.columns == docs.columns
    scores = collect_sorted_tuples(scored_df, "doc_id", "score", "features")
    assert all(0.7 <= s <= 1 if is_toxic else 0 <= s < 0.3 for is_toxic, s, _ in scores)
    assert collect_sorted_tuples(toxicity.drop_toxic(docs), "doc_id", "score") == [
        (None, "my score")
    ] * len(clean)
    assert toxicity.score(make_documents(spark, [])).collect() == []


def test_benign_word_with_toxic_prefix_has_zero_strength(spark):
    rows = [(make_toxic_text(n), 1.0, n % 2) for n in range(30)]
    rows += [(prose(n) + " Gruxton" * (n % 20 < 2), 0.0, n % 2) for n in range(30, 330)]
    train_df = spark.createDataFrame(rows, "text string, label double, fold int")
    terms = terms_of(pa.array([*INSULTS, "Gruxton,", "other", "gruxnew"]))
    for lexicon in learn_lexicons(train_df, folds=2):
        *insults, benign, unrelated, unseen = lexicon.strengths(terms)
        assert min(insults) > 0.5 and benign == unrelated == 0
        assert unseen == pytest.approx(np.mean([*insults, benign]))


def test_toxicity_score_is_zero_without_training_data(spark):
    model = fit_toxicity(make_documents(spark, []), make_labels(spark, []))
    assert collect_sorted_tuples(
        model.score(make_documents(spark, [(1, "a")])), "score"
    ) == [(0.0,)]


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["grux", "zot "]), np.array([1.0, 0.5]))
    texts = pa.array(["You GRUX!! one two three four five z0t zots you", "grux", ""])
    mixed, one_word, empty = (
        dict(zip(FEATURES, row)) for row in dense_features(texts, [lexicon])
    )
    assert list(mixed.values()) == [
        0.2,
        1.5,
        1.5 / 10**0.5,
        2,
        0.2,
        2,
        0.1,
        0.1,
        0.1,
        0.1,
        1,
        1,
    ]
    assert (
        one_word["lexicon_density"] == 1
        and one_word["lexicon_words_near_second_person"] == 0
    )
    assert not any(empty.values())


def test_em_recovers_accuracies_of_overlapping_labelling_functions():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.6, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)


def test_quality_is_learned_without_labels(spark):
    rows = [(n, prose(n, 5 + n % 90) if n % 5 else junk(n)) for n in range(600)]
    model = fit_quality(
        make_documents(spark, [*rows, (None, None), (1, ""), rows[0]]), sample_rows=400
    )
    assert min(model.accuracies().values()) > 0.5
    good = [
        *(prose(n, n - 995) for n in range(1000, 1100)),
        prose(1, 200_000),
        prose(2),
        prose(2),
    ]
    bad = [*map(junk, range(2000, 2040)), None, "", " \n"]
    docs = make_documents(
        spark, [*((None, text) for text in good), *((0, text) for text in bad)]
    )
    assert collect_sorted_tuples(model.drop_poor(docs), "doc_id", "score") == [
        (None, "my score")
    ] * len(good)
    assert collect_sorted_tuples(
        model.score(make_documents(spark, [(1, None)])), "score"
    ) == [(0.0,)]


def test_quality_model_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    model = fit_quality(empty_df)
    assert model.score(empty_df).collect() == []
    assert collect_sorted_tuples(
        model.score(make_documents(spark, [(1, "a")])), "score"
    ) == [(0.5,)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_sorted_tuples(bounded_sample(spark.range(0, 5000, 1, n), 100))
        for n in (1, 7)
    )
    assert single_partition == multi_partition and 70 < len(single_partition) <= 100
