"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from barsmith.llm import near_dedup
from barsmith.llm.minhash import ShingleSimilarity
from barsmith.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from barsmith.sources.scratch import materialize
from tests.llm.corpus import make_documents, get_physical_plan, prose
from tests.support import assert_same_rows, collect_sorted_tuples


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force(rows: list[tuple], size: int) -> list[tuple]:
    sets, labels = [shingles(text, size) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    expected = []
    for (doc_id, _), doc_shingles, label in zip(rows, sets, labels):
        ids = [
            row[0]
            for row, other in zip(rows, labels)
            if other == label and row[0] is not None
        ]
        expected.append(
            (
                doc_id,
                len(doc_shingles),
                min(ids, default=None),
                doc_id == min(ids, default=None),
            )
        )
    return expected


def apply_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_text(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_groups_match_brute_force_when_candidates_span_many_blocks(spark):
    base, long_text = prose(0, 100), prose(1, 30_000)
    texts = [
        *(apply_edits(base, 1, seed) for seed in range(90)),
        *(apply_edits(base, 4 + seed % 4, seed) for seed in range(100, 150)),
        *(make_numbered_text(1000 + 8 * step, 1100 + 8 * step) for step in range(12)),
        *(prose(seed, 30) for seed in range(2, 30)),
        *[
            make_numbered_text(0, 9),
            make_numbered_text(0, 11),
            make_numbered_text(200, 280),
            make_numbered_text(200, 301),
        ],
        *[
            long_text,
            apply_edits(long_text, 50, 0),
            base,
            base.upper().replace(" ", "\t\n"),
            "É a",
            "é a",
        ],
        *[None, None, "", " \n", "word", "WORD", "a\u00a0b", "a b"],
    ]
    ids = random.Random(0).sample(range(-50, 1000), len(texts))
    rows = [
        *zip(ids, texts),
        (None, base),
        (None, "no id"),
        (2000, "x y"),
        (2000, "x y"),
        (2000, base),
    ]
    result = near_duplicate_groups(
        make_documents(spark, rows), ShingleSimilarity(shingle_words=2), block_texts=16
    )
    assert_same_rows(result.collect(), brute_force(rows, 2))


def test_shared_passage_has_bounded_tile_fanout_and_loses_no_matches(
    spark, monkeypatch
):
    assignment_counts = []
    original_verify = near_dedup._verify

    def verify_spy(tiled_df, *args):
        assignment_counts.append(tiled_df.select(F.explode("tiles")).count())
        return original_verify(tiled_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    # Each text has 80 bigrams, 69 of them shared by all. Some also have an extended copy with
    # 100 bigrams (exactly at the similarity threshold) or 101 (just below it).
    suffixes = [(i, 11) for i in range(1, 601)] + [
        (i, 31 + i % 2) for i in range(1, 21)
    ]
    texts = [
        f"{make_numbered_text(0, 70)} {make_numbered_text(100 * i, 100 * i + size)}"
        for i, size in suffixes
    ]
    rows = list(enumerate(texts))
    result = near_duplicate_groups(
        make_documents(spark, rows), ShingleSimilarity(shingle_words=2), block_texts=8
    )
    assert_same_rows(result.collect(), brute_force(rows, 2))
    assert sum(assignment_counts) < 3 * len(rows)


def test_keeps_one_complete_row_per_group(spark):
    base = prose(0, 200)
    rows = [
        (3, base),
        (1, apply_edits(base, 1, 0)),
        (2, apply_edits(base, 9, 1)),
        (4, "a b"),
        (4, "a b"),
    ]
    docs = make_documents(spark, [*rows, (5, None), (6, None)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "row") == [
        (doc_id, "my row") for doc_id in (1, 2, 4, 5, 6)
    ]


def test_does_not_broadcast_texts_or_bucket_entries(spark, monkeypatch):
    plans = []

    def materialize_spy(df, purpose):
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(near_dedup, "materialize", materialize_spy)
    base = prose(0, 200)
    deduped_df = drop_near_duplicates(
        make_documents(spark, [(1, base), (2, apply_edits(base, 1, 0))])
    )
    assert collect_sorted_tuples(materialize_spy(deduped_df, "kept"), "doc_id") == [
        (1,)
    ]
    assert not any("Broadcast" in plan for plan in plans)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_counts_distinct_five_word_shingles():
    texts = ["", "a", "a b c d", "a b c d e f", "a " * 50, prose(0)]
    sizes = ShingleSimilarity().sign(pa.array(texts)).field("n_shingles").to_pylist()
    assert sizes == [len(shingles(text, 5)) for text in texts]


def test_lsh_miss_rate_matches_predicted_probability():
    similarity = ShingleSimilarity(shingle_words=1)
    for shift, jaccard in [(10, 0.8), (30, 0.5)]:
        texts = [
            make_numbered_text(start + s, start + s + 90)
            for start in range(0, 400_000, 200)
            for s in (0, shift)
        ]
        keys = np.array(similarity.sign(pa.array(texts)).field("half_keys").to_pylist())
        miss_rate = ((keys[::2] == keys[1::2]).sum(axis=1) < 2).mean()
        tolerance = 0.001 if shift == 10 else 0.04
        assert abs(miss_rate - similarity.miss_probability(jaccard)) < tolerance
