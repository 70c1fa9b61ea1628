"""Tests for sort-based exact deduplication."""

import hashlib
from collections import defaultdict

import pytest

from barsmith.llm.exact_dedup import (
    _sample_range_bounds,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.llm.corpus import make_documents, prose
from tests.support import assert_same_rows, collect_sorted_tuples

LONG = "Long " * 200_000
ROWS = [
    *((i, "One hot text" if i % 2 else "one HOT text") for i in range(300)),
    *((300 + i, f"they all begin alike {prose(i % 200, 5)}") for i in range(400)),
    *[
        (701, None),
        (702, ""),
        (703, " "),
        (704, "É"),
        (705, "é"),
        (706, "Éa"),
        (707, "ÉA"),
    ],
    *[
        (708, LONG),
        (709, LONG.lower()),
        (710, LONG + "x"),
        (711, "twice"),
        (711, "twice"),
    ],
    *[(None, "one hot text"), (None, "no id")],
]


@pytest.mark.parametrize(
    ("keep", "choose", "ranges"), [("smallest", min, 1), ("largest", max, 20)]
)
def test_duplicate_groups_match_brute_force(spark, keep, choose, ranges):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = []
    for content, ids in groups.items():
        canonical_id = choose(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(content).hexdigest()
        expected += [
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        ]
    assert_same_rows(
        exact_duplicate_groups(make_documents(spark, ROWS), keep, ranges).collect(),
        expected,
    )


def test_range_bounds_split_hot_keys_and_common_prefixes(spark):
    bounds = _sample_range_bounds(make_documents(spark, ROWS), 20)
    hot_keys = [key for key in bounds if key.startswith(b"one hot".hex().upper())]
    assert len(set(hot_keys)) == 1 and len(hot_keys) >= 6 and len(set(bounds)) >= 9


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        (2, "a"),
        (1, "A"),
        (1, "a"),
        (None, "a"),
        (4, ""),
        (3, None),
        (None, "b"),
        (None, "b"),
    ]
    docs = make_documents(spark, [*rows, (1, "another text")])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "row") == [
        (None, "b", "my row"),
        (1, "A", "my row"),
        (1, "another text", "my row"),
        (3, None, "my row"),
    ]


def test_handles_empty_input(spark):
    assert exact_duplicate_groups(make_documents(spark, [])).collect() == []
