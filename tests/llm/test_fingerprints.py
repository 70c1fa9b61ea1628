"""Tests for Merkle tree fingerprints: comparing root hashes and locating edits by subtree."""

import hashlib
import re

from pyspark.sql import functions as F

from barsmith.llm.fingerprints import (
    fingerprint_documents,
    first_changed_paragraph,
    dice_similarity,
    locate_edits,
    merkle_tree,
)
from tests.llm.corpus import make_documents, get_physical_plan, prose
from tests.support import collect_sorted_tuples

PARAGRAPHS = [prose(seed, 20) for seed in range(40)]
TEXT = "\n".join(PARAGRAPHS)


def hash_node(level: str, *children: str) -> str:
    return hashlib.sha256(":".join([level, *children]).encode()).hexdigest()


def test_every_node_is_the_digest_of_its_children(spark):
    text = f"{TEXT}\n\nOne. Two! 三。end"
    tree = fingerprint_documents(make_documents(spark, [(1, text)])).first().tree
    paragraphs = [
        paragraph for section in tree.sections for paragraph in section.paragraphs
    ]
    assert len(paragraphs) == 42 and len(tree.sections) > 3
    assert paragraphs[-1].sentences == [
        hash_node("sentence", s) for s in ("One. ", "Two! ", "三。", "end")
    ]
    assert all(p.digest == hash_node("paragraph", *p.sentences) for p in paragraphs)
    assert all(
        s.digest == hash_node("section", *(p.digest for p in s.paragraphs))
        for s in tree.sections
    )
    assert tree.root == hash_node(
        "document", *(section.digest for section in tree.sections)
    )
    assert tree.sections[-1]["first"] == 41


def test_root_hashes_match_only_for_identical_texts(spark):
    long_text = "a line.\n" * 50_000
    texts = [
        None,
        "",
        "\n",
        " ",
        "a\nb",
        "a\n\nb",
        "b\na",
        "a b",
        "a b",
        "a. b",
        long_text,
        long_text + "x",
    ]
    trees_df = fingerprint_documents(
        make_documents(spark, [(None, text) for text in texts])
    )
    roots = [row.root for row in trees_df.select("tree.root").collect()]
    assert (
        roots[0] == roots[1]
        and roots[7] == roots[8]
        and len(set(roots)) == len(texts) - 2
    )
    assert fingerprint_documents(make_documents(spark, [])).collect() == []


def test_dice_similarity_and_first_changed_paragraph(spark):
    edited_text = "\n".join([*PARAGRAPHS[:17], "new", *PARAGRAPHS[18:]])
    pairs = [
        (None, ""),
        ("a. b. c", "a. b. d"),
        ("a", "b"),
        ("a\nb", "a\nb\nc"),
        (TEXT, edited_text),
    ]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        merkle_tree(F.col("a")).alias("a"), merkle_tree(F.col("b")).alias("b")
    )
    *short_results, long_result = df.select(
        dice_similarity(df.a, df.b), first_changed_paragraph(df.a, df.b)
    ).collect()
    assert short_results == [(1.0, None), (2 / 3, 0), (0.0, 0), (0.8, 2)]
    assert 0.9 < long_result[0] < 1 and long_result[1] == 17


def test_locate_edits_ignores_shifted_paragraphs(spark):
    edited = ["inserted", *PARAGRAPHS[:30], "replaced", *PARAGRAPHS[31:]]
    old_df = fingerprint_documents(
        make_documents(spark, [(1, TEXT), (2, TEXT), (3, "gone"), (4, None)])
    )
    new_df = fingerprint_documents(
        make_documents(spark, [(1, "\n".join(edited)), (2, TEXT), (4, "")])
    )
    edits_df = locate_edits(old_df, new_df)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(edits_df))
    assert collect_sorted_tuples(edits_df) == [
        (1, "added", 0),
        (1, "added", 31),
        (1, "removed", 30),
        (3, "removed", 0),
    ]
