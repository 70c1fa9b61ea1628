"""Document fingerprints: a Merkle tree over sections and paragraphs, in built-in functions only.

A paragraph is a line of the text, and its leaves are its sentences. A section ends at a blank line
or where a paragraph's own digest says so, hence an insertion does not shift the sections after it.
Every node is the SHA-256 of its children: equal roots mean equal texts, and an edit changes only
the branch above it. All expressions take time in proportion to the length of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.arrays import bind, index_of
from barsmith.llm.columns import text_or_empty

_SENTENCE_BOUNDARY = r"(?<=[.!?] |[。！？])"

# Digests below this, a quarter of all, close a section.
_SECTION_END = "4"


def merkle_tree(text: Column) -> Column:
    """``struct<root, sections>``. A null or empty text is one section with one empty paragraph.

    A section has its ``digest``, the number of its ``first`` paragraph, from 0, and its
    ``paragraphs``. A paragraph has its ``digest``, those of its ``sentences``, and ``is_blank``.
    """

    def root(sections: Column) -> Column:
        digest = _parent_digest("document", sections["digest"])
        return F.struct(digest.alias("root"), sections.alias("sections"))

    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), _hash_paragraph
    )
    return bind(bind(paragraphs, _build_sections), root)


def _parent_digest(level: str, digests: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(level), digests), 256)


def _hash_paragraph(line: Column) -> Column:
    leaves = F.transform(
        F.split(line, _SENTENCE_BOUNDARY),
        lambda words: _parent_digest("sentence", words),
    )
    return bind(
        leaves,
        lambda sentences: F.struct(
            _parent_digest("paragraph", sentences).alias("digest"),
            sentences.alias("sentences"),
            (~line.rlike(r"\S")).alias("is_blank"),
        ),
    )


def _build_sections(paragraphs: Column) -> Column:
    def closes(count: Column) -> Column:
        last = paragraphs[count - 1]
        return (
            (count == F.size(paragraphs))
            | last["is_blank"]
            | (last["digest"] < _SECTION_END)
        )

    def section(first: Column, end: Column) -> Column:
        members = F.slice(paragraphs, first + 1, end - first)
        digest = _parent_digest("section", members["digest"])
        return F.struct(
            digest.alias("digest"), first.alias("first"), members.alias("paragraphs")
        )

    def cut(ends: Column) -> Column:
        return F.zip_with(
            F.slice(F.array_prepend(ends, 0), 1, F.size(ends)), ends, section
        )

    return bind(F.filter(F.sequence(F.lit(1), F.size(paragraphs)), closes), cut)


def dice_similarity(tree: Column, other: Column) -> Column:
    """The share of their distinct leaves that two trees have in common (Dice), from 0 to 1."""

    def leaves(of: Column) -> Column:
        return F.array_distinct(
            F.flatten(F.flatten(of["sections"]["paragraphs"])["sentences"])
        )

    def dice(sets: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(sets[0], sets[1]))
            / (F.size(sets[0]) + F.size(sets[1]))
        )

    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        bind(F.array(leaves(tree), leaves(other)), dice)
    )


def first_changed_paragraph(tree: Column, other: Column) -> Column:
    """The number of the first paragraph at which two trees part; null if they are equal."""

    def first_unequal(nodes: Column, other_nodes: Column) -> Column:
        equal = F.zip_with(
            nodes["digest"], other_nodes["digest"], lambda a, b: a.eqNullSafe(b)
        )
        return index_of(equal, False)

    def descend(place: Column) -> Column:
        ours = F.get(tree["sections"], place)
        theirs = F.get(other["sections"], place)
        within = F.coalesce(
            first_unequal(ours["paragraphs"], theirs["paragraphs"]), F.lit(0)
        )
        return F.coalesce(ours["first"], theirs["first"]) + within

    return bind(first_unequal(tree["sections"], other["sections"]), descend)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, tree)`` for every row, even repeated or with no id. Other columns are ignored."""
    return docs.select("doc_id", merkle_tree(text_or_empty()).alias("tree"))


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(doc_id, change, paragraph)`` between two stored results of ``fingerprint_documents``.

    ``change`` is ``removed`` for a paragraph that only the old version has, and ``added`` for one
    that only the new version has; ``paragraph`` is its number there. Only branches that differ are
    opened. A paragraph that merely moved is no change. A document that one side lacks, or that has
    no id, is removed or added whole, and repeated rows repeat their changes.
    """

    def unmatched(ours: DataFrame, theirs: DataFrame) -> DataFrame:
        return ours.join(
            theirs.select("doc_id", "digest"), ["doc_id", "digest"], "left_anti"
        )

    def roots(trees: DataFrame) -> DataFrame:
        return trees.select(
            "doc_id", F.col("tree.root").alias("digest"), "tree.sections"
        )

    def sections(nodes: DataFrame) -> DataFrame:
        return nodes.select("doc_id", F.inline("sections"))

    def paragraphs(nodes: DataFrame) -> DataFrame:
        digests = F.posexplode("paragraphs.digest").alias("place", "digest")
        return nodes.select("doc_id", "first", digests)

    for open_level in (roots, sections, paragraphs):
        old, new = open_level(old), open_level(new)
        old, new = unmatched(old, new), unmatched(new, old)
    number = (F.col("first") + F.col("place")).alias("paragraph")
    return old.select("doc_id", F.lit("removed").alias("change"), number).union(
        new.select("doc_id", F.lit("added"), number)
    )
