"""Prefix filtering to prune near-duplicate candidates without false negatives.

Each shingle set is sorted by ascending document frequency among the candidates. The overlap of two
sets is bounded by the length of either suffix starting at their first common shingle, so matching
sets must share a prefix shingle (Xiao et al., 2008). Boilerplate common to all candidates sorts
last, so it does not pair texts that otherwise differ.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.minhash import ShingleSimilarity
from barsmith.operators.keyed import lookup_table, with_shuffle_hint
from barsmith.sources.scratch import materialize

_PREFIXES = "node long, label long, room long, shingle long, needs long, allows long"


def rare_shingle_neighbourhoods(
    candidates: DataFrame, resemblance: ShingleSimilarity
) -> DataFrame:
    """Return ``(node, label, room, hood)``; matching nodes with different labels share a ``hood``.

    ``candidates`` must be materialized, with one ``(node, label, room, block, text)`` row per node.
    Each block must fit in one task. The more its texts overlap, the less data is shuffled.
    """
    prefixes = materialize(_prefixes(candidates, resemblance), "prefixes")
    bounds = F.min("needs").alias("least"), F.max("allows").alias("most")
    feasible = materialize(
        prefixes.join(
            with_shuffle_hint(lookup_table(prefixes, ["shingle"], *bounds)), "shingle"
        )
        .filter("allows >= least AND needs <= most")
        .select("node", "label", "room", "shingle"),
        "prefixes",
    )
    is_mixed = (F.min("label") < F.max("label")).alias("is_mixed")
    buckets = lookup_table(feasible, ["shingle"], F.min("node").alias("hood"), is_mixed)
    members = feasible.join(with_shuffle_hint(buckets.filter("is_mixed")), "shingle")
    return members.select("node", "label", "room", "hood").distinct()


def _prefixes(candidates: DataFrame, resemblance: ShingleSimilarity) -> DataFrame:
    """Return each text's prefix: the shingles that could be the first it shares with a match.

    At that shingle, each text's ``allows`` is at least the other's ``needs`` (positional filter).
    """
    threshold_pct = resemblance.percent

    def extract_prefixes(block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        shingles, sizes = resemblance.sets(block["text"].combine_chunks())
        shingles = shingles.view(np.int64)
        doc_indices = np.repeat(np.arange(len(sizes)), sizes)
        positions = pc.index_in(
            shingles, shared_shingles["shingle"].combine_chunks()
        ).fill_null(len(shared_shingles))
        doc_freqs = np.append(shared_shingles["holders"].to_numpy(), 1)[
            positions.to_numpy()
        ]
        order = np.lexsort((shingles, doc_freqs, doc_indices))
        suffix_sizes = np.cumsum(sizes)[doc_indices] - np.arange(len(doc_indices))
        scaled_min_overlap = threshold_pct * sizes[doc_indices]
        in_prefix = (doc_freqs[order] > 1) & (100 * suffix_sizes >= scaled_min_overlap)
        return (
            block.select(["node", "label", "room"])
            .take(doc_indices[in_prefix])
            .append_column("shingle", [shingles[order][in_prefix]])
            .append_column("needs", [scaled_min_overlap[in_prefix]])
            .append_column(
                "allows",
                [
                    ((100 + threshold_pct) * suffix_sizes - scaled_min_overlap)[
                        in_prefix
                    ]
                ],
            )
        )

    shared_shingles = _shared_shingles(candidates, resemblance)
    return (
        candidates.groupBy("block")
        .cogroup(shared_shingles.groupBy("block"))
        .applyInArrow(extract_prefixes, _PREFIXES)
    )


def _shared_shingles(
    candidates: DataFrame, resemblance: ShingleSimilarity
) -> DataFrame:
    """Return ``(shingle, block, holders)`` for each block's shingles that occur in multiple texts.

    ``holders`` is the shingle's document frequency across all candidates.
    """

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, _ = resemblance.sets(block["text"].combine_chunks())
        distinct_shingles, doc_freqs = np.unique(
            shingles.view(np.int64), return_counts=True
        )
        block_ids = pa.repeat(block["block"][0], len(distinct_shingles))
        return pa.table(
            {"block": block_ids, "shingle": distinct_shingles, "holders": doc_freqs}
        )

    block_freqs = candidates.groupBy("block").applyInArrow(
        count_shingles, "block long, shingle long, holders long"
    )
    block_freqs = materialize(block_freqs, "shingles")
    global_freqs = lookup_table(
        block_freqs, ["shingle"], F.sum("holders").alias("holders")
    )
    return block_freqs.drop("holders").join(
        with_shuffle_hint(global_freqs.filter("holders > 1")), "shingle"
    )
