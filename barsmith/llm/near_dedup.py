"""Near-duplicate detection with MinHash LSH candidates, verified against full shingle sets.

Documents with identical shingle sets are deduplicated into one node. Each LSH bucket is identified
by its minimum node id (its anchor), and buckets with the same anchor form a neighbourhood
(``hood``). Candidate pairs are never materialized. They are verified within tiles, which are
bounded-size partitions of a neighbourhood:

1. Assign each node to one tile, then repeatedly compare the cluster representatives of an oversized
   neighbourhood until they fit in one tile. This merges a cluster of any size in linear time.
2. Verify each neighbourhood that still has several clusters in full if it fits in one tile.
   Redistribute the nodes of oversized neighbourhoods to one tile each, which merges large clusters.
3. Regroup those nodes into small neighbourhoods with an exact prefix filter on their rarest
   shingles. Compare blocks pairwise, except within the largest cluster. No candidate edge is lost.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import map_texts
from barsmith.llm.columns import row_key, text_or_empty, unwrap, wrap
from barsmith.llm.minhash import SIGNATURE, ShingleSimilarity
from barsmith.llm.prefix_filter import rare_shingle_neighbourhoods
from barsmith.operators.graphs import connected_components
from barsmith.operators.keyed import first_per_key, lookup_table, with_shuffle_hint
from barsmith.sources.scratch import materialize

BLOCK_TEXTS = 128

# Texts longer than this count as multiple texts towards a block's capacity.
_TEXT_BYTES = 32 << 10
_BLOCK_ROOM = 1 << 20


def near_duplicate_groups(
    docs: DataFrame,
    resemblance: ShingleSimilarity = ShingleSimilarity(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Null texts and texts without words match nothing. Rows that share an id are each evaluated on
    their own text, and duplicate rows get the same result. A null id is kept only if its group has
    no non-null id. Other columns are ignored, and empty input gives empty output. ``block_texts``
    controls the tile size and does not affect the result.
    """
    return _assign_representatives(docs, resemblance, block_texts).select(
        "row.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.col("row.doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: ShingleSimilarity = ShingleSimilarity(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return one full row per ``near_duplicate_groups`` group, even if rows are duplicated."""
    representatives = (
        _assign_representatives(docs, resemblance, block_texts)
        .filter("row = keeper")
        .select("row")
    )
    retained_docs = wrap(docs, row=row_key()).join(
        with_shuffle_hint(representatives), "row", "left_semi"
    )
    return unwrap(retained_docs.dropDuplicates(["row"]))


def _assign_representatives(
    docs: DataFrame, resemblance: ShingleSimilarity, block_texts: int
) -> DataFrame:
    """Return ``(row, n_shingles, keeper)``, mapping each row key to its representative's key."""
    texts = docs.select(row_key().alias("row"), text_or_empty().alias("text"))
    signature = map_texts(resemblance.sign, F.col("text"), SIGNATURE).alias("signature")
    signatures = materialize(
        texts.select("row", signature).select("row", "signature.*"), "signatures"
    )

    sort_key = F.struct(F.isnull("row.doc_id").alias("lacks_id"), "row")
    distinct_sets = first_per_key(
        signatures.filter("n_shingles > 0"), ["digest"], [sort_key]
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    candidates = materialize(
        nodes.join(with_shuffle_hint(_bucket_anchors(nodes)), "node")
        .join(with_shuffle_hint(texts), "row")
        .dropDuplicates(["row"])
        .select(
            "node",
            "anchors",
            "half_keys",
            "text",
            _text_weight(block_texts).alias("room"),
        ),
        "candidates",
    )
    labels = _merge_linked_clusters(
        candidates, _cluster_within_blocks(candidates, resemblance), resemblance
    )

    labelled_nodes = nodes.select("node", "digest", "row").join(
        with_shuffle_hint(labels), "node"
    )
    representative_by_label = lookup_table(
        labelled_nodes, ["label"], F.min(sort_key)["row"].alias("leader")
    )
    representative_by_node = labels.join(
        with_shuffle_hint(representative_by_label), "label"
    )
    representative_by_digest = nodes.join(
        with_shuffle_hint(representative_by_node), "node", "left"
    ).select("digest", F.coalesce("leader", "row").alias("keeper"))
    return signatures.join(
        with_shuffle_hint(representative_by_digest), "digest", "left"
    ).select("row", "n_shingles", F.coalesce("keeper", "row").alias("keeper"))


def _bucket_anchors(nodes: DataFrame) -> DataFrame:
    """Return ``(node, anchors)`` for nodes sharing a bucket, with at most one anchor per LSH table.

    Two nodes share a table key only if they share both of its halves, so half keys unique to one
    node are filtered out before pairing.
    """

    def filter_shared_buckets(entries: DataFrame) -> DataFrame:
        node_bounds = F.min("node").alias("anchor"), F.max("node").alias("last")
        buckets = lookup_table(entries, ["key"], *node_bounds).filter("anchor < last")
        return entries.join(with_shuffle_hint(buckets), "key")

    shared_half_keys = filter_shared_buckets(
        nodes.select("node", F.explode("half_keys").alias("key"))
    )
    half_keys_by_node = shared_half_keys.groupBy("node").agg(
        F.sort_array(F.collect_list("key")).alias("halves")
    )
    preceding_half_keys = F.slice("halves", 1, F.col("place"))
    table_keys = (
        half_keys_by_node.select(
            "node", "halves", F.posexplode("halves").alias("place", "second")
        )
        .select("node", "second", F.explode(preceding_half_keys).alias("first"))
        .select("node", F.xxhash64("first", "second").alias("key"))
    )
    return (
        filter_shared_buckets(table_keys)
        .groupBy("node")
        .agg(F.collect_set("anchor").alias("anchors"))
    )


def _cluster_within_blocks(
    candidates: DataFrame, resemblance: ShingleSimilarity
) -> DataFrame:
    """Return ``(node, label)`` after clustering within blocks of each node's first neighbourhood.

    A neighbourhood's representatives are compared again only if the last round at least halved
    their count.
    """
    representatives = candidates.select(
        "node", F.array_min("anchors").alias("hood"), "room"
    )
    labels = None
    while labels is None or not representatives.isEmpty():
        block_counts = lookup_table(
            representatives, ["hood"], _block_count(F.sum("room")).alias("blocks")
        )
        block = F.pmod(F.xxhash64("node"), "blocks")
        assignments = representatives.join(
            with_shuffle_hint(block_counts), "hood"
        ).select(
            "node", F.col("node").alias("label"), "hood", F.array(block).alias("tiles")
        )
        verified = materialize(_verify(assignments, candidates, resemblance), "united")
        label_mapping = verified.select("label", "merged")
        labels = (
            label_mapping.toDF("node", "label")
            if labels is None
            else _relabel(labels, label_mapping)
        )

        is_representative = F.col("label") == F.col("merged")
        should_continue = (F.min("tile") < F.max("tile")) & (
            2 * F.count_if(is_representative) <= F.count("*")
        )
        pending = lookup_table(
            verified, ["hood"], should_continue.alias("goes_on")
        ).filter("goes_on")
        representatives = verified.filter(is_representative).join(
            with_shuffle_hint(pending), "hood", "left_semi"
        )
        representatives = representatives.select(
            F.col("label").alias("node"), "hood", "room"
        )
        representatives = materialize(representatives, "leaders")
    return materialize(labels, "labels")


def _merge_linked_clusters(
    candidates: DataFrame, labels: DataFrame, resemblance: ShingleSimilarity
) -> DataFrame:
    """Return ``labels`` after merging the clusters of all matching nodes that share a bucket."""

    def verify_and_merge(labels: DataFrame, placed: DataFrame) -> DataFrame:
        edges = _verify(placed, candidates, resemblance).select("label", "merged")
        return materialize(_relabel(labels, connected_components(edges)), "labels")

    assignments = materialize(
        _reassign_tiles(
            _filter_mixed_neighbourhoods(_build_neighbourhoods(candidates, labels))
        ),
        "tiles",
    )
    labels = verify_and_merge(labels, assignments)
    skewed_nodes = assignments.filter("is_crowded").select(
        "node", F.xxhash64("hood", "tiles").alias("block")
    )
    if skewed_nodes.isEmpty():
        return labels
    skewed_nodes = skewed_nodes.join(with_shuffle_hint(labels), "node").join(
        with_shuffle_hint(candidates), "node"
    )
    skewed_nodes = materialize(
        skewed_nodes.select("node", "label", "room", "block", "text"), "crowd"
    )
    return verify_and_merge(
        labels,
        _build_block_pair_tiles(
            _filter_mixed_neighbourhoods(
                rare_shingle_neighbourhoods(skewed_nodes, resemblance)
            )
        ),
    )


def _build_neighbourhoods(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Key neighbourhoods by their anchor's cluster label to limit replication of each text."""
    return (
        candidates.join(with_shuffle_hint(labels), "node")
        .select("node", "label", "room", F.explode("anchors").alias("anchor"))
        .join(with_shuffle_hint(labels.toDF("anchor", "hood")), "anchor")
        .drop("anchor")
        .distinct()
    )


def _filter_mixed_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods with multiple labels, along with their block counts.

    ``inner_blocks`` counts the blocks of the largest cluster, ``outer_blocks`` those of the rest.
    """
    members = materialize(members, "neighbourhoods")
    cluster_weights = members.groupBy("hood", "label").agg(F.sum("room").alias("room"))
    mixed_neighbourhoods = lookup_table(
        cluster_weights,
        ["hood"],
        F.max(F.struct("room", "label"))["label"].alias("largest"),
        _block_count(F.max("room")).alias("inner_blocks"),
        _block_count(F.sum("room") - F.max("room")).alias("outer_blocks"),
    ).filter("outer_blocks > 0")
    return members.join(with_shuffle_hint(mixed_neighbourhoods), "hood")


def _reassign_tiles(members: DataFrame) -> DataFrame:
    """Assign each node one tile per small neighbourhood and one in its largest oversized one."""
    tile_count = F.ceil((F.col("inner_blocks") + F.col("outer_blocks")) / 2)
    members = members.withColumn("small_hood", F.when(tile_count == 1, F.col("hood")))
    selected_members = first_per_key(
        members, ["node", "small_hood"], [tile_count.desc(), F.col("hood")]
    )
    tiles = F.array(F.pmod(F.xxhash64("hood", "node"), tile_count)).alias("tiles")
    return selected_members.select(
        "node", "label", "hood", tiles, (tile_count > 1).alias("is_crowded")
    )


def _build_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair of nodes with the same neighbourhood but different labels."""
    inner_blocks = F.col("inner_blocks")
    outer_blocks = F.col("outer_blocks")
    node_hash = F.xxhash64("node")
    is_inner = F.col("label") == F.col("largest")
    block = F.when(is_inner, outer_blocks + F.pmod(node_hash, inner_blocks)).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    partner_limit = F.when(is_inner, outer_blocks).otherwise(
        outer_blocks + inner_blocks
    )
    tiles = F.transform(
        F.array_remove(F.sequence(F.lit(0), partner_limit - 1), block),
        lambda partner: F.shiftleft(F.least(block, partner), 32)
        + F.greatest(block, partner),
    )
    return members.select("node", "label", "hood", tiles.alias("tiles"))


def _text_weight(block_texts: int) -> Column:
    """Return the block capacity a text uses (``room``), capped at a quarter of a block."""
    slots = F.ceil(F.octet_length("text") / _TEXT_BYTES)
    return F.least(slots * (_BLOCK_ROOM // block_texts), F.lit(_BLOCK_ROOM // 4))


def _block_count(weight: Column) -> Column:
    return F.ceil(weight / _BLOCK_ROOM)


def _verify(
    placed: DataFrame, candidates: DataFrame, resemblance: ShingleSimilarity
) -> DataFrame:
    """Verify candidates per tile, mapping each label to its ``merged`` label (possibly itself)."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        merged = resemblance.merge_labels(
            tile["text"].combine_chunks(), tile["half_keys"].combine_chunks(), labels
        )
        result = tile.select(["hood", "tile", "label", "room"]).append_column(
            "merged", [merged]
        )
        return result.take(np.unique(labels, return_index=True)[1])

    tiled = placed.join(with_shuffle_hint(candidates), "node").select(
        "hood", F.explode("tiles").alias("tile"), "label", "room", "half_keys", "text"
    )
    schema = tiled.select(
        "hood", "tile", "label", "room", F.col("label").alias("merged")
    ).schema
    return tiled.groupBy("hood", "tile").applyInArrow(verify_tile, schema)


def _relabel(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Apply the old-to-new ``label_mapping`` to ``(node, label)`` rows."""
    joined = labels.join(
        with_shuffle_hint(label_mapping.toDF("label", "new_label")), "label", "left"
    )
    return joined.select("node", F.coalesce("new_label", "label").alias("label"))
