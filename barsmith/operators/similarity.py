"""Jaccard similarity self-join using MinHash LSH to avoid an all-pairs comparison.

1. Compute a MinHash signature for each set, and deduplicate identical sets to one representative.
2. Hash the signature bands into buckets, so that similar sets are likely to collide. Sets that
   share no bucket are not compared.
3. Generate candidate pairs within each bucket. Large buckets caused by common tokens are first
   split by their sets' rarest tokens. This prefix filter (Chaudhuri et al., 2006) loses no matches.
4. Verify each candidate pair against the full sets, so all reported values are exact.

A large cluster of similar sets contributes all of its pairs to the result. Such clusters are split
into blocks and each pair of blocks is joined separately, so no single task has to hold the whole
cluster or write all of its pairs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.vectorized import minhash_bands
from barsmith.operators.keyed import lookup_table
from barsmith.sources.scratch import materialize

# False negative probability for a pair exactly at the threshold. It drops quickly above that.
MISS_PROBABILITY = 0.002

_LARGE_BUCKET_THRESHOLD = 32

BLOCK_ITEMS = 128


def similar_sets(
    df: DataFrame,
    item: str,
    token: Sequence[str],
    threshold: float,
    band_width: int,
    min_tokens: int = 1,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return similar pairs as ``(item, other, shared, similarity)``, with ``item < other``.

    ``df`` must have one row per item and distinct token. Wider bands require more hashing but yield
    fewer false positive candidates. The number of bands is derived from ``MISS_PROBABILITY``.
    """
    tokens = df.select(
        F.col(item).alias("item"),
        F.xxhash64(*token).alias("token_hash"),
        F.concat_ws("|", *token).alias("token"),
    )
    signatures = materialize(
        _signatures(tokens, threshold, band_width, min_tokens), "signatures"
    )
    representatives = lookup_table(
        signatures,
        ["content"],
        F.min("item").alias("first"),
        F.ceil(F.count("*") / block_items).alias("blocks"),
    )
    members = signatures.join(representatives, "content")
    entries = members.filter("item = first").select(
        F.explode("buckets").alias("bucket"), "item", "size", "blocks"
    )
    buckets = materialize(_shared_buckets(entries), "buckets")
    sets = materialize(
        tokens.join(buckets.select("item", "blocks").distinct(), "item")
        .groupBy("item", "blocks")
        .agg(F.collect_list("token").alias("tokens")),
        "sets",
    )
    scored_pairs = _score_pairs(
        _candidate_pairs(sets, buckets, threshold, block_items), sets
    )
    duplicate_pairs = members.filter("item <> first").select(
        "first", "first", "blocks", "blocks", "size", F.lit(1.0)
    )
    pairs = scored_pairs.filter(F.col("similarity") >= threshold).union(
        duplicate_pairs.distinct()
    )
    return _expand_duplicate_pairs(
        pairs, members.select("first", _item_block_id("blocks"), "item")
    )


def _signatures(
    tokens: DataFrame, threshold: float, band_width: int, min_tokens: int
) -> DataFrame:
    """Compute each item's set ``size``, 128-bit ``content`` hash and MinHash ``buckets``."""
    miss_per_band = 1 - threshold**band_width
    num_bands = (
        math.ceil(math.log(MISS_PROBABILITY, miss_per_band)) if miss_per_band else 1
    )
    return (
        tokens.groupBy("item")
        .agg(
            F.sort_array(F.collect_list("token_hash")).alias("hashes"),
            F.count("*").alias("size"),
        )
        .filter(F.col("size") >= min_tokens)
        .select(
            "item",
            "size",
            F.array(F.xxhash64("hashes"), F.xxhash64("size", "hashes")).alias(
                "content"
            ),
            minhash_bands(F.col("hashes"), num_bands, band_width).alias("buckets"),
        )
    )


def _shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries in buckets with more than one item, and add the bucket size as ``items``."""
    bucket_sizes = lookup_table(entries, ["bucket"], F.count("*").alias("items"))
    return entries.join(bucket_sizes.filter("items > 1"), "bucket")


def _item_block_id(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("item"), num_blocks) + 1


def _explode_block_ids(first: Column | str, last: Column | str) -> Column:
    return F.explode(F.sequence(first, last))


def _repartition_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count, since AQE sizes partitions by input, not by output pairs."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def _candidate_pairs(
    sets: DataFrame, buckets: DataFrame, threshold: float, block_items: int
) -> DataFrame:
    """Return ``(item, other)`` pairs of sets that share a bucket and pass the size filter."""
    is_large = F.col("items") > _LARGE_BUCKET_THRESHOLD
    entries = buckets.filter(~is_large).drop("blocks")
    if not buckets.filter(is_large).isEmpty():
        sub_buckets = _split_large_buckets(buckets.filter(is_large), sets, threshold)
        entries = entries.unionByName(_shared_buckets(sub_buckets))

    join_keys = ["bucket", "low_block", "high_block"]
    num_blocks = F.ceil(F.col("items") / block_items)
    block_id = _item_block_id(num_blocks)
    left = entries.select(
        "bucket", block_id, _explode_block_ids(block_id, num_blocks), "item", "size"
    )
    right = entries.select(
        "bucket", _explode_block_ids(F.lit(1), block_id), block_id, "item", "size"
    )
    size_ratio = F.least("size", "other_size") / F.greatest("size", "other_size")
    return (
        _repartition_by(left.toDF(*join_keys, "item", "size"), *join_keys)
        .join(right.toDF(*join_keys, "other", "other_size"), join_keys)
        .filter(
            F.expr("low_block < high_block OR item < other") & (size_ratio >= threshold)
        )
        .select(
            F.least("item", "other").alias("item"),
            F.greatest("item", "other").alias("other"),
        )
        .distinct()
    )


def _split_large_buckets(
    entries: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Split each bucket by prefix token when that reduces the number of candidate pairs.

    Splitting does not help when the sets are similar enough to share even their rarest tokens.
    """
    large_bucket_sets = sets.join(entries.select("item").distinct(), "item")
    members = entries.join(
        materialize(_prefixes(large_bucket_sets, threshold), "prefixes"), "item"
    )
    pair_count = F.col("count") * (F.col("count") - 1)
    token_counts = (
        members.withColumn("token", F.explode("prefix"))
        .groupBy("bucket", "token")
        .count()
    )
    savings = (
        members.groupBy("bucket").count().select("bucket", pair_count.alias("pairs"))
    )
    savings = savings.union(token_counts.select("bucket", -pair_count))
    split_flags = lookup_table(savings, ["bucket"], (F.sum("pairs") > 0).alias("split"))
    sub_bucket_keys = F.when(F.col("split"), F.col("prefix")).otherwise(
        F.array("bucket")
    )
    return materialize(
        members.join(split_flags, "bucket")
        .withColumn("part", F.explode(sub_bucket_keys))
        .select(F.xxhash64("bucket", "part").alias("bucket"), "item", "size"),
        "split-buckets",
    )


def _prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's rarest token hashes, enough to overlap with any similar set's prefix."""
    occurrences = sets.select("item", F.explode("tokens").alias("token")).withColumn(
        "token", F.xxhash64("token")
    )
    frequencies = lookup_table(occurrences, ["token"], F.count("*").alias("frequency"))
    tokens_by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "token"))
    ).token
    prefix_length = F.count("*") - F.ceil(F.count("*") * threshold - 1e-9) + 1
    return (
        occurrences.join(frequencies, "token")
        .groupBy("item")
        .agg(F.slice(tokens_by_frequency, 1, prefix_length).alias("prefix"))
    )


def _score_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    union_size = F.size("tokens") + F.size("other_tokens") - F.col("shared")
    return (
        pairs.join(sets, "item")
        .join(sets.toDF("other", "other_blocks", "other_tokens"), "other")
        .withColumn(
            "shared", F.size(F.array_intersect("tokens", "other_tokens")).cast("long")
        )
        .withColumn("similarity", F.col("shared") / union_size)
        .select("item", "other", "blocks", "other_blocks", "shared", "similarity")
    )


def _expand_duplicate_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of representatives into pairs of the original items.

    ``members`` lists each representative's items as ``(representative, block, item)``.
    """

    def expand_side(
        df: DataFrame, side_col: str, blocks_col: str, output_col: str
    ) -> DataFrame:
        join_keys = [side_col, "block"]
        partitioned = _repartition_by(
            df.withColumn("block", _explode_block_ids(F.lit(1), blocks_col)), *join_keys
        )
        return partitioned.join(members.toDF(*join_keys, output_col), join_keys).drop(
            "block"
        )

    return (
        pairs.transform(expand_side, "item", "blocks", "one")
        .transform(expand_side, "other", "other_blocks", "another")
        .filter("item <> other OR one < another")
        .select(
            F.least("one", "another"),
            F.greatest("one", "another"),
            "shared",
            "similarity",
        )
        .toDF("item", "other", "shared", "similarity")
    )
