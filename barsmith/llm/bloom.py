"""Bloom filter cascades: exact membership within a known universe of keys (Larisch et al., 2017).

The first level stores the member keys, the second stores the first level's false positives from
the universe, the third stores the members that match the second, and so on until a level has no
false positives. A key is a member if it matches an odd number of consecutive levels. Keys are
16-byte digests.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import mix64
from barsmith.sources.scratch import materialize


@dataclass(frozen=True)
class BloomFilter:
    """A single cascade level. ``depth`` seeds the hash functions so they differ between levels."""

    depth: int
    hashes: int
    words: np.ndarray

    def passes(self, keys: np.ndarray) -> np.ndarray:
        matches = np.ones(len(keys), bool)
        for bit in _bit_positions(keys, self.depth, self.hashes, len(self.words)):
            matches &= (self.words[bit >> 6] >> (bit & 63) & 1) == 1
        return matches


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, digests: pa.Array) -> np.ndarray:
        """Test each key for membership. Results are exact only for keys in the universe."""
        keys = _digests_to_integers(digests)
        is_member = np.zeros(len(keys), bool)
        candidate_indices = np.arange(len(keys))
        for level in self.levels:
            candidate_indices = candidate_indices[level.passes(keys[candidate_indices])]
            is_member[candidate_indices] ^= True
        return is_member


def key_digest(key: Column) -> Column:
    return F.unhex(F.substring(F.sha2(key, 256), 1, 32))


def build_cascade(
    members: DataFrame, universe: DataFrame, hashes: int = 7
) -> BloomCascade:
    """Build a cascade from two DataFrames of ``key`` digests.

    The universe is scanned once without a shuffle. Each level has a false positive rate of one in
    ``2 ** hashes`` and uses 1.44 bits per hash function per key.
    """
    level_keys = materialize(members.distinct(), "listed-keys")
    levels = []
    probe_keys = universe
    while num_keys := level_keys.count():
        levels.append(_build_filter(level_keys, num_keys, len(levels), hashes))
        false_positives = _filter_matching_keys(probe_keys, levels[-1])
        if probe_keys is universe:
            false_positives = false_positives.distinct().join(
                level_keys, "key", "left_anti"
            )
        level_keys, probe_keys = (
            materialize(false_positives, "mistaken-keys"),
            level_keys,
        )
    return BloomCascade(tuple(levels))


def _digests_to_integers(digests: pa.Array) -> np.ndarray:
    fixed = digests.cast(pa.binary(16))
    data = np.frombuffer(
        fixed.buffers()[1] or b"", np.uint64, 2 * len(fixed), 16 * fixed.offset
    )
    return data.reshape(-1, 2)


def _bit_positions(
    keys: np.ndarray, depth: int, hashes: int, num_words: int
) -> Iterator[np.ndarray]:
    base_hash = mix64(keys[:, 0] + depth) ^ keys[:, 1]
    return (mix64(base_hash + i) % (64 * num_words) for i in range(hashes))


def _build_filter(
    keys: DataFrame, num_keys: int, depth: int, hashes: int
) -> BloomFilter:
    """Build a Bloom filter by computing bit masks per task and OR-ing them into 64-bit words."""
    num_words = math.ceil(num_keys * hashes / math.log(2) / 64)

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bit in _bit_positions(
                _digests_to_integers(batch["key"]), depth, hashes, num_words
            ):
                word_index = (bit >> 6).view(np.int64)
                mask = (1 << (bit & 63)).view(np.int64)
                yield pa.record_batch({"word": word_index, "mask": mask})

    masks = keys.mapInArrow(compute_masks, "word long, mask long")
    word_masks = masks.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    words = np.zeros(num_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return BloomFilter(depth, hashes, words.view(np.uint64))


def _filter_matching_keys(keys: DataFrame, level: BloomFilter) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(level.passes(_digests_to_integers(batch["key"])))
            for batch in batches
        )

    return keys.mapInArrow(filter_batches, keys.schema)
