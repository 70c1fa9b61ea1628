"""MinHash signatures with tensored LSH banding and exact verification of candidate pairs.

Standard banding computes separate minhashes for each hash table. Here, a few small collections of
minhashes each produce a half key, and each pair of half keys forms the key of one table (Andoni and
Indyk, 2006). The default 24 collections of 4 yield 276 tables from 96 minhashes instead of 2,208.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barsmith.llm.batches import matrix_to_list_array, mix64, sizes_to_offsets
from barsmith.llm.words import Words

SIGNATURE = "struct<n_shingles long, digest binary, half_keys array<long>>"


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle is ``shingle_words`` consecutive words with A to Z lowercased. With the defaults, the
    false negative rate is one in 17,000 pairs at exactly 80% and one in two million at 85%. A lower
    ``percent`` requires more or narrower collections; see ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 80
    collections: int = 24
    collection_width: int = 4

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that a pair shares fewer than two half keys and never collides."""
        p_match = jaccard**self.collection_width
        n = self.collections
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``SIGNATURE``: its shingle set size, 128-bit digest and half keys."""
        shingles, sizes = self.sets(texts)
        offsets = sizes_to_offsets(sizes)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]

        seeds = np.arange(
            1, self.collections * self.collection_width + 1, dtype=np.uint64
        )
        multipliers = (mix64(seeds).astype(np.uint32) | 1).reshape(self.collections, -1)
        hashes32 = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        keys = np.tile(seeds[: self.collections], (len(texts), 1))
        # Multiplying by an odd number modulo 2**32 permutes the hashes.
        for (collection, _), multiplier in np.ndenumerate(multipliers):
            minhashes = np.minimum.reduceat(hashes32 * multiplier, offsets[non_empty])
            keys[non_empty, collection] = mix64(keys[non_empty, collection]) + minhashes
        return pa.StructArray.from_arrays(
            [
                sizes,
                pa.array(digests, pa.binary()),
                matrix_to_list_array(keys.view(np.int64)),
            ],
            ["n_shingles", "digest", "half_keys"],
        )

    def merge_labels(
        self, texts: pa.Array, half_keys: pa.Array, labels: np.ndarray
    ) -> np.ndarray:
        """Return ``labels`` with the clusters of each verified pair merged under the smaller label.

        Candidates are texts that collide in a hash table. Their full shingle sets are compared
        unless they are already in the same cluster, so exact duplicates cost one comparison each.
        """
        shingles, sizes = self.sets(texts)
        bitsets = _shared_shingle_bits(shingles, sizes)
        keys = half_keys.flatten().to_numpy().reshape(len(texts), -1)
        labels = labels.copy()
        for probe in range(len(texts) - 1):
            candidates = probe + np.flatnonzero(labels[probe:] != labels[probe])
            candidates = candidates[(keys[candidates] == keys[probe]).sum(axis=1) >= 2]
            overlap = np.bitwise_count(bitsets[candidates] & bitsets[probe]).sum(
                axis=1, dtype=np.int64
            )
            matches = candidates[
                100 * overlap
                >= self.percent * (sizes[candidates] + sizes[probe] - overlap)
            ]
            if len(matches):
                labels_to_merge = labels[np.append(matches, probe)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text."""
        return Words(pc.ascii_lower(texts)).shingle_sets(self.shingle_words)


def _shared_shingle_bits(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset row, with one bit per shingle found in at least two sets."""
    _, codes, doc_counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = doc_counts > 1
    row_idx = np.repeat(np.arange(len(sizes)), sizes)[is_shared[codes]]
    bit_idx = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (row_idx, bit_idx >> 6),
        np.uint64(1) << (bit_idx & 63).astype(np.uint64),
    )
    return bitsets
