"""Tokenize a batch of texts into flat arrays. String operations run once per distinct word."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barsmith.llm.batches import mix64, sizes_to_offsets

# A word shape has one symbol per run of lowercase, uppercase or digits: "Mp3s!" becomes "Aa0a!".
_SHAPE_MARKS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return mix64(
        np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
        + seed
    )


class Words:
    """The dictionary-encoded words of a batch of texts, split on ASCII whitespace and flattened.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``. ``counts`` holds the
    number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_nonempty = pc.not_equal(pc.binary_length(words), 0)
        encoded = words.filter(is_nonempty).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owners = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def each(self, vocab_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word occurrence."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.codes]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` within each text."""
        return np.bincount(self.owners, word_values, len(self.counts)).astype(float)

    def previous(self, word_values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``word_values`` by one word, using ``fill_value`` at the start of each text."""
        shifted = np.roll(word_values, 1)
        shifted[sizes_to_offsets(self.counts)[:-1][self.counts > 0]] = fill_value
        return shifted

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes and the count of each text's distinct ``size``-word shingles.

        A text shorter than ``size`` words is one shingle, and a text without words has none.
        """
        hashes = hash_strings(self.vocabulary)[self.codes]
        words_remaining = sizes_to_offsets(self.counts)[1:][self.owners] - np.arange(
            len(hashes)
        )
        shingles = hashes
        for step in range(1, size):
            shingles = np.where(
                words_remaining > step,
                mix64(shingles) + np.roll(hashes, -step),
                shingles,
            )
        is_start = words_remaining >= np.minimum(self.counts, size)[self.owners]
        shingles = mix64(shingles[is_start])
        text_indices = self.owners[is_start]
        for start, end in pairwise(
            sizes_to_offsets(np.bincount(text_indices)).tolist()
        ):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return shingles[is_first], np.bincount(
            text_indices[is_first], minlength=len(self.counts)
        )


class WordShapes:
    """Language-independent word shapes. The shape of word ``i`` is ``vocabulary[codes[i]]``."""

    def __init__(self, words: Words):
        shapes = words.vocabulary
        codes = np.arange(len(words.vocabulary), dtype=np.int32)
        for pattern, symbol in _SHAPE_MARKS.items():
            encoded = pc.replace_substring_regex(
                shapes, pattern, symbol
            ).dictionary_encode()
            shapes = encoded.dictionary
            codes = encoded.indices.to_numpy()[codes]
        self.vocabulary = shapes
        self.codes = codes[words.codes]

    def match(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the words whose shape contains ``pattern``."""
        matches = pc.match_substring_regex(self.vocabulary, pattern)
        return matches.to_numpy(zero_copy_only=False)[self.codes]
