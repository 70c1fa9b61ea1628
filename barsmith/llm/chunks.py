"""Encode text in cacheable chunks so that each task encodes a repeated word only once.

A chunk is a word with its leading space, or the punctuation that follows it. Texts are split only
at guaranteed ``SPLIT_PATTERN`` boundaries, so concatenating the chunks' token ids gives the same
result as encoding the whole text.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pre-tokenisation pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Encoder = Callable[[pa.Array], pa.ListArray]

_MAX_CACHE_BYTES = 32 << 20

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
# Control characters, the ASCII space, and the UTF-8 lead bytes of all other whitespace.
_MAY_BEGIN_SPACE = (_BYTES <= 0x20) | np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class CachedEncoder:
    """Caches ``encoder`` results per string. The cache is cleared once it exceeds ``max_bytes``."""

    def __init__(self, encoder: Encoder, max_bytes: int = _MAX_CACHE_BYTES):
        self._encode, self._max_bytes = encoder, max_bytes
        self._forget()

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        if self._strings.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        dict_array = strings.dictionary_encode()
        dict_indices = (
            pc.index_in(self._strings, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        if len(cache_misses := dict_array.dictionary.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._strings) + np.arange(
                len(cache_misses)
            )
            self._strings = pa.concat_arrays([self._strings, cache_misses])
            self._ids = pa.concat_arrays([self._ids, self._encode(cache_misses)])
        return self._ids.take(cache_indices[dict_array.indices.to_numpy()])

    def _forget(self) -> None:
        self._strings, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and their offsets into that buffer."""
    strings = strings.cast(pa.string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of adjacent ``offsets`` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def encode_by_mask(
    strings: pa.Array, mask: pa.Array, encoder: Encoder, fallback: Encoder
) -> pa.ListArray:
    """Apply ``encoder`` where ``mask`` is true and ``fallback`` elsewhere, preserving order."""
    mask = mask.to_numpy(zero_copy_only=False)
    ids = pa.concat_arrays(
        [encoder(strings.filter(mask)), fallback(strings.filter(~mask))]
    )
    return ids.take(np.where(mask, np.cumsum(mask), mask.sum() + np.cumsum(~mask)) - 1)


def encode_in_chunks(texts: pa.Array, encoder: Encoder) -> pa.ListArray:
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_MAY_BEGIN_SPACE[data[spaces + 1]]
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return concat_lists(encoder(chunks), np.searchsorted(bounds, offsets))
