"""Byte-level BPE as recursive SQL, run by an in-process DuckDB inside each Spark task.

Words not yet cached by the task are exploded into one row per token and position. Each iteration
joins the rows to the merge table and merges every word's leftmost lowest-rank pair, until no
mergeable pair remains. Decoding is an ordered aggregation. No shuffle is required.
"""

import base64
import heapq
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import (
    Batches,
    list_array,
    map_documents,
    sizes_to_offsets,
    slice_by_size,
)
from barsmith.llm.chunks import (
    SPLIT_PATTERN,
    CachedEncoder,
    encode_by_mask,
    encode_in_chunks,
    concat_lists,
    utf8_bytes,
)

# Each row stores the next token to avoid a self-join. The best pair is packed into one integer,
# with its rank in the high bits and its position in the low bits. A token's rank is also its id.
_MERGE_SQL = """
WITH RECURSIVE state(word, place, token, next_token, is_final) AS (
    SELECT word, place, token, next_token, false FROM tokens
    UNION ALL
    SELECT word,
           CASE WHEN place > best_place THEN place - 1 ELSE place END,
           CASE WHEN place = best_place + 1 THEN merged ELSE token END,
           CASE WHEN place = best_place - 1 THEN merged ELSE next_token END,
           merged IS NULL
    FROM state
    LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS best_place
        FROM (
            SELECT word, min((rank::BIGINT << 32) | place) AS best
            FROM state JOIN merges USING (token, next_token)
            WHERE NOT is_final
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT is_final AND place IS DISTINCT FROM best_place
)
SELECT word, token FROM state WHERE is_final ORDER BY word, place
"""

_DECODE_SQL = """
SELECT item, CASE WHEN count(digits) = count(*)
                  THEN unhex(string_agg(digits, '' ORDER BY place)) END AS decoded
FROM tokens LEFT JOIN vocabulary USING (token)
GROUP BY item
"""

_QUERY_ROWS = 200_000

# One merge per iteration makes the cost quadratic in word length. Words longer than this, such as
# encoded blobs, use an equivalent heap-based implementation.
_LONG_WORD_BYTES = 128


class Vocabulary:
    """Token ranks from a ``.tiktoken`` file and a table of all possible pair merges."""

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self.ranks = ranks = {
            base64.b64decode(token): int(rank) for token, rank in lines
        }
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T.copy()
        self.merges = pa.table(list(columns), ["token", "next_token", "rank"])


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Tokenise each row into ``(doc_id, ids)``, matching tiktoken without special tokens.

    If ``decode`` is set, the ids are also decoded into a binary ``decoded`` column in the same
    pass. Null or empty text yields an empty list. Duplicate rows and null document ids are
    preserved, other columns are ignored, and empty input yields empty output.
    """

    def encode_batches(batches: Batches) -> Batches:
        with _Codec(vocabulary) as codec:
            for batch in batches:
                columns = {
                    "doc_id": batch["doc_id"],
                    "ids": codec.encode(batch["text"]),
                }
                if decode:
                    columns["decoded"] = codec.decode(columns["ids"])
                yield pa.record_batch(columns)

    return map_documents(
        encode_batches,
        docs,
        "doc_id long, ids array<int>" + ", decoded binary" * decode,
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row into ``(doc_id, decoded)``.

    The result is binary because a token sequence may end mid-character. A null or empty list
    yields empty bytes, and a list containing a null or unknown id yields null.
    """

    def decode_batches(batches: Batches) -> Batches:
        with _Codec(vocabulary) as codec:
            for batch in batches:
                decoded = codec.decode(batch["ids"])
                yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


class _Codec:
    """Per-task BPE encoder and decoder backed by a single-threaded, in-memory DuckDB database."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = ranks = vocabulary.ranks
        self._tokens = pa.array(list(ranks), pa.binary())
        self._ids = pa.array(list(ranks.values()), pa.int32())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._memo = CachedEncoder(self._encode_chunks)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary.merges).create("merges")
        entries = self._database.from_arrow(
            pa.table({"token": self._ids, "bytes": self._tokens})
        )
        entries.select("token, hex(bytes) AS digits").create("vocabulary")

    def __enter__(self) -> "_Codec":
        return self

    def __exit__(self, *_) -> None:
        self._database.close()
        del self._memo

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_in_chunks(texts, self._memo)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        slices = slice_by_size(pc.list_value_length(ids), _QUERY_ROWS)
        return pa.concat_arrays(
            [self._aggregate(ids[row_slice]) for row_slice in slices]
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words, word_counts = [], []
        for matches in map(self._split, chunks.to_numpy(zero_copy_only=False)):
            words += matches
            word_counts.append(len(matches))
        dict_array = pa.array(words, pa.string()).dictionary_encode()
        ids = self._encode_words(dict_array.dictionary).take(dict_array.indices)
        return concat_lists(ids, sizes_to_offsets(word_counts))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, skipping BPE merges for those already in the vocabulary."""
        vocab_indices = pc.index_in(words.cast(pa.binary()), self._tokens)
        matched_ids = self._ids.take(vocab_indices.drop_null())
        singletons = list_array(np.ones(len(matched_ids)), matched_ids)
        return encode_by_mask(
            words, vocab_indices.is_valid(), lambda _: singletons, self._merge
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        def merge_with_sql(short_words: pa.Array) -> pa.ListArray:
            slices = slice_by_size(pc.binary_length(short_words), _QUERY_ROWS)
            return pa.concat_arrays(
                [self._contract(short_words[row_slice]) for row_slice in slices]
            )

        def merge_with_heap(long_words: pa.Array) -> pa.ListArray:
            ids = [
                self._contract_by_heap(word.encode()) for word in long_words.to_pylist()
            ]
            return pa.array(ids, pa.list_(pa.int32()))

        is_long = pc.greater(pc.binary_length(words), _LONG_WORD_BYTES)
        return encode_by_mask(words, is_long, merge_with_heap, merge_with_sql)

    def _contract(self, words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(words)
        word_index = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        token = self._byte_ids[data]
        next_token = np.roll(token, -1)
        next_token[offsets[1:] - 1] = -1
        position = np.arange(len(data), dtype=np.int32) - offsets[word_index]
        result = self._query(
            _MERGE_SQL,
            word=word_index,
            place=position,
            token=token,
            next_token=next_token,
        )
        return list_array(
            np.bincount(result["word"].to_numpy()), result["token"].combine_chunks()
        )

    def _contract_by_heap(self, word: bytes) -> list[int]:
        """Apply BPE merges using a min-heap and a linked list of token start offsets.

        Heap entries invalidated by an earlier merge are skipped.
        """
        ends = list(range(1, len(word) + 1))
        starts = list(range(-1, len(word)))
        heap = []

        def push_pair(start: int) -> None:
            if start >= 0 and ends[start] < len(word):
                end = ends[ends[start]]
                if (rank := self._ranks.get(word[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, ends[start], end))

        for start in range(len(word)):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], starts[end] = end, 0, start
                push_pair(starts[start])
                push_pair(start)
        return [self._ranks[word[start:end]] for start, end in enumerate(ends) if end]

    def _aggregate(self, ids: pa.ListArray) -> pa.Array:
        token = ids.flatten()
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        row_ids = np.arange(len(ids), dtype=np.int32)
        position = np.arange(len(token), dtype=np.int32)
        result = self._query(
            _DECODE_SQL, item=np.repeat(row_ids, sizes), place=position, token=token
        )
        decoded = (
            result["decoded"]
            .take(pc.index_in(row_ids, result["item"]))
            .combine_chunks()
        )
        return pc.if_else(sizes > 0, decoded, b"")

    def _query(self, sql: str, **columns: np.ndarray | pa.Array) -> pa.Table:
        self._database.register("tokens", pa.table(columns))
        return self._database.sql(sql).to_arrow_table()
