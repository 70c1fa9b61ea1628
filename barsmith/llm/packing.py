"""Pack tokenised documents into training sequences with sum-of-squares bin packing.

Each piece is placed to minimise the sum, over all gap sizes (remaining capacities), of the squared
number of open sequences with that gap (Csirik et al., 2006). This keeps many gap sizes available,
so later pieces can fit exactly. As all pieces are known upfront, they are packed longest first, and
a new sequence is opened only when a piece fits nowhere. Fixed-size shards are packed independently.
"""

import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from barsmith.llm.batches import Batches, list_array, map_documents, sizes_to_offsets
from barsmith.llm.chunks import (
    Encoder,
    CachedEncoder,
    encode_by_mask,
    encode_in_chunks,
    utf8_bytes,
)
from barsmith.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 10_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    keep_ids: bool = False,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Split documents with ``cut_pieces`` and assign each piece a ``sequence_id`` and ``offset``.

    A null or empty text yields one piece with only the EOS token. Duplicate rows are each packed,
    and null ids pass through. Other columns are ignored, and empty input gives empty output. Ties
    on length are broken by id, so the result does not depend on how ``docs`` is partitioned.
    """
    pieces = materialize(
        cut_pieces(docs, tokenizer_path, capacity, eos_token_id, keep_ids), "pieces"
    )
    return pack_pieces(pieces, capacity, shard_pieces)


def cut_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int,
    keep_ids: bool,
) -> DataFrame:
    """Return ``(doc_id, piece, start, length, ids_crc32)`` per piece, plus ``ids`` if ``keep_ids``.

    Each document is encoded with a ``tokenizers`` file, treating special tokens as plain text, and
    terminated with ``eos_token_id``. Only documents longer than ``capacity`` are split, and only
    their first piece may be shorter than ``capacity``.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")

    def encode_and_split(batches: Batches) -> Batches:
        encode = _build_text_encoder(tokenizer_json)
        for batch in batches:
            pieces = _cut(
                batch["doc_id"], encode(batch["text"]), capacity, eos_token_id
            )
            yield pieces if keep_ids else pieces.drop_columns("ids")

    return map_documents(
        encode_and_split, docs, _PIECES + ", ids array<int>" * keep_ids
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Set ``sequence_id`` and ``offset`` on materialized ``(doc_id, piece, length, ...)`` rows."""

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        tiebreakers = [
            name
            for name in ("doc_id", "piece", "ids_crc32")
            if name in shard.column_names
        ]
        shard = shard.sort_by(
            [("length", "descending"), *((name, "ascending") for name in tiebreakers)]
        )
        sequence_ids, offsets = pack_by_sum_of_squares(
            shard["length"].to_numpy(), capacity
        )
        shard = shard.append_column(
            "sequence_id", [(key[0].as_py() << 32) + sequence_ids]
        )
        return shard.append_column("offset", [offsets]).drop_columns("_shard")

    pieces = pieces.drop("sequence_id", "offset")
    num_shards = pieces.count() // shard_pieces + 1
    sharded = pieces.withColumn(
        "_shard", F.pmod(F.xxhash64("doc_id", "piece", "length"), num_shards)
    )
    null_long = F.lit(None).cast("long")
    schema = pieces.withColumns({"sequence_id": null_long, "offset": null_long}).schema
    return sharded.groupBy("_shard").applyInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build ``(sequence_id, ids, doc_ids, offsets)`` from pieces packed with their token ids."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in order and return sequence ids and offsets, breaking ties by best fit."""
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the objective when a sequence is removed from, or added to, each gap size. Full
    # sequences are not counted, and opening a new one (gap == capacity) is always the costliest.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity], add_cost[0] = 2 * len(lengths) + 1, 0

    def update_costs(gap: int) -> None:
        count = len(sequences_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else np.inf
        ), 2 * count + 1

    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_sequences = 0
    for index, length in enumerate(lengths.tolist()):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            update_costs(gap)
        if new_gap:
            sequences_by_gap[new_gap].append(sequence_id)
            update_costs(new_gap)
        sequence_ids[index], offsets[index] = sequence_id, capacity - gap
    return sequence_ids, offsets


def _build_text_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder that caches per chunk for plain byte-level BPE, else encodes whole texts."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.Array) -> pa.ListArray:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    if not _is_plain_byte_level(tokenizer):
        return encode_full_texts
    alphabet = _byte_alphabet()

    def encode_words(words: pa.Array) -> pa.ListArray:
        """Encode single-word chunks directly with the model, as they need no pre-tokenizer."""
        data, offsets = utf8_bytes(words)
        byte_level_text = alphabet[data].tobytes().decode("utf-16-le")
        token_ids = []
        sizes = []
        tokenize = tokenizer.model.tokenize
        for start, end in pairwise(offsets.tolist()):
            word_tokens = tokenize(byte_level_text[start:end])
            token_ids += [token.id for token in word_tokens]
            sizes.append(len(word_tokens))
        return list_array(sizes, np.array(token_ids, np.int32))

    def encode_chunks(chunks: pa.Array) -> pa.ListArray:
        is_word = pc.match_substring_regex(chunks, _LATIN_WORD)
        return encode_by_mask(chunks, is_word, encode_words, encode_full_texts)

    cached_encoder = CachedEncoder(encode_chunks)
    return lambda texts: encode_in_chunks(texts, cached_encoder)


def _byte_alphabet() -> np.ndarray:
    """Return the byte-to-Unicode table: printable bytes map to themselves, the rest to 256+."""
    unprintable = np.array(
        [byte == 0x20 or not chr(byte).isprintable() for byte in range(256)]
    )
    return np.where(unprintable, 255 + np.cumsum(unprintable), np.arange(256)).astype(
        "<u2"
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _cut(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    token_counts = token_ids.value_lengths().to_numpy().astype(np.int64)
    tokens = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(token_counts), eos_token_id
    ).astype("<i4")
    piece_counts = token_counts // capacity + 1
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    )
    end = (token_counts % capacity + 1)[doc_indices] + piece_indices * capacity
    length = np.minimum(end, capacity)
    checksums = [
        zlib.crc32(tokens[a:b]) for a, b in pairwise(sizes_to_offsets(length).tolist())
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": list_array(length, tokens),
        }
    )
