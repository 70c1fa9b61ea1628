"""Tests for BPE against tiktoken, and for packing against tokenizers and a brute-force check."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barsmith.llm.bpe import Vocabulary, _Codec, decode_ids, encode_texts
from barsmith.llm.chunks import SPLIT_PATTERN, CachedEncoder
from barsmith.llm.packing import (
    _build_text_encoder,
    assemble_sequences,
    pack_documents,
    pack_by_sum_of_squares,
)
from barsmith.llm.tables import RANK_FILE, TOKENIZER_FILE, tokenizer_path
from tests.llm.corpus import make_documents, get_physical_plan, prose
from tests.support import assert_same_rows, collect_sorted_tuples

TEXTS = [
    *[
        None,
        "",
        " ",
        "twice",
        "twice",
        "I'll say it's 3.14,  or\t\n\n 'twas  ",
        "<|endoftext|>",
    ],
    *[
        "日本語 \u3000 é\u0301 \u00a0x \u0085 🙂🙂 \x00\x1c \x1f",
        "aaaaaaa",
        "a" * 50_001,
        " " * 999,
    ],
    *["".join(random.Random(0).choices("etaoinshr", k=20_000)), prose(0, 40_000)],
]
ROWS = [*enumerate(TEXTS), (None, "no id"), (3, "twice")]

edge_case_texts = st.lists(
    st.text(" \n\t.,'stlAé1½\u00a0\u2003\u3000日\x1c-", max_size=30), max_size=20
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


@pytest.fixture(scope="module")
def encoders(vocabulary, tokenizer):
    with _Codec(vocabulary) as codec:
        yield codec.encode, _build_text_encoder(tokenizer.to_str())


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, expected_ids):
    encoded_df = encode_texts(make_documents(spark, ROWS), vocabulary, decode=True)
    assert "Exchange" not in get_physical_plan(encoded_df)
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in ROWS
    ]
    assert_same_rows(encoded_df.collect(), expected)
    assert encode_texts(make_documents(spark, []), vocabulary).collect() == []


def test_decode_handles_edge_case_token_ids(spark, vocabulary, expected_ids):
    partial_utf8_id = vocabulary.ranks[b"\xc3"]
    id_lists = [expected_ids("a b c"), [], None, [partial_utf8_id], [1, 10**6], [None]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    ).coalesce(1)
    assert collect_sorted_tuples(decode_ids(df, vocabulary)) == list(
        enumerate([b"a b c", b"", b"", b"\xc3", None, None])
    )


@settings(max_examples=60, deadline=None)
@given(edge_case_texts)
def test_chunking_preserves_token_ids(encoders, expected_ids, tokenizer, texts):
    codec_ids, tokenizer_ids = (
        encode(pa.array(texts, pa.string())) for encode in encoders
    )
    assert codec_ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer_ids.to_pylist() == [tokenizer.encode(text).ids for text in texts]


def test_cached_encoder_reuses_results_until_cache_is_full():
    calls = []

    def encode_lengths(strings):
        calls.append(strings.to_pylist())
        return pa.array([[len(string)] for string in calls[-1]], pa.list_(pa.int32()))

    encoder = CachedEncoder(encode_lengths, max_bytes=100)
    for batch in (["a", "bb", "a"], ["bb", "c" * 100], ["a"]):
        assert encoder(pa.array(batch)).to_pylist() == [
            [len(string)] for string in batch
        ]
    assert calls == [["a", "bb"], ["c" * 100], ["a"]]


def test_packing_preserves_all_tokens_with_high_utilization(spark, tokenizer):
    rows = [*ROWS, *((100 + n, prose(n, 1 + n % 60)) for n in range(600))]
    rows += [(1000 + size, " a" * size) for size in (254, 255, 256, 511, 512)]
    path = tokenizer_path(TOKENIZER_FILE)
    packed_df = pack_documents(
        make_documents(spark, rows), path, 256, keep_ids=True, shard_pieces=500
    )
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "").ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -256))):
            tokens = ids[max(end - 256, 0) : end]
            checksum = zlib.crc32(np.array(tokens, "<u4"))
            expected.append(
                (doc_id, piece, end - len(tokens), len(tokens), checksum, tokens)
            )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.offset)
    assert_same_rows([piece[:6] for piece in pieces], expected)

    sequences = defaultdict(list)
    for piece in pieces:
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert max(map(len, sequences.values())) == 256
    assert len(sequences) < 1.01 * sum(map(len, sequences.values())) / 256
    assert (
        dict(collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids"))
        == sequences
    )
    assert pack_documents(make_documents(spark, []), path).collect() == []


def test_other_tokenizers_encode_without_chunking():
    word_bpe = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    texts = ["", "Hello,  World. It's", prose(0)]
    expected = [word_bpe.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        _build_text_encoder(word_bpe.to_str())(pa.array(texts)).to_pylist() == expected
    )


@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def compute_cost(index: int, length: int) -> int:
        gap_counts = Counter(gap - length * (i == index) for i, gap in enumerate(gaps))
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    gaps = []
    for length, sequence, offset in zip(
        lengths, *pack_by_sum_of_squares(np.array(lengths, int), 12)
    ):
        if candidates := [i for i, gap in enumerate(gaps) if gap >= length]:
            assert sequence in candidates
            assert compute_cost(sequence, length) == min(
                compute_cost(i, length) for i in candidates
            )
        else:
            gaps.append(12)
        assert offset == 12 - gaps[sequence]
        gaps[sequence] -= length
