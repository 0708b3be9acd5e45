"""Test byte-pair encoding against tiktoken and a brute-force reference implementation."""

import hashlib
import random
import struct

import pandas as pd
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthcast.llm import bpe
from hearthcast.llm.bpe import SPLIT_PATTERN, ByteTokenizer, pack_ids, split_pieces
from hearthcast.llm.merges import BpeMerger, merge_bytes
from hearthcast.llm.queries import bpe_round_trip
from hearthcast.llm.settings import tokenizer as load_tokenizer
from hearthcast.sources.tables import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.text("ab", min_size=6, max_size=40),
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
)
def test_merges_leftmost_lowest_rank_pair_first(piece, tokens):
    ranks = BYTE_VOCAB | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    parts = [bytes([byte]) for byte in piece.encode()]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        pos = min(pairs)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    assert merge_bytes(piece.encode(), ranks) == [ranks[part] for part in parts]

    suffixes = [piece[start:].encode() for start in range(len(piece) + 1)] * 16
    assert BpeMerger(ranks).merge(suffixes).to_pylist() == [
        merge_bytes(suffix, ranks) for suffix in suffixes
    ]


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+\s*|\s+"])
def test_word_splitting_caching_and_eviction_preserve_token_ids(
    monkeypatch, tokenizer, pattern
):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 10_000)
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=tokenizer.ranks, special_tokens={}
    )
    encode = bpe._Encoder(tokenizer.ranks, pattern)
    rng = random.Random(1)
    alphabet = "    aZslre'1._\n\r\t\x00\x1c\x85\xa0\u1680\u2003\u3000\u088f«é日"
    for _ in range(300):
        texts = [
            "".join(rng.choices(alphabet, k=rng.choice([0, 1, 3, 60]))) or None
            for _ in range(20)
        ]
        batch = pa.array(texts, pa.string())[rng.randrange(20) :]
        assert encode(batch).to_pylist() == [
            encoding.encode_ordinary(text or "") for text in batch.to_pylist()
        ]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    matched = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=BYTE_VOCAB, special_tokens={}
    ).encode(all_chars)
    assert set(split_pieces(all_chars, regex.compile(kind))) == set(
        bytes(matched).decode()
    )


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, tokenizer, expected_ids
):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab é\n\t'sd1９日\U0001f600 \x1ć.-", k=60))
        for _ in range(100)
    ]
    long_texts = [
        "a" * 50_000,
        " " * 20_001 + "x",
        "".join(rng.choices("etaoin", k=30_000)),
        "word " * 500_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "it's IT'S we'll \u088f's",
        "twice",
        "twice",
        *random_texts,
        *long_texts,
    ]
    encoded_df = with_conflicting_columns(make_documents(spark, texts)).withColumn(
        "ids", tokenizer.encode("text")
    )
    rows = encoded_df.select(
        "doc_id", "ids", tokenizer.decode("ids"), pack_ids("ids")
    ).collect()
    assert len(rows) == len(texts)
    for doc_id, ids, decoded, packed in rows:
        assert ids == expected_ids(texts[doc_id])
        assert (decoded, packed) == (
            (texts[doc_id] or "").encode(),
            struct.pack(f"<{len(ids)}I", *ids),
        )


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_empty_input(
    spark, tokenizer
):
    ids_df = create_small_dataframe(
        spark, [(None,), ([],), ([10**6],), ([-1, 5],), ([5, None],)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        b"",
        b"",
        None,
        None,
        None,
    ]
    assert make_documents(spark, []).select(tokenizer.encode("text")).collect() == []


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        ByteTokenizer({b"a": 0})


def test_round_trip_query_reports_digests_of_ids_and_decoded_bytes(
    spark, small_dir, expected_ids
):
    texts = pd.read_parquet(f"{small_dir}/documents.parquet").set_index("doc_id").text
    rows = bpe_round_trip(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts.index)
    for doc_id, *actual in rows:
        ids = expected_ids(texts[doc_id])
        payloads = struct.pack(f"<{len(ids)}I", *ids), texts[doc_id].encode()
        assert actual == [
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ]
