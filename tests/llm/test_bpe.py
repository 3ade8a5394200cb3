from __future__ import annotations

import base64
import os
from hashlib import sha256
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm.bpe import SPLIT_PATTERN, Tokenizer
from loadwright.llm.merge_trees import BpeMerger, merge_piece
from loadwright.llm.queries import VOCABULARY, load_multilingual_tokenizer
from tests.llm.corpus import make_documents_df
from tests.support import make_df


@pytest.fixture(scope="module")
def published():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_multilingual_tokenizer(spark)


@settings(max_examples=300, deadline=None)
@given(
    st.text("ab", min_size=6, max_size=40),
    st.lists(st.text("ab", min_size=2, max_size=5)),
)
def test_tree_merge_matches_linear_search(piece, merged_tokens):
    ranks = {
        token.encode(): rank
        for rank, token in enumerate(dict.fromkeys(["a", "b", *merged_tokens]))
    }
    parts = [character.encode() for character in piece]
    while pairs := [
        (ranks[left + right], i)
        for i, (left, right) in enumerate(zip(parts, parts[1:]))
        if left + right in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert merge_piece(piece.encode(), ranks) == [ranks[part] for part in parts]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), max_size=20), st.integers(0, 400)
)
def test_batch_merge_matches_per_piece_merge(merged_tokens, num_pieces):
    tokens = dict.fromkeys(
        [*map(str.encode, merged_tokens), *(bytes([byte]) for byte in range(256))]
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    rng = Random(num_pieces)
    pieces = [
        bytes(rng.choices(b"ab", k=rng.randint(1, 33))) for _ in range(num_pieces)
    ]
    actual = BpeMerger(ranks).merge(pa.array(pieces, pa.binary()))
    assert actual.to_pylist() == [merge_piece(piece, ranks) for piece in pieces]


def test_whitespace_splitting_matches_tiktoken(spark, tokenizer, published):
    whitespace = [
        character for character in map(chr, range(0x3100)) if character.isspace()
    ]
    texts = [f"a{x}{y}{z}b" for x, y, z in product(" \n", whitespace, whitespace)]
    texts += [
        "".join(text)
        for size in range(6)
        for text in product("s' \n\u00a0", repeat=size)
    ]
    for text, ids in (
        make_documents_df(spark, texts)
        .select("text", tokenizer.encode("text"))
        .collect()
    ):
        assert ids == published.encode_ordinary(text)


def test_custom_pattern_allows_merges_across_whitespace(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"a ": 256, b"a b": 257}
    ids = Tokenizer(spark, ranks, "(?s).+").encode("text")
    assert make_documents_df(spark, ["a ba b"]).select(ids).first()[0] == [257, 257]


def test_encoding_matches_tiktoken_and_round_trips(spark, tokenizer, published):
    rng = Random(0)
    code_points = [*range(0x3400), *range(0xA700, 0xAC00), *range(0xE000, 0x40000, 7)]
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in code_points),
        "<|endoftext|> it's  12\n\n x ",
    ]
    texts += ["".join(rng.choices("ab1' \n\t\x1c\x85é!", k=60)) for _ in range(200)]
    encoded_df = make_documents_df(spark, texts).withColumn(
        "ids", tokenizer.encode("text")
    )
    for row in encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect():
        assert row.ids == published.encode_ordinary(row.text)
        assert row.decoded == row.text.encode()


def test_round_trip_digests_handle_edge_cases_and_empty_input(
    odd_docs, no_docs, tokenizer, published
):
    for text, actual in odd_docs.select("text", tokenizer.round_trip("text")).collect():
        ids = published.encode_ordinary(text or "")
        contents = np.array(ids, "<u4"), (text or "").encode()
        digests = (sha256(content).hexdigest() for content in contents)
        assert tuple(actual) == (len(ids), *digests, ids)
    assert no_docs.select(tokenizer.round_trip("text")).collect() == []


def test_unknown_ids_decode_to_null(spark, tokenizer):
    ids_df = make_df(
        spark, "ids array<int>", ([],), (None,), ([1, None],), ([-1],), ([10**6],)
    )
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        b""
    ] + [None] * 4


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError):
        Tokenizer(spark, {b"a": 0})
