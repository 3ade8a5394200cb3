"""Byte-level BPE tokenizer that encodes and decodes text using a published rank file."""

from __future__ import annotations

import base64
import hashlib
import re
import string
from collections.abc import Mapping
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from loadwright.llm.batches import (
    as_binary,
    get_bytes_and_offsets,
    sizes_to_offsets,
    broadcast_model,
    make_text_udf,
)
from loadwright.llm.frames import WHITESPACE
from loadwright.llm.merge_trees import BpeMerger

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. `regex` recognises them but tiktoken does not, so
# they are split as symbols to match tiktoken.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_PATTERN = re.compile(
    "["
    + re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
    )
    + "]"
)
# A much faster prefilter that rules out most Latin, Greek and Cyrillic text.
_NEWER_UNICODE_PREFILTER = re.compile(r"[^\x00-\u0557]")

# UTF-8 lead bytes of control characters and of all Unicode whitespace.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_WHITESPACE = np.isin(np.arange(256), list(WHITESPACE.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40


class Tokenizer:
    """Column functions that encode and decode with one vocabulary, without special tokens.

    Rows are processed independently and without truncation, so duplicate rows, extra columns and
    empty DataFrames need no special handling. Null and empty texts both encode to an empty array.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self._codec = broadcast_model(spark, _Codec(dict(ranks), pattern))

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a local rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in lines},
            pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""
        codec = self._codec
        return make_text_udf(lambda texts: codec.value.encode(texts), "array<int>")(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null for a null array or any null or unknown id."""
        codec = self._codec

        def decode(id_lists: pa.Array) -> pa.Array:
            return codec.value.decode(id_lists)

        return arrow_udf(decode, "binary")(ids)

    def round_trip(self, text: Column | str, keep_ids: bool = True) -> Column:
        """Encode and decode text in one pass.

        Returns a struct of n_tokens, ids_sha256, decoded_sha256 and, if `keep_ids` is set,
        token_ids. The ids are hashed as little-endian 32-bit integers.
        """
        codec = self._codec
        fields = {
            "n_tokens": "long",
            "ids_sha256": "string",
            "decoded_sha256": "string",
        }
        fields |= {"token_ids": "array<int>"} if keep_ids else {}

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            columns = {
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids_sha256": _sha256_digests(
                    row.values.to_numpy().astype("<u4") for row in ids
                ),
                "decoded_sha256": _sha256_digests(codec.value.decode(ids).to_pylist()),
                "token_ids": ids,
            }
            return pa.StructArray.from_arrays(
                [columns[name] for name in fields], list(fields)
            )

        return make_text_udf(
            round_trip_batch, ", ".join(map(" ".join, fields.items()))
        )(text)


class _Codec:
    """Per-worker tokenizer state: the vocabulary and a bounded cache of packed ids by word."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        self.pattern = regex.compile(pattern)
        self.splits_words = pattern == SPLIT_PATTERN
        self.merger = BpeMerger(ranks)
        self.tokens = self.merger.tokens
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = self._word_bounds(data, offsets)
        words = as_binary(data, boundaries).view(pa.string()).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._recall(words.dictionary).take(words.indices)
        )
        id_offsets = id_offsets[boundaries.searchsorted(offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(id_offsets, pa.int32()), ids.view(np.int32)
        )

    def decode(self, lists: pa.ListArray) -> pa.Array:
        ids = lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        offsets = pa.array(
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        tokens = self.tokens.take(pc.if_else(in_range, ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=lists.is_null()), b""
        )

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return word boundaries at which texts can be split without changing pre-tokenization.

        `SPLIT_PATTERN` always starts a piece at the last whitespace character before non-whitespace
        and at punctuation that follows a letter. With any other pattern, each text is one word.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_words:
            is_boundary[:-2] = (
                _IS_WHITESPACE[data[:-1]] & ~_MAY_START_WHITESPACE[data[1:]]
            )
            is_boundary[offsets - 1] = False
            is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, unique_words: pa.StringArray) -> pa.BinaryArray:
        """Look up each word's packed ids in the cache, encoding all misses in one batch."""
        words = unique_words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self.cache.get, words)), pa.binary())
        is_miss = cached_ids.is_null()
        misses = words[is_miss.to_numpy(zero_copy_only=False)]
        encoded = self._encode_words(misses)
        if len(self.cache) >= _MAX_CACHED_WORDS:
            self.cache.clear()
        cacheable = (
            pc.binary_length(unique_words).filter(is_miss).to_numpy()
            <= _MAX_CACHED_WORD_LENGTH
        )
        self.cache.update(
            zip(
                misses[cacheable],
                encoded.filter(cacheable).to_numpy(zero_copy_only=False),
            )
        )
        return pc.replace_with_mask(cached_ids, is_miss, encoded)

    def _encode_words(self, words: np.ndarray) -> pa.BinaryArray:
        word_pieces = list(map(self._split, words))
        pieces = pa.array(
            list(chain.from_iterable(word_pieces)), pa.binary()
        ).dictionary_encode()
        ids = self.merger.merge(pieces.dictionary).take(pieces.indices)
        word_offsets = ids.offsets.to_numpy()[
            sizes_to_offsets(list(map(len, word_pieces)))
        ]
        return as_binary(ids.values.to_numpy(), word_offsets)

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not (
            _NEWER_UNICODE_PREFILTER.search(text)
            and _NEWER_UNICODE_PATTERN.search(text)
        ):
            is_single_piece = self.splits_words and text.removeprefix(" ").isalpha()
            return (
                [text]
                if is_single_piece
                else self.pattern.findall(text, concurrent=False)
            )
        offsets = accumulate(
            map(len, self.pattern.findall(_NEWER_UNICODE_PATTERN.sub("#", text))),
            initial=0,
        )
        return [text[start:stop] for start, stop in pairwise(offsets)]


def _sha256_digests(buffers) -> pa.Array:
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )
