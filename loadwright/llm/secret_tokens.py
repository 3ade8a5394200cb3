"""Tokenization and feature extraction for the secret tagger.

A token is a run of ASCII letters and digits, a run of non-ASCII characters, or a single
punctuation mark. A chunk is a run of tokens that could form one credential, like `ab1-c/D+2.e`.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loadwright.llm.batches import (
    get_bytes_and_offsets,
    sizes_to_offsets,
    sizes_to_segment_ids,
)

NUM_TOKEN_TEMPLATES = 12

# Keywords that indicate a secret, keywords that indicate a harmless look-alike, and well-known
# API key prefixes. Words are matched on their first eight letters, lowercased.
SECRET_WORDS = (
    "apikey auth bearer credential key pass passphrase passwd password pwd secret token"
).split()
HARMLESS_WORDS = (
    "build checksum commit date file host id name path user uuid version".split()
)
KEY_PREFIXES = "gho ghp glpat hf npm pk sk xoxb xoxp".split()

_BLANK, _WORD, _FOREIGN, _MARK = range(4)
_LOWER, _UPPER, _DIGIT, _NOT_HEX = 1, 2, 4, 8
_LENGTH_BINS = (2, 4, 6, 9, 12, 16, 20, 28, 40)
_SWITCH_BINS = (1, 2, 3, 5, 8, 13)


def _build_byte_lookup(default: int, *entries: tuple[str, int]) -> np.ndarray:
    table = np.full(256, default, np.uint8)
    for characters, value in entries:
        table[list(characters.encode("latin-1"))] = value
    return table


_ALPHANUMERIC = string.ascii_letters + string.digits
_BYTE_KIND = _build_byte_lookup(
    _MARK,
    (string.whitespace, _BLANK),
    (_ALPHANUMERIC, _WORD),
    ("".join(map(chr, range(0x80, 0x100))), _FOREIGN),
)
_BYTE_FLAGS = _build_byte_lookup(
    0,
    (string.ascii_lowercase, _LOWER | _NOT_HEX),
    (string.ascii_uppercase, _UPPER | _NOT_HEX),
    ("abcdef", _LOWER),
    ("ABCDEF", _UPPER),
    (string.digits, _DIGIT),
)
_IN_CHUNK = _build_byte_lookup(0, (_ALPHANUMERIC + "+/_.-", 1)).astype(bool)
_IS_ASSIGNMENT_OPERATOR = _build_byte_lookup(0, ("=:", 1)).astype(bool)
_LENGTH_BIN = np.digitize(np.arange(64), _LENGTH_BINS).astype(np.int16)
_SWITCH_BIN = np.digitize(np.arange(16), _SWITCH_BINS).astype(np.int16)
_PREFIX_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
_KNOWN_HEADS, _WORD_GROUPS = np.array(
    sorted(
        (int.from_bytes(word[:8].encode(), "little"), group)
        for group, words in enumerate(
            (SECRET_WORDS, HARMLESS_WORDS, KEY_PREFIXES), start=1
        )
        for word in words
    ),
    np.uint64,
).T


@dataclass(frozen=True)
class Tokens:
    """Per-token arrays: text index, [begin, end) byte offsets in it, start flag and features."""

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    starts: np.ndarray
    features: list[np.ndarray]


def extract_tokens(texts: pa.Array) -> Tokens:
    data, offsets = get_bytes_and_offsets(texts)
    kind = _BYTE_KIND.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _MARK)
    is_boundary[offsets] = True
    non_blank = kind != _BLANK
    begin = np.flatnonzero(is_boundary[:-1] & non_blank)
    end = np.flatnonzero(is_boundary[1:] & non_blank) + 1
    token_counts = np.diff(begin.searchsorted(offsets))
    text_ids = sizes_to_segment_ids(token_counts)
    starts = np.diff(text_ids, prepend=-1) > 0
    features = (
        _extract_features(data, begin, end, text_ids, starts)
        if len(text_ids)
        else [text_ids] * NUM_TOKEN_TEMPLATES
    )
    base_offsets = np.repeat(offsets[:-1], token_counts)
    return Tokens(text_ids, begin - base_offsets, end - base_offsets, starts, features)


def _extract_features(
    data: np.ndarray,
    begin: np.ndarray,
    end: np.ndarray,
    text_ids: np.ndarray,
    starts: np.ndarray,
) -> list[np.ndarray]:
    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * ~starts

    first_byte = data[begin]
    is_punct = _BYTE_KIND[first_byte] == _MARK
    is_adjacent = (begin == np.roll(end, 1)) & ~starts

    # Unlike words, random strings switch often between lowercase, uppercase and digits.
    byte_flags = _BYTE_FLAGS.take(data)
    token_flags = np.bitwise_or.reduceat(byte_flags, begin).astype(np.int16)
    char_class = byte_flags & (_LOWER | _UPPER | _DIGIT)
    switch_offsets = (
        np.flatnonzero(
            (char_class[1:] != char_class[:-1])
            & (char_class[1:] > 0)
            & (char_class[:-1] > 0)
        )
        + 1
    )
    switch_tokens = begin.searchsorted(switch_offsets, "right") - 1
    switch_counts = np.bincount(
        switch_tokens[begin[switch_tokens] < switch_offsets], minlength=len(begin)
    )
    length_bin = _LENGTH_BIN.take(end - begin, mode="clip")
    shape = np.where(
        is_punct, 1 + first_byte.astype(np.int16), 129 + token_flags * 10 + length_bin
    )

    is_chunk_start = ~(is_adjacent & _IN_CHUNK[first_byte] & lag(_IN_CHUNK[first_byte]))
    chunk_starts = np.flatnonzero(is_chunk_start)
    chunk_sizes = np.diff(chunk_starts, append=len(begin))
    chunk_length_bin = _LENGTH_BIN.take(
        end[chunk_starts + chunk_sizes - 1] - begin[chunk_starts], mode="clip"
    )
    chunk_switch_bin = _SWITCH_BIN.take(
        np.add.reduceat(switch_counts, chunk_starts), mode="clip"
    )
    chunk_flags = np.bitwise_or.reduceat(token_flags, chunk_starts)

    # Encode the last word before each chunk, skipping punctuation, and any `=` or `:` in between.
    word_group = _lookup_word_groups(data, begin, end - begin)
    word_idx = np.where(~is_punct | starts, np.arange(len(begin)), 0)
    prev_word_idx = np.where(
        starts, word_idx, np.roll(np.maximum.accumulate(word_idx), 1)
    )[chunk_starts]
    operator_cumsum = sizes_to_offsets(_IS_ASSIGNMENT_OPERATOR[first_byte])
    left_context = (
        word_group[prev_word_idx] * 2
        + (operator_cumsum[chunk_starts] > operator_cumsum[prev_word_idx])
    ) * (prev_word_idx < chunk_starts)

    # Document-level feature: distinguish prose from punctuation-heavy or assignment-heavy text.
    token_counts = np.maximum(np.bincount(text_ids), 1)
    punct_ratio, assign_ratio = (
        np.bincount(text_ids, mask) / token_counts
        for mask in (is_punct, _IS_ASSIGNMENT_OPERATOR[first_byte])
    )
    doc_kind = ((punct_ratio > 0.35).astype(np.int16) + 2 * (assign_ratio > 0.08))[
        text_ids[chunk_starts]
    ]

    chunk_features = [
        chunk_length_bin * 7 + chunk_switch_bin,
        left_context * 16 + chunk_flags,
        left_context * 10 + chunk_length_bin,
        word_group[chunk_starts] * 7 + chunk_switch_bin,
        doc_kind * 7 + chunk_switch_bin,
    ]
    return [
        shape,
        length_bin * 7 + _SWITCH_BIN.take(switch_counts, mode="clip"),
        lag(shape) * 2 + is_adjacent,
        lag(lag(shape)),
        np.roll((shape * 2 + is_adjacent) * ~starts, -1),
        (word_group * 4 + lag(word_group)) * 4 + np.roll(word_group * ~starts, -1),
        np.repeat(chunk_flags * 10 + chunk_length_bin, chunk_sizes) * 2
        + is_chunk_start,
        *(np.repeat(values.astype(np.int16), chunk_sizes) for values in chunk_features),
    ]


def _lookup_word_groups(
    data: np.ndarray, begin: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Return the one-based index of the keyword list containing each token, or 0 if none does."""
    padded = np.append(data | 0x20, np.zeros(8, np.uint8))
    prefixes = np.ndarray(len(data), "<u8", padded, strides=1)[begin]
    prefixes &= _PREFIX_MASKS.take(length, mode="clip")
    indices = np.minimum(_KNOWN_HEADS.searchsorted(prefixes), len(_KNOWN_HEADS) - 1)
    return _WORD_GROUPS[indices].astype(np.int16) * (_KNOWN_HEADS[indices] == prefixes)
