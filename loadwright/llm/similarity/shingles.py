"""Represent each text as its set of distinct word shingles, stored as sorted 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loadwright.llm.batches import sizes_to_offsets, iter_slices, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct shingle hashes of each text, after lower-casing ASCII letters.

    A text with fewer than `width` words has one shingle, or none if it has no words.
    """
    return pa.concat_arrays(
        [_hash_shingles(texts[row_slice], width) for row_slice in iter_slices(texts)]
    )


def set_summaries(texts: pa.Array, width: int) -> pa.StructArray:
    """Return the size and 128-bit digest of each text's shingle set. Equal sets share a digest."""
    sets = shingle_sets(texts, width)
    hashes = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy()
    digests = [
        xxhash.xxh3_128_digest(hashes[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
    columns = [pa.array(np.diff(offsets), pa.int64()), pa.array(digests, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest"])


def _hash_shingles(texts: pa.Array, width: int) -> pa.ListArray:
    words, text_ids = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    padded_hashes = np.append(
        word_hashes[words.indices.to_numpy()], np.zeros(width, np.uint64)
    )

    word_counts = np.bincount(text_ids, minlength=len(texts))
    remaining_words = np.cumsum(word_counts)[text_ids] - np.arange(len(text_ids))
    hashes = np.zeros(len(text_ids), np.uint64)
    for offset in range(width):
        hashes = (
            hashes
            + padded_hashes[offset : offset + len(text_ids)]
            * (offset < remaining_words)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)

    is_shingle_start = remaining_words >= np.minimum(word_counts, width)[text_ids]
    hashes = hashes[is_shingle_start].view(np.int64)
    text_ids = text_ids[is_shingle_start]
    for start, stop in pairwise(sizes_to_offsets(np.bincount(text_ids)).tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    sizes = np.bincount(text_ids[is_first], minlength=len(texts))
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), hashes[is_first]
    )
