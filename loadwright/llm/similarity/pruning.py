"""Prune texts that have too many unshared shingles to be similar to any other text.

In most corpora this removes most texts. Finding them requires scanning every shingle in the corpus,
so shingles are shuffled in packed binary payloads, at six bytes per shingle. Each chunk of texts
emits one payload per hash bucket. The row indices of the shingles that occur nowhere else are then
regrouped by chunk.

Hashes are truncated for the shuffle. A collision makes a shingle look shared, so it can only keep a
text in the join, never prune it. The same is true if a retried task uses different chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from loadwright.llm.batches import (
    SLICE_ROWS,
    as_binary,
    get_bytes_and_offsets,
    sizes_to_offsets,
    iter_slices,
)
from loadwright.llm.frames import get_shuffle_partitions
from loadwright.llm.similarity.shingles import shingle_sets
from loadwright.llm.similarity.skipping import prefix_length

_CHUNK_BYTES = 1 << 23
_BUCKET_SHINGLES = 1 << 20
# Placeholder row index for a shingle shared within its chunk, which is emitted once for all its rows.
_SHARED_SENTINEL = SLICE_ROWS

# One payload per chunk also holds the chunk's keys and the unshared shingle count that prunes each.
_UNSHARED_SCHEMA = "chunk long, rows binary, keys binary, limits binary"
_BUCKETED_SCHEMA = f"{_UNSHARED_SCHEMA}, bucket long, hashes binary"


def find_isolated_keys(
    texts: DataFrame, width: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return the keys in `texts` (key, text) that are guaranteed to have no similar text."""
    num_buckets = max(get_shuffle_partitions(texts), total_shingles // _BUCKET_SHINGLES)

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _CHUNK_BYTES):
                yield _bucket_shingles(batch[row_slice], width, threshold, num_buckets)

    return (
        texts.select("key", "text")
        .mapInArrow(bucket_batches, _BUCKETED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_keep_unshared, _UNSHARED_SCHEMA)
        .groupBy("chunk")
        .applyInArrow(_select_isolated_keys, "key long")
    )


def _bucket_shingles(
    chunk: pa.RecordBatch, width: int, threshold: Fraction, num_buckets: int
):
    sets = shingle_sets(chunk["text"], width)
    sizes = np.diff(sets.offsets.to_numpy()).astype(np.int64)
    hashes = sets.values.to_numpy()
    is_unique, duplicates = _split_unique_and_duplicates(hashes)
    row_indices = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
    row_indices = np.append(
        row_indices[is_unique], np.full(len(duplicates), _SHARED_SENTINEL, np.uint16)
    )
    hashes = np.append(hashes[is_unique], duplicates)

    bucket_ids = ((hashes >> 32) % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, counts = np.unique(bucket_ids[order], return_counts=True)

    keys = chunk["key"].to_numpy().tobytes()
    chunk_id = xxhash.xxh3_64_intdigest(keys) >> 1
    header_mask = [i == chunk_id % len(used_buckets) for i in range(len(used_buckets))]
    header = {"keys": keys, "limits": prefix_length(sizes, threshold).tobytes()}
    return pa.record_batch(
        {
            "chunk": np.full(len(used_buckets), chunk_id, np.int64),
            "rows": as_binary(row_indices[order], sizes_to_offsets(counts)),
            **{
                column: pa.array(
                    [value if has_header else None for has_header in header_mask],
                    pa.binary(),
                )
                for column, value in header.items()
            },
            "bucket": used_buckets.astype(np.int64),
            "hashes": as_binary(
                hashes[order].astype(np.uint32), sizes_to_offsets(counts)
            ),
        }
    )


def _keep_unshared(payloads: pa.Table) -> pa.Table:
    hashes, _ = get_bytes_and_offsets(payloads["hashes"].combine_chunks())
    row_indices, offsets = get_bytes_and_offsets(payloads["rows"].combine_chunks())
    row_indices = row_indices.view(np.uint16)
    is_unshared = _split_unique_and_duplicates(hashes.view(np.uint32))[0] & (
        row_indices != _SHARED_SENTINEL
    )
    unshared_rows = as_binary(
        row_indices[is_unshared],
        sizes_to_offsets(is_unshared)[offsets // row_indices.itemsize],
    )
    return payloads.select(["chunk", "keys", "limits"]).add_column(
        1, "rows", unshared_rows
    )


def _split_unique_and_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur once, and the distinct duplicated values.

    Finds duplicates by sorting, which needs less memory than hashing.
    """
    sorted_values = np.sort(values)
    duplicates = pc.unique(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])
    return (
        ~pc.is_in(values, duplicates).to_numpy(zero_copy_only=False),
        duplicates.to_numpy(),
    )


def _select_isolated_keys(payloads: pa.Table) -> pa.Table:
    keys, limits = (
        get_bytes_and_offsets(payloads[column].combine_chunks().drop_null()[:1])[
            0
        ].view(np.int64)
        for column in ("keys", "limits")
    )
    row_indices = get_bytes_and_offsets(payloads["rows"].combine_chunks())[0].view(
        np.uint16
    )
    unshared_counts = np.bincount(row_indices, minlength=len(keys))[: len(keys)]
    return pa.table({"key": keys[unshared_counts >= limits]})
