"""Byte-level BPE merging using a segment tree over each piece's byte positions.

`merge_piece` processes a single piece. `BpeMerger` vectorises across many pieces, applying one
merge per tree at each step, which produces the same ids at a fraction of the cost.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from loadwright.llm.batches import get_bytes_and_offsets, sizes_to_offsets

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_NO_PAIR = 1 << 62
_NO_PART = -1
_LONG_PIECE_BYTES = 10_000
# Below this many trees, a vectorised step is slower than updating each tree individually.
_MIN_TREES = 24


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece in O(n log n) by repeatedly merging its leftmost lowest-ranked pair.

    The segment tree has one leaf per byte position. An active token's leaf holds the rank of the
    pair starting there, with the position in its low bits, so the root identifies the next merge.
    Each merge updates three leaves: those of the two merged tokens and their left neighbour.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    position_bits = size.bit_length()
    # Lists are faster, but take five times the memory of arrays.
    make_buffer = list if size < _LONG_PIECE_BYTES else partial(array, "q")
    next_pos = make_buffer(range(1, size + 2))
    prev_pos = make_buffer(range(-1, size))

    def compute_leaf(start: int) -> int:
        stop = next_pos[next_pos[start]]
        rank = ranks.get(piece[start:stop]) if stop <= size else None
        return _NO_PAIR if rank is None else rank << position_bits | start

    def update_leaf(position: int, value: int) -> None:
        node = size + position
        while node and tree[node] != value:
            tree[node] = value
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    tree = make_buffer(map(compute_leaf, range(size))) * 2
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    while tree[1] != _NO_PAIR:
        start = tree[1] & ((1 << position_bits) - 1)
        right_start = next_pos[start]
        next_pos[start] = next_pos[right_start]
        prev_pos[next_pos[start]] = start
        update_leaf(right_start, _NO_PAIR)
        if start:
            update_leaf(prev_pos[start], compute_leaf(prev_pos[start]))
        update_leaf(start, compute_leaf(start))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class BpeMerger:
    """Applies BPE merges to batches of pieces. The vocabulary must include every single byte."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = ranks
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank << 32
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        # The index reuses its hash table across lookups and returns -1 for an unknown pair.
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_PAIR])

    def merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece. Pieces must be non-empty."""
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(_NO_PART).to_numpy()
        _, heights = np.frexp(pc.binary_length(pieces).to_numpy())
        heights[vocab_ids != _NO_PART] = 0

        matches = vocab_ids[heights == 0]
        merged = [
            pa.ListArray.from_arrays(
                np.arange(len(matches) + 1, dtype=np.int32), matches
            )
        ]
        for height in np.unique(heights[heights > 0]).tolist():
            batch = pieces.filter(heights == height)
            if len(batch) < _MIN_TREES:
                ids = [merge_piece(piece, self.ranks) for piece in batch.to_pylist()]
                merged.append(pa.array(ids, _TOKEN_IDS_TYPE))
            else:
                merged.append(self._merge_side_by_side(batch, height))
        return pa.concat_arrays(merged).take(
            np.argsort(np.argsort(heights, kind="stable"))
        )

    def _merge_side_by_side(self, pieces: pa.BinaryArray, height: int) -> pa.ListArray:
        """Merge a batch of pieces, each padded to 2^height leaves with at least one end marker."""
        data, offsets = get_bytes_and_offsets(pieces)
        padded_ids = np.full((len(pieces), 1 << height), _NO_PART)
        padded_ids[np.arange(1 << height) < np.diff(offsets)[:, None]] = self._byte_ids[
            data
        ]
        ids = padded_ids.ravel()
        positions = np.arange(padded_ids.size)
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)
        leaves = np.full(padded_ids.size, _NO_PAIR)

        def update_leaves(starts: np.ndarray) -> None:
            pair_indices = self._pairs.get_indexer(
                ids[starts] << 32 | ids[next_pos[starts]]
            )
            leaves[starts] = self._pair_ranks[pair_indices] | starts

        update_leaves(positions[ids != _NO_PART])
        levels = [leaves]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

        roots = levels[-1]
        while len(best_pairs := roots[roots < _NO_PAIR]):
            starts = best_pairs & 0xFFFFFFFF
            right_starts = next_pos[starts]
            ids[starts], ids[right_starts] = best_pairs >> 32, _NO_PART
            next_pos[starts] = next_pos[right_starts]
            prev_pos[next_pos[starts]] = starts

            leaves[right_starts] = _NO_PAIR
            update_leaves(new_pair_starts := np.append(starts, prev_pos[starts]))
            changed = np.append(new_pair_starts, right_starts)
            for children, parents in pairwise(levels):
                parents[changed >> 1] = np.minimum(
                    children[changed], children[changed ^ 1]
                )
                changed >>= 1

        is_token = padded_ids != _NO_PART
        id_offsets = sizes_to_offsets(is_token.sum(axis=1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            id_offsets, padded_ids[is_token].astype(np.int32)
        )
