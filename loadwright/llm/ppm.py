"""Compute code lengths with prediction by partial matching (PPM-C with exclusion, static counts).

An n-gram is a byte and its preceding bytes, packed into an integer after a leading sentinel bit.
Dropping the last byte gives its context, which is a node of the context tree. Dropping the first
byte gives the same symbol in the parent node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from loadwright.llm.batches import get_bytes_and_offsets

MAX_ORDER = 6
_ALPHABET_SIZE = 256


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's n-gram (up to `order` context bytes from its text) and text offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    padded = np.concatenate((np.zeros(8, np.uint8), data))
    windows = np.ndarray(len(data), ">i8", padded, offset=1, strides=1)
    ngrams = truncate_ngrams(windows.astype(np.int64), order)
    for position in range(order):
        near_start = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[near_start] = truncate_ngrams(ngrams[near_start], position)
    return ngrams, offsets


def truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate n-grams to `order` context bytes. Inputs must be of at least that order."""
    sentinel_bit = 1 << 8 * (order + 1)
    return ngrams & (sentinel_bit - 1) | sentinel_bit


class ContextTree:
    """N-gram counts for one language. Each node's parent must exist and contain all its symbols."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        sort_idx = np.argsort(ngrams)
        self.order = order
        self.grams = ngrams[sort_idx]
        self.counts = counts[sort_idx]
        self.nodes, node_idx, self.symbols = np.unique(
            self.grams >> 8, return_inverse=True, return_counts=True
        )
        parent_counts = np.zeros(len(ngrams), np.int64)
        for depth in range(1, order + 1):
            at_depth = self.grams >> 8 * (depth + 1) == 1
            parent_idx = self.grams.searchsorted(
                truncate_ngrams(self.grams[at_depth], depth - 1)
            )
            parent_counts[at_depth] = self.counts[parent_idx]
        self.totals = np.bincount(node_idx, self.counts)
        # Count excluded from the parent's total after an escape from each node.
        self.excluded = np.bincount(node_idx, parent_counts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte.

        A node assigns a symbol the probability count / (total + symbols) and uses the remaining
        mass to escape to its parent. Symbols already seen in a longer context are excluded. After
        an escape from the root, the remaining bytes are uniformly distributed.
        """
        bits = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        n_seen = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for depth in range(self.order, -1, -1):
            keys = truncate_ngrams(ngrams, depth)
            node, has_node = _search_sorted(self.nodes, keys >> 8)
            edge, has_edge = _search_sorted(self.grams, keys)
            active = pending & has_node & (ngrams >> 8 * (depth + 1) > 0)
            n_new = self.symbols[node] - n_seen
            escape = np.where(self.symbols[node] < _ALPHABET_SIZE, n_new, 0)
            weight = np.where(has_edge, self.counts[edge], escape)
            total = self.totals[node] - excluded + escape
            has_cost = active & (n_new > 0)
            bits[has_cost] += np.log2(total[has_cost] / weight[has_cost])
            pending &= ~(active & has_edge)
            n_seen[active], excluded[active] = (
                self.symbols[node[active]],
                self.excluded[node[active]],
            )
        bits[pending] += np.log2(_ALPHABET_SIZE - n_seen[pending])
        return bits


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(sorted_values.searchsorted(keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
