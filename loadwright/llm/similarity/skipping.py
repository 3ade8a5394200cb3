"""Set similarity join within one tile, using prefix filtering and set relations.

Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017),
describe the two optimisations:

- Index-level skipping: each token's posting list is split into blocks by set size, each sorted by
  token position. Once an entry's position is too late to reach the required overlap, the rest of
  its block can be skipped.
- Answer-level skipping: a set that is very similar to one already probed does not probe the index.
  It reuses that set's overlaps, adjusted using the posting lists of the few tokens that differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from loadwright.llm.batches import sizes_to_offsets, sizes_to_segment_ids


def ceil_fraction(sizes, fraction: Fraction):
    """Return ceil(size * fraction) for each size, using exact integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def prefix_length(sizes, threshold: Fraction):
    """Return the prefix filter length for each set size.

    Any subset of this length shares at least one token with every similar set.
    """
    return sizes - ceil_fraction(sizes, threshold) + 1


def find_similar_sets(
    tokens: np.ndarray, sizes: np.ndarray, query_mask: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (set id, ids of similar sets, including itself) for each set in `query_mask`.

    Jaccard distance is a metric, so probing a pivot set with the threshold lowered by `radius`
    returns a superset of the matches of every set within `radius` of that pivot.
    """
    radius = min(1 - threshold, threshold) / 2
    index = BlockIndex(tokens, sizes, threshold - radius)
    pending = query_mask.copy()
    for pivot in np.flatnonzero(query_mask):
        if not pending[pivot]:
            continue
        candidates, overlaps = index.probe(pivot)
        neighbours = candidates[
            pending[candidates] & index.reach(pivot, candidates, overlaps, 1 - radius)
        ]
        pending[neighbours] = False
        for neighbour in neighbours:
            neighbour_overlaps = (
                overlaps + index.overlap_change(pivot, neighbour)[candidates]
            )
            yield neighbour, candidates[
                index.reach(neighbour, candidates, neighbour_overlaps, threshold)
            ]


class BlockIndex:
    """Inverted index over non-empty sets, with tokens renumbered by ascending frequency."""

    def __init__(
        self, tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> None:
        self.sizes = sizes
        self.offsets = sizes_to_offsets(sizes)
        self.threshold = threshold
        set_ids = sizes_to_segment_ids(sizes)
        _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        frequency_order = np.argsort(counts, kind="stable")
        self.tokens = (
            np.sort(set_ids << 32 | np.argsort(frequency_order)[codes]) & 0xFFFFFFFF
        )

        # Concatenate the posting lists, sorted by token, set size and position.
        # Sizes and positions are below `span`, so it serves as the radix for packing composite keys.
        self.span = int(sizes.max()) + 1
        positions = np.arange(len(set_ids)) - self.offsets[set_ids]
        block_keys = self.tokens * self.span + sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        self.holders = set_ids[order]
        self.list_offsets = sizes_to_offsets(counts[frequency_order])
        self.blocks, lengths = np.unique(block_keys, return_counts=True)
        self.block_offsets = sizes_to_offsets(lengths)
        self.entries = sizes_to_segment_ids(lengths) * self.span + positions[order]

    def probe(self, set_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the sets similar to `set_id` and how many tokens each shares with it."""
        candidates = np.unique(self.holders[self.entries_to_visit(set_id)])
        token_mask = np.zeros(len(self.list_offsets), np.int32)
        token_mask[self._tokens_of(set_id)] = 1
        hits = token_mask[
            self.tokens[
                _concat_ranges(self.offsets[candidates], self.offsets[candidates + 1])
            ]
        ]
        overlaps = np.add.reduceat(
            hits, sizes_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        is_similar = self.reach(set_id, candidates, overlaps, self.threshold)
        return candidates[is_similar], overlaps[is_similar]

    def entries_to_visit(self, set_id: int) -> np.ndarray:
        """Return the indices of the postings that pass the prefix, length and position filters.

        These are the leading entries of each block that can contain a first match with `set_id`.
        """
        size = int(self.sizes[set_id])
        threshold = self.threshold
        overlap_fraction = threshold / (1 + threshold)
        prefix_keys = (
            self._tokens_of(set_id)[: prefix_length(size, threshold)] * self.span
        )
        remaining_tokens = size - np.arange(len(prefix_keys))
        max_sizes = (
            remaining_tokens
            * overlap_fraction.denominator
            // overlap_fraction.numerator
            - size
        )
        blocks = _concat_ranges(
            self.blocks.searchsorted(prefix_keys + ceil_fraction(size, threshold)),
            self.blocks.searchsorted(
                prefix_keys + np.minimum(max_sizes, self.span - 1), "right"
            ),
        )
        candidate_sizes = self.blocks[blocks] % self.span
        max_positions = candidate_sizes - ceil_fraction(
            size + candidate_sizes, overlap_fraction
        )
        ends = self.entries.searchsorted(blocks * self.span + max_positions, "right")
        return _concat_ranges(self.block_offsets[blocks], ends)

    def overlap_change(self, pivot: int, neighbour: int) -> np.ndarray:
        """Return each set's overlap with `neighbour` minus its overlap with `pivot`."""
        if pivot == neighbour:
            return np.zeros(len(self.sizes), np.int64)
        old = self._tokens_of(pivot)
        new = self._tokens_of(neighbour)
        return self._holdings(_exclude_tokens(new, old)) - self._holdings(
            _exclude_tokens(old, new)
        )

    def reach(
        self,
        set_id: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
        threshold: Fraction,
    ):
        """Return a mask of the candidates whose Jaccard similarity to `set_id` meets `threshold`."""
        return overlaps >= ceil_fraction(
            self.sizes[set_id] + self.sizes[candidates] - overlaps, threshold
        )

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]

    def _holdings(self, tokens: np.ndarray) -> np.ndarray:
        entries = _concat_ranges(
            self.list_offsets[tokens], self.list_offsets[tokens + 1]
        )
        return np.bincount(self.holders[entries], minlength=len(self.sizes))


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges [start, stop) into one array."""
    lengths = np.maximum(stops - starts, 0)
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _exclude_tokens(tokens: np.ndarray, sorted_exclusions: np.ndarray) -> np.ndarray:
    return tokens[
        sorted_exclusions.take(sorted_exclusions.searchsorted(tokens), mode="clip")
        != tokens
    ]
