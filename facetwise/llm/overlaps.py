"""Exact Jaccard similarity between the shingle sets of one tile."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from facetwise.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from facetwise.llm.shingles import ShingleSets

# Shingles found in at least 1 in N sets go in a bitmap, which at that density is smaller and faster than a list.
_DENSE_FREQUENCY_DIVISOR = 32


class OverlapIndex:
    """Finds sets with a Jaccard similarity of at least ``percent``, indexing only shingles that occur in multiple sets.

    Pages generated from one template share a few hundred shingles, which the bitmap compares 64 at a time.
    """

    def __init__(self, sets: ShingleSets, percent: int) -> None:
        shingle_ids = pa.array(sets.hashes).dictionary_encode().indices.to_numpy()
        doc_frequencies = np.bincount(shingle_ids)
        is_dense = (doc_frequencies > 1) & (
            doc_frequencies * _DENSE_FREQUENCY_DIVISOR >= len(sets.sizes)
        )
        dense_mask = is_dense[shingle_ids]
        sparse_mask = ((doc_frequencies > 1) & ~is_dense)[shingle_ids]
        self._sizes = sets.sizes
        self._percent = percent
        self._n_shared = segment_sums(dense_mask | sparse_mask, sets.sizes)

        bit_positions = (np.cumsum(is_dense, dtype=np.uint64) - np.uint64(1))[
            shingle_ids[dense_mask]
        ]
        self._bits = np.zeros((len(sets.sizes), is_dense.sum() // 64 + 1), np.uint64)
        word_indices = lengths_to_segment_ids(sets.sizes)[
            dense_mask
        ] * self._bits.shape[1] + (bit_positions >> 6).view(np.int64)
        np.add.at(self._bits.reshape(-1), word_indices, 1 << (bit_positions & 63))

        self._shingles = shingle_ids[sparse_mask]
        self._n_listed = segment_sums(sparse_mask, sets.sizes)
        self._starts = lengths_to_offsets(self._n_listed)
        self._marked = np.zeros(len(doc_frequencies), bool)

    def merged(self, components: np.ndarray) -> np.ndarray:
        """Return each set's component ID after merging similar sets. Sets in the same component are never compared."""
        components = components.copy()
        for row, pending in self._turns():
            matches, _ = self._similar(row, pending & (components != components[row]))
            if len(matches):
                ids_to_merge = components[[row, *matches]]
                components[np.isin(components, ids_to_merge)] = ids_to_merge.min()
        return components

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each similar pair once, as arrays of left set indices, right set indices and Jaccard similarities."""
        pair_chunks = [np.empty((3, 0), np.int64)]
        for row, pending in self._turns():
            matches, overlaps = self._similar(row, pending)
            pair_chunks.append(
                np.stack([np.full(len(matches), row), matches, overlaps])
            )
        left, right, overlaps = np.concatenate(pair_chunks, axis=1)
        return (
            left,
            right,
            overlaps / (self._sizes[left] + self._sizes[right] - overlaps),
        )

    def _turns(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set that has enough shared shingles to match, with a mask of the sets still pending."""
        pending = (self._n_shared * 100 >= self._sizes * self._percent) & (
            self._sizes > 0
        )
        # Start with the sets that have the fewest unique shingles: they match the most sets and prune the most work.
        for row in np.flatnonzero(pending)[
            np.argsort((self._sizes - self._n_shared)[pending])
        ]:
            pending[row] = False
            yield row, pending

    def _similar(
        self, row: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets in ``candidate_mask`` that are similar to set ``row``, and their intersection sizes with it."""
        n_shared = self._n_shared
        n_sparse = self._n_listed
        offsets = self._starts
        min_overlaps = -(
            -(self._sizes + self._sizes[row]) * self._percent // (100 + self._percent)
        )
        candidates = np.flatnonzero(
            candidate_mask & (np.minimum(n_shared, n_shared[row]) >= min_overlaps)
        )
        if len(candidates) == 0:
            return candidates, candidates
        row_shingles = self._shingles[offsets[row] : offsets[row + 1]]
        self._marked[row_shingles] = True
        overlaps = segment_sums(
            self._marked[
                self._shingles[concat_ranges(offsets[candidates], n_sparse[candidates])]
            ],
            n_sparse[candidates],
        )
        self._marked[row_shingles] = False
        overlaps += np.bitwise_count(self._bits[candidates] & self._bits[row]).sum(
            axis=1, dtype=np.int64
        )
        is_match = overlaps >= min_overlaps[candidates]
        return candidates[is_match], overlaps[is_match]
