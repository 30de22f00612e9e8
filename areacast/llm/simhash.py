"""SimHash fingerprints of word windows, and a multi-index for Hamming radius search.

The index follows Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from itertools import combinations, pairwise

import numpy as np

from areacast.llm.blocks import expand_ranges

BLOCKS = 5

_BLOCK_EDGES = list(pairwise(64 * block // BLOCKS for block in range(BLOCKS + 1)))
_BLOCK_BITS = max(end - start for start, end in _BLOCK_EDGES)
_WORD_BATCH_SIZE = 1 << 15


def compute_fingerprints(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each ``start:end`` window: the bitwise majority of its word hashes."""
    opened, closed = (
        np.bincount(bounds, minlength=len(word_hashes) + 1) for bounds in (starts, ends)
    )
    covered = np.flatnonzero(np.cumsum(opened - closed))
    sizes, starts = ends - starts, np.searchsorted(covered, starts)
    fingerprints = np.zeros(len(starts), np.uint64)
    for batch_id in np.unique(starts // _WORD_BATCH_SIZE):
        indices = np.flatnonzero(starts // _WORD_BATCH_SIZE == batch_id)
        offset = batch_id * _WORD_BATCH_SIZE
        start = starts[indices] - offset
        end = starts[indices] - offset + sizes[indices]
        hashes = word_hashes[covered[offset : offset + end.max()]]
        bit_counts = np.zeros((len(hashes) + 1, 64), np.int32)
        np.cumsum(
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64),
            axis=0,
            out=bit_counts[1:],
        )
        majority = bit_counts[end] - bit_counts[start] > (
            sizes[indices, None] // 2
        ).astype(np.int32)
        fingerprints[indices] = np.packbits(majority).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Index for finding all fingerprints of the same size class within Hamming distance ``radius``.

    Matching fingerprints differ by at most ``radius // BLOCKS`` bits in at least one block. Each
    block's table indexes an entry under every value within that distance, so a search takes one
    lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, size_classes: np.ndarray, radius: int):
        self.prints = fingerprints
        self.radius = radius
        self.tables = []
        for (start, end), keys in zip(
            _BLOCK_EDGES, _block_keys(fingerprints, size_classes), strict=True
        ):
            bits = [1 << bit for bit in range(end - start)]
            distances = range(radius // BLOCKS + 1)
            flip_masks = [
                sum(subset) for n in distances for subset in combinations(bits, n)
            ]
            neighbor_keys = (keys[:, None] ^ np.array(flip_masks)).ravel()
            order = np.argsort(neighbor_keys)
            self.tables.append(
                (neighbor_keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def search(
        self, queries: np.ndarray, size_classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of all distinct pairs within the radius."""
        pairs = []
        for (neighbor_keys, entries), keys in zip(
            self.tables, _block_keys(queries, size_classes), strict=True
        ):
            lo, hi = (
                np.searchsorted(neighbor_keys, keys, side) for side in ("left", "right")
            )
            query_ids, positions = expand_ranges(lo, hi - lo)
            is_match = (
                np.bitwise_count(queries[query_ids] ^ self.prints[entries[positions]])
                <= self.radius
            )
            pairs.append(
                query_ids[is_match] * len(self.prints) + entries[positions[is_match]]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))


def _block_keys(fingerprints: np.ndarray, size_classes: np.ndarray) -> list[np.ndarray]:
    blocks = (
        fingerprints >> start & (1 << end - start) - 1 for start, end in _BLOCK_EDGES
    )
    return [size_classes << _BLOCK_BITS | block.astype(np.int64) for block in blocks]
