"""Task-local b-bit MinHash over word shingles (Li and König, 2010)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from areacast.llm.blocks import (
    Words,
    mix64,
    iter_text_slices,
    hash_words,
    window_hashes,
)

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, signature binary"
)

# Prune pairs estimated this many standard deviations below the threshold: 1 false negative in 10^6.
_MARGIN_STDDEVS = 5
_WORD_BATCH_SIZE = 1 << 16
_SHINGLES_AT_ONCE = 1 << 18


class Shingles(NamedTuple):
    """A text with one space around each word, the space offsets, and the shingle width in words."""

    spaced: bytes
    gaps: np.ndarray
    width: int

    def sets(self, n_partitions: int) -> Iterator[set[bytes]]:
        """Yield the shingles, hash-partitioned into ``n_partitions`` sets."""
        starts = self.gaps[: -self.width]
        ends = self.gaps[self.width :]
        partition_ids = 0
        if n_partitions > 1:
            partition_ids = (
                window_hashes(_hash_lowercase_words([self.spaced]).hashes, self.width)
                % n_partitions
            )
            partition_ids = partition_ids.astype(np.min_scalar_type(n_partitions))
        for partition_id in range(n_partitions):
            mask = np.broadcast_to(partition_ids == partition_id, starts.shape)
            spans = zip(starts[mask].tolist(), ends[mask].tolist(), strict=True)
            yield {self.spaced[start:end] for start, end in spans}


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters, with methods to sketch and compare texts.

    Each text becomes a set of shingles of ``shingle_words`` words, with A to Z lower-cased; a
    shorter text is a single shingle. Two sets match if their Jaccard similarity is at least
    ``min_percent``. The default 51 bands of 5 rows have a false negative rate of one in a million
    at 75% similarity, and lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    hashes: int = 256
    band_rows: int = 5
    bits: int = 2

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "Signatures take 1, 2, 4 or 8 bits a hash and fill 64-bit words."
            )

    def sketch(self, texts: list[bytes]) -> dict[str, pa.Array]:
        """Compute the ``SKETCH_SCHEMA`` columns. Identical shingle sets have the same digest."""
        sets = self.hashed_sets(texts)
        minima = mix64(
            self._minima(sets) + (np.arange(self.hashes, dtype=np.uint64) << 32)
        )
        n_bands = self.hashes // self.band_rows
        by_band = minima[:, : n_bands * self.band_rows].reshape(
            len(texts), n_bands, self.band_rows
        )
        low_bits = (minima & (1 << self.bits) - 1).reshape(
            len(texts), -1, 64 // self.bits
        )
        packed = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=2)
        return {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array([xxhash.xxh3_128_digest(hashes) for hashes in sets]),
            "bands": pa.array(list(by_band.sum(axis=2).view(np.int64))),
            "signature": pa.array([words.tobytes() for words in packed]),
        }

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate row-wise similarity from packed signatures, corrected for random collisions."""
        mismatches, shift = left ^ right, self.bits
        while shift := shift // 2:
            mismatches |= mismatches >> shift
        mismatches &= np.uint64(sum(1 << bit for bit in range(0, 64, self.bits)))
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=-1) / self.hashes
        return (match_rate - self._chance) / (1 - self._chance)

    @cached_property
    def min_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact comparison."""
        threshold = self.min_percent / 100
        match_rate = threshold + (1 - threshold) * self._chance
        stddev = (match_rate * (1 - match_rate) / self.hashes) ** 0.5 / (
            1 - self._chance
        )
        return threshold - _MARGIN_STDDEVS * stddev

    def shingles(self, text: bytes) -> Shingles:
        """Return the text's full shingle set, using the words rather than their hashes."""
        words = (
            b" ".join([*part.lower().split(), b""]) for part in iter_text_slices(text)
        )
        normalized = b"".join([b" ", *words])
        offsets = np.flatnonzero(
            np.frombuffer(normalized, np.uint8) == ord(" ")
        ).astype(np.uint32)
        return Shingles(
            normalized, offsets, max(min(self.shingle_words, len(offsets) - 1), 1)
        )

    def are_linked(self, left: Shingles, right: Shingles) -> bool:
        """Check the Jaccard threshold exactly, one hash partition at a time to bound memory use."""
        n_partitions = (len(left.gaps) + len(right.gaps)) // _SHINGLES_AT_ONCE + 1
        sizes = np.zeros(3, np.int64)
        for left_set, right_set in zip(
            left.sets(n_partitions), right.sets(n_partitions), strict=True
        ):
            sizes += len(left_set & right_set), len(left_set), len(right_set)
        return bool(sizes[0] and self.suffices(*sizes))

    def suffices(self, overlap, left_size, right_size):
        """Check the Jaccard threshold from set sizes, given as scalars, arrays or columns."""
        return 100 * overlap >= self.min_percent * (left_size + right_size - overlap)

    def parities(self, texts: list[bytes]) -> list[bytes]:
        """Build a power-of-two-sized parity bitmap per text, where each shingle flips one bit."""
        bitmaps = []
        for hashes in self.hashed_sets(texts):
            mixed = mix64(hashes)
            size = max(1 << len(hashes).bit_length(), 8)
            bitmap = np.zeros(size, np.uint8)
            np.bitwise_xor.at(
                bitmap, mixed % size, (1 << (mixed >> 61)).astype(np.uint8)
            )
            bitmaps.append(bitmap.tobytes())
        return bitmaps

    def hashed_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = _hash_lowercase_words(texts)
        width = self.shingle_words
        windows = window_hashes(words.hashes, width)
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < width:
                sets.append(window_hashes(words.hashes[start:end], max(end - start, 1)))
            else:
                sorted_hashes = np.sort(windows[start : end - width + 1])
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
        return sets

    @property
    def _chance(self) -> float:
        return 0.5**self.bits

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one min-hash column per permutation (mixed 32-bit hashes times an odd factor)."""
        padded = [hashes if len(hashes) else np.zeros(1, np.uint64) for hashes in sets]
        starts = np.cumsum([0, *map(len, padded[:-1])])
        values = mix64(np.concatenate(padded)).astype(np.uint32) | 1
        factors = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        buffer = np.empty_like(values)
        minima = [
            np.minimum.reduceat(np.multiply(values, factor, buffer), starts)
            for factor in factors
        ]
        return np.column_stack(minima).astype(np.uint64)


def symmetric_difference_lower_bound(
    parities: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a guaranteed lower bound on the size of each row pair's symmetric difference.

    Shared shingles flip the same bit in both bitmaps once the longer is XOR-folded to the length
    of the shorter.
    """
    n_words = np.asarray(pc.binary_length(parities)) // 8
    min_lengths = np.minimum(n_words[left], n_words[right])
    lower_bounds = np.zeros(len(left), np.int64)
    for length in np.unique(min_lengths).tolist():
        pairs = np.flatnonzero(min_lengths == length)
        rows = np.union1d(left[pairs], right[pairs])
        bitmaps = (
            np.frombuffer(bitmap, np.uint64)
            for bitmap in parities.take(rows).to_pylist()
        )
        folded = np.array(
            [np.bitwise_xor.reduce(bitmap.reshape(-1, length)) for bitmap in bitmaps]
        )
        for batch in np.array_split(pairs, len(pairs) * length // _WORD_BATCH_SIZE + 1):
            left_bits, right_bits = folded[
                np.searchsorted(rows, [left[batch], right[batch]])
            ]
            lower_bounds[batch] = np.bitwise_count(left_bits ^ right_bits).sum(axis=1)
    return lower_bounds


def _hash_lowercase_words(texts: list[bytes]) -> Words:
    """Hash lower-cased words. The last text is sliced, as only it can exceed the block size."""
    slices = map(bytes.lower, iter_text_slices(texts[-1]))
    head = hash_words([*map(bytes.lower, texts[:-1]), next(slices)])
    hashes = np.concatenate(
        [head.hashes, *(hash_words([part]).hashes for part in slices)]
    )
    return Words(hashes, np.append(head.bounds[:-1], len(hashes)))
