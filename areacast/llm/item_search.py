"""Search a block of texts for word windows that are similar to benchmark items."""

import re
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from areacast.llm.blocks import Words, expand_ranges, hash_words, window_hashes
from areacast.llm.simhash import HammingIndex, compute_fingerprints

_FOLD_ASCII = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
# Latin-1, general and CJK punctuation separates words. Each kana or ideograph counts as one word.
_UNICODE_SEPARATORS = re.compile(r"[\x80-\xbf\u2000-\u206f\u3000-\u303f]")
_CJK_CHARACTERS = re.compile(r"[\u3040-\u9fff]")

_FILTER_BITS = 24
_WINDOW_BATCH_SIZE = 1 << 14
_SHINGLES_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a window as a leaked benchmark item.

    A window must be within Hamming distance ``radius`` of the item and reach ``min_similarity``,
    measured as the weighted Jaccard index of their shingle multisets. With the defaults, an
    eleven-word item still meets the similarity threshold with one word replaced.
    """

    shingle_words: int = 3
    min_similarity: float = 0.5
    radius: int = 14

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must lie in (0, 1].")


def hash_normalized_words(texts: list[bytes]) -> Words:
    """Hash each text's words after normalizing case, punctuation and Unicode variants."""

    def normalize(text: bytes) -> bytes:
        if not text.isascii():
            decoded = unicodedata.normalize(
                "NFKC", text.decode(errors="replace")
            ).casefold()
            text = _CJK_CHARACTERS.sub(
                r" \g<0> ", _UNICODE_SEPARATORS.sub(" ", decoded)
            ).encode()
        return text.translate(_FOLD_ASCII)

    return hash_words([normalize(text) for text in texts])


class ItemIndex:
    """Search index over benchmark items' ``words`` and their ``shingles`` of ``width`` words."""

    def __init__(self, items: pa.RecordBatch, width: int, rules: LeakRules):
        self.ids = items["item_id"]
        self.width = width
        self.threshold = rules.min_similarity
        sizes = np.asarray(items["words"].value_lengths(), np.int64)
        words = np.asarray(items["words"].flatten()).view(np.uint64)
        ends = np.cumsum(sizes)
        self.index = HammingIndex(
            compute_fingerprints(words, ends - sizes, ends), sizes, rules.radius
        )
        self.sizes = np.unique(sizes)

        hashes, counts, weights = map(np.asarray, items["shingles"].flatten().flatten())
        item_idx = np.repeat(np.arange(len(sizes)), items["shingles"].value_lengths())
        self.shingles, shingle_ids = np.unique(
            hashes.view(np.uint64), return_inverse=True
        )
        self.may_be_known = np.zeros(1 << _FILTER_BITS, bool)
        self.may_be_known[self.shingles >> 64 - _FILTER_BITS] = True
        entries = item_idx * len(self.shingles) + shingle_ids
        order = np.argsort(entries)
        self.entries = entries[order]
        self.counts = counts[order]
        self.weights = weights[order]
        self.total_weights = np.bincount(item_idx, counts * weights)

    def leaks(self, words: Words) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield matching text indices with their ``item_id``, ``similarity`` and ``start_word``."""
        positions, shingle_ids = self._known_shingles(words)
        for windows in self._windows(words.bounds, positions):
            starts, ends, sizes = windows
            window_idx, item_idx = self.index.search(
                compute_fingerprints(words.hashes, starts, ends), sizes
            )
            batch_ids = np.cumsum(sizes[window_idx]) // _SHINGLES_AT_ONCE
            for lo, hi in pairwise(
                [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(batch_ids)]
            ):
                (start, end, _), items = windows[:, window_idx[lo:hi]], item_idx[lo:hi]
                similarity = self._similarity(positions, shingle_ids, start, end, items)
                text_idx = np.searchsorted(words.bounds, start, "right") - 1
                order = np.lexsort((start, -similarity))
                order = order[similarity[order] >= self.threshold]
                best = order[
                    np.unique(
                        (text_idx * len(self.ids) + items)[order], return_index=True
                    )[1]
                ]
                yield text_idx[best], {
                    "item_id": self.ids.take(items[best]),
                    "similarity": similarity[best],
                    "start_word": start[best] - words.bounds[text_idx[best]],
                }

    def _known_shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of the text shingles that occur in any indexed item."""
        hashes = window_hashes(words.hashes, self.width)
        positions = np.flatnonzero(
            self.may_be_known[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
        )
        shingle_ids, is_known = _lookup_sorted(self.shingles, hashes[positions])
        return positions[is_known], shingle_ids[is_known]

    def _windows(
        self, bounds: np.ndarray, positions: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield bounded batches of candidate windows, as rows of starts, ends and item sizes."""
        buffer = []
        for size in self.sizes:
            buffer += [
                self._sliding(bounds, positions, size),
                self._whole_texts(bounds, positions, size),
            ]
            if (
                size == self.sizes[-1]
                or sum(part.shape[1] for part in buffer) >= _WINDOW_BATCH_SIZE
            ):
                windows, buffer = np.hstack(buffer), []
                for offset in range(0, windows.shape[1], _WINDOW_BATCH_SIZE):
                    yield windows[:, offset : offset + _WINDOW_BATCH_SIZE]

    def _needed(self, n_shingles: np.ndarray | int) -> np.ndarray:
        """Return the minimum number of known shingles a window needs to reach the threshold."""
        return np.maximum(np.ceil(self.threshold * n_shingles - 1e-6), 1).astype(
            np.int64
        )

    def _sliding(
        self, bounds: np.ndarray, positions: np.ndarray, size: int
    ) -> np.ndarray:
        n_shingles = size - self.width + 1
        last_needed = positions[self._needed(n_shingles) - 1 :]
        first_known = positions[: len(last_needed)]
        prev_known = np.append(-1, positions)[: len(last_needed)]
        earliest = np.maximum(prev_known, last_needed - n_shingles) + 1
        starts = expand_ranges(earliest, np.maximum(first_known - earliest + 1, 0))[1]
        starts = starts[
            starts + size <= bounds[np.searchsorted(bounds, starts, "right")]
        ]
        return np.array([starts, starts + size, np.full_like(starts, size)])

    def _whole_texts(
        self, bounds: np.ndarray, positions: np.ndarray, size: int
    ) -> np.ndarray:
        starts, ends = bounds[:-1], bounds[1:]
        n_shingles = ends - starts - self.width + 1
        n_known = np.searchsorted(positions, starts + n_shingles) - np.searchsorted(
            positions, starts
        )
        eligible = (ends - starts < size) & (n_known >= self._needed(n_shingles))
        return np.array(
            [starts[eligible], ends[eligible], np.full(eligible.sum(), size)]
        )

    def _similarity(self, positions, shingle_ids, starts, ends, items) -> np.ndarray:
        """Compute weighted Jaccard similarity. Shingles not in the item get the max weight, 1."""
        n_shingles = ends - starts - self.width + 1
        lo, hi = np.searchsorted(positions, [starts, starts + n_shingles])
        pair_idx, hit_idx = expand_ranges(lo, hi - lo)
        keys, counts = np.unique(
            pair_idx * len(self.shingles) + shingle_ids[hit_idx], return_counts=True
        )
        pair_idx, shingle_id = np.divmod(keys, len(self.shingles))
        entry_idx, in_item = _lookup_sorted(
            self.entries, items[pair_idx] * len(self.shingles) + shingle_id
        )
        pair_idx, counts, entry_idx = (
            pair_idx[in_item],
            counts[in_item],
            entry_idx[in_item],
        )

        def sum_by_pair(values: np.ndarray) -> np.ndarray:
            return np.bincount(pair_idx, values, minlength=len(items))

        overlap = sum_by_pair(
            self.weights[entry_idx] * np.minimum(counts, self.counts[entry_idx])
        )
        window_weights = (
            sum_by_pair(self.weights[entry_idx] * counts)
            + n_shingles
            - sum_by_pair(counts)
        )
        return np.round(
            overlap / (window_weights + self.total_weights[items] - overlap), 9
        )


def _lookup_sorted(
    table: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return indices, table[indices] == values
