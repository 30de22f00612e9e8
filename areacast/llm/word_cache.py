"""Per-worker cache mapping words to token ids, backed by fixed-size flat arrays.

It uses about 45 bytes per word. A ``dict`` would use over 150 and would not release that memory.
"""

from collections.abc import Callable

import numpy as np
import xxhash

from areacast.llm.blocks import PREFIX_BYTE_MASKS, ODD_MULTIPLIER, expand_ranges, mix64

# The cache resets when it reaches either limit. Together they amount to about 100 MB.
MAX_WORDS = 1 << 21
MAX_IDS = 12 << 20

# Maps a list of words to their concatenated token ids and the number of ids per word.
EncodeFn = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

_KEY_BYTES = 15
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


class WordCache:
    """A linear-probing hash table with vectorized lookup of all words in a block of texts."""

    def __init__(self, encode: EncodeFn, id_type: np.dtype):
        self.encode, self.id_type = encode, id_type
        self._start_afresh(0)

    def ids_of(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, encoding only uncached words."""
        joined = b" ".join([b"  ", *texts, b" " * _KEY_BYTES])
        starts, ends = _find_word_boundaries(np.frombuffer(joined, np.uint8))
        if (
            self.words + len(starts) > len(self.keys)
            or self.offsets[self.words] > MAX_IDS
        ):
            self._start_afresh(len(starts))
        entries, misses = self._entries(_build_cache_keys(joined, starts, ends))
        bounds = zip(starts[misses].tolist(), ends[misses].tolist(), strict=True)
        self._append(*self.encode([joined[start:end] for start, end in bounds]))

        id_offsets = self.offsets[entries]
        word_indices, positions = expand_ranges(
            id_offsets, self.offsets[entries + 1] - id_offsets
        )
        text_ends = np.searchsorted(
            starts, np.cumsum([len(text) + 1 for text in texts]) + 2
        )
        return np.split(self.ids[positions], np.searchsorted(word_indices, text_ends))[
            :-1
        ]

    def _start_afresh(self, words: int) -> None:
        capacity, self.words = max(MAX_WORDS, words), 0
        self.slots = self.keys = self.offsets = self.ids = None
        self.slots = np.full(1 << (2 * capacity - 1).bit_length(), -1, np.int32)
        self.keys = np.empty((capacity, 2), np.uint64)
        self.offsets = np.zeros(capacity + 1, np.int64)
        self.ids = np.empty(MAX_IDS, self.id_type)

    def _entries(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up or insert keys. Return each key's entry and each new entry's input index."""
        entries = np.empty(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = mix64(keys[:, 0] + mix64(keys[:, 1]) * ODD_MULTIPLIER)
        inserted = [pending[:0]]
        while len(pending):
            slots = slots.view(np.int64) & len(self.slots) - 1
            misses = np.flatnonzero(self.slots[slots] < 0)
            new_slots, first = np.unique(slots[misses], return_index=True)
            new_entries = self.slots[new_slots] = self.words + np.arange(len(new_slots))
            self.keys[new_entries], self.words = keys[misses[first]], self.words + len(
                new_slots
            )
            inserted.append(pending[misses[first]])

            candidates = entries[pending] = self.slots[slots]
            key_diff = self.keys.take(candidates, 0) ^ keys
            collisions = np.flatnonzero(key_diff[:, 0] | key_diff[:, 1])
            pending = pending[collisions]
            keys = keys.take(collisions, 0)
            slots = slots[collisions] + 1
        return entries, np.concatenate(inserted)

    def _append(self, ids: np.ndarray, counts: np.ndarray) -> None:
        first_entry = self.words - len(counts)
        offset = self.offsets[first_entry]
        if offset + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, offset + len(ids))
        self.ids[offset : offset + len(ids)] = ids
        self.offsets[first_entry + 1 : self.words + 1] = offset + np.cumsum(counts)


def _find_word_boundaries(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of whitespace-delimited words.

    A trailing punctuation mark after a Latin letter is split into a separate word.
    """
    is_whitespace = (data == 32) | (data - np.uint8(9) < 5)
    bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    punct_words = np.flatnonzero(_IS_PUNCTUATION[data[bounds[1::2] - 1]])
    punct_offsets = bounds[2 * punct_words + 1] - 1
    lead_byte = data[punct_offsets - 2]
    last_byte = data[punct_offsets - 1] | 32
    is_split = (last_byte - np.uint8(ord("a")) < 26) | (
        (lead_byte == 0xC3) & (last_byte != 0xB7)
    )
    bounds = np.insert(
        bounds,
        (2 * punct_words[is_split] + 1).repeat(2),
        punct_offsets[is_split].repeat(2),
    )
    return bounds[::2], bounds[1::2]


def _build_cache_keys(
    joined: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build a 16-byte key per word from its bytes and length, or a 128-bit hash for long words."""
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    lengths = ends - starts
    keys = np.empty((len(starts), 2), np.uint64)
    keys[:, 0] = uint64_view[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    keys[:, 1] = uint64_view[starts + 8] & PREFIX_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    keys[:, 1] |= lengths.astype(np.uint64) << 56
    long_words = np.flatnonzero(lengths > _KEY_BYTES)
    bounds = zip(starts[long_words].tolist(), ends[long_words].tolist(), strict=True)
    digests = b"".join(
        xxhash.xxh3_128_digest(joined[start:end]) for start, end in bounds
    )
    keys[long_words] = np.frombuffer(digests, np.uint64).reshape(-1, 2)
    return keys
