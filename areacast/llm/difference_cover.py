"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Three symbols are packed into one 64-bit key, so symbols and ranks must stay below 2**21.
_SYMBOL_BITS = 21
MAX_SYMBOLS = (1 << _SYMBOL_BITS) - 1

_COMPARISON_BATCH_SIZE = 1 << 12


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order. Symbols range from 1 to ``MAX_SYMBOLS``."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"At most {MAX_SYMBOLS} symbols can be sorted at once.")
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])

    # The first half of the sample must end in a padded triple, so it may include the empty suffix.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _pack_sort_key(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    sorted_ranks = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if sorted_ranks[-1] < len(sample):
        triple_ranks = np.empty_like(sorted_ranks)
        triple_ranks[order] = sorted_ranks
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    return _merge_non_sample_suffixes(text, sample[sample < size], size)


def flag_repeated_prefixes(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Flag each offset in ``starts`` that shares its ``width``-byte prefix with another start."""
    is_start = np.zeros(len(data), bool)
    is_start[starts] = True
    suffixes = build_suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes[is_start[suffixes]]

    prefixes = sliding_window_view(data, width)
    is_repeated = np.zeros(len(data), bool)
    for batch_start in range(0, len(suffixes) - 1, _COMPARISON_BATCH_SIZE):
        batch_suffixes = suffixes[
            batch_start : batch_start + _COMPARISON_BATCH_SIZE + 1
        ]
        batch_prefixes = prefixes[batch_suffixes]
        matches = np.flatnonzero(
            (batch_prefixes[1:] == batch_prefixes[:-1]).all(axis=1)
        )
        is_repeated[batch_suffixes[matches]] = is_repeated[
            batch_suffixes[matches + 1]
        ] = True
    return is_repeated[starts]


def _pack_sort_key(*parts: np.ndarray) -> np.ndarray:
    key = parts[0]
    for part in parts[1:]:
        key = key << _SYMBOL_BITS | part
    return key


def _merge_non_sample_suffixes(
    text: np.ndarray, sample: np.ndarray, size: int
) -> np.ndarray:
    """Merge the suffixes at multiples of 3 into the sorted sample.

    After one or two symbols, any two suffixes both reach sample positions, whose ranks break ties.
    """
    rank = np.zeros(len(text), np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def build_pair_key(starts: np.ndarray) -> np.ndarray:
        return _pack_sort_key(text[starts], rank[starts + 1])

    def build_triple_key(starts: np.ndarray) -> np.ndarray:
        return _pack_sort_key(text[starts], text[starts + 1], rank[starts + 2])

    non_sample = 3 * np.argsort(build_pair_key(np.arange(0, size, 3)))
    is_mod1 = sample % 3 == 1
    positions = np.arange(len(non_sample))
    positions += np.searchsorted(
        build_pair_key(sample[is_mod1]), build_pair_key(non_sample)
    )
    positions += np.searchsorted(
        build_triple_key(sample[~is_mod1]), build_triple_key(non_sample)
    )
    merged = np.full(size, -1)
    merged[positions] = non_sample
    merged[merged < 0] = sample
    return merged
