"""Minimizers: partition keys that send equal substrings to the same task, regardless of offset.

A window's anchor is the minimum hash of its k-grams (fixed-length substrings). Equal windows have
equal anchors, and adjacent windows usually share one, so a text splits into few runs of windows.
"""

from functools import cache

import numpy as np

from areacast.llm.blocks import ODD_MULTIPLIER, expand_ranges

RUN_SCHEMA = "anchor bigint, start bigint, size int, recurs boolean"

_WINDOW_BATCH_SIZE = 1 << 15
MAX_WIDTH = 1 << 15
_POSITION_MASK = np.uint64(_WINDOW_BATCH_SIZE + MAX_WIDTH - 1)


def compute_anchor_runs(
    texts: list[bytes], width: int, num_kgrams: int
) -> tuple[np.ndarray, dict]:
    """Group all ``width``-byte windows into runs that share an anchor.

    Returns each run's text index and its ``RUN_SCHEMA`` columns. A window's anchor is chosen from
    ``num_kgrams`` k-grams, and a run has at most that many windows, covering the bytes
    ``start:start + size``. Two windows in the same run can be equal only if ``recurs`` is true.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    boundaries = np.sort(np.concatenate([offsets, offsets - width + 1]))
    num_windows = max(len(data) - width + 1, 0)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        batch_end = min(batch_start + _WINDOW_BATCH_SIZE, num_windows)
        hashes = _rolling_hashes(
            data[batch_start : batch_end + width - 1], width - num_kgrams + 1
        )
        min_positions = _sliding_argmin(hashes, num_kgrams)
        is_run_start = np.append(True, min_positions[1:] != min_positions[:-1])
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [batch_start, batch_end]))]
            - batch_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        starts.append(run_starts + batch_start)
        anchors.append(hashes[min_positions[run_starts]])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors).view(np.int64)
    ends = np.append(starts, num_windows)[1:]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + width <= offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    anchors = anchors[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]

    # In periodic text the anchor position shifts every few bytes. Merge such runs and split evenly.
    is_first = np.ones(len(text_idx), bool)
    is_first[1:] = (anchors[1:] != anchors[:-1]) | (text_idx[1:] != text_idx[:-1])
    first_idx = np.flatnonzero(is_first)
    last_idx = np.append(first_idx, len(text_idx))[1:] - 1
    group_idx, chunk_idx = expand_ranges(
        np.zeros_like(first_idx), -((starts[first_idx] - ends[last_idx]) // num_kgrams)
    )
    first_idx = first_idx[group_idx]
    last_idx = last_idx[group_idx]
    starts = starts[first_idx] + chunk_idx * num_kgrams
    return text_idx[first_idx], {
        "anchor": anchors[first_idx],
        "start": starts - offsets[text_idx[first_idx]],
        "size": (np.minimum(ends[last_idx] - starts, num_kgrams) + width - 1).astype(
            np.int32
        ),
        "recurs": last_idx > first_idx,
    }


@cache
def _powers(exponent: int) -> np.ndarray:
    base = pow(int(ODD_MULTIPLIER), exponent, 1 << 64)
    return np.cumprod(np.full(_WINDOW_BATCH_SIZE + MAX_WIDTH + 1, base, np.uint64))


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(1)[1 : len(data) + 1], out=sums[1:])
    return (sums[length:] - sums[:-length]) * _powers(-1)[: len(sums) - length]


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing high bits only."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, window_size - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima & _POSITION_MASK
