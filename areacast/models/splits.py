"""Split finding for the random forest: choose the split that most reduces squared error.

Histograms and per-area sums are integer-valued, so splits don't depend on partitioning or
summation order.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from areacast.columns import PREDICTORS
from areacast.models.binning import BINS
from areacast.models.trees import AREA, ForestSettings, gather_bins, child_means
from areacast.operators.summaries import Batches

# Rows go left if their bin for the feature is at most ``last_left``. ``gain`` is the reduction in
# the sum of squared errors. A node that can't be split has zero gain and sends all rows left.
SPLIT_SCHEMA = (
    "tree bigint, node bigint, feature bigint, last_left bigint, gain double, "
    "left_draws bigint, right_draws bigint, left_mean double, right_mean double"
)

# Bootstrap draw count and target sum for one area in the node at index ``owner``.
AREA_SUM = np.dtype([(name, np.int64) for name in ("owner", "zip", "draws", "sum")])

# All samples of each small node, keyed by (tree ID, node ID).
Nodes = dict[tuple[int, int], np.ndarray]

# Chunk sizes, in samples per feature, that keep the working arrays in the CPU cache.
_SAMPLES_IN_CACHE = 768
_SAMPLES_IN_LANES = 3_072

# Below this many values, NumPy's sort overhead makes a sorting network faster.
_FEW_VALUES = 17

# Enough bits for the draw count of a node with fewer samples than bins.
_DRAW_BITS = 12

# Payload width in bits of a sort key, which packs a bin and a payload. Common CPUs support
# vectorized sorting of 32-bit keys, but not 16-bit keys.
_SORTING_NETWORK_THRESHOLD = 24

# Given float32 rounding, any cut within this ratio of the top score may be the true best.
_NEAR_BEST_RATIO = np.float32(1 - 1e-5)

_FEATURES = len(PREDICTORS)
_FIRST_CELLS = np.arange(_FEATURES, dtype=np.uint16) * BINS


class _Cuts(NamedTuple):
    """Each node's best cut between two non-empty bins, with its left draw count and target sum."""

    feature: np.ndarray
    bin_below: np.ndarray
    bin_above: np.ndarray
    score: np.ndarray
    left: np.ndarray
    left_sum: np.ndarray


class _Table(NamedTuple):
    """A node's histogram of ``_weights``, with the sorted indices of possibly non-empty cells."""

    weights: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray) -> "_Table":
        return cls(weights, np.flatnonzero(weights.real > 0))


def histogram(samples: np.ndarray) -> np.ndarray:
    """Aggregate one node's draw counts and target sums by feature and bin."""
    hist = _accumulate_histogram(samples["bins"], _weights(samples))
    return np.array([hist.real, hist.imag], np.int64)


def find_histogram_split(
    hist: np.ndarray, areas: np.ndarray | None
) -> dict[str, np.ndarray]:
    """Find one node's best split, including indicator splits that send one of ``areas`` right.

    Ties go to the first feature, then the lowest bin. Area splits rank last, lowest area first.
    """
    draws, sums = hist[:, :1].sum(axis=2).astype(float)
    return _build_splits(
        _find_histogram_cuts([_Table.of(hist[0] + 1j * hist[1])]), draws, sums, areas
    )


def area_sums(samples: np.ndarray) -> np.ndarray:
    """Return an ``AREA_SUM`` per area in one node. Each area's samples must be contiguous."""
    node_idx = np.zeros(len(samples), np.int64)
    draws = samples["draws"].astype(np.int64)
    return _area_sums(node_idx, draws, samples["est"], samples["zip"])


def select_candidate_areas(areas: np.ndarray) -> np.ndarray:
    """Keep the areas that could split best: those with the min or max sum for each draw count."""
    selected = []
    for sums in (areas["sum"], -areas["sum"]):
        order = np.lexsort((areas["zip"], sums, areas["draws"]))
        selected.append(order[np.diff(areas["draws"][order], prepend=0) > 0])
    return areas[np.union1d(*selected)]


def subtree_splits(nodes: Nodes, settings: ForestSettings) -> Batches:
    """Grow the subtrees rooted at ``nodes`` and yield their splits level by level."""
    frontier = Frontier(nodes, settings) if nodes else None
    while frontier:
        keys = {"tree": frontier.tree, "node": frontier.node}
        splits = frontier.splits()
        yield pa.record_batch(keys | splits).filter(
            (splits["gain"] > 0) | (keys["node"] == 1)
        )
        frontier.descend(splits)


def joined(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes to avoid a field-by-field copy."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def children(
    splits: dict[str, np.ndarray],
    node_idx: np.ndarray,
    rows: np.ndarray,
    row_idx: np.ndarray,
) -> np.ndarray:
    """Return each selected row's child index: ``2 * node_idx``, plus 1 if the row goes right."""
    feature = splits["feature"].take(node_idx)
    last_left = splits["last_left"].take(node_idx)
    goes_right = (
        gather_bins(rows.view(np.uint8).reshape(len(rows), -1), row_idx, feature)
        > last_left
    )
    by_area = np.flatnonzero(feature == AREA)
    goes_right[by_area] = rows["zip"][row_idx[by_area]] == last_left[by_area]
    return 2 * node_idx + goes_right


class Frontier:
    """The nodes a task splits next, sorted by ascending size so similar sizes batch together.

    A node with at least ``BINS`` samples keeps a histogram, which its larger child reuses.
    Smaller nodes are split by sorting their samples.
    """

    def __init__(self, nodes: Nodes, settings: ForestSettings):
        keys = sorted(nodes, key=lambda key: len(nodes[key]))
        self.tree, self.node = np.array(keys).T
        self._settings = settings
        self._samples = joined([nodes[key] for key in keys])
        self._bins, self._est = (
            self._samples["bins"].copy(),
            self._samples["est"].copy(),
        )
        self._draws = self._samples["draws"].astype(np.int64)
        self._weights = _weights(self._samples)
        self._arrange(
            np.arange(len(self._samples)), np.array([len(nodes[key]) for key in keys])
        )
        self._tables = [
            self._table(self._order[self._span(idx)]) for idx in self._tabled
        ]

    def __len__(self) -> int:
        return len(self.node)

    def splits(self) -> dict[str, np.ndarray]:
        """Find each node's best split, using the same criterion as ``find_histogram_split``."""
        row_draws = self._draws.take(self._order)
        est = self._est.take(self._order)
        areas = None
        draws, sums = (
            np.add.reduceat(col, self._starts) for col in (row_draws, row_draws * est)
        )
        small = slice(self._tabled.start)
        cuts = (
            [self._sorted_cuts(row_draws, est, draws[small], sums[small])]
            if small.stop
            else []
        )
        draws = draws.astype(float)
        sums = sums.astype(float)
        cuts += [_find_histogram_cuts(self._tables)] if self._tables else []
        if self._settings.area_indicators:
            areas = _area_sums(
                self._owners, row_draws, est, self._samples["zip"][self._order]
            )
        return _build_splits(
            _Cuts(*map(np.concatenate, zip(*cuts, strict=True))), draws, sums, areas
        )

    def descend(
        self, splits: dict[str, np.ndarray], child_mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Advance to the splittable children selected by ``child_mask``.

        Return each child's index in the new frontier, or -1 if it was dropped.
        """
        child_idx = children(splits, self._owners, self._samples, self._order)
        means = child_means(splits)
        sizes = np.bincount(child_idx, minlength=len(means))
        mean_matches = child_idx.compress(
            self._est.take(self._order) == means.take(child_idx)
        )
        is_impure = np.bincount(mean_matches, minlength=len(means)) < sizes
        can_split = (splits["gain"] > 0) & (
            self.node < 2 ** (self._settings.max_depth - 1)
        )
        active = np.flatnonzero(is_impure & can_split.repeat(2) & child_mask)
        active = active[np.argsort(sizes[active])]
        self._tables = self._child_tables(
            child_idx, sizes, active[sizes[active] >= BINS].tolist()
        )

        frontier_idx = np.full(len(means), -1)
        frontier_idx[active] = np.arange(len(active))
        # The unsigned cast makes -1 sort last, and a narrow dtype lets NumPy use radix sort.
        node_idx = frontier_idx.astype(np.min_scalar_type(len(active))).take(child_idx)
        active_rows = np.argsort(node_idx, stable=True)[: sizes[active].sum()]
        self.tree, self.node = (
            self.tree[active // 2],
            2 * self.node[active // 2] + active % 2,
        )
        self._arrange(self._order.take(active_rows), sizes[active])
        return frontier_idx

    def _arrange(self, order: np.ndarray, sizes: np.ndarray) -> None:
        """Store ``order``, the sample indices grouped by node, without moving the samples."""
        self._order, self._sizes, self._starts = order, sizes, np.cumsum(sizes) - sizes
        self._owners = np.arange(len(sizes)).repeat(sizes)
        self._tabled = range(np.searchsorted(sizes, BINS), len(sizes))

    def _span(self, node_idx: int) -> slice:
        return slice(
            self._starts[node_idx], self._starts[node_idx] + self._sizes[node_idx]
        )

    def _table(self, rows: np.ndarray) -> _Table:
        return _Table.of(
            _accumulate_histogram(self._bins.take(rows, 0), self._weights.take(rows))
        )

    def _child_tables(
        self, child_idx: np.ndarray, sizes: np.ndarray, required: list[int]
    ) -> list:
        """Build child histograms, deriving the larger child's by subtraction from the parent's."""
        hists = dict.fromkeys(required)
        for parent in {child // 2 for child in required}:
            smaller = 2 * parent + int(sizes[2 * parent + 1] < sizes[2 * parent])
            span = self._span(parent)
            hist = self._tables[parent - self._tabled.start]
            rows, hists[smaller ^ 1] = (
                self._order[span].compress(child_idx[span] == smaller),
                hist,
            )
            if smaller in hists:
                hists[smaller] = self._table(rows)
                np.subtract(hist.weights, hists[smaller].weights, out=hist.weights)
            else:
                _accumulate_histogram(
                    self._bins.take(rows, 0), -self._weights[rows], hist.weights
                )
        return [hists[child] for child in required]

    def _sorted_cuts(self, row_draws, est, draws, sums) -> _Cuts:
        """Find the best cuts for nodes without a histogram.

        Only the top candidates by approximate score are scored exactly. Targets are centered on
        their node's floored mean, ``base``, so the draw count and sum pack into one small integer.
        """
        node_idx, (base, remainder) = self._owners[
            : self._span(len(draws) - 1).stop
        ], divmod(sums, draws)
        row_draws = row_draws[: len(node_idx)]
        est = est[: len(node_idx)]
        packed = row_draws * (est - base.take(node_idx)) << _DRAW_BITS | row_draws
        candidates = zip(*self._leaders(packed, draws, remainder), strict=True)
        lane, bin_below, bin_above, prefix_sums = map(np.concatenate, candidates)

        node = lane // _FEATURES
        left = prefix_sums & (1 << _DRAW_BITS) - 1
        left_sum = ((prefix_sums >> _DRAW_BITS) + left * base.take(node)).astype(float)
        totals = (values.astype(float).take(node) for values in (draws, sums))
        scores = _scores(left, left_sum, *totals)
        best = np.zeros(len(draws))
        np.maximum.at(best, node, scores)
        tied = np.flatnonzero(scores == best.take(node))
        min_key = np.full(len(draws), 2**62)
        np.minimum.at(min_key, node.take(tied), lane.take(tied) << 32 | tied)
        idx = min_key & 2**32 - 1
        bins = (values.take(idx).astype(np.int64) for values in (bin_below, bin_above))
        return _Cuts(
            lane[idx] % _FEATURES, *bins, best, left[idx].astype(float), left_sum[idx]
        )

    def _leaders(
        self, packed, draws, centered_sums
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate cuts for batches of similarly sized nodes.

        Nodes are padded to equal length by repeating their last sample with zero weight.
        """
        sizes = self._sizes[: len(draws)]
        starts = self._starts[: len(draws)]
        needs_int64 = np.add.reduceat(np.abs(packed), starts, dtype=float) >= 2**31
        batch_ids = np.cumsum(sizes) // _SAMPLES_IN_LANES + np.frexp(sizes - 1)[1]
        boundaries = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(sizes)]
        for batch in (slice(*bounds) for bounds in pairwise(boundaries)):
            offsets = np.arange(sizes[batch.stop - 1])[:, None]
            last_offset = sizes[batch] - 1
            idx = starts[batch] + np.minimum(offsets, last_offset)
            dtype = np.int64 if needs_int64[batch].any() else np.int32
            weights = (packed.take(idx) * (offsets <= last_offset)).astype(dtype)
            bins = self._bins.take(self._order.take(idx), 0)
            lane, *cuts = _find_candidate_cuts(
                bins, weights, draws[batch], centered_sums[batch]
            )
            yield lane + batch.start * _FEATURES, *cuts


def _build_splits(
    cuts: _Cuts, draws: np.ndarray, sums: np.ndarray, areas: np.ndarray | None
) -> dict[str, np.ndarray]:
    """Build split columns from ``cuts``, using an area indicator split where it scores higher."""
    midpoint = (cuts.bin_below + cuts.bin_above - 1) // 2
    bin_split = cuts.feature, midpoint, cuts.score, cuts.left, cuts.left_sum
    no_split = 0, BINS - 1, 0.0, draws, sums
    best = [
        np.where(cuts.score > 0, *pair)
        for pair in zip(bin_split, no_split, strict=True)
    ]
    if areas is not None:
        area, score = _best_areas(areas, draws, sums)
        area_split = AREA, area["zip"], score, draws - area["draws"], sums - area["sum"]
        best = [
            np.where(score > cuts.score, *pair)
            for pair in zip(area_split, best, strict=True)
        ]
    feature, last_left, score, left_draws, left_sums = best
    return {
        "feature": feature,
        "last_left": last_left,
        "gain": score / draws,
        "left_draws": left_draws.astype(np.int64),
        "right_draws": (draws - left_draws).astype(np.int64),
        "left_mean": left_sums / left_draws,
        "right_mean": (sums - left_sums) / np.maximum(draws - left_draws, 1),
    }


def _scores(
    side: np.ndarray, side_sums: np.ndarray, draws: np.ndarray, sums: np.ndarray
):
    """Return split gain times the node's draw count, given one side's draw count and sum."""
    scores, scratch = side_sums * draws, side * sums
    scores -= scratch
    scores *= scores
    np.subtract(draws, side, out=scratch)
    scratch *= side
    scores /= np.maximum(
        scratch, np.ones(scratch.shape[-1], scratch.dtype), out=scratch
    )
    return scores


def _run_starts(outer_key: np.ndarray, inner_key: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(True, (np.diff(outer_key) != 0) | (np.diff(inner_key) != 0))
    )


def _area_sums(node_idx, draws, est, zips) -> np.ndarray:
    starts = _run_starts(node_idx, zips)
    totals = (np.add.reduceat(values, starts) for values in (draws, draws * est))
    return np.column_stack([node_idx[starts], zips[starts], *totals]).view(AREA_SUM)[
        :, 0
    ]


def _best_areas(
    areas: np.ndarray, draws: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's best area for an indicator split, and that split's score."""
    node_idx, zips = areas["owner"], areas["zip"]
    starts = np.searchsorted(node_idx, np.arange(len(draws)))
    scores = _scores(areas["draws"], areas["sum"], draws[node_idx], sums[node_idx])
    best = np.maximum.reduceat(scores, starts)
    min_zip = np.minimum.reduceat(
        np.where(scores == best[node_idx], zips, zips.max()), starts
    )
    return areas[zips == min_zip[node_idx]], best


def _weights(samples: np.ndarray) -> np.ndarray:
    """Pack draw counts (real) and weighted targets (imaginary) so one pass sums both."""
    return samples["draws"] * (1 + 1j * samples["est"])


def _accumulate_histogram(
    bins: np.ndarray, weights: np.ndarray, hist: np.ndarray | None = None
):
    """Sum ``_weights`` by feature and bin, updating ``hist`` in place if given."""
    hist = np.zeros((_FEATURES, BINS), complex) if hist is None else hist
    for start in range(0, len(bins), _SAMPLES_IN_CACHE):
        chunk = slice(start, start + _SAMPLES_IN_CACHE)
        cells = (bins[chunk] + _FIRST_CELLS).astype(np.intp)
        np.add.at(hist.ravel(), cells.ravel(), weights[chunk].repeat(_FEATURES))
    return hist


def _find_histogram_cuts(tables: Sequence[_Table]) -> _Cuts:
    """Find the best cut in each histogram.

    An empty bin ties with the preceding non-empty bin, so it is never the first maximum.
    """
    cuts = []
    for weights, cells in tables:
        prefix_sums = weights.take(cells)
        feature_starts = cells.searchsorted(_FIRST_CELLS[1:])
        total = prefix_sums[: feature_starts[0]].sum()
        prefix_sums[feature_starts] -= total
        left = prefix_sums.cumsum(out=prefix_sums).real.copy()
        scores = _scores(left, prefix_sums.imag, total.real, total.imag)
        feature, bin_below = divmod(cells[idx := scores.argmax()], BINS)
        bin_above = weights[feature].real.cumsum().searchsorted(left[idx], "right")
        cuts.append(
            (
                feature,
                bin_below,
                bin_above,
                scores[idx],
                left[idx],
                prefix_sums[idx].imag,
            )
        )
    return _Cuts(*map(np.array, zip(*cuts, strict=True)))


def _find_candidate_cuts(bins, weights, draws, sums) -> tuple[np.ndarray, ...]:
    """Return the lane, adjacent bins and left-side weights of each node's near-best cuts.

    Arrays have one row per sample and one *lane* (column) per node and feature, so every step is
    vectorized over long rows. Each node gets at least one cut, and cuts are ordered within a lane.
    """
    (keys, prefix_sums), num_nodes = _sort_by_bin(bins, weights), len(draws)
    _accumulate_lanes(prefix_sums)

    left_draws = (prefix_sums & (1 << _DRAW_BITS) - 1).astype(np.float32)
    totals = (values.astype(np.float32).repeat(_FEATURES) for values in (draws, sums))
    scores = _scores(
        left_draws, (prefix_sums >> _DRAW_BITS).astype(np.float32), *totals
    )
    scores[:-1] *= (keys[:-1] != keys[1:]).view(np.uint8)

    best = scores.max(axis=0).reshape(num_nodes, -1).max(axis=1)
    is_candidate = scores > (best * _NEAR_BEST_RATIO).repeat(_FEATURES)
    is_candidate[-1, ::_FEATURES] = best == 0
    idx = np.flatnonzero(is_candidate)
    lanes = num_nodes * _FEATURES
    return (
        idx % lanes,
        keys.take(idx),
        keys.take(idx + lanes, mode="clip"),
        prefix_sums.take(idx),
    )


def _sort_by_bin(
    bins: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's bins and weights, sorted by bin.

    Weights are packed into the sort key if they fit; otherwise they are looked up by index.
    """
    fits_key = (
        weights.itemsize == 4
        and np.abs(weights).max() < 1 << _SORTING_NETWORK_THRESHOLD - 1
    )
    payload = weights if fits_key else np.arange(weights.size, dtype=np.int32)
    keys = bins.reshape(len(weights), -1).astype(np.uint32)
    keys <<= _SORTING_NETWORK_THRESHOLD
    keys |= (
        (payload.view(np.uint32) & (1 << _SORTING_NETWORK_THRESHOLD) - 1)
        .repeat(_FEATURES)
        .reshape(keys.shape)
    )
    keys = _sort_lanes(keys)
    sorted_bins = (keys >> _SORTING_NETWORK_THRESHOLD).astype(np.uint8)
    payload = keys.view(np.int32)
    payload <<= 32 - _SORTING_NETWORK_THRESHOLD
    payload >>= 32 - _SORTING_NETWORK_THRESHOLD
    return sorted_bins, payload if fits_key else weights.take(payload)


def _sort_lanes(keys: np.ndarray) -> np.ndarray:
    if len(keys) >= _FEW_VALUES:
        keys.sort(axis=0)
        return keys
    rows, scratch = list(keys), np.empty_like(keys[0])
    for low, high in _sorting_network_pairs(len(rows)):
        np.minimum(rows[low], rows[high], out=scratch)
        np.maximum(rows[low], rows[high], out=rows[high])
        rows[low], scratch = scratch, rows[low]
    return np.array(rows)


@cache
def _sorting_network_pairs(count: int) -> list[tuple[int, int]]:
    """Return the compare-and-swap pairs of Batcher's odd-even merge sort, in execution order."""
    run_lengths = [1 << power for power in range((count - 1).bit_length())]
    return [
        (low, low + gap)
        for stage, run_length in enumerate(run_lengths)
        for gap in run_lengths[stage::-1]
        for start in range(gap % run_length, count - gap, 2 * gap)
        for low in range(start, min(start + gap, count - gap))
        if low // (2 * run_length) == (low + gap) // (2 * run_length)
    ]


def _accumulate_lanes(values: np.ndarray) -> None:
    """Compute each lane's prefix sums in place, first within blocks of rows, then across blocks.

    This is vectorized, whereas ``cumsum`` processes one value at a time.
    """
    block_size = math.isqrt(len(values)) + 1
    for row in range(1, block_size):
        values[row::block_size] += values[row - 1 : -1 : block_size]
    for row in range(block_size, len(values), block_size):
        values[row : row + block_size] += values[row - 1]
