"""Random forest settings, bootstrap sampling and tree traversal.

The root is node 1, and node ``n`` has the children ``2n`` and ``2n + 1``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from areacast.columns import PREDICTORS

# Sentinel feature index for an area indicator split, whose ``last_left`` holds the area's code.
AREA = -1

# Sentinel code for a row whose area indicators are all 0.
NO_AREA = -1

# A training row in one tree, with its bootstrap draw count.
SAMPLE = np.dtype(
    [
        ("bins", np.uint8, len(PREDICTORS)),
        ("draws", np.uint8),
        ("est", np.int64),
        ("zip", np.int64),
    ]
)

# One tree's splits in columnar form, sorted by node.
Tree = dict[str, np.ndarray]

SPLIT_SORT_KEYS = [("tree", "ascending"), ("node", "ascending")]

_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(draws) for draws in range(12))
)

# Number of levels to traverse before filtering out rows that have reached a leaf.
_STEPS_PER_PASS = 5

# The five primes of the XXH64 hash.
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Every split considers all features and, with ``area_indicators``, each area versus the rest.
    The subtree of a node with at most ``gathered_draws`` draws is grown in a single task.
    """

    trees: int = 50
    max_depth: int = 10
    seed: int = 42
    gathered_draws: int = 65_536
    area_indicators: bool = False

    def __post_init__(self):
        if not 1 <= self.max_depth <= 62:
            raise ValueError(
                "Nodes are numbered in 64 bits, which allows depths from 1 to 62."
            )


def bootstrap(seeds: np.ndarray, tree_id: int) -> np.ndarray:
    """Return Poisson draw counts from the tree ID's seeded XXH64, so retries are deterministic."""
    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    mixed = np.array([tree_id], np.uint64) * p2
    state = seeds.view(np.uint64) + (p5 + 8)
    state ^= (mixed << 31 | mixed >> 33) * p1
    high_bits = state >> 37
    state <<= 27
    state |= high_bits
    state *= p1
    state += p4
    for shift, prime in (33, p2), (29, p3):
        state ^= np.right_shift(state, shift, out=high_bits)
        state *= prime
    state ^= np.right_shift(state, 32, out=high_bits)
    state >>= 11
    draws = np.zeros(len(seeds), np.uint8)
    for cumulative_prob in _POISSON_CDF:
        if not (exceeds_cdf := state > int(cumulative_prob * 2**53)).any():
            break
        draws += exceeds_cdf.view(np.uint8)
    return draws


def gather_bins(bins: np.ndarray, rows: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return ``bins[rows, features]``, several times faster than indexing for a contiguous array."""
    flat_idx = rows * bins.shape[1]
    flat_idx += features
    return bins.take(flat_idx)


def group_by_tree(splits: pa.Table) -> dict[int, Tree]:
    """Group splits by tree ID. The table must be sorted by tree and node."""
    columns = {name: splits[name].to_numpy() for name in splits.column_names}
    tree_ids, starts, sizes = np.unique(
        columns["tree"], return_index=True, return_counts=True
    )
    return {
        int(tree_id): {
            name: values[start : start + size] for name, values in columns.items()
        }
        for tree_id, start, size in zip(tree_ids, starts, sizes, strict=True)
    }


def child_means(splits: Tree) -> np.ndarray:
    """Return the left and right child means of each split, interleaved."""
    return np.column_stack([splits["left_mean"], splits["right_mean"]]).ravel()


def walk(
    tree: Tree | None, nodes: np.ndarray, bins: np.ndarray, zips: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Traverse the tree, updating each row's entry in ``nodes`` in place.

    At each step, yield the rows that moved, their split indices, and whether they went right.
    """
    if not tree:
        return
    child_splits = _find_split_indices(
        tree, (2 * tree["node"][:, None] + (0, 1)).ravel()
    )
    rows = np.arange(len(nodes))
    idx = _find_split_indices(tree, nodes)
    bins = np.ascontiguousarray(bins)
    while len(active := np.flatnonzero(idx >= 0)):
        rows, idx = rows.take(active), idx.take(active)
        feature = tree["feature"].take(idx)
        last_left = tree["last_left"].take(idx)
        goes_right = gather_bins(bins, rows, feature) > last_left
        by_area = np.flatnonzero(feature == AREA)
        goes_right[by_area] = zips[rows[by_area]] == last_left[by_area]
        nodes[rows] = 2 * tree["node"].take(idx) + goes_right
        yield rows, idx, goes_right
        idx = child_splits.take(2 * idx + goes_right)


def predict_at_depths(
    depths: Sequence[int], tree: Tree, root: int, bins: np.ndarray, zips: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the tree's predictions at each of ``depths``, relative to the split at node ``root``.

    Each row is tracked by a child *slot*, indexed like ``child_means``. Leaf slots point to
    themselves, so there is no need to check for active rows at every step.
    """
    child_splits = _find_split_indices(
        tree, np.append(2 * tree["node"][:, None] + (0, 1), root)
    )
    is_internal = child_splits >= 0
    means = child_means(tree)
    bins = np.ascontiguousarray(bins)
    left_slots = np.where(is_internal, 2 * child_splits, np.arange(len(child_splits)))
    features = np.where(is_internal, tree["feature"].take(child_splits), 0)
    thresholds = np.where(
        is_internal, tree["last_left"].take(child_splits), np.iinfo(bins.dtype).max
    )
    rows = np.arange(len(bins))
    has_area_splits = AREA in features
    slots = row_slots = np.full(len(bins), len(means))
    for depth, target_depth in pairwise([0, *depths]):
        while depth < target_depth and len(rows):
            row_offsets = rows * bins.shape[1]
            for _ in range(min(target_depth - depth, _STEPS_PER_PASS)):
                feature = features.take(slots)
                last_left = thresholds.take(slots)
                goes_right = bins.take(row_offsets + feature) > last_left
                if has_area_splits:
                    by_area = np.flatnonzero(feature == AREA)
                    goes_right[by_area] = zips[rows[by_area]] == last_left[by_area]
                slots = left_slots.take(slots) + goes_right
                depth = depth + 1
            row_slots[rows], active = slots, np.flatnonzero(is_internal.take(slots))
            rows = rows.take(active)
            slots = slots.take(active)
        yield means.take(row_slots)


def _find_split_indices(tree: Tree, nodes: np.ndarray) -> np.ndarray:
    """Return each node's index in the tree's splits, or -1 for a leaf."""
    idx = np.searchsorted(tree["node"], nodes)
    return np.where(tree["node"].take(idx, mode="clip") == nodes, idx, -1)


def partition_by_node(
    tree: Tree | None,
    root: int,
    rows: np.ndarray,
    columns: np.ndarray,
    zips: np.ndarray,
) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Partition ``rows`` by leaf; an alternative to ``walk`` for few splits and many rows.

    ``columns`` holds one array of bins per feature. Yield each leaf reached, the index of its
    parent split, and its rows in their original order.
    """
    stack = [(root, None, rows)] if len(rows) else []
    while stack:
        node, parent_idx, node_rows = stack.pop()
        idx = tree["node"].searchsorted(node) if tree else None
        if idx is None or tree["node"].take(idx, mode="clip") != node:
            yield node, parent_idx, node_rows
            continue
        feature = int(tree["feature"][idx])
        last_left = int(tree["last_left"][idx])
        if feature == AREA:
            goes_right = zips[node_rows] == last_left
        else:
            goes_right = columns[feature].take(node_rows) > last_left
        children = (2 * node + 1, node_rows.compress(goes_right)), (
            2 * node,
            node_rows.compress(~goes_right),
        )
        stack += (
            (child, idx, child_rows)
            for child, child_rows in children
            if len(child_rows)
        )


def mean_votes(
    trees: dict[int, Tree],
    bins: np.ndarray,
    zips: np.ndarray,
    grid: Sequence[ForestSettings],
    seeds: np.ndarray | None = None,
) -> np.ndarray:
    """Return a column of mean predictions for each tree count and max depth in ``grid``.

    Each setting uses the forest's first trees, truncated to its depth. With ``seeds``, only
    out-of-bag trees vote on a row, and rows with no such tree are masked.
    """
    depths = sorted({settings.max_depth for settings in grid})
    votes = np.zeros((len(trees), len(depths), len(bins)))
    for tree, tree_votes in zip(trees.values(), votes, strict=True):
        tree_votes[:] = list(predict_at_depths(depths, tree, 1, bins, zips))
    if seeds is not None:
        in_bag = np.array([bootstrap(seeds, tree_id) > 0 for tree_id in trees])
        votes = np.ma.array(votes, mask=in_bag[:, None].repeat(len(depths), axis=1))
    # On small datasets a bootstrap sample may be empty, so always include the first non-empty tree.
    counts = (max(np.searchsorted(list(trees), settings.trees), 1) for settings in grid)
    depth_idx = (depths.index(settings.max_depth) for settings in grid)
    stack = np.column_stack if seeds is None else np.ma.column_stack
    return stack(
        [votes[:n, idx].mean(0) for n, idx in zip(counts, depth_idx, strict=True)]
    )
