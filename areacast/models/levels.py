"""Executor-side functions that grow a forest level by level without a full training set shuffle.

Each row is stored once for all trees. Its bootstrap counts are derived from its seed, and its node
in each tree from the splits made so far. A task emits one *partial aggregate* per node: a histogram
of its rows in that node, or the raw samples if they are smaller. Only the smaller of two siblings
is emitted. The other's histogram is computed by subtraction from the parent's.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from areacast.columns import PREDICTORS
from areacast.models import splits
from areacast.models.binning import BINS, bin_matrix
from areacast.models.trees import (
    SAMPLE,
    ForestSettings,
    Tree,
    bootstrap,
    group_by_tree,
    partition_by_node,
    walk,
)
from areacast.operators.summaries import Batches

ROW_SCHEMA = "zip bigint, seed bigint, est bigint, bins binary"
ASSIGNED_ROW_SCHEMA = f"{ROW_SCHEMA}, nodes array<bigint>, roles array<tinyint>"
PART_SCHEMA = "tree bigint, node bigint, samples binary, cells binary, areas binary"
LEVEL_SCHEMA = f"{splits.SPLIT_SCHEMA}, cells binary"

# Bytes a task processes at once (about two million rows). Larger blocks emit fewer partials.
BLOCK_BYTES = 128 << 20

# Small nodes are buffered until they total this many samples, then grown as one batch.
SAMPLE_BATCH_SIZE = 1 << 15

# Node role flags: _LARGE nodes are split from merged histograms; _SENT nodes have partials emitted.
_LARGE, _SENT = 1, 2

_MASK_BYTES = len(PREDICTORS) * BINS // 8
_SMALL_SAMPLE_THRESHOLD = 1_000


def level_parts(
    depth: int, settings: ForestSettings, made: pa.Table, batches: Batches
) -> Batches:
    """Yield the partial aggregates needed to compute the splits at this depth."""
    role_mask = _LARGE | _SENT if settings.area_indicators else _SENT
    trees = {
        tree_id: _ancestor_splits(depth, tree)
        for tree_id, tree in group_by_tree(made).items()
    }
    for tree_id, groups, samples in _iter_bootstrap_samples(
        settings, trees, range(settings.trees), batches
    ):
        partials = []
        for node, role, row_indices in groups:
            if node >> depth - 1 != 1 or not role & role_mask:
                continue
            node_samples = samples.take(row_indices)
            partial = {
                "tree": tree_id,
                "node": node,
                "samples": b"",
                "cells": b"",
                "areas": b"",
            }
            if role & _SENT and len(node_samples) <= _SMALL_SAMPLE_THRESHOLD:
                partial["samples"] = node_samples.tobytes()
            elif role & _SENT:
                partial["cells"] = _pack_histogram(splits.histogram(node_samples))
            if role & _LARGE and settings.area_indicators:
                partial["areas"] = splits.select_candidate_areas(
                    splits.area_sums(node_samples)
                ).tobytes()
            partials.append(partial)
        if partials:
            yield pa.RecordBatch.from_pylist(partials)


def small_nodes(
    numbers: Sequence[int], settings: ForestSettings, made: pa.Table, batches: Batches
) -> Batches:
    """Yield the ``samples`` of nodes small enough for one task, for the tree IDs in ``numbers``."""
    for tree_id, groups, samples in _iter_bootstrap_samples(
        settings, group_by_tree(made), numbers, batches
    ):
        partials = [
            {
                "tree": tree_id,
                "node": node,
                "samples": samples.take(row_indices).tobytes(),
            }
            for node, role, row_indices in groups
            if not role & _LARGE
        ]
        if partials:
            yield pa.RecordBatch.from_pylist(partials)


def placed_rows(settings: ForestSettings, made: pa.Table, batches: Batches) -> Batches:
    """Yield ``ASSIGNED_ROW_SCHEMA`` rows with their node per tree, so ``made`` can be dropped."""
    trees = group_by_tree(made)
    for batch in batches:
        bins = bin_matrix(batch["bins"])
        assignments = (
            _current_node_assignments(settings, trees, tree_id, batch, bins)
            for tree_id in range(settings.trees)
        )
        nodes, roles = (
            list(np.column_stack(columns)) for columns in zip(*assignments, strict=True)
        )
        base_batch = batch.select(["zip", "seed", "est", "bins"])
        yield base_batch.append_column("nodes", nodes).append_column("roles", roles)


def merged_parts(batches: Batches) -> Batches:
    """Merge partial aggregates into one per node. Input must be sorted by tree and node."""
    for (tree_id, node), partials in groupby(
        iter_records(batches), itemgetter("tree", "node")
    ):
        histogram, areas = _merge_parts(partials)
        merged = {
            "samples": b"",
            "cells": _pack_histogram(histogram),
            "areas": areas.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([{"tree": tree_id, "node": node} | merged])


def level_splits(settings: ForestSettings, batches: Batches) -> Batches:
    """Yield each large node's split and histogram. ``family`` groups a parent with its children."""
    for (tree_id, parent), family in groupby(
        iter_records(batches), itemgetter("tree", "family")
    ):
        node_stats = defaultdict(lambda: _merge_parts([]))
        node_stats |= (
            (node, _merge_parts(partials))
            for node, partials in groupby(family, itemgetter("node"))
        )
        if parent:
            (parent_hist, _), (left_hist, _), (right_hist, _) = map(
                node_stats.__getitem__, _node_and_children(parent)
            )
            (right_hist if left_hist.any() else left_hist)[:] = (
                parent_hist - left_hist - right_hist
            )
            del node_stats[parent]
        for node, (histogram, areas) in node_stats.items():
            if not parent or histogram[0, 0].sum() > settings.gathered_draws:
                split = splits.find_histogram_split(
                    histogram, areas if len(areas) else None
                )
                keys = {"tree": [tree_id], "node": [node]}
                yield pa.record_batch(
                    keys | split | {"cells": [_pack_histogram(histogram)]}
                )


def finished_subtrees(settings: ForestSettings, batches: Batches) -> Batches:
    """Yield all splits of the subtrees rooted at ``small_nodes``. Input must be sorted by tree and node."""
    samples_by_node, sample_count = {}, 0
    for key, partials in groupby(iter_records(batches), itemgetter("tree", "node")):
        samples_by_node[key] = np.frombuffer(
            b"".join(partial["samples"] for partial in partials), SAMPLE
        )
        if (
            sample_count := sample_count + len(samples_by_node[key])
        ) >= SAMPLE_BATCH_SIZE:
            yield from splits.subtree_splits(samples_by_node, settings)
            samples_by_node, sample_count = {}, 0
    yield from splits.subtree_splits(samples_by_node, settings)


def _node_and_children(parent: int) -> tuple[int, int, int]:
    return parent, 2 * parent, 2 * parent + 1


def _ancestor_splits(depth: int, tree: Tree) -> Tree | None:
    """Filter a tree's splits to the ancestors of the nodes at this depth."""
    parents = tree["node"][tree["node"] >> depth - 2 == 1]
    is_ancestor = np.isin(tree["node"], parents[:, None] >> np.arange(depth - 1))
    return (
        {name: values[is_ancestor] for name, values in tree.items()}
        if len(parents)
        else None
    )


def _iter_bootstrap_samples(
    settings: ForestSettings, trees: dict, numbers: Sequence[int], batches: Batches
) -> Iterator[tuple]:
    """Yield the tree ID, (node, role flags, row indices) groups and samples per block and tree."""
    for block in blocks(batches):
        samples, seeds = np.zeros(len(block), SAMPLE), block["seed"].to_numpy()
        samples["bins"], samples["est"] = (
            bin_matrix(block["bins"]),
            block["est"].to_numpy(),
        )
        if settings.area_indicators:
            samples["zip"] = block["zip"].to_numpy()
        bin_columns = samples["bins"].T.copy()
        for tree_id in numbers:
            samples["draws"] = draws = bootstrap(seeds, tree_id)
            tree, (nodes, roles) = trees.get(tree_id), _stored_node_assignments(
                settings, tree_id, block
            )
            groups = [
                (
                    node,
                    (
                        roles[row_indices[0]]
                        if split_idx is None
                        else _compute_role_flags(settings, tree, split_idx, node % 2)
                    ),
                    row_indices,
                )
                for group_indices in _group_by_node(nodes, draws > 0)
                for node, split_idx, row_indices in partition_by_node(
                    tree,
                    nodes[group_indices[0]],
                    group_indices,
                    bin_columns,
                    samples["zip"],
                )
            ]
            yield tree_id, groups, samples


def _stored_node_assignments(settings, tree_id, batch) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's stored node and role flags for a tree, before applying newer splits."""
    nodes = np.ones(len(batch), np.int64)
    roles = np.full(len(batch), _LARGE | _SENT, np.int8)
    if "nodes" in batch.schema.names:
        stored = (batch[name].flatten().to_numpy() for name in ("nodes", "roles"))
        nodes[:], roles[:] = (values[tree_id :: settings.trees] for values in stored)
    return nodes, roles


def _current_node_assignments(
    settings, trees, tree_id, batch, bins
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's node and role flags for a tree, after applying the splits in ``trees``."""
    nodes, roles = _stored_node_assignments(settings, tree_id, batch)
    for row_indices, split_idx, goes_right in walk(
        trees.get(tree_id), nodes, bins, batch["zip"].to_numpy()
    ):
        roles[row_indices] = _compute_role_flags(
            settings, trees[tree_id], split_idx, goes_right
        )
    return nodes, roles


def _compute_role_flags(settings, tree, split_idx, goes_right) -> np.ndarray:
    left_draws = tree["left_draws"][split_idx]
    right_draws = tree["right_draws"][split_idx]
    is_large = np.where(goes_right, right_draws, left_draws) > settings.gathered_draws
    is_sent = (goes_right == (right_draws < left_draws)) & (
        np.fmax(left_draws, right_draws) > settings.gathered_draws
    )
    return is_large * _LARGE | is_sent * _SENT


def blocks(batches: Batches) -> Batches:
    """Rebatch into blocks of about ``BLOCK_BYTES``, keeping an area's consecutive rows together."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        area_boundaries = np.flatnonzero(np.diff(batch["zip"].to_numpy())) + 1
        if buffered_bytes >= BLOCK_BYTES and len(area_boundaries):
            block = pa.concat_batches([*buffer, batch[: area_boundaries[0]]])
            batch = batch[area_boundaries[0] :]
            buffer, buffered_bytes = [], 0
            yield block
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        buffer = [pa.concat_batches(buffer)]
    yield from buffer


def _group_by_node(nodes: np.ndarray, mask: np.ndarray) -> list[np.ndarray]:
    """Group the row indices selected by ``mask`` by node, preserving row order."""
    row_indices = np.flatnonzero(mask)
    if len(row_indices) and nodes.max() == 1:
        return [row_indices]
    row_indices = row_indices[np.argsort(nodes[row_indices], kind="stable")]
    return np.split(
        row_indices, np.flatnonzero(np.diff(nodes[row_indices], prepend=0))
    )[1:]


def iter_records(batches: Batches) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def _merge_parts(partials: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Merge a node's partial aggregates into a histogram and its candidate areas."""
    histogram = np.zeros((2, len(PREDICTORS), BINS), np.int64)
    areas = np.zeros(0, splits.AREA_SUM)
    for partial in partials:
        if partial["samples"]:
            histogram += splits.histogram(np.frombuffer(partial["samples"], SAMPLE))
        if partial["cells"]:
            _add_packed_histogram(histogram, partial["cells"])
        if partial["areas"]:
            areas = splits.select_candidate_areas(
                np.append(areas, np.frombuffer(partial["areas"], areas.dtype))
            )
    return histogram, areas


def _pack_histogram(histogram: np.ndarray) -> bytes:
    """Serialize as a bitmask of non-empty bins, then their counts and sums (int32 if they fit)."""
    non_empty = histogram[0].ravel() > 0
    values = histogram.reshape(2, -1).compress(non_empty, axis=1)
    dtype = np.int32 if np.abs(values).max(initial=0) < 2**31 else np.int64
    return np.packbits(non_empty).tobytes() + values.astype(dtype).tobytes()


def _add_packed_histogram(histogram: np.ndarray, packed: bytes) -> None:
    bin_indices = np.flatnonzero(
        np.unpackbits(np.frombuffer(packed, np.uint8, _MASK_BYTES)).view(bool)
    )
    dtype = np.int32 if len(packed) == _MASK_BYTES + 8 * len(bin_indices) else np.int64
    values = np.frombuffer(packed[_MASK_BYTES:], dtype)
    histogram.ravel()[np.append(bin_indices, bin_indices + histogram[0].size)] += values
