"""Executor-side scoring for a large forest, whether stored or grown on the fly.

Rows traverse the tree top (each tree's upper levels) within their own partition. They are then
packed by node and shuffled to the task that holds that node's subtree, or that grows it from its
samples without storing it. The votes (per-tree predictions) are packed by block of row IDs.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from areacast.columns import PREDICTORS
from areacast.models import levels
from areacast.models.binning import bin_matrix
from areacast.models.branches import PACKED_SPLIT
from areacast.models.splits import Frontier, Nodes, children, joined
from areacast.models.trees import (
    SAMPLE,
    ForestSettings,
    Tree,
    bootstrap,
    group_by_tree,
    child_means,
    partition_by_node,
    predict_at_depths,
)
from areacast.operators.summaries import Batches

ROUTED_ROWS_SCHEMA = "tree bigint, node bigint, scored binary, votes array<double>"
VOTE_BLOCK_SCHEMA = "block bigint, ballots binary"

# Approximate limit on the rows a task buffers for scoring, regardless of skew across nodes.
HELD_ROWS = 1 << 18

_SCORED_ROW_DTYPE = np.dtype(
    [
        ("bins", np.uint8, len(PREDICTORS)),
        ("drawn", bool),
        ("row", np.int64),
        ("zip", np.int64),
    ]
)
_BLOCK_BITS = 13


class _RoutedRows(NamedTuple):
    """Rows routed to one (tree, node), with the tree top's prediction at each depth."""

    key: tuple[int, int]
    rows: np.ndarray
    votes: list[float]


def route_to_branches(
    tree_ids: Sequence[int],
    depths: Sequence[int],
    tree_tops: pa.Table,
    batches: Batches,
) -> Batches:
    """Group rows by the tree-top leaf they reach. Only rows with a ``seed`` can be in-bag."""
    trees = group_by_tree(tree_tops)
    for rows in levels.blocks(batches):
        records = np.zeros(len(rows), _SCORED_ROW_DTYPE)
        records["bins"], records["row"] = (
            bin_matrix(rows["bins"]),
            rows["row"].to_numpy(),
        )
        records["zip"], columns = rows["area"].to_numpy(), records["bins"].T.copy()
        for tree_id, tree in zip(tree_ids, map(trees.get, tree_ids), strict=True):
            if "seed" in rows.schema.names:
                records["drawn"] = bootstrap(rows["seed"].to_numpy(), tree_id) > 0
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "tree": tree_id,
                        "node": node,
                        "scored": records.take(chunk).tobytes(),
                    }
                    | {"votes": _tree_top_votes(tree, node, depths)}
                    for node, _, row_idx in partition_by_node(
                        tree, 1, np.arange(len(rows)), columns, records["zip"]
                    )
                    for chunk in np.split(
                        row_idx, range(HELD_ROWS, len(row_idx), HELD_ROWS)
                    )
                ]
            )


def growing_ballots(
    settings: ForestSettings, depths: Sequence[int], batches: Batches
) -> Batches:
    """Compute per-tree votes by growing subtrees on the fly.

    Input must be sorted by tree and node, with each subtree's samples before its routed rows.
    """
    return _compute_vote_blocks(
        partial(_grow_and_update_votes, settings), SAMPLE, depths, batches
    )


def stored_ballots(depths: Sequence[int], batches: Batches) -> Batches:
    """Compute per-tree votes from stored subtrees.

    Input must be sorted by tree and node, with each subtree's splits before its routed rows.
    """
    return _compute_vote_blocks(_follow_splits, PACKED_SPLIT, depths, batches)


def vote_totals_schema(depths: Sequence[int]) -> str:
    sum_fields = ", ".join(f"sum_{depth} double" for depth in depths)
    return f"row bigint, trees bigint, drawn boolean, voters bigint, {sum_fields}"


def tallies(
    tree_counts: Sequence[int], depths: Sequence[int], batches: Batches
) -> Batches:
    """Sum votes by row, in-bag flag and the smallest forest size that includes the tree.

    Input must be sorted by block.
    """
    for _, records in groupby(levels.iter_records(batches), itemgetter("block")):
        preds = np.frombuffer(
            b"".join(rec["ballots"] for rec in records), _vote_dtype(depths)
        )
        preds = preds.take(np.lexsort((preds["tree"], preds["drawn"], preds["row"])))
        forest_sizes = np.take(
            tree_counts, np.searchsorted(tree_counts, preds["tree"], "right")
        )
        keys = {"row": preds["row"], "trees": forest_sizes, "drawn": preds["drawn"]}
        key_changed = np.any(
            [values[1:] != values[:-1] for values in keys.values()], axis=0
        )
        starts = np.flatnonzero(np.append(True, key_changed))
        sums = zip(depths, np.add.reduceat(preds["votes"], starts).T, strict=True)
        yield pa.record_batch(
            {name: values[starts] for name, values in keys.items()}
            | {"voters": np.diff(starts, append=len(preds))}
            | {f"sum_{depth}": values for depth, values in sums}
        )


def _vote_dtype(depths: Sequence[int]) -> np.dtype:
    votes = "votes", float, (len(depths),)
    return np.dtype(
        [votes, ("row", np.int64), ("tree", np.int32), ("drawn", bool)], align=True
    )


def _compute_vote_blocks(
    update_votes: Callable, kind: np.dtype, depths: Sequence[int], batches: Batches
) -> Batches:
    """Score routed rows and pack the votes by block. Trees with no training samples don't vote."""
    buffer = []
    for nodes, routed in _iter_node_chunks(kind, batches):
        keys, chunks, votes = zip(*routed, strict=True)
        rows = joined(chunks)
        sizes = list(map(len, chunks))
        votes = np.repeat(np.transpose(votes), sizes, axis=1)
        if nodes:
            update_votes(
                nodes, keys, sizes, rows, dict(zip(depths, votes, strict=True))
            )
        preds = np.zeros(len(rows), _vote_dtype(depths))
        preds["votes"], preds["row"], preds["drawn"] = (
            votes.T,
            rows["row"],
            rows["drawn"],
        )
        preds["tree"] = np.repeat([tree_id for tree_id, _ in keys], sizes)
        buffer.append(preds.compress(~np.isnan(votes[0])))
        if sum(map(len, buffer)) >= HELD_ROWS:
            yield _pack_votes_by_block(joined(buffer))
            buffer = []
    if any(map(len, buffer)):
        yield _pack_votes_by_block(joined(buffer))


def _tree_top_votes(tree: Tree | None, node: int, depths: Sequence[int]) -> list[float]:
    if node == 1:
        return [np.nan] * len(depths)
    ancestors = node >> np.maximum(node.bit_length() - 1 - np.array(depths), 0)
    idx = np.searchsorted(tree["node"], ancestors // 2)
    return np.where(
        ancestors % 2, tree["right_mean"][idx], tree["left_mean"][idx]
    ).tolist()


def _iter_node_chunks(
    kind: np.dtype, batches: Batches
) -> Iterator[tuple[Nodes, list[_RoutedRows]]]:
    """Yield subtree data and routed rows in chunks. Terminal tree-top nodes have no subtree."""
    nodes = {}
    routed = []
    num_samples = 0
    num_rows = 0
    for key, records in groupby(
        levels.iter_records(batches), itemgetter("tree", "node")
    ):
        if num_samples >= levels.SAMPLE_BATCH_SIZE:
            yield nodes, routed
            nodes = {}
            routed = []
            num_samples = 0
            num_rows = 0
        subtree_chunks = []
        for rec in records:
            if rec["branch"]:
                subtree_chunks.append(rec["branch"])
                continue
            if num_rows >= HELD_ROWS:
                yield nodes, routed
                nodes = {}
                routed = []
                num_samples = 0
                num_rows = 0
            if subtree_chunks and key not in nodes:
                nodes[key] = np.frombuffer(b"".join(subtree_chunks), kind)
                num_samples += len(nodes[key])
            routed.append(
                _RoutedRows(
                    key, np.frombuffer(rec["scored"], _SCORED_ROW_DTYPE), rec["votes"]
                )
            )
            num_rows += len(routed[-1].rows)
    if routed:
        yield nodes, routed


def _grow_and_update_votes(settings, nodes, keys, sizes, rows, votes) -> None:
    """Grow subtrees and update ``votes`` in place, skipping nodes that no row reaches."""
    frontier = Frontier(nodes, settings)
    key_to_idx = {
        key: i for i, key in enumerate(zip(frontier.tree, frontier.node, strict=True))
    }
    active = np.arange(len(rows))
    node_idx = np.repeat([key_to_idx.get(key, -1) for key in keys], sizes)
    id_bounds = [1 << depth for depth in votes]
    latest = np.full((len(votes) + 1) * len(rows), np.nan)
    while frontier:
        active = active[node_idx >= 0]
        node_idx = node_idx[node_idx >= 0]
        splits = frontier.splits()
        child_idx = children(splits, node_idx, rows, active)
        means = child_means(splits).take(child_idx)
        first_depth_idx = np.searchsorted(id_bounds, frontier.node, "right")
        latest[first_depth_idx.take(node_idx) * len(rows) + active] = means
        has_rows = np.bincount(child_idx, minlength=2 * len(frontier)) > 0
        node_idx = frontier.descend(splits, has_rows).take(child_idx)
    forward_filled = np.nan
    for depth_votes, means in zip(
        votes.values(), latest.reshape(-1, len(rows))[:-1], strict=True
    ):
        forward_filled = np.where(np.isnan(means), forward_filled, means)
        np.copyto(depth_votes, forward_filled, where=~np.isnan(forward_filled))


def _follow_splits(nodes, keys, sizes, rows, votes) -> None:
    """Update ``votes`` in place by scoring each node's rows with its stored subtree."""
    end = 0
    for key, chunks in groupby(zip(keys, sizes, strict=True), itemgetter(0)):
        start = end
        end = end + sum(size for _, size in chunks)
        if key not in nodes:
            continue
        order, node_rows = np.argsort(nodes[key]["node"]), rows[start:end]
        tree = {name: nodes[key][name][order] for name in PACKED_SPLIT.names}
        root_depth = key[1].bit_length() - 1
        rel_depths = [depth - root_depth for depth in votes if depth > root_depth]
        preds = predict_at_depths(
            rel_depths, tree, key[1], node_rows["bins"], node_rows["zip"]
        )
        for rel_depth, means in zip(rel_depths, preds, strict=True):
            votes[root_depth + rel_depth][start:end] = means


def _pack_votes_by_block(preds: np.ndarray) -> pa.RecordBatch:
    preds = preds.take(np.argsort(preds["row"] >> _BLOCK_BITS, stable=True))
    block_ids = preds["row"] >> _BLOCK_BITS
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    packed = [chunk.tobytes() for chunk in np.split(preds, starts[1:])]
    return pa.record_batch({"block": block_ids[starts], "ballots": packed})
