"""Partitioning of a stored forest that is too large to broadcast, for prediction at any depth.

The top splits (``crown``), those of the largest nodes, are broadcast, so rows traverse them without
a shuffle. Below them are subtrees (``branch``), each trained on few rows. A subtree's splits are
sorted ahead of the rows routed to it, so a task holds only a few subtrees in memory while streaming
any number of rows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from areacast.columns import AREA_YEAR
from areacast.models.trees import group_by_tree
from areacast.operators.summaries import Batches

LABELS = [*AREA_YEAR, "est_true"]
LABEL_SCHEMA = "zip bigint, year int, est_true bigint"

# The columns needed to route a row through a split.
ROUTING_COLUMNS = ["tree", "node", "feature", "last_left", "left_mean", "right_mean"]
PACKED_SPLIT = np.dtype(
    {"names": ROUTING_COLUMNS[1:], "formats": 3 * [np.int64] + 2 * [float]}
)

_SIZE_CLASS = "length(bin(left_draws + right_draws))"


def is_top_split(
    splits: DataFrame, max_top_splits: int, subtree_samples: int
) -> Column:
    """Match at most ``max_top_splits`` of the largest nodes, down to about ``subtree_samples``."""
    size_class = max(
        _largest_branch_class(splits, max_top_splits), subtree_samples.bit_length() - 1
    )
    return expr(f"{_SIZE_CLASS} > {size_class}")


def pack_branches(lower_splits: DataFrame, crown: Broadcast) -> DataFrame:
    """Serialize the lower splits into ``branch`` chunks, keyed by ``tree`` and subtree root ``node``."""
    schema = "tree bigint, node bigint, branch binary"
    return lower_splits.select(ROUTING_COLUMNS).mapInArrow(
        partial(_group_by_branch, crown), schema
    )


def _largest_branch_class(splits: DataFrame, split_budget: int) -> int:
    """Return the first size class, in descending order, that overruns ``split_budget``, or 0.

    No node is larger than its parent, so nodes in higher classes stay connected to their root.
    """
    counts = splits.groupBy(expr(_SIZE_CLASS)).count().collect()
    for size_class, count in sorted(counts, reverse=True):
        if (split_budget := split_budget - count) < 0:
            return size_class
    return 0


def _group_by_branch(crown: Broadcast, batches: Batches) -> Batches:
    """Group splits by subtree root, the highest node on a split's path that is not a top split."""
    top_nodes_by_tree = {
        tree_id: tree["node"] for tree_id, tree in group_by_tree(crown.value).items()
    }
    for tree_id, splits in (
        group for batch in batches for group in _group_by_tree(batch)
    ):
        node_ids = splits["node"].to_numpy()
        top_nodes = np.append(0, top_nodes_by_tree.get(tree_id, 0))
        # Subtree roots are at most one level below the top splits, so search upward from there.
        level_starts = 1 << np.arange(int(top_nodes[-1]).bit_length() + 1, 63)
        roots = node_ids >> level_starts.searchsorted(node_ids, "right")
        pending = np.arange(len(node_ids))
        while len(pending):
            parents = roots[pending] // 2
            pending = pending[
                top_nodes.take(top_nodes.searchsorted(parents), mode="clip") != parents
            ]
            roots[pending] //= 2
        order = np.argsort(roots)
        columns = [splits[name].to_numpy()[order] for name in PACKED_SPLIT.names]
        nodes, starts = np.unique(roots[order], return_index=True)
        chunks = np.split(np.rec.fromarrays(columns, PACKED_SPLIT), starts[1:])
        packed = [chunk.tobytes() for chunk in chunks]
        yield pa.record_batch(
            {"tree": [tree_id] * len(nodes), "node": nodes, "branch": packed}
        )


def _group_by_tree(batch: pa.RecordBatch) -> list[tuple[int, pa.RecordBatch]]:
    tree_ids = batch["tree"].to_numpy()
    return [
        (tree_id, batch.filter(tree_ids == tree_id))
        for tree_id in np.unique(tree_ids).tolist()
    ]
