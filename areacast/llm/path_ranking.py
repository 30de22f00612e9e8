"""Shortest paths through chains of steps, with ties broken lexicographically by label.

A step has an arc from every state to every state, each with a cost and a label. Dynamic programming
finds the optimal arcs. Prefix doubling then ranks each optimal arc by the smallest label sequence
of length 1, 2, 4, ... that starts with it. Each state points along its lowest-ranked arc, and
pointer jumping recovers the full path.

Chains are split into segments, so no task has to process a whole chain. Each segment is contracted
to a single step whose arcs are the segment's best paths. The boundary states between segments are
then found by recursing on the contracted chain, which is shorter by a factor of the segment length.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from areacast.llm.tables import disable_broadcast, stored
from areacast.operators.summaries import Batches, ship_package

SEGMENT_STEPS = 256

# Sentinel cost for a missing arc. Adding two of these does not overflow 64 bits.
NO_ARC = 1 << 60

_STEP_BATCH_SIZE = 1 << 15

# Decodes a column of steps into an array indexed by step, plane, source and target. The planes are
# costs, labels and, optionally, a tie-break order for arcs that start paths with equal labels.
Decode = Callable[[pa.Array], np.ndarray]


def find_shortest_paths(
    steps: DataFrame, decode: Decode, segment_steps: int = SEGMENT_STEPS
) -> DataFrame:
    """Return the shortest path's ``source`` and ``target`` state at each ``chain`` and ``index``.

    ``steps`` has a numeric ``chain`` id, the chain's ``length``, a contiguous zero-based ``index``,
    and the ``step`` itself. Paths start and end in state 0, and every chain must have one. Ties
    between paths with equal labels go to lower states. ``segment_steps`` doesn't affect the result.
    """
    if segment_steps < 2:
        raise ValueError("A segment needs at least two steps.")
    ship_package(steps.sparkSession)
    segments = stored(
        steps.groupBy(
            "chain",
            expr(f"index DIV {segment_steps} AS segment"),
            expr(f"(length - 1) DIV {segment_steps} + 1 AS segments"),
        )
        .agg(expr("sort_array(collect_list((index, step))).step AS steps"))
        .toDF("chain", "index", "length", "steps")
    )
    with_boundaries = segments.where("length = 1").selectExpr(
        "*", "0L AS source", "0L AS target"
    )
    multi_segment = segments.where("length > 1")
    if not multi_segment.isEmpty():
        schema = "chain long, index long, length long, step array<long>"
        contracted = multi_segment.mapInArrow(
            partial(_contract_segments, decode), schema
        )
        boundaries = find_shortest_paths(contracted, _unflatten_steps, segment_steps)
        with_boundaries = with_boundaries.unionByName(
            multi_segment.join(disable_broadcast(boundaries), ["chain", "index"])
        )
    schema = "chain long, index long, source long, target long"
    return with_boundaries.mapInArrow(
        partial(_backtrack_segments, decode, segment_steps), schema
    )


class _Segments:
    """A batch of segments, with their decoded steps stored contiguously."""

    def __init__(self, steps: pa.ListArray, decode: Decode):
        self.costs, self.labels, *order = decode(steps.flatten()).swapaxes(0, 1)
        self.states = self.costs.shape[1]
        self.tie_order = order[0] if order else np.arange(self.states)
        self.lengths = steps.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.behind = np.arange(len(self.costs)) - self.starts.repeat(self.lengths)
        self.ahead = self.lengths.repeat(self.lengths) - 1 - self.behind

    def paths_to(
        self, exit_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return segment costs, step sources and step targets, with one column per entry state."""
        path_costs = self._costs_through(exit_states)
        cost_to_go = path_costs.min(axis=2)
        targets = self._chained(
            self._ranks(path_costs == cost_to_go[:, :, None]).argmin(axis=2)
        )
        sources = np.roll(targets, 1, axis=0)
        sources[self.starts] = np.arange(self.states)
        return cost_to_go[self.starts], sources, targets

    def _costs_through(self, exit_states: np.ndarray) -> np.ndarray:
        """Return the minimum cost from each arc's source to its segment's exit via that arc."""
        path_costs = np.empty_like(self.costs)
        cost_to_go = np.where(np.arange(self.states) == exit_states[:, None], 0, NO_ARC)
        for offset in reversed(range(self.lengths.max())):
            active = np.flatnonzero(self.lengths > offset)
            step_idx = self.starts[active] + offset
            path_costs[step_idx] = np.minimum(
                self.costs[step_idx] + cost_to_go[active, None, :], NO_ARC
            )
            cost_to_go[active] = path_costs[step_idx].min(axis=2)
        return path_costs

    def _ranks(self, is_optimal: np.ndarray) -> np.ndarray:
        """Rank optimal arcs by their smallest label sequence to the exit; others get ``NO_ARC``.

        ``end_masks`` is the doubled pointer: a bitmask of the states that an arc reaches after
        ``width`` steps via its smallest label sequence. Multiple bits stay set until later labels
        break the tie between their paths.
        """
        step, source, target = np.nonzero(is_optimal)
        node = step * self.states + source
        node_starts = np.flatnonzero(np.diff(node, prepend=-1))
        rank = self.labels[is_optimal]
        end_masks = 1 << target
        width = 1
        while len(active := np.flatnonzero(self.ahead[step] >= width)):
            node_rank = np.minimum.reduceat(rank, node_starts)
            node_end_masks = np.bitwise_or.reduceat(
                end_masks * (rank == node_rank[node]), node_starts
            )
            next_nodes = (step[active, None] + width) * self.states + np.arange(
                self.states
            )
            is_reachable = end_masks[active, None] >> np.arange(self.states) & 1
            candidate_ranks = np.where(is_reachable, node_rank[next_nodes], NO_ARC)
            suffix_rank = np.zeros_like(rank)
            suffix_rank[active] = candidate_ranks.min(axis=1)
            is_min = candidate_ranks == suffix_rank[active, None]
            end_masks[active] = np.bitwise_or.reduce(
                node_end_masks[next_nodes] * is_min, axis=1
            )
            rank = np.unique(
                rank * (rank.max() + 1) + suffix_rank, return_inverse=True
            )[1]
            width *= 2
        ranks = np.full(is_optimal.shape, NO_ARC)
        ranks[is_optimal] = rank * self.states**2
        return ranks + self.tie_order

    def _chained(self, pointers: np.ndarray) -> np.ndarray:
        """Compose pointers in place to get the state after each step, per segment entry state."""
        width = 1
        while len(active := np.flatnonzero(self.behind >= width)):
            pointers[active] = np.take_along_axis(
                pointers[active], pointers[active - width], axis=1
            )
            width *= 2
        return pointers


def _iter_segment_batches(
    batches: Batches, decode: Decode
) -> Iterator[tuple[pa.RecordBatch, _Segments]]:
    for batch in batches:
        chunk_ids = (
            np.cumsum(batch["steps"].value_lengths().to_numpy()) // _STEP_BATCH_SIZE
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            rows = batch[start:end]
            yield rows, _Segments(rows["steps"], decode)


def _contract_segments(decode: Decode, batches: Batches) -> Batches:
    """Contract each segment to one step, labelling each arc with its path's rank in the segment."""
    for rows, segments in _iter_segment_batches(batches, decode):
        paths_by_exit = [
            segments.paths_to(np.full(len(rows), state))
            for state in range(segments.states)
        ]
        costs, sources, targets = (
            np.stack(parts, axis=2) for parts in zip(*paths_by_exit, strict=True)
        )
        labels = segments.labels[
            np.arange(len(sources))[:, None, None], sources, targets
        ]
        ranks = (
            map(_rank_paths, np.split(values, segments.starts[1:]))
            for values in (labels, targets)
        )
        steps = [
            np.concatenate(planes, axis=None)
            for planes in zip(costs, *ranks, strict=True)
        ]
        yield rows.drop_columns("steps").append_column("step", pa.array(steps))


def _rank_paths(values: np.ndarray) -> list[int]:
    """Rank each (entry, exit) path lexicographically by values indexed by step, entry and exit."""
    paths = values.reshape(len(values), -1).T.tolist()
    return list(map(sorted(paths).index, paths))


def _unflatten_steps(steps: pa.ListArray) -> np.ndarray:
    planes = steps.flatten().to_numpy().reshape(len(steps), 3, -1)
    return planes.reshape(len(steps), 3, math.isqrt(planes.shape[2]), -1)


def _backtrack_segments(
    decode: Decode, segment_steps: int, batches: Batches
) -> Batches:
    for rows, segments in _iter_segment_batches(batches, decode):
        _, sources, targets = segments.paths_to(rows["target"].to_numpy())
        chain, index, entry_states = (
            rows[name].to_numpy().repeat(segments.lengths)
            for name in ("chain", "index", "source")
        )
        path_idx = np.arange(len(entry_states)), entry_states
        keys = {"chain": chain, "index": index * segment_steps + segments.behind}
        yield pa.record_batch(
            keys | {"source": sources[path_idx], "target": targets[path_idx]}
        )
