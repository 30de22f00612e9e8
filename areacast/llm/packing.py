"""Best-fit decreasing bin packing of document pieces into training sequences.

Best fit treats pieces of equal length as interchangeable, and likewise sequences with equal free
space. It therefore runs on the length histogram and updates whole ranges of sequences at once. The
plan is identical to placing pieces one by one, but its size depends only on the capacity. Spark
then ranks the pieces within each length and joins them to the plan.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, when, xxhash64

from areacast.llm.tables import rank_within_groups
from areacast.operators.rows import create_small_df


class Placement(NamedTuple):
    """Maps pieces ``first:end`` of one size to consecutive sequences, ``per_sequence`` to each."""

    size: int
    first: int
    end: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class OpenSequences:
    """Sequence id ranges grouped by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.most_room = [0] * (2 * self.leaves)
        self.by_room: dict[int, list[range]] = {}

    def tightest(self, size: int) -> int | None:
        """Return the smallest free space that fits ``size``, or None, in one tree descent."""
        if self.most_room[1] < size:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most_room[2 * node] < size)
        return node - self.leaves

    def put(self, free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            self.by_room.setdefault(free_space, []).append(sequence_ids)
            self._refresh(free_space)

    def take(self, free_space: int, max_count: int) -> range:
        """Remove and return up to ``max_count`` consecutive sequences with the given free space."""
        sequence_ids = self.by_room[free_space].pop()
        self._refresh(free_space)
        self.put(free_space, sequence_ids[max_count:])
        return sequence_ids[:max_count]

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.most_room[node] = free_space if self.by_room[free_space] else 0
        while node := node // 2:
            self.most_room[node] = max(
                self.most_room[2 * node], self.most_room[2 * node + 1]
            )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for ``histogram[size]`` pieces of each size from 1 to ``capacity``.

    Each size adds at most two ranges, and all but its last placement more than halve a range's free
    space. This bounds the number of placements by ``capacity * (2 * log2(capacity) + 3)``.
    """
    open_sequences = OpenSequences(capacity)
    next_id = 0
    for size, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space = open_sequences.tightest(size) or capacity
            per_sequence = min(free_space // size, count - n_placed)
            n_needed = (count - n_placed) // per_sequence
            if free_space == capacity:
                sequence_ids = range(next_id, next_id + n_needed)
                next_id = next_id + n_needed
            else:
                sequence_ids = open_sequences.take(free_space, n_needed)
            end = n_placed + per_sequence * len(sequence_ids)
            yield Placement(
                size,
                n_placed,
                end,
                per_sequence,
                sequence_ids.start,
                capacity - free_space,
            )
            open_sequences.put(free_space - per_sequence * size, sequence_ids)
            n_placed = end


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for rows of ``doc_id``, ``piece``, ``length``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces of
    equal length are ordered by a hash of their ids, so the result is independent of input order.
    Duplicate rows and rows with null ids are each placed. A piece whose length is null, below 1 or
    above ``capacity`` gets nulls. Other columns are preserved. Empty input yields empty output.
    """
    length = col("length")
    id_cols = [col("doc_id"), col("piece")]
    size = when(length.between(1, capacity), length).otherwise(0).cast("bigint")
    ranked = rank_within_groups(
        pieces.drop("sequence_id", "offset"), size, xxhash64(*id_cols), *id_cols
    )
    histogram = dict(ranked.where("group > 0").groupBy("group").count().collect())
    schema = ", ".join(f"`{name}` bigint" for name in Placement._fields)
    plan = create_small_df(
        pieces.sparkSession, best_fit_decreasing(histogram, capacity), schema
    )
    join_condition = expr("size = group AND position >= first AND position < `end`")
    return ranked.join(broadcast(plan), join_condition, "left").selectExpr(
        "row.*",
        "first_sequence + (position - first) DIV per_sequence AS sequence_id",
        "first_offset + (position - first) % per_sequence * size AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces and their binary ``ids`` into one row per sequence.

    Each row has ``sequence_id``, the ``ids`` concatenated in order, and the pieces' ``doc_ids`` and
    ``offsets``. Unassigned pieces are dropped. Empty input yields empty output.
    """
    sorted_pieces = expr("sort_array(collect_list((offset, doc_id, ids))) AS pieces")
    by_sequence = (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return by_sequence.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
