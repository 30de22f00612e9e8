"""Repair the role order of conversations with minimum-cost edits.

A row is kept (K), assigned a new role (R) or deleted (D), and empty turns can be inserted (I).
These edit codes, in order, form a conversation's audit string. Each row is a transition between
grammar states, labelled with its part of the audit string, so ``path_ranking`` finds the
minimum-cost repair and breaks ties by the lexicographically smallest audit string.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    left,
    lit,
    monotonically_increasing_id,
    right,
    rtrim,
    sha2,
    unhex,
    when,
    xxhash64,
)

from areacast.llm.path_ranking import NO_ARC, SEGMENT_STEPS, find_shortest_paths
from areacast.llm.tables import disable_broadcast, stored, with_runs
from areacast.operators.bloom import BloomFilter
from areacast.operators.ordering import with_position
from areacast.operators.rows import create_small_df

FAULTS = ("blank", "duplicate", "truncated")

_TURN_KEY = ["conv_id", "turn", "role"]
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_ARC_SCHEMA = (
    "kind int, source long, target long, cost long, edits string, "
    "inserted_before array<string>, new_role string, inserted_after array<string>"
)


class Grammar(NamedTuple):
    """A finite-state machine that defines the valid role sequences.

    ``moves[state]`` maps a role's initial to the next state, starting from state 0. ``final``
    lists the accepting states. Edits can only assign or insert the roles in ``roles``.
    """

    moves: Sequence[Mapping[str, int]]
    final: Sequence[int]
    roles: Sequence[str] = ("user", "assistant")

    @property
    def initials(self) -> list[str]:
        return sorted({initial for moves in self.moves for initial in moves})

    @property
    def legal_pairs(self) -> list[str]:
        transitions = (
            transition for moves in self.moves for transition in moves.items()
        )
        return sorted(
            {
                first + second
                for first, state in transitions
                for second in self.moves[state]
            }
        )


# An optional system turn, followed by alternating user and assistant turns.
ALTERNATING_GRAMMAR = Grammar(
    ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}), final=(0, 3)
)

# Like ALTERNATING_GRAMMAR, but a tool turn may also follow an assistant turn.
TOOL_GRAMMAR = Grammar(
    ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2, "t": 2}),
    (0, 3),
    ("user", "assistant", "tool"),
)


class EditCosts(NamedTuple):
    """The cost of each edit operation, and the penalty for keeping a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class _Edits(NamedTuple):
    """The edits applied to one row. The best candidate sorts first."""

    cost: int
    audit: str
    before: tuple[str, ...]
    new_role: str
    after: tuple[str, ...]


def plan_repairs(
    turns_df: DataFrame,
    grammar: Grammar = ALTERNATING_GRAMMAR,
    costs: EditCosts = EditCosts(),
    segment_steps: int = SEGMENT_STEPS,
) -> DataFrame:
    """Plan the edits for each row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row gets its ``index`` in the conversation, its first matching ``fault`` from ``FAULTS``
    (or null), and an ``illegal`` flag if its role cannot follow the previous one. ``edits`` is its
    part of the audit string, ``cost`` is the cost of those edits, and ``repaired`` holds the
    replacement turns as structs of ``role`` and ``text``. Blank rows and duplicates of an earlier
    role and text are always deleted. A row is truncated if it doesn't end with a sentence
    terminator. Cost ties are broken by the lexicographically smallest audit string.

    Rows are ordered by turn (nulls first), then by role and text. A null text counts as blank, a
    null role is never valid, and null ids form one conversation. Conversations and texts may be of
    any length: no task holds a whole conversation, and the path search doesn't read the text.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if min(costs) < 0 or costs.insert == 0:
        raise ValueError("No cost may be negative, and an insert must cost something.")
    keyed_df = _with_surrogate_key(turns_df.select(*_TURN_KEY, "text"))
    classified_df = stored(_classify_turns(_build_turn_metadata(keyed_df), grammar))
    arcs = list(_iter_best_arcs(grammar, costs))
    matrices = _build_transition_matrices(arcs, len(grammar.moves))
    steps_df = classified_df.selectExpr(
        "first chain", "position - first AS index", "length", "kind step"
    )
    paths_df = find_shortest_paths(
        steps_df, lambda kinds: matrices[kinds.to_numpy()], segment_steps
    )

    transitions_df = paths_df.selectExpr(
        "chain + index AS position", "source", "target"
    )
    arcs_df = create_small_df(
        turns_df.sparkSession, (arc + edits for arc, edits in arcs), _ARC_SCHEMA
    )
    empty_turn_expr = "role -> struct(role, '' AS text)"
    retained_turn_expr = "struct(if(new_role = '', role, new_role) AS role, text)"
    return (
        keyed_df.join(
            disable_broadcast(
                classified_df.join(disable_broadcast(transitions_df), "position")
            ),
            "serial",
        )
        .join(broadcast(arcs_df), ["kind", "source", "target"])
        .selectExpr(
            "conv_id",
            "position - first AS index",
            *("turn", "role", "text", "fault", "illegal", "edits", "cost"),
            f"""concat(
                transform(inserted_before, {empty_turn_expr}),
                if(contains(edits, 'D'), array(), array({retained_turn_expr})),
                transform(inserted_after, {empty_turn_expr})) AS repaired""",
        )
    )


def apply_repairs(plan_df: DataFrame) -> DataFrame:
    """Apply a plan from ``plan_repairs``, renumbering ``turn`` from 0 in each conversation."""
    turns_df = plan_df.selectExpr("conv_id", "index", "posexplode(repaired)")
    indexed_df = with_runs(
        with_position(turns_df, [], ["conv_id", "index", "pos"], stored), "conv_id"
    )
    return indexed_df.selectExpr(
        "conv_id", "position - first AS turn", "col.role", "col.text"
    )


def build_repair_report(plan_df: DataFrame) -> DataFrame:
    """Total missing turn numbers (``gaps``), faults, ``illegal`` and ``cost`` per conversation."""
    return plan_df.groupBy("conv_id").agg(
        expr(
            "nvl(bigint(max(turn)) - min(turn) - (count(DISTINCT turn) - 1), 0) AS gaps"
        ),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
        count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )


def _with_surrogate_key(df: DataFrame) -> DataFrame:
    """Add a materialized, unique ``serial`` key so that duplicate rows spread across tasks."""
    return stored(df.withColumn("serial", monotonically_increasing_id()))


def _build_turn_metadata(df: DataFrame) -> DataFrame:
    """Compute each row's ``position``, text ``digest`` and last non-space character (``ending``).

    Text is included in the sort only where it may be needed to break a tie on turn and role.
    """
    hashed_df = df.withColumn("slot", xxhash64(*_TURN_KEY))
    text_hash = xxhash64("text")
    tie_flags_df = hashed_df.groupBy("slot").agg(
        (F.min(text_hash) < F.max(text_hash)).alias("is_tied")
    )
    tied_keys_df = stored(tie_flags_df.where("is_tied").select("slot"))
    last_char = right(rtrim(coalesce("text", lit("")), lit(_WHITE_SPACE)), lit(1))
    flagged_df = BloomFilter.of(tied_keys_df, tied_keys_df.count()).flag(
        hashed_df, "may_tie"
    )
    metadata_df = flagged_df.select(
        *_TURN_KEY,
        when(col("may_tie"), col("text")).alias("tied_text"),
        "serial",
        unhex(sha2("text", 256)).alias("digest"),
        last_char.alias("ending"),
    )
    return with_position(metadata_df, [], [*_TURN_KEY, "tied_text", "serial"], stored)


def _classify_turns(metadata_df: DataFrame, grammar: Grammar) -> DataFrame:
    """Classify each ``position`` for the path search. ``kind`` indexes ``_iter_row_kinds``."""
    initial = left(coalesce("role", lit("")), lit(1))
    current_df = metadata_df.select(
        "conv_id", "position", "serial", "ending", initial.alias("initial")
    )
    previous_df = current_df.selectExpr(
        "position + 1 AS position", "initial AS previous"
    )
    first_occurrences_df = (
        metadata_df.groupBy("conv_id", "role", "digest")
        .agg(F.min("position").alias("position"))
        .selectExpr("position", "true AS is_original")
    )
    fault = (
        when(col("ending") == "", "blank")
        .when(col("is_original").isNull(), "duplicate")
        .when(~col("ending").isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    is_legal = concat("previous", "initial").isin(grammar.legal_pairs)
    role_code = array_position(lit(grammar.initials), col("initial"))
    fault_code = coalesce(array_position(lit(list(FAULTS)), fault), lit(0))
    is_last = expr("int(position = first + length - 1)")
    return (
        with_runs(current_df, "conv_id")
        .join(disable_broadcast(first_occurrences_df), "position", "left")
        .join(disable_broadcast(previous_df), "position", "left")
        .select(
            *("serial", "position", "first", "length"),
            fault.alias("fault"),
            (expr("position > first") & ~is_legal).alias("illegal"),
            ((role_code * (len(FAULTS) + 1) + fault_code) * 2 + is_last)
            .cast("int")
            .alias("kind"),
        )
    )


def _iter_row_kinds(grammar: Grammar) -> Iterator[tuple[str | None, str | None, bool]]:
    """Iterate over every combination of role initial, fault and last-row flag."""
    return product([None, *grammar.initials], [None, *FAULTS], [False, True])


def _iter_best_arcs(
    grammar: Grammar, costs: EditCosts
) -> Iterator[tuple[tuple[int, int, int], _Edits]]:
    """Yield the best edits per row kind, source and target. A last row returns to state 0."""
    for (kind_code, kind), source in product(
        enumerate(_iter_row_kinds(grammar)), range(len(grammar.moves))
    ):
        candidates = sorted(
            _iter_candidate_edits(grammar, costs, source, *kind), reverse=True
        )
        yield from (
            ((kind_code, source, target), edits)
            for target, edits in dict(candidates).items()
        )


def _iter_candidate_edits(
    grammar: Grammar,
    costs: EditCosts,
    source: int,
    initial: str | None,
    fault: str | None,
    is_last: bool,
) -> Iterator[tuple[int, _Edits]]:
    penalty = costs.truncated if fault == "truncated" else 0
    for before, state in _iter_insertions(grammar, source):
        moves, operations = grammar.moves[state], [("D", "", costs.delete, state)]
        if fault not in ("blank", "duplicate"):
            operations += (
                [("K", "", penalty, moves[initial])] if initial in moves else []
            )
            valid_roles = (role for role in grammar.roles if role[0] in moves)
            operations += (
                ("R", role, costs.rerole + penalty, moves[role[0]])
                for role in valid_roles
            )
        for edit_code, role, cost, next_state in operations:
            for after, target in (
                _iter_insertions(grammar, next_state) if is_last else [((), next_state)]
            ):
                if not is_last or target in grammar.final:
                    total_cost = cost + costs.insert * len(before + after)
                    audit = "I" * len(before) + edit_code + "I" * len(after)
                    yield 0 if is_last else target, _Edits(
                        total_cost, audit, before, role, after
                    )


def _iter_insertions(
    grammar: Grammar, state: int, visited: tuple[int, ...] = ()
) -> Iterator[tuple[tuple[str, ...], int]]:
    """Yield each sequence of inserted roles that never revisits a state, with its end state."""
    yield (), state
    for role in grammar.roles:
        if (target := grammar.moves[state].get(role[0], state)) not in (
            *visited,
            state,
        ):
            continuations = _iter_insertions(grammar, target, (*visited, state))
            yield from (
                ((role, *roles), end_state) for roles, end_state in continuations
            )


def _build_transition_matrices(
    arcs: Sequence[tuple[tuple[int, int, int], _Edits]], num_states: int
) -> np.ndarray:
    """Build the cost and audit-rank matrices for each row kind.

    Only a last row's audit string can be a prefix of another, so comparing per-row ranks is
    equivalent to comparing the full audit strings.
    """
    audits = sorted({edits.audit for _, edits in arcs})
    matrices = np.zeros((arcs[-1][0][0] + 1, 2, num_states, num_states), np.int64)
    matrices[:, 0] = NO_ARC
    for (kind, source, target), edits in arcs:
        matrices[kind, :, source, target] = edits.cost, audits.index(edits.audit)
    return matrices
