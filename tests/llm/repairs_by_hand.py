"""Reference conversation repair that compares full edit scripts, without ranks or segments."""

import heapq
import re
from itertools import pairwise, product

WHITE_SPACE = " \t\n\v\f\r"


def sort_turns(rows):
    """Sort rows by turn, role and text, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def find_faults(rows):
    seen = set()
    for _, role, text in rows:
        last_char = (text or "").rstrip(WHITE_SPACE)[-1:]
        if not last_char:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if last_char in ".!?" else "truncated"
        seen.add((role, text))


def count_faults(rows):
    """Count missing, blank, duplicate and truncated turns, and invalid role transitions."""
    turns = {turn for turn, _, _ in rows} - {None}
    faults = list(find_faults(rows))
    transitions = (a + b for a, b in pairwise((role or "")[:1] for _, role, _ in rows))
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(transition not in ("su", "ua", "au") for transition in transitions),
    )


def _candidate_edits(row, fault):
    _, role, text = row
    yield 4, "D", ()
    if fault in (None, "truncated"):
        penalty = 3 if fault else 0
        yield penalty, "K", ((role or "?", text),)
        yield from (
            (3 + penalty, "R", ((new_role, text),))
            for new_role in ("user", "assistant")
        )


def repair_by_enumeration(rows):
    """Find the best (cost, edit script, turns) by exhaustive search. For small inputs only."""
    role_seqs = [
        (),
        ("user",),
        ("assistant",),
        ("user", "assistant"),
        ("assistant", "user"),
    ]
    inserts = [
        (3 * len(seq), "I" * len(seq), tuple((role, "") for role in seq))
        for seq in role_seqs
    ]
    edit_options = [inserts]
    for row, fault in zip(rows, find_faults(rows), strict=True):
        edit_options += [list(_candidate_edits(row, fault)), inserts]
    repairs = (zip(*choices, strict=True) for choices in product(*edit_options))
    candidates = (
        (sum(costs), "".join(edits), sum(turns, ())) for costs, edits, turns in repairs
    )
    matches_grammar = re.compile("(s?(ua)+)?").fullmatch
    return min(
        repair
        for repair in candidates
        if matches_grammar("".join(role[0] for role, _ in repair[2]))
    )


def repair_by_search(rows):
    """Find the best (cost, edit script, turns) by best-first search over row and last role."""
    faults = list(find_faults(rows))
    heap = [(0, "", (), 0, "")]
    visited = set()
    while True:
        cost, edits, turns, pos, last_role = heapq.heappop(heap)
        if pos == len(rows) and last_role in ("", "a"):
            return cost, edits, turns
        # Include trailing inserts in the state: scripts that differ in them may still change rank.
        if (node := (pos, last_role, len(edits) - len(edits.rstrip("I")))) in visited:
            continue
        visited.add(node)
        transitions = [
            (3, "I", ((role, ""),), pos)
            for role in ("user", "assistant")
            if node[2] < 2
        ]
        if pos < len(rows):
            transitions += [
                (*edit, pos + 1) for edit in _candidate_edits(rows[pos], faults[pos])
            ]
        for edit_cost, op, new_turns, next_pos in transitions:
            next_role = new_turns[0][0][0] if new_turns else last_role
            if not new_turns or last_role + next_role in ("s", "u", "su", "ua", "au"):
                heapq.heappush(
                    heap,
                    (
                        cost + edit_cost,
                        edits + op,
                        turns + new_turns,
                        next_pos,
                        next_role,
                    ),
                )
