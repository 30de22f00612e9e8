import random
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from areacast.llm import conversation_repair as repair
from areacast.llm import tables
from areacast.llm.path_ranking import NO_ARC, find_shortest_paths
from areacast.operators.rows import create_small_df
from tests.llm import repairs_by_hand as by_hand
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, measure_shuffle

# All turns in this module are synthetic.
ROLES = ["user", "assistant"] * 4 + ["system", "system", "agent", "tool", "", None]
ENDINGS = [".", "?", "! \n", ".", "", ".\N{NO-BREAK SPACE}"]


def random_conversation(rng, length):
    def random_text():
        edge_case = rng.choice([None, "", " \t", "Again.", "Again.", "again"])
        return (
            edge_case
            if rng.random() < 0.2
            else f"Zoë {rng.random()}{rng.choice(ENDINGS)}"
        )

    turns = (
        rng.choice([None, *[i + rng.randrange(3)] * 9]) for i in range(0, 2 * length, 2)
    )
    return by_hand.sort_turns(
        (turn, rng.choice(ROLES), random_text()) for turn in turns
    )


def table(spark, conversations):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    turns_df = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_clashing_columns(
        turns_df, "index", "serial", "length", "fault"
    ).repartition(3)


def collect_repairs(plan):
    repairs = defaultdict(lambda: (0, "", ()))
    for row in plan.orderBy("index").collect():
        cost, edits, turns = repairs[row.conv_id]
        repairs[row.conv_id] = (
            cost + row.cost,
            edits + row.edits,
            (*turns, *map(tuple, row.repaired)),
        )
    return repairs


def test_reference_search_matches_exhaustive_enumeration():
    rng = random.Random(0)
    for rows in (
        random_conversation(rng, length) for length in [0, 1, 2] * 15 + [3] * 8
    ):
        assert by_hand.repair_by_search(rows) == by_hand.repair_by_enumeration(rows)


@pytest.mark.parametrize("segment_steps", [7, 256])
def test_repairs_match_reference_for_any_segment_length(
    spark, monkeypatch, segment_steps
):
    monkeypatch.setattr(tables, "_POSITIONS_PER_BLOCK", 50)
    rng = random.Random(1)
    conversations = {
        conv_id: random_conversation(rng, rng.randint(1, 9)) for conv_id in range(300)
    }
    conversations |= {
        None: random_conversation(rng, 5),
        -1: random_conversation(rng, 300),
        -2: [(1, "user", "Same.")] * 60,
    }
    conversations[-3] = [(0, "user", "long " * 400_000 + "?"), (1, "user", "Short.")]
    plan = tables.stored(
        repair.plan_repairs(table(spark, conversations), segment_steps=segment_steps)
    )

    expected = {
        conv_id: by_hand.repair_by_search(rows)
        for conv_id, rows in conversations.items()
    }
    assert collect_repairs(plan) == expected
    report = (
        (conv_id, *by_hand.count_faults(rows), expected[conv_id][0])
        for conv_id, rows in conversations.items()
    )
    assert_same_rows(repair.build_repair_report(plan), report)
    turns = (
        (conv_id, i, *turn)
        for conv_id in conversations
        for i, turn in enumerate(expected[conv_id][2])
    )
    assert_same_rows(repair.apply_repairs(plan), turns)


@pytest.mark.parametrize("segment_steps", [3, 256])
def test_ranks_break_ties_between_paths_with_equal_label_prefixes(spark, segment_steps):
    rng, n_states = np.random.default_rng(2), 3
    arcs = (rng.random((700, 2, n_states, n_states)) < 0.3).astype(np.int64)
    arcs[:, 0, 1, 2] = NO_ARC
    chains = dict(enumerate(np.split(np.arange(700), 100)))

    def path_sort_key(step_ids, inner_states):
        path = (0, *inner_states, 0)
        costs, labels = arcs[step_ids, :, path[:-1], path[1:]].T
        return costs.sum(), labels.tolist(), path

    rows, expected = [], []
    for chain, step_ids in chains.items():
        *_, path = min(
            path_sort_key(step_ids, inner_states)
            for inner_states in product(range(n_states), repeat=6)
        )
        expected += [(chain, index, *arc) for index, arc in enumerate(pairwise(path))]
        rows += [
            (chain, index, len(step_ids), int(step_id))
            for index, step_id in enumerate(step_ids)
        ]
    steps_df = create_small_df(
        spark, rows, "chain long, index long, length long, step int"
    )
    assert_same_rows(
        find_shortest_paths(steps_df, lambda ids: arcs[ids.to_numpy()], segment_steps),
        expected,
    )


def test_repairs_respect_custom_grammar_and_edit_costs(spark):
    roles = ["user", "assistant", "tool", "assistant", "assistant"]
    turns_df = table(
        spark, {1: [(i, role, f"Turn {i}.") for i, role in enumerate(roles)]}
    )
    plan = repair.plan_repairs(
        turns_df, repair.TOOL_GRAMMAR, repair.EditCosts(delete=1)
    )
    assert collect_repairs(plan)[1][:2] == (1, "KKKDK")


def test_empty_input_returns_no_repairs(spark):
    plan = repair.plan_repairs(table(spark, {}))
    assert plan.collect() == repair.build_repair_report(plan).collect() == []


def test_skewed_conversation_is_distributed_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns_df = spark.range(40_001).selectExpr(
        "1L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') role",
        "id || '.' text",
    )
    plan = repair.plan_repairs(turns_df)
    partition_stats = (
        plan.groupBy(spark_partition_id()).agg(count("*"), F.sum("cost")).collect()
    )
    assert (
        max(n_rows for _, n_rows, _ in partition_stats) < 10_000
        and sum(cost for *_, cost in partition_stats) == 3
    )


def test_search_shuffles_text_only_to_break_ties(spark):
    rng = random.Random(3)
    long_turns = [
        (i, ROLES[i % 2], f"{rng.randbytes(25_000).hex()}.") for i in range(40)
    ]
    tied_turns = [(None, "user", text) for text in ("C.", "B", "A.", None, "B")]
    turns_df = tables.stored(
        table(spark, {1: long_turns, 2: tied_turns}).select(*repair._TURN_KEY, "text")
    )
    plans = []
    assert (
        measure_shuffle(
            spark, lambda: plans.append(repair.plan_repairs(turns_df))
        ).bytes
        < 100_000
    )
    sorted_rows = plans[0].where("conv_id = 2").orderBy("index").collect()
    assert [row.text for row in sorted_rows] == [None, "A.", "B", "B", "C."]
