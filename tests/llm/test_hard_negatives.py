import math
import random

import pytest
from pyspark.sql.functions import expr

from areacast.llm import hard_negatives
from areacast.llm.hard_negatives import MiningConfig, mine_hard_negatives
from areacast.operators.rows import create_small_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows

ANCHOR_FILTER = "vec_id % 5 = 0"


def run_mining(spark, rows, config=MiningConfig()):
    embeddings_df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    clashing_df = with_clashing_columns(
        embeddings_df, "id", "vector", "tile", "is_anchor", "key"
    ).repartition(3)
    return mine_hard_negatives(clashing_df, expr(ANCHOR_FILTER), config)


def brute_force_negatives(rows, config=MiningConfig()):
    quantized = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and None not in vector:
            if all(map(math.isfinite, vector)):
                entry = label, [math.floor(config.scale * x) for x in vector]
                quantized[vec_id] = min(entry, quantized.get(vec_id, entry))
    for anchor in (vec_id for vec_id in quantized if vec_id % 5 == 0):
        label, vector = quantized[anchor]
        scores = {
            vec_id: sum(map(int.__mul__, vector, quantized[vec_id][1]))
            for vec_id in quantized
        }
        ranked_ids = sorted(
            quantized.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked_ids if quantized[vec_id][0] == label
        ][: config.positives]:
            positive_score = scores[positive]
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            candidates = [
                k
                for k in ranked_ids
                if quantized[k][0] != label and low <= 100 * scores[k] <= high
            ]
            for rank, negative in enumerate(candidates[: config.negatives], 1):
                yield anchor, positive, rank, negative, positive_score, scores[negative]


def random_rows(n_rows, sample_component, labels=4):
    rng = random.Random(n_rows)
    ids = range(-n_rows // 2, n_rows // 2)
    return [
        (vec_id, [sample_component(rng) for _ in range(4)], rng.randrange(labels))
        for vec_id in ids
    ]


@pytest.mark.parametrize("block_numbers", [120, hard_negatives.BLOCK_NUMBERS])
def test_triplets_match_brute_force_for_any_block_size(
    spark, monkeypatch, block_numbers
):
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", block_numbers)
    rows = random_rows(200, lambda rng: rng.gauss(0, 1))
    rows += [(1000 + i, [0.5] * 4, i % 2) for i in range(100)]
    expected = list(brute_force_negatives(rows))
    assert len(expected) > 2000
    assert_same_rows(run_mining(spark, rows), expected)


def test_handles_ties_zero_scores_and_score_range_boundaries(spark):
    rows = random_rows(90, lambda rng: float(rng.randint(-1, 1)), labels=20)
    config = MiningConfig(
        positives=4, negatives=3, low_percent=50, high_percent=100, scale=1
    )
    expected = list(brute_force_negatives(rows, config))
    assert any(
        positive_score == 0 and negative < positive
        for _, positive, _, negative, positive_score, _ in expected
    )
    assert_same_rows(run_mining(spark, rows, config), expected)


def test_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    rows = random_rows(40, lambda rng: rng.uniform(1e6, 4e6))
    rows += rows[:7] + [(5, [1.0], 0), (100, [], 1), (105, [3e6] * 3 + [0.5] * 900, 2)]
    rows += [
        (None, [1.0], 0),
        (110, None, 0),
        (115, [1.0], None),
        (120, [1.0, None], 0),
    ]
    rows += [(125, [math.nan], 0), (130, [math.inf], 1), (135, [-math.inf], 1)]
    expected = list(brute_force_negatives(rows))
    assert max(row[4] for row in expected) > 2**60
    assert_same_rows(run_mining(spark, rows), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1), (1, [0.5], 1)]])
def test_empty_or_single_label_input_returns_no_triplets(spark, rows):
    assert run_mining(spark, rows).collect() == []


def test_raises_when_scores_would_overflow(spark):
    with pytest.raises(ValueError, match="64 bits"):
        run_mining(spark, [(0, [1e30], 0)])
