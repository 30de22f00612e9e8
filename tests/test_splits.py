"""Tests comparing optimized node splitting and tree traversal with reference implementations."""

import numpy as np
import pyarrow as pa
import pytest

from areacast.columns import PREDICTORS
from areacast.models import splits, trees
from areacast.models.trees import SPLIT_SORT_KEYS, SAMPLE, ForestSettings


def generate_random_samples(count, max_label):
    rng = np.random.default_rng(count)
    samples = np.zeros(count, SAMPLE)
    samples["bins"] = rng.integers(
        0, np.geomspace(1, 256, len(PREDICTORS)), samples["bins"].shape
    )
    samples["draws"], samples["est"] = rng.integers(1, 13, count), rng.integers(
        -2, max_label, count
    )
    return samples


def grow_trees(samples):
    batches = splits.subtree_splits({(0, 1): samples}, ForestSettings(max_depth=50))
    return pa.Table.from_batches(batches).sort_by(SPLIT_SORT_KEYS)


@pytest.mark.parametrize("largest", [3, 2_000, 10**8])
def test_subtree_splits_match_histogram_splits(largest):
    nodes = {1: generate_random_samples(700, largest)}
    for split in grow_trees(nodes[1]).to_pylist():
        samples = nodes.pop(split["node"])
        expected = splits.find_histogram_split(splits.histogram(samples), None)
        assert [split[name] for name in expected] == [
            value for (value,) in expected.values()
        ]
        goes_right = samples["bins"][:, split["feature"]] > split["last_left"]
        nodes |= {
            2 * split["node"] + side: samples[goes_right == side] for side in (0, 1)
        }
    assert all(np.ptp(leaf["est"]) == 0 for leaf in nodes.values())


def test_small_node_scores_few_candidate_splits_exactly(monkeypatch):
    original_scores, exact_counts = splits._scores, []

    def count_exact_scores(*args):
        scores = original_scores(*args)
        exact_counts.append(scores.size * (scores.dtype == float))
        return scores

    monkeypatch.setattr(splits, "_scores", count_exact_scores)
    splits.Frontier(
        {(0, 1): generate_random_samples(200, 2_000)}, ForestSettings()
    ).splits()
    assert 0 < sum(exact_counts) < len(PREDICTORS)


def test_traversal_calls_searchsorted_twice_regardless_of_depth(monkeypatch):
    samples = generate_random_samples(300, 2_000)
    searchsorted = np.searchsorted
    calls = []
    tree = trees.group_by_tree(grow_trees(samples))[0]
    predictions = np.zeros(300)
    monkeypatch.setattr(
        np, "searchsorted", lambda *args: calls.append(1) or searchsorted(*args)
    )
    steps = trees.walk(tree, np.ones(300, int), samples["bins"], samples["zip"])
    for rows, split_idx, goes_right in steps:
        predictions[rows] = np.where(
            goes_right, tree["right_mean"][split_idx], tree["left_mean"][split_idx]
        )
    assert predictions.tolist() == samples["est"].tolist() and len(calls) == 2


def test_prediction_does_not_scan_for_finished_rows_at_every_level(monkeypatch):
    samples = generate_random_samples(300, 2_000)
    flatnonzero = np.flatnonzero
    calls = []
    tree = trees.group_by_tree(grow_trees(samples))[0]
    expected = np.zeros((300, 50))
    steps = list(trees.walk(tree, np.ones(300, int), samples["bins"], samples["zip"]))
    for level, (rows, split_idx, goes_right) in enumerate(steps):
        expected[rows, level:] = trees.child_means(tree)[
            2 * split_idx + goes_right, None
        ]

    def predict(depths):
        grid = [ForestSettings(1, depth) for depth in depths]
        return trees.mean_votes({0: tree}, samples["bins"], samples["zip"], grid)

    assert np.array_equal(predict(range(1, 51)), expected)
    monkeypatch.setattr(
        np, "flatnonzero", lambda mask: calls.append(1) or flatnonzero(mask)
    )
    assert (
        np.array_equal(predict([7, 50]), expected[:, [6, 49]])
        and len(calls) < len(steps) / 2
    )


def test_bootstrap_draws_are_one_byte_and_poisson_distributed():
    draws = trees.bootstrap(np.arange(-100_000, 100_000), 3)
    assert draws.itemsize == 1
    frequencies = np.bincount(draws)[:5] / len(draws)
    assert frequencies == pytest.approx(
        np.exp(-1) / np.array([1, 1, 2, 6, 24]), abs=0.003
    )


@pytest.mark.parametrize("largest", [2**23 - 1, 2**23, 2**60])
def test_sort_by_bin_keeps_weights_aligned_at_any_width(largest):
    rng = np.random.default_rng(0)
    dtype = np.int32 if largest < 2**31 else np.int64
    for width in [*range(1, 20), 255]:
        bins = (
            rng.random((256, 5, len(PREDICTORS)))
            .argsort(axis=0)[:width]
            .astype(np.uint8)
        )
        weights = rng.integers(-largest, largest, (width, 5), dtype)
        weights[0, :2] = -largest, largest
        flat_bins, flat_weights = bins.reshape(width, -1), weights.repeat(
            len(PREDICTORS), axis=1
        )
        expected = [
            np.take_along_axis(values, flat_bins.argsort(axis=0), 0)
            for values in (flat_bins, flat_weights)
        ]
        assert np.array_equal(splits._sort_by_bin(bins, weights), expected)
