"""Test forests too large to broadcast and out-of-bag predictions against row-by-row tree traversal."""

from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from areacast.models import forest as forests
from areacast.models import trial_votes
from areacast.models.binning import bin_features
from areacast.models.forest import (
    ForestSettings,
    bootstrap_seed,
    fit_and_predict,
    fit_forest,
)
from areacast.models.forest_search import compute_oob_errors, build_grid
from areacast.models.trees import AREA, bootstrap
from areacast.preparation.scenarios import LONG, Scenario
from tests.support import assert_same_rows, measure_shuffle

GRID = build_grid((2, 5), (1, 4, 40), ForestSettings(area_indicators=True))


@pytest.fixture(scope="module")
def forest(odd_rows):
    return fit_forest(LONG.train(odd_rows), GRID[-1])


def reference_predictions(forest, df, out_of_bag=False):
    splits = {(split.tree, split.node): split for split in forest.splits.collect()}

    def predict_tree(row, tree, depth):
        node = 1
        while node < 2 ** depth and (split := splits.get((tree, node))):
            if split.feature == AREA:
                goes_right = row.zip == split.last_left
            else:
                goes_right = row.bins[split.feature] > split.last_left
            node = 2 * node + goes_right
            mean = split.right_mean if goes_right else split.left_mean
        return mean

    def predict_forest(row, settings):
        trees = range(settings.trees)
        if out_of_bag:
            trees = [
                tree for tree in trees if not bootstrap(np.array([row.seed]), tree)[0]
            ]
        return (
            fmean(predict_tree(row, tree, settings.max_depth) for tree in trees)
            if trees
            else None
        )

    binned_df = df.select(
        "zip", "year", "est", bin_features(forest.scales), bootstrap_seed(GRID[-1])
    )
    return [
        (*row[:3], [predict_forest(row, settings) for settings in GRID])
        for row in binned_df.collect()
    ]


@pytest.mark.parametrize("limit", [0, 25, forests.BROADCAST_SPLITS])
def test_predictions_are_independent_of_broadcast_limit(
    forest, odd_rows, monkeypatch, setting, limit
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(forests, "BROADCAST_SPLITS", limit)
    df = odd_rows.withColumn("est", expr("nullif(est, est * (year % 2))"))
    filter_train = LONG.train
    assert_same_rows(forest.predict_as(df, GRID), reference_predictions(forest, df))
    expected = reference_predictions(forest, filter_train(odd_rows), out_of_bag=True)
    assert any(preds[-1] is None for *_, preds in expected)
    assert_same_rows(forest.out_of_bag(filter_train(odd_rows), GRID), expected)


def test_rows_are_shuffled_once_per_tree_at_any_depth(
    spark, forest, odd_rows, monkeypatch
):
    monkeypatch.setattr(forests, "BROADCAST_SPLITS", 25)
    num_preds = odd_rows.count() * forest.settings.trees
    num_splits = forest.splits.count()
    assert num_splits > 25 and not forest.splits.where("node >= 32").isEmpty()
    # Apart from input rows and splits, only prediction sums and a few counts are shuffled.
    assert (
        measure_shuffle(spark, lambda: forest.predict(odd_rows).collect()).rows
        < 2 * num_preds + num_splits
    )
    assert forest.predict(odd_rows.where("year < 0")).collect() == []


def test_train_oob_and_test_errors_match_reference(forest, odd_rows):
    samples = {
        "train": reference_predictions(forest, LONG.train(odd_rows)),
        "out_of_bag": reference_predictions(
            forest, LONG.train(odd_rows), out_of_bag=True
        ),
        "test": reference_predictions(forest, LONG.test(odd_rows)),
    }
    expected = []
    for sample, rows in samples.items():
        for i, settings in enumerate(GRID):
            errors = [
                preds[i] - est for _, _, est, preds in rows if preds[i] is not None
            ]
            metrics = (
                len(errors),
                fmean(error**2 for error in errors) ** 0.5,
                fmean(errors),
            )
            expected.append(
                ("long", settings.trees, settings.max_depth, sample, *metrics)
            )
    actual, empty_df = (
        compute_oob_errors(odd_rows, s, GRID) for s in (LONG, Scenario("none", 1900))
    )
    assert_same_rows(actual, expected)
    assert empty_df.collect() == [] and empty_df.dtypes == actual.dtypes


@pytest.mark.parametrize(
    "indicators, est", [(True, "est"), (False, "if(year < 2017, 5L, est)")]
)
def test_large_forest_matches_reference_without_storing_subtrees(
    odd_rows, monkeypatch, indicators, est
):
    base_settings = ForestSettings(gathered_draws=60, area_indicators=indicators)
    grid = build_grid((2, 5), (1, 4, 40), base_settings)
    df = odd_rows.withColumn("est", expr(est))
    forest = fit_forest(LONG.train(df), grid[-1])
    expected = [
        (*row, oob)
        for oob in (False, True)
        for row in reference_predictions(forest, df, oob)
    ]
    limits = {"BROADCAST_SPLITS": 100, "WAVE_SAMPLES": 1, "WAVE_TREES": 3}
    for name, value in limits.items():
        monkeypatch.setattr(forests, name, value)
    monkeypatch.setattr(trial_votes, "HELD_ROWS", 40)
    monkeypatch.delattr(forests, "_finished")
    assert_same_rows(
        fit_and_predict(LONG.train(df), df, grid, out_of_bag=True), expected
    )


def test_stored_forest_predictions_are_shuffled_in_batches(
    spark, forest, odd_rows, monkeypatch
):
    monkeypatch.setattr(forests, "BROADCAST_SPLITS", 25)
    grid = [replace(settings, gathered_draws=8) for settings in GRID]
    actual = []
    df = odd_rows.withColumn("copy", explode(sequence(lit(0), lit(9))))
    shuffle = measure_shuffle(
        spark, lambda: actual.extend(forest.predict_as(df, grid).collect())
    )
    assert shuffle.rows < len(actual) * forest.settings.trees
    assert_same_rows(actual, 10 * reference_predictions(forest, odd_rows))
