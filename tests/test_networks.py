import tracemalloc
from collections import deque
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql.functions import expr

from areacast.columns import PANEL_NUMERIC_COLUMNS
from areacast.forecasts import outlook
from areacast.models import networks, neural, training
from areacast.models.networks import FeedForward, Recurrent
from areacast.models.neural import NetworkModel
from areacast.preparation.scenarios import LONG, Scenario
from tests import brute_force, made_up
from tests.brute_force import root_mean_square
from tests.support import assert_same_rows, to_sorted_pandas


@pytest.fixture(scope="module")
def panel(small_master):
    return neural.select_complete_areas(small_master)


@pytest.mark.parametrize(
    "network",
    [
        FeedForward((3, 1)),
        FeedForward((3, 5, 4, 1), strides=(0.5,)),
        Recurrent(3, 4, strides=(2.0,)),
        Recurrent(3, 4, ahead=3, strides=(0.5, 1.0, 2.0)),
        Recurrent(
            3, 4, 3, ((0.5, 0.75), (1.0, 0.0), (0.25, 0.5)), strides=(0.5, 1.0, 2.0)
        ),
    ],
    ids=["linear", "dense", "lstm", "feedback", "by rates"],
)
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(network.initial_weights(rng)))
    inputs = rng.normal(size=(6, 4, 3))
    labels = rng.normal(size=network.predict(weights, inputs).shape)

    def loss(params):
        return network.squared_error(network.predict(params, inputs), labels)

    deltas = 1e-6 * np.eye(len(weights))
    expected = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6 for delta in deltas
    ]
    assert_allclose(network.gradient(weights, inputs, labels)[1], expected, atol=1e-7)


def test_area_offsets_are_equivalent_to_indicator_column_weights():
    rng = np.random.default_rng(1)
    narrow = Recurrent(3, 4)
    wide = Recurrent(4, 4)
    weights = rng.normal(0, 0.5, len(wide.initial_weights(rng)))
    inputs = rng.normal(size=(6, 5, 4))
    labels = rng.normal(size=(6, 5, 1))
    inputs[:, :, 3] = indicator = np.array([[1], [1], [0], [0], [1], [0]])
    indicator_slice = slice(3 * 16, 4 * 16)
    expected = wide.gradient(weights, inputs, labels)

    network = replace(narrow, offsets=indicator * weights[indicator_slice])
    actual = network.offset_gradients(
        np.delete(weights, indicator_slice), inputs[:, :, :3], labels
    )
    assert_allclose(actual[0], expected[0])
    assert_allclose((indicator * actual[1]).sum(axis=0), expected[1][indicator_slice])


def test_lbfgs_falls_back_to_gradient_descent_on_bad_history():
    def quadratic(weights):
        return training._Iterate(weights, float(weights @ weights), 2 * weights, 0.0)

    history = deque([(np.array([1e-12]), np.array([1.0]), 1e-12)])
    assert (
        training._lbfgs_step(quadratic, quadratic(np.array([3.0])), history).objective
        == 4
    )


def test_training_stops_after_four_plateau_epochs_or_max_epochs():
    losses = [9.0, 9.0, 5.0, 5.05, 3.0, 3.0, 2.0, 1.95]
    assert [training.is_finished(losses[:n]) for n in range(9)] == [False] * 8 + [True]
    assert not training.is_finished(list(range(49))) and training.is_finished(
        list(range(50))
    )


@pytest.mark.parametrize(
    "recipe", [neural.DENSE, neural.LSTM], ids=lambda recipe: recipe.name
)
def test_network_rmse_is_close_to_persistence_baseline(
    panel, workspace, recipe, monkeypatch
):
    losses = neural.train_or_load(workspace, recipe, panel, LONG).losses
    assert training.is_finished(losses) and len(losses) < training.MAX_EPOCHS

    monkeypatch.setattr(training, "train", pytest.fail)
    predictions = to_sorted_pandas(
        neural.train_or_load(workspace, recipe, panel, LONG).predict(panel),
        "zip",
        "year",
    )
    panel_pdf = to_sorted_pandas(panel, "zip", "year")
    yearly_change = panel_pdf.groupby("zip")["est"].diff().dropna().to_numpy()
    assert len(predictions) == len(yearly_change)
    is_test = predictions["year"] > LONG.cutoff
    rmse = root_mean_square(
        (predictions["est_pred"] - predictions["est_true"])[is_test]
    )
    assert rmse < 1.5 * root_mean_square(yearly_change[is_test])


def test_last_loss_matches_final_weights(panel):
    model = NetworkModel.fit(neural.LINEAR, panel, LONG)
    predictions = LONG.train(model.predict(panel)).toPandas()
    rmse = root_mean_square(predictions["est_pred"] - predictions["est_true"])
    assert model.losses[-1] == pytest.approx(rmse, rel=1e-4)
    assert not training.is_finished(model.losses[:-1])

    train_pdf = to_sorted_pandas(LONG.train(panel), "zip", "year")
    labels = train_pdf.groupby("zip")["est"].shift(-1)
    has_label = labels.notna()
    residuals = brute_force.least_squares_errors(
        train_pdf[PANEL_NUMERIC_COLUMNS], labels, has_label, has_label
    )
    ols_rmse = root_mean_square(residuals)
    assert ols_rmse <= min(model.losses) <= model.losses[-1] < 2 * ols_rmse


@pytest.mark.usefixtures("in_pieces")
def test_years_after_cutoff_do_not_leak_into_weights(odd_master):
    complete_df = neural.select_complete_areas(odd_master)
    assert complete_df.select("zip").distinct().count() == 21
    modified_df = complete_df.withColumn(
        "est", expr(f"if(year > {LONG.cutoff}, 0, est)")
    )
    first, second = (
        NetworkModel.fit(neural.LINEAR, df, LONG) for df in (complete_df, modified_df)
    )
    assert_array_equal(first.weights, second.weights)


def test_loss_curve_is_independent_of_partitioning_and_batch_size(
    panel, setting, monkeypatch
):
    monkeypatch.setattr(training, "WINDOWS_PER_BLOCK", 8)
    monkeypatch.setattr(training, "MAX_EPOCHS", 8)
    train, curves = training.train, []
    for partitions, batch_size in [(2, 50), (16, 10_000)]:
        setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_size))
        monkeypatch.setattr(training, "train", partial(train, partitions=partitions))
        curves.append(
            NetworkModel.fit(neural.DENSE, panel.repartition(partitions), LONG).losses
        )
    assert curves[0][-1] < curves[0][0]
    assert_allclose(*curves, rtol=1e-6)


def test_network_predicts_no_change_without_training_windows(odd_master):
    complete_df = neural.select_complete_areas(odd_master)
    two_years = Scenario("two_years", 2013)
    model = NetworkModel.fit(neural.LSTM, complete_df, two_years)
    assert model.losses == []
    previous_est = (
        to_sorted_pandas(complete_df, "zip", "year")
        .groupby("zip")["est"]
        .shift()
        .dropna()
    )
    assert_allclose(
        to_sorted_pandas(model.predict(complete_df), "zip", "year")["est_pred"],
        previous_est,
        rtol=1e-6,
    )
    assert NetworkModel.fit(neural.LSTM, complete_df, Scenario("none", 2000)) is None


def test_feedback_network_beats_persistence_on_held_out_years(small_master):
    model = NetworkModel.fit(neural.FEEDBACK, small_master, LONG)
    rollout = to_sorted_pandas(model.roll_forward(small_master, 2012, 2050), "zip")
    observed = (
        small_master.toPandas()
        .pivot(index="zip", columns="year", values="est")
        .to_numpy(float)
    )

    assert_array_equal(np.stack(rollout["counts"]).astype(float), observed[:, :3])
    forecasts = np.stack(rollout["forecasts"])
    baseline = observed[:, [2]]
    assert forecasts.shape == (len(observed), 36) and (forecasts > 0).all()
    growth = forecasts[:, -1] / np.nanmean(observed[:, :3], axis=1)
    assert growth.min() > 0.1 and growth.max() < 10
    mse = np.nanmean(np.square(forecasts[:, 4:7] - observed[:, 7:]))
    assert mse < np.nanmean(np.square(baseline - observed[:, 7:]))


def test_region_totals_sum_area_forecasts(spark, odd_master, workspace):
    # In the input years, area 5 is missing a feature and area 105 a count. Area 100 starts too late.
    regions = made_up.regions(spark, ([0, 5, 5, 100, 105], [2012]), ([5], [2012]))
    actual = outlook.build_region_outlook(
        odd_master, regions, workspace, 2012, 2020, [LONG]
    )
    model = neural.train_or_load(workspace, neural.FEEDBACK, odd_master, LONG)
    counts = (
        made_up.edge_case_panel()
        .query("year <= 2014")
        .fillna(0)
        .groupby("zip")["est"]
        .agg(list)
    )
    rollout = model.roll_forward(odd_master, 2012, 2020).collect()
    series = {row.zip: np.array(counts[row.zip] + row.forecasts) for row in rollout}

    actual = to_sorted_pandas(actual, "region_id", "year")
    assert actual["kind"].tolist() == (["actual"] * 3 + ["forecast"] * 6) * 2
    assert actual["areas"].tolist() == [3] * 9 + [1] * 9
    assert actual["filled_areas"].tolist() == [0, 1, 0] + [1] * 6 + [0] * 9
    assert_allclose(
        actual["est"], np.r_[series[0] + series[5] + series[105], series[5]], rtol=1e-6
    )


def test_panel_outlook_and_backtest_aggregate_same_model_forecasts(
    spark, odd_master, workspace
):
    observed = made_up.edge_case_panel().pivot(
        index="zip", columns="year", values="est"
    )
    model = neural.train_or_load(workspace, neural.FEEDBACK, odd_master, LONG)
    rollouts = {
        year + 2: model.roll_forward(odd_master, year, 2023) for year in (2012, 2016)
    }
    forecasts = {
        origin: dict(df.drop("counts").collect()) for origin, df in rollouts.items()
    }

    actual = to_sorted_pandas(
        outlook.build_panel_outlook(odd_master, workspace, 2012, 2023, [LONG]), "year"
    )
    assert actual["areas"].tolist() == [22] * 12
    assert actual["true_areas"].tolist() == [*observed.count(), 0, 0]
    assert_array_equal(actual["est_true"], [*observed.sum(), np.nan, np.nan])
    assert_allclose(
        actual["est_pred"],
        [np.nan] * 3 + [*np.sum([*forecasts[2014].values()], axis=0)],
    )

    # Only areas 0 and 104 cover every year with no nulls.
    regions = made_up.regions(spark, ([0, 0, 5, 100, 102, 104], []), ([105], [2019]))
    expected = []
    totals = observed.loc[[0, 104]].sum().astype(int).to_dict()
    for origin, year in (
        (origin, year) for origin in forecasts for year in (2019, 2020, 2021)
    ):
        predicted = sum(forecasts[origin][area][year - origin - 1] for area in (0, 104))
        sums = (totals[year], predicted, totals[origin])
        expected.append(
            ("long", origin, 1, year, 2, *sums, *(s - sums[0] for s in sums[1:]))
        )
    backtest_df = outlook.backtest_regions(
        odd_master, regions, workspace, scenarios=[LONG]
    )
    assert_same_rows(backtest_df, expected, tolerance=1e-6)


def test_outlook_levels_reconcile_with_backtested_forecasts(
    spark, odd_master, workspace
):
    observed = made_up.edge_case_panel().set_index(["zip", "year"])["est"]
    all_zips = observed.index.unique("zip").tolist()
    complete_zips = [0, 104]
    regions = made_up.regions(
        spark, (all_zips * 2, []), (complete_zips, [2012]), ([100], []), ([7], [])
    )
    levels_df = outlook.build_outlook_by_level(
        odd_master, regions, workspace, 2012, 2030, [LONG]
    )
    actual = (
        levels_df.toPandas().set_index(["level", "id", "origin", "year"]).sort_index()
    )
    areas = actual.loc["area"]
    value_columns = ["areas", "est_true", "est_pred"]

    # Areas 100 and 101 start late, and area 102 is missing 2016.
    assert areas.groupby("origin").size().to_dict() == {2014: 22 * 16, 2018: 22 * 12}
    assert (areas["est_pred"] > 0).all() and set(
        actual.loc["region"].index.unique("id")
    ) == {1, 2}
    assert_array_equal(
        areas["est_true"], observed.reindex(areas.index.droplevel("origin"))
    )
    members = {
        ("panel", 0): areas,
        ("region", 1): areas,
        ("region", 2): areas.loc[complete_zips],
    }
    for level, member_areas in members.items():
        sums = member_areas.groupby(["origin", "year"])[value_columns].sum(min_count=1)
        assert_allclose(actual.loc[level][value_columns], sums)

    panel_outlook = to_sorted_pandas(
        outlook.build_panel_outlook(odd_master, workspace, 2012, 2030, [LONG]), "year"
    )
    assert_allclose(
        actual.loc["region", 1, 2014]["est_pred"], panel_outlook["est_pred"][3:]
    )
    backtest_df = outlook.backtest_regions(
        odd_master, regions, workspace, scenarios=[LONG]
    )
    region_backtest = to_sorted_pandas(
        backtest_df.where("region_id = 2"), "origin", "year"
    )
    region_outlook = actual.loc["region", 2].query("2019 <= year <= 2021")
    assert_allclose(region_outlook["est_pred"], region_backtest["est_pred"])
    assert workspace.names_under("models") == ["models/feedback_lstm"]

    short_horizon_df = outlook.build_outlook_by_level(
        odd_master, regions, workspace, 2012, 2016, [LONG]
    )
    assert set(short_horizon_df.select("origin", "year").collect()) == {
        (2014, 2015),
        (2014, 2016),
    }


def test_outlook_has_only_actuals_without_training_windows(odd_master, workspace):
    outlook_df = outlook.build_panel_outlook(
        odd_master, workspace, scenarios=[Scenario("early", 2015)]
    )
    assert outlook_df.selectExpr(
        "count(*)", "count(est_true)", "count(est_pred)"
    ).first() == (39, 10, 0)


def test_first_time_step_skips_recurrent_weights():
    rng = np.random.default_rng(2)
    network = Recurrent(3, 4)
    weights = rng.normal(size=len(network.initial_weights(rng)))
    inputs = rng.normal(size=(5, 1, 3))
    expected = network.predict(weights, inputs)
    weights[3 * 16 : 7 * 16] = np.nan
    assert_array_equal(network.predict(weights, inputs), expected)


@pytest.mark.parametrize("ahead", [0, 3])
def test_untrained_lstm_skips_backpropagation_through_gates(monkeypatch, ahead):
    rng = np.random.default_rng(3)
    network = Recurrent(3, 4, ahead)
    weights = network.initial_weights(rng).astype(float)
    inputs = rng.normal(size=(6, 3, 3))
    labels = rng.normal(size=network.predict(weights, inputs).shape)
    expected = network.gradient(weights + 1e-12, inputs, labels)[1]
    monkeypatch.delattr(networks, "_product")
    assert_allclose(network.gradient(weights, inputs, labels)[1], expected, atol=1e-9)


def test_lstm_backpropagation_reuses_gate_buffers():
    rng = np.random.default_rng(4)
    network = Recurrent(3, 64)
    weights = rng.normal(0, 0.1, len(network.initial_weights(rng)))
    inputs = rng.normal(size=(100, 20, 3))
    labels = rng.normal(size=(100, 20, 1))
    tracemalloc.start()
    network.gradient(weights, inputs, labels)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Stored per window, year and unit: four gates, two cell states and two hidden states.
    assert peak_bytes < 10 * labels.nbytes * network.units
