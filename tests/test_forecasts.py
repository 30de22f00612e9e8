import numpy as np
import pytest
from numpy.testing import assert_allclose

from areacast.columns import MEASURES
from areacast.forecasts import long_range, reports
from areacast.models import autoregression
from areacast.operators.rows import create_small_df
from areacast.preparation.scenarios import LONG, Scenario
from tests import brute_force, made_up
from tests.support import assert_same_rows, to_sorted_pandas

PREDICTIONS_SCHEMA = (
    "zip bigint, year int, split string, est_true bigint, est_pred double"
)
SERIES_SCHEMA = "zip bigint, year int, est bigint"


@pytest.mark.usefixtures("in_pieces")
def test_forecasts_all_features_recursively(odd_master):
    states = made_up.edge_case_panel().dropna().set_index(["zip", "year"])[MEASURES]
    targets = states.rename(lambda year: year - 1, level="year").query(
        f"year < {LONG.cutoff}"
    )
    inputs, targets = states.align(targets, join="inner")
    mean = inputs.mean()
    std = inputs.std().where(inputs.nunique() > 1, np.inf)
    intercept, slopes = brute_force.fit_least_squares((inputs - mean) / std, targets)
    state = states.xs(2014, level="year").to_numpy()
    expected = []
    for _ in range(36):
        state = intercept + (state - mean.to_numpy()) / std.to_numpy() @ slopes
        expected.append(state[:, [MEASURES.index("est"), MEASURES.index("ap")]])

    actual = to_sorted_pandas(
        long_range.forecast_all_features(odd_master, LONG, ["est", "ap"]), "year", "zip"
    )
    assert_allclose(actual[["est", "ap"]], np.vstack(expected), atol=1e-6)
    assert long_range.forecast_all_features(
        odd_master, Scenario("none", 2012), ["est"]
    ).isEmpty()


def test_ar_model_forecasts_recursively(spark):
    rows = [(1, 2012, 34), (1, 2013, 18), (1, 2014, 10), (1, 2021, 99)]
    series_df = create_small_df(spark, rows, SERIES_SCHEMA)
    forecast_df = long_range.forecast_areas(
        series_df, through=2017, scenarios=[LONG]
    ).select("step", "est")
    assert_same_rows(forecast_df, [(1, 6.0), (2, 4.0), (3, 3.0)])


def test_constant_lagged_values_yield_no_ar_model(spark):
    series_df = create_small_df(
        spark, [(1, 2012, 5), (1, 2013, 5), (1, 2014, 8)], SERIES_SCHEMA
    )
    models_df = autoregression.fit_ar_models(
        autoregression.build_year_pairs(series_df), scenarios=[LONG]
    )
    assert_same_rows(models_df, [("long", 2, 0, *[None] * 5)])
    assert long_range.forecast_areas(series_df).isEmpty()
    backtest_df = autoregression.rolling_backtest(series_df, range(2013, 2015), 3)
    assert_same_rows(backtest_df, [("baseline", 2013, 1, 1, 3.0, -3.0)])


def test_highest_error_areas_are_ranked_by_test_error_then_zip(spark):
    rows = [
        (1, 2018, "train", 0, 99.0),
        (1, 2019, "test", 10, 11.0),
        (1, 2020, "test", 10, 3.0),
        (2, 2019, "test", 10, 15.0),
        (3, 2019, "test", 10, 10.5),
    ]
    regions = made_up.regions(spark, ([3, 2, 2, 1], []), ([3, 9], [2012]))
    assert_same_rows(
        reports.get_highest_error_areas(
            create_small_df(spark, rows, PREDICTIONS_SCHEMA), regions, count=2
        ),
        [(1, 1, 1, 2, 5.0, -3.0), (1, 2, 2, 1, 5.0, 5.0), (2, 1, 3, 1, 0.5, 0.5)],
    )


def test_forecast_series_start_at_last_training_year_per_region(spark):
    rows = [
        (1, 2016, "train", 5, 0.0),
        (1, 2017, "train", 6, 0.0),
        (2, 2017, "train", 1, 0.0),
        (1, 2018, "train", 7, 0.0),
        (1, 2019, "test", 8, 9.5),
    ]
    regions = made_up.regions(spark, ([1, 1, 2], [2016, 2017, 2019]), ([1], [2019]))
    assert_same_rows(
        reports.build_chart_series(
            create_small_df(spark, rows, PREDICTIONS_SCHEMA),
            regions,
            {"model": "est_pred"},
        ),
        [
            (1, "actual", 2016, False, 1, 5.0),
            (1, "actual", 2017, False, 2, 7.0),
            (1, "actual", 2019, False, 1, 8.0),
            (1, "model", 2017, True, 2, 7.0),
            (1, "model", 2019, False, 1, 9.5),
            (2, "actual", 2019, False, 1, 8.0),
            (2, "model", 2019, False, 1, 9.5),
        ],
    )


def test_map_contains_only_final_year_with_value_range(spark):
    rows = [
        ("a", 1, 2020, 99.0),
        ("a", 2, 2021, 3.0),
        ("a", 3, 2021, -1.0),
        ("b", 1, 2019, 4.0),
    ]
    forecast_df = create_small_df(
        spark, rows, "model string, zip bigint, year int, est double"
    )
    assert_same_rows(
        reports.build_final_year_map(forecast_df, by="model"),
        [
            ("a", 2, 2021, 3.0, -1.0, 3.0),
            ("a", 3, 2021, -1.0, -1.0, 3.0),
            ("b", 1, 2019, 4.0, 4.0, 4.0),
        ],
    )
