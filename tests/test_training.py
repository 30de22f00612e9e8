"""Test which passes over the training windows compute gradients."""

import pytest
from numpy.testing import assert_array_equal

from areacast.models import training
from areacast.models.networks import Recurrent


@pytest.mark.parametrize("area_indicators", [False, True])
def test_last_epoch_skips_gradient_without_changing_result(
    spark, monkeypatch, area_indicators
):
    windows_df = spark.range(0, 40, 1, 1).selectExpr(
        "id DIV 2 AS zip",
        "id % 2 AS start_year",
        "array(array(float(sin(id))), array(float(cos(id)))) AS inputs",
        "array(array(float(cos(id))), array(float(sin(id + 2)))) AS labels",
    )
    original_pass = training._one_pass
    gradient_flags = []

    def pass_spy(*args):
        gradient_flags.append(args[-1])
        return original_pass(*args)

    def train_with(pass_fn):
        monkeypatch.setattr(training, "_one_pass", pass_fn)
        return training.train(
            Recurrent(1, 4), windows_df, abs, area_indicators=area_indicators
        )

    monkeypatch.setattr(training, "EPOCHS_PER_AREA_STEP", 5)
    result = train_with(pass_spy)
    expected = train_with(lambda *args: original_pass(*args[:-1], True))
    assert gradient_flags[-1] is False and gradient_flags.count(False) == 1
    assert result.losses == expected.losses
    assert_array_equal(result.weights, expected.weights)
