"""Generate predictions labelled by scenario and compute errors in establishment counts."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from areacast.columns import AREA_YEAR
from areacast.operators.rows import create_small_df
from areacast.preparation.scenarios import Scenario, split_by_year


class Forecaster(Protocol):
    def predict(self, df: DataFrame, /) -> DataFrame:
        """Return predictions with columns ``zip``, ``year``, ``est_true`` and ``est_pred``."""


def predictions(
    model: Forecaster | None, df: DataFrame, scenario: Scenario
) -> DataFrame:
    """Return predictions labelled with ``scenario`` and ``split``; empty if ``model`` is None."""
    schema = "zip bigint, year int, est_true bigint, est_pred double"
    predictions_df = (
        model.predict(df) if model else create_small_df(df.sparkSession, [], schema)
    )
    labelled_df = split_by_year(predictions_df, [scenario])
    return labelled_df.selectExpr(
        "scenario", *AREA_YEAR, "split", "est_true", "double(est_pred) AS est_pred"
    )


def compute_area_errors(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``years`` with a true value and compute ``mse`` and ``bias`` per group and area."""
    error = col("est_pred").cast("double") - col("est_true")
    return (
        predictions_df.where("est_true IS NOT NULL")
        .groupBy(*group_cols, "zip")
        .agg(
            count("*").alias("years"),
            avg(error * error).alias("mse"),
            avg(error).alias("bias"),
        )
    )


def rmse(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``pooled_rmse`` (all rows) and ``macro_rmse`` (equal area weights) per group."""
    return (
        compute_area_errors(predictions_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("areas"),
            F.sum("years").alias("pairs"),
            expr("sqrt(sum(mse * years) / sum(years)) AS pooled_rmse"),
            expr("sqrt(avg(mse)) AS macro_rmse"),
        )
    )
