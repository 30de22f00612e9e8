"""No-change (persistence) baseline that uses the previous observation as the forecast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lag

from areacast.columns import AREA_YEAR
from areacast.operators.series import area_window_spec
from areacast.preparation.scenarios import SCENARIOS, Scenario, split_by_year


class NoChangeForecaster:
    """Baseline forecaster that requires no training."""

    def predict(self, series: DataFrame) -> DataFrame:
        """Predict ``est_true`` from the area's previous row, where both counts are non-null."""
        lagged_df = series.select(
            *AREA_YEAR,
            lag("year").over(area_window_spec()).alias("input_year"),
            lag("est").over(area_window_spec()).alias("est_pred"),
            col("est").alias("est_true"),
        )
        return lagged_df.where("est_pred IS NOT NULL AND est_true IS NOT NULL")


def no_change_by_split(
    series: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Return baseline predictions for each scenario's train and test splits.

    The last training year is used as the first input of the test split. Predictions never cross
    splits, so that year is not itself predicted.
    """
    train_df = split_by_year(series, scenarios).where("split = 'train'")
    last_train_years = train_df.groupBy("scenario").agg(F.max("year").alias("carried"))
    return (
        split_by_year(NoChangeForecaster().predict(series), scenarios)
        .join(broadcast(last_train_years), "scenario")
        .where("year < carried OR input_year >= carried")
        .withColumn("split", expr("if(year < carried, 'train', 'test')"))
        .select("scenario", *AREA_YEAR, "split", "input_year", "est_pred", "est_true")
    )
