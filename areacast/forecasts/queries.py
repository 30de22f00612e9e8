"""Jobs that publish forecasts from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from areacast.cleaning.totals import read_establishment_series
from areacast.columns import AREA_YEAR
from areacast.forecasts import long_range, outlook, reports
from areacast.models.design import read_model_rows
from areacast.models.linear import area_intercept_forecast
from areacast.models.queries import linear_forecast
from areacast.panel.master import read_master_panel
from areacast.preparation.scenarios import LONG
from areacast.runtime import checkpoint
from areacast.sources.regions import Regions
from areacast.sources.workspace import Workspace


def worst_forecast_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top five areas by linear model RMSE on the three-year holdout."""
    predictions = area_intercept_forecast(read_model_rows(spark, data_dir), LONG)
    return reports.get_highest_error_areas(
        predictions, Regions.from_table(spark, data_dir)
    )


def anchored_forecast_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual, linear and no-change region totals, anchored at the last training year."""
    model_rows = read_model_rows(spark, data_dir)
    baseline = model_rows.select(*AREA_YEAR, "est_lag_1")
    predictions = area_intercept_forecast(model_rows, LONG).join(baseline, AREA_YEAR)
    forecast_cols = {"linear": "est_pred", "baseline": "est_lag_1"}
    return reports.build_chart_series(
        predictions, Regions.from_table(spark, data_dir), forecast_cols
    )


def final_year_forecast_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's linear prediction for the last test year, with the colour scale range."""
    test_rows = linear_forecast(spark, data_dir).where("split = 'test'")
    forecasts = checkpoint(
        test_rows.selectExpr("scenario", *AREA_YEAR, "est_pred AS est")
    )
    return reports.build_final_year_map(forecasts, by="scenario")


def recursive_area_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every area through 2050 from its 2012-2014 counts with the pooled AR model."""
    return long_range.forecast_areas(read_establishment_series(spark, data_dir))


def horizon_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the input-year actuals and long-range area forecasts by region and year."""
    series = read_establishment_series(spark, data_dir)
    return long_range.forecast_regions(series, Regions.from_table(spark, data_dir))


def recursive_multi_feature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every area through 2050 with a vector autoregression over all features."""
    output_cols = ["est", "emp", "ap", "total_population"]
    return long_range.forecast_all_features(
        read_master_panel(spark, data_dir), LONG, output_cols
    )


def feedback_lstm_region_forecast(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Forecast every panel area from 2012-2014 to 2050 with a feedback LSTM and sum by region.

    Returns one row per scenario, region and year. ``kind`` is "actual" for the three input years
    and "forecast" afterwards, ``areas`` is the region's area count and ``est`` is its total. Actual
    rows sum observed counts only; ``filled_areas`` counts the areas with an imputed count.
    """
    master = read_master_panel(spark, data_dir)
    regions = Regions.from_table(spark, data_dir)
    return outlook.build_region_outlook(
        master, regions, workspace or Workspace.scratch(spark)
    )


def feedback_lstm_backtest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compare the feedback LSTM's holdout region totals with actuals and a no-change baseline."""
    master = read_master_panel(spark, data_dir)
    regions = Regions.from_table(spark, data_dir)
    return outlook.backtest_regions(
        master, regions, workspace or Workspace.scratch(spark)
    )


def publish_area_outlook(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    through: int = long_range.HORIZON_YEAR,
) -> DataFrame:
    """Write every area's long-range forecast, along with the region and panel rollups."""
    master = read_master_panel(spark, data_dir)
    regions = Regions.from_table(spark, data_dir)
    workspace = workspace or Workspace.scratch(spark)
    forecasts = outlook.build_outlook_by_level(
        master, regions, workspace, through=through
    )
    return outlook.write_outlook_by_level(forecasts, workspace)
