"""Build model inputs from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from areacast.cleaning.totals import read_establishment_series
from areacast.columns import PANEL_NUMERIC_COLUMNS
from areacast.operators.rows import union_all
from areacast.operators.series import (
    MULTI_STEP_WINDOW,
    SINGLE_STEP_WINDOW,
    WIDE_WINDOW,
    build_sliding_windows,
)
from areacast.panel.master import lagged_panel, read_master_panel
from areacast.preparation import scaling
from areacast.preparation.encoding import encode_areas
from areacast.preparation.scenarios import assign_folds
from areacast.runtime import checkpoint
from areacast.sources.workspace import Workspace

STATISTICS_TABLE = "models/train_statistics"


def train_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training means and standard deviations that scale each panel per scenario."""
    master_df = read_master_panel(spark, data_dir)
    return union_all(
        scaling.compute_train_statistics(panel_df).select(lit(name).alias("panel"), "*")
        for name, panel_df in {
            "master": master_df,
            "lagged": lagged_panel(master_df),
        }.items()
    )


def standardize_panel(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Standardize the lagged panel with training statistics, saving them for inverse scaling."""
    lagged_df = checkpoint(lagged_panel(read_master_panel(spark, data_dir)))
    workspace = workspace or Workspace.scratch(spark)
    stats_df = workspace.write(
        STATISTICS_TABLE, scaling.compute_train_statistics(lagged_df)
    )
    return scaling.standardize(lagged_df, scaling.build_scalers(stats_df))


def one_hot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each area, fitting the encoding on the training years."""
    return encode_areas(read_establishment_series(spark, data_dir))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cross-validation fold's rows: one test year and all earlier training years."""
    folds_df = assign_folds(read_establishment_series(spark, data_dir))
    return folds_df.select(
        "scenario", "fold", "test_year", "zip", "year", "split", "est"
    )


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each area's establishment series into the sequence models' three window shapes."""
    series_df = read_establishment_series(spark, data_dir)
    return build_sliding_windows(
        series_df, col("est"), [SINGLE_STEP_WINDOW, WIDE_WINDOW, MULTI_STEP_WINDOW]
    ).drop("is_first")


def multi_feature_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build standardized training windows of all features: three input and three label years."""
    master_df = read_master_panel(spark, data_dir)
    return union_all(
        build_sliding_windows(
            scenario.train(master_df),
            scaler.vector(sorted(PANEL_NUMERIC_COLUMNS)),
            [MULTI_STEP_WINDOW],
        )
        .withColumn("scenario", lit(scenario.name))
        .select("scenario", "zip", "start_year", "is_first", "inputs", "labels")
        for scenario, scaler in scaling.build_scalers(
            scaling.compute_train_statistics(master_df)
        ).items()
    )
