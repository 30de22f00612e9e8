"""The master panel and the lagged and change panels derived from it.

Every input has one row per area and year before it is joined, so the join keys are not skewed, and
each area's window partition holds at most one row per year.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from areacast.cleaning.datasets import Loader
from areacast.columns import AREA_YEAR, TARGET
from areacast.operators.series import lag_features
from areacast.panel.shares import compute_business_mix
from areacast.runtime import checkpoint

PANEL_DATASETS = (
    "business_totals",
    "industry_detail",
    "household_income",
    "population",
    "age_bands",
)


def join_datasets(load_dataset: Callable[[str], DataFrame]) -> DataFrame:
    """Inner-join the five processed datasets on area and year, producing the master panel schema.

    All five grow with the input, so none is broadcast. Freshly cleaned datasets have just been
    aggregated on the join key and need no further shuffle.
    """
    totals_df, detail_df, *demographic_dfs = map(load_dataset, PANEL_DATASETS)
    return join_features(totals_df, compute_business_mix(detail_df), *demographic_dfs)


def join_features(
    totals_df: DataFrame, mix_df: DataFrame, *demographic_dfs: DataFrame
) -> DataFrame:
    """Inner-join the totals, ``compute_business_mix`` output and demographics on area and year."""
    feature_dfs = [mix_df.drop("est"), *demographic_dfs]
    return reduce(
        lambda acc, df: acc.join(df.hint("merge"), AREA_YEAR), feature_dfs, totals_df
    )


def with_year_count(joined_df: DataFrame) -> DataFrame:
    """Add ``years``, the row count per area."""
    return joined_df.withColumn("years", count("*").over(Window.partitionBy("zip")))


def balance_panel(unbalanced_df: DataFrame) -> DataFrame:
    """Filter ``with_year_count`` output to the areas with the maximum number of years."""
    max_years = unbalanced_df.agg(F.max("years")).first()[0]
    return unbalanced_df.where(col("years") == max_years).drop("years")


def build_unbalanced_panel(loader: Loader) -> DataFrame:
    """Build the joined panel with year counts from the raw tables, without storing the datasets."""
    # These are inner joins, so a region lookup that requires a shuffle only needs to run once.
    return checkpoint(
        with_year_count(loader.regions.keep_late(join_datasets(loader.clean)))
    )


def master_panel(loader: Loader) -> DataFrame:
    """Build the balanced panel directly from the raw tables."""
    return balance_panel(build_unbalanced_panel(loader))


def read_master_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master panel from the raw tables in ``data_dir``."""
    return master_panel(Loader.from_tables(spark, data_dir))


def lagged_panel(master_df: DataFrame, rows_back: int = 1) -> DataFrame:
    """Return each year's ``est`` with ``est_lag_<rows_back>`` and features lagged by that many rows."""
    return lag_features(master_df, current=[TARGET], rows_back=rows_back)


def change_panel(lagged_df: DataFrame) -> DataFrame:
    """Replace ``est`` in the lagged panel with net establishment births, ``change_in_est``."""
    return lagged_df.withColumn("change_in_est", col("est") - col("est_lag_1")).drop(
        "est"
    )


def panel_table(name: str) -> str:
    """Return the workspace table name for a panel."""
    return f"panels/{name}"
