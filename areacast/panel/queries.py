"""Jobs that build the panel, or one of its components, from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from areacast.cleaning.datasets import Loader
from areacast.cleaning.totals import current_totals
from areacast.operators.series import stack_lags
from areacast.panel import quality, shares
from areacast.panel.master import (
    change_panel,
    lagged_panel,
    panel_table,
    read_master_panel,
)
from areacast.sources.tables import read_table
from areacast.sources.workspace import Workspace


def build_master_panel(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the balanced panel of totals, business mix and demographics; return the stored table."""
    master_df = read_master_panel(spark, data_dir)
    return (workspace or Workspace.scratch(spark)).write(
        panel_table("master"), master_df
    )


def build_lagged_panel(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write each year's establishment counts with the previous year's features."""
    lagged_df = lagged_panel(read_master_panel(spark, data_dir))
    return (workspace or Workspace.scratch(spark)).write(
        panel_table("lagged"), lagged_df
    )


def build_change_panel(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write each year's net establishment births with the previous year's features."""
    change_df = change_panel(lagged_panel(read_master_panel(spark, data_dir)))
    return (workspace or Workspace.scratch(spark)).write(
        panel_table("change"), change_df
    )


def industry_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area-year's industry mix across all sectors in the data."""
    return shares.industry_mix(
        Loader.from_tables(spark, data_dir).load("industry_detail")
    )


def size_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area-year's share of establishments in each of the nine size bands."""
    loader = Loader.from_tables(spark, data_dir)
    return loader.regions.keep_late(shares.size_mix(loader.clean("industry_detail")))


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which missing source or rule, if any, excludes each configured area-year from the panel."""
    return quality.build_coverage_report(Loader.from_tables(spark, data_dir))


def reconcile_detail_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sector detail against the published totals."""
    loader = Loader.from_tables(spark, data_dir)
    reconciled_df = quality.reconcile_totals(
        loader.clean("business_totals"), loader.clean("industry_detail")
    )
    return loader.regions.keep_late(reconciled_df)


def multi_year_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag all areas' totals by one, two and three rows, flagging lags that span a missing year."""
    measures = ["est", "emp", "qp1", "ap"]
    totals_df = current_totals(read_table(spark, data_dir, "business_totals"), measures)
    return stack_lags(totals_df, depths=(1, 2, 3)).selectExpr(
        "k",
        "zip",
        "year",
        "est",
        "earlier.year AS lag_year",
        *(f"earlier.{name} AS {name}_lag" for name in measures),
        "has_gap",
    )
