"""Incrementally load a newly released year without reprocessing earlier years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from areacast.cleaning.datasets import DATASETS, Loader, processed_table
from areacast.panel.master import panel_table
from areacast.panel.shares import compute_business_mix
from areacast.plans import features
from areacast.runtime import run_concurrently
from areacast.sources.tables import REPORT_TABLES, RawTables
from areacast.sources.workspace import MissingOutputError, Workspace


def upsert_year(loader: Loader, workspace: Workspace, year: int) -> DataFrame:
    """Add or replace one year in every stored dataset and panel; return the new master panel.

    The panel is rebalanced, so an area can be dropped from it or added back.
    """
    if not workspace.has(features.UNBALANCED_TABLE):
        raise MissingOutputError(
            f"There is no panel in {workspace.root} to add {year} to."
        )
    year_loader = Loader(_filter_raw_tables_by_year(year, loader.raw), loader.regions)

    def write_dataset(name: str) -> DataFrame:
        outputs = year_loader.outputs(name)
        written = {
            table: workspace.write_year(table, outputs[table], year)
            for table in outputs
        }
        return written[processed_table(name)]

    existing_names = [name for name in DATASETS if workspace.has(processed_table(name))]
    datasets = run_concurrently(workspace.spark, write_dataset, existing_names)
    workspace.write_year(
        features.BUSINESS_MIX_TABLE,
        compute_business_mix(datasets["industry_detail"]),
        year,
    )
    workspace.write_year(
        features.UNBALANCED_TABLE, features.join_stored_datasets(workspace), year
    )
    master_df = features.rebalance_master_panel(workspace)
    if workspace.has(panel_table("lagged")):
        features.write_derived_panels(workspace)
    return master_df


def compare_panels(before_df: DataFrame, after_df: DataFrame, year: int) -> DataFrame:
    """Compare each area's row count before and after adding ``year``; include its new ``est``."""
    before_counts_df = before_df.groupBy("zip").agg(count("*").alias("rows_before"))
    after_counts_df = after_df.groupBy("zip").agg(
        count("*").alias("rows_after"),
        F.max(when(col("year") == year, col("est"))).alias(f"est_{year}"),
    )
    action = (
        when(col("rows_before") == 0, "added")
        .when(col("rows_after") == 0, "dropped")
        .when(col("rows_after") > col("rows_before"), "extended")
        .otherwise("unchanged")
    )
    joined_df = before_counts_df.join(after_counts_df, "zip", "full").fillna(
        0, ["rows_before", "rows_after"]
    )
    return joined_df.withColumn("action", action)


def _filter_raw_tables_by_year(year: int, raw_tables: RawTables) -> RawTables:
    """Filter the raw tables to one year. Report files are kept whole to preserve their headers."""

    def read_table(name: str) -> DataFrame:
        df = raw_tables(name)
        if "year" not in df.columns:
            return df
        year_df = df.where(col("year") == year)
        if name in REPORT_TABLES:
            return df.join(year_df.select("file_id").distinct(), "file_id", "left_semi")
        return year_df

    return read_table
