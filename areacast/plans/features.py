"""The features stage: build the master, lagged and change panels from the processed tables.

Only the industry detail aggregates are shuffled. All other tables share the same bucketing by area,
so the join, panel balancing and lags run within those buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from areacast.cleaning.datasets import processed_table
from areacast.operators.rows import union_all
from areacast.panel.master import (
    PANEL_DATASETS,
    balance_panel,
    change_panel,
    with_year_count,
    join_features,
    lagged_panel,
    panel_table,
)
from areacast.panel.shares import compute_business_mix
from areacast.sources.workspace import Workspace

# The target column of each panel.
PANEL_TARGETS = {"master": "est", "lagged": "est", "change": "change_in_est"}

# All joined area-years. An area that balancing drops now may become complete with a later year.
UNBALANCED_TABLE = panel_table("unbalanced")

# Industry detail aggregated by area and year. The detail is skewed by area, so it isn't bucketed.
BUSINESS_MIX_TABLE = panel_table("business_mix")


def run_features(workspace: Workspace) -> None:
    """Overwrite the master, lagged and change panels."""
    write_master_panel(workspace)
    write_derived_panels(workspace)


def write_master_panel(workspace: Workspace) -> DataFrame:
    """Join the stored processed tables and overwrite the master panel."""
    detail_df = workspace.read(processed_table("industry_detail"))
    workspace.write(
        BUSINESS_MIX_TABLE, compute_business_mix(detail_df), bucket_by="zip"
    )
    return rebuild_master_panel(workspace)


def join_stored_datasets(workspace: Workspace) -> DataFrame:
    """Inner-join the stored datasets on area and year, without rereading the industry detail."""
    totals_table, _, *demographic_tables = map(processed_table, PANEL_DATASETS)
    return join_features(
        *map(workspace.read, [totals_table, BUSINESS_MIX_TABLE, *demographic_tables])
    )


def rebuild_master_panel(workspace: Workspace) -> DataFrame:
    """Rebuild the master panel after a change to any processed table except the industry detail."""
    workspace.write(UNBALANCED_TABLE, join_stored_datasets(workspace), bucket_by="zip")
    return rebalance_master_panel(workspace)


def rebalance_master_panel(workspace: Workspace) -> DataFrame:
    """Overwrite the master panel with the complete areas from the stored unbalanced panel."""
    balanced_df = balance_panel(with_year_count(workspace.read(UNBALANCED_TABLE)))
    return workspace.write(panel_table("master"), balanced_df, bucket_by="zip")


def write_derived_panels(workspace: Workspace) -> None:
    """Rebuild the lagged and change panels from the stored master panel."""
    master_df = workspace.read(panel_table("master"))
    lagged_df = workspace.write(
        panel_table("lagged"), lagged_panel(master_df), bucket_by="zip"
    )
    workspace.write(panel_table("change"), change_panel(lagged_df))


def compute_panel_totals(workspace: Workspace) -> DataFrame:
    """Compute control totals per stored panel and year."""
    sum_aliases = {
        "emp": "emp_sum",
        "median_hh_income": "income_sum",
        "n1_4_pct": "small_share_sum",
    }
    panels_df = union_all(
        workspace.read(panel_table(name)).selectExpr(
            f"'{name}' AS panel", "year", f"{target} AS target", *sum_aliases
        )
        for name, target in PANEL_TARGETS.items()
    )
    return panels_df.groupBy("panel", "year").agg(
        count("*").alias("row_count"),
        F.sum("target").alias("target_sum"),
        *(F.sum(column).alias(alias) for column, alias in sum_aliases.items()),
    )
