"""Test every job that has an exact result against its SQL definition, using edge-case data."""

import pytest

from areacast.analysis import queries as analysis
from areacast.cleaning import queries as cleaning
from areacast.definitions import build_definition_sql
from areacast.forecasts import queries as forecasts
from areacast.models import queries as models
from areacast.panel import queries as panel
from areacast.plans import queries as plans
from areacast.preparation import queries as preparation
from areacast.sources import queries as sources
from areacast.sources.regions import Regions
from tests.support import assert_matches_sql

JOBS = {
    "listed_area_years": sources.region_scope,
    "sector_rows": cleaning.load_industry_detail,
    "current_totals": cleaning.load_business_totals,
    "median_incomes": cleaning.load_household_income,
    "populations": cleaning.load_population,
    "age_groups": cleaning.load_age_bands,
    "households": cleaning.load_household_counts,
    "yearly_unemployment": cleaning.load_unemployment,
    "income_cells": cleaning.unpivot_income_report,
    "size_band_cell_counts": cleaning.size_band_audit,
    "age_cell_counts": cleaning.age_cell_audit,
    "master_panel": panel.build_master_panel,
    "lagged_panel": panel.build_lagged_panel,
    "change_panel": panel.build_change_panel,
    "industry_mix": panel.industry_shares,
    "size_mix": panel.size_band_shares,
    "area_year_coverage": panel.panel_coverage,
    "detail_against_totals": panel.reconcile_detail_totals,
    "stacked_lags": panel.multi_year_lags,
    "regional_totals": analysis.region_totals,
    "regional_panel": analysis.extended_panel,
    "sector_growth": analysis.region_sector_growth,
    "net_births": analysis.region_net_births,
    "area_means_with_range": analysis.area_map_feed,
    "establishment_correlations": analysis.label_correlation,
    "pairwise_correlations": analysis.correlation_matrix,
    "size_scores": analysis.business_size_zscores,
    "standardized_quantiles": analysis.feature_distributions,
    "yearly_means": analysis.yearly_feature_means,
    "ranked_shares": analysis.share_ranking,
    "scaling_statistics": preparation.train_statistics,
    "standardized_panel": preparation.standardize_panel,
    "area_indicators": preparation.one_hot_areas,
    "fold_rows": preparation.expanding_folds,
    "establishment_windows": preparation.sliding_windows,
    "feature_windows": preparation.multi_feature_windows,
    "strongest_correlations": models.correlation_top_features,
    "no_change_predictions": models.persistence_forecast,
    "no_change_errors": models.persistence_rmse,
    "pooled_lines": models.pooled_autoregression,
    "regional_lines": models.per_region_autoregression,
    "backtest_errors": models.rolling_origin_backtest,
    "area_paths": forecasts.recursive_area_forecast,
    "region_paths": forecasts.horizon_rollup,
    "dataset_control_totals": plans.run_data_stage,
    "panel_control_totals": plans.run_features_stage,
    "areas_after_new_year": plans.append_panel_year,
    "panels_by_region": plans.build_region_panels,
    "revisions_by_vintage": plans.totals_revisions,
}


@pytest.mark.parametrize(
    "name",
    [
        "sector_rows",
        "regional_panel",
        "sector_growth",
        "regional_lines",
        "panels_by_region",
    ],
)
def test_jobs_match_sql_without_broadcasting_regions(
    spark, awkward_dir, name, monkeypatch
):
    monkeypatch.setattr(Regions, "are_few", False)
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), awkward_dir, build_definition_sql(name)
    )
