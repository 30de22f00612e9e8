"""Descriptive reports over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from areacast.analysis import correlations, distributions, regional
from areacast.cleaning.datasets import Loader
from areacast.cleaning.totals import current_totals, read_establishment_series
from areacast.columns import BUSINESS_MEASURES, MEASURES, PANEL_NUMERIC_COLUMNS, TARGET
from areacast.models.autoregression import pairs_by_region, build_year_pairs
from areacast.panel.master import master_panel, read_master_panel
from areacast.sources.regions import Regions
from areacast.sources.tables import read_table


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly establishment totals for each region and for the whole panel."""
    loader = Loader.from_tables(spark, data_dir)
    return regional.compute_yearly_totals(master_panel(loader), loader.regions)


def extended_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each region's panel rows with household counts and the regional unemployment rate."""
    loader = Loader.from_tables(spark, data_dir)
    households = loader.clean("household_counts")
    unemployment = loader.clean("unemployment")
    return regional.enrich_panel(
        master_panel(loader), loader.regions, households, unemployment
    )


def region_sector_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change in establishments by region and sector."""
    loader = Loader.from_tables(spark, data_dir)
    return regional.sector_growth(loader.clean("industry_detail"), loader.regions)


def region_net_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly net establishment births per region, for areas with counts in both years."""
    pairs = build_year_pairs(read_establishment_series(spark, data_dir))
    return regional.net_births(
        pairs_by_region(pairs, Regions.from_table(spark, data_dir))
    )


def area_map_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map data with each area's mean establishments, employment and payrolls."""
    totals = current_totals(
        read_table(spark, data_dir, "business_totals"), BUSINESS_MEASURES
    )
    return distributions.build_map_data(totals, BUSINESS_MEASURES)


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all panel features by their absolute correlation with the establishment count."""
    features = [name for name in PANEL_NUMERIC_COLUMNS if name != TARGET]
    return correlations.rank_by_correlation(
        read_master_panel(spark, data_dir), features, TARGET
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of all numeric panel columns."""
    return correlations.compute_correlation_matrix(
        read_master_panel(spark, data_dir), PANEL_NUMERIC_COLUMNS
    )


def business_size_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's shares of small and big businesses, with z-scores across areas."""
    return distributions.size_scores(read_master_panel(spark, data_dir))


def feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantiles of each standardized feature across areas, for violin plots."""
    return distributions.standardized_quantiles(
        read_master_panel(spark, data_dir), MEASURES
    )


def yearly_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average employment, payroll, establishments, income and population across areas by year."""
    return distributions.yearly_means(read_master_panel(spark, data_dir))


def share_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries and size bands by their mean share of an area's establishments."""
    return distributions.rank_shares(read_master_panel(spark, data_dir))


def approx_yearly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles for each panel feature and year."""
    return distributions.estimate_yearly_quantiles(
        read_master_panel(spark, data_dir), MEASURES
    )


def approx_industry_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct area count per year and industry code, at any NAICS level."""
    return distributions.estimate_industry_coverage(
        read_table(spark, data_dir, "industry_detail")
    )
