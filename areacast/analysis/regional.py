"""Regional reports on the panel and the sector detail.

An area is counted once in each region it belongs to. Fact tables are reduced to area-year grain
before the join with regions, and regional sums are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    map_from_entries,
    rank,
    struct,
    try_element_at,
    when,
)

from areacast.columns import AREA_YEAR
from areacast.functions.statistics import sum_or_zero
from areacast.sources.regions import Regions


def compute_yearly_totals(master: DataFrame, regions: Regions) -> DataFrame:
    """Count areas and establishments by region and year, and add the panel's establishment total."""
    counts = master.select(*AREA_YEAR, "est")
    panel_totals = counts.groupBy("year").agg(sum_or_zero("est").alias("panel_est"))
    return (
        regions.by_area_year(counts)
        .groupBy("region_id", "year")
        .agg(count("*").alias("areas"), sum_or_zero("est").alias("est"))
        .join(broadcast(panel_totals), "year")
        .select("region_id", "year", "areas", "est", "panel_est")
    )


def enrich_panel(
    master: DataFrame, regions: Regions, households: DataFrame, unemployment: DataFrame
) -> DataFrame:
    """Add household counts and the unemployment rate to each region's panel rows, if available."""
    rates = unemployment.groupBy("region_id").agg(
        map_from_entries(collect_list(struct("year", "unemployment_rate"))).alias(
            "rates"
        )
    )
    rate = try_element_at("rates", "year")
    listings_with_rates = regions.listings(details=rates).withColumn(
        "unemployment_rate", rate
    )
    measures = ["est", "total_population", "total_households", "unemployment_rate"]
    with_households = master.join(households.hint("merge"), AREA_YEAR, "left")
    return regions.by_area_year(with_households, listings_with_rates).select(
        "region_id", *AREA_YEAR, *measures
    )


def net_births(pairs: DataFrame) -> DataFrame:
    """Compute each region's yearly net change in establishments, split into area gains and losses.

    ``pairs`` has ``region_id``, ``year`` and an area's ``change`` from the previous calendar year.
    """
    change = col("change").cast("bigint")
    return pairs.groupBy("region_id", "year").agg(
        count("*").alias("areas"),
        count_if(change > 0).alias("growing_areas"),
        count_if(change < 0).alias("shrinking_areas"),
        F.sum(greatest(change, lit(0))).alias("gained"),
        F.sum(greatest(-change, lit(0))).alias("lost"),
        F.sum(change).alias("net_births"),
    )


def sector_growth(detail: DataFrame, regions: Regions) -> DataFrame:
    """Sum establishments by region, year and sector, and rank sectors by year-over-year change."""
    by_area = detail.groupBy(*AREA_YEAR, "naics").agg(F.sum("est").alias("est"))
    by_region = (
        regions.by_area_year(by_area)
        .groupBy("region_id", "year", "naics")
        .agg(sum_or_zero("est").alias("est"))
    )
    prior_year_window = (
        Window.partitionBy("region_id", "naics").orderBy("year").rangeBetween(-1, -1)
    )
    change = col("change_in_est")
    rank_window = Window.partitionBy("region_id", "year").orderBy(
        change.desc_nulls_last()
    )
    # Each region now has only one row per year and sector, so both windows can share one shuffle.
    return (
        by_region.repartition("region_id")
        .withColumn("change_in_est", col("est") - F.max("est").over(prior_year_window))
        .withColumn("growth_rank", when(change.isNotNull(), rank().over(rank_window)))
    )
