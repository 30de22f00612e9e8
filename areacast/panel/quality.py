"""Data quality checks: panel coverage and reconciliation of the two business sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, when

from areacast.cleaning.datasets import Loader
from areacast.columns import AREA_YEAR, SIZE_BANDS
from areacast.functions.statistics import sum_or_zero
from areacast.operators.rows import union_all
from areacast.panel.master import PANEL_DATASETS
from areacast.runtime import checkpoint

PRESENCE_FLAGS = ["has_totals", "has_detail", "has_income", "has_population", "has_age"]


def build_coverage_report(loader: Loader) -> DataFrame:
    """Report which datasets contain each configured area-year, and whether the panel includes it."""
    sources = dict(zip(PRESENCE_FLAGS, map(loader.clean, PANEL_DATASETS), strict=True))
    sources["listed"] = loader.regions.scope()
    source_keys_df = union_all(
        df.select(*AREA_YEAR).distinct().withColumn("source", lit(source_id))
        for source_id, df in enumerate(sources.values())
    )
    flags = [
        bool_or(col("source") == source_id).alias(flag)
        for source_id, flag in enumerate(sources)
    ]
    has_all_sources = expr(" AND ".join(PRESENCE_FLAGS))
    coverage_df = checkpoint(
        source_keys_df.groupBy(*AREA_YEAR)
        .agg(*flags)
        .where("listed")
        .drop("listed")
        .withColumn(
            "joined_years",
            count_if(has_all_sources).over(Window.partitionBy("zip")).cast("int"),
        )
    )
    max_years = coverage_df.agg(F.max("joined_years")).first()[0]
    status = (
        when(~has_all_sources, "missing_source")
        .when(col("joined_years") < lit(max_years), "incomplete_area")
        .otherwise("kept")
    )
    return coverage_df.withColumn("status", status)


def reconcile_totals(totals_df: DataFrame, detail_df: DataFrame) -> DataFrame:
    """Compare each area-year's published ``est`` with its sector and size band sums."""
    detail_sums_df = detail_df.groupBy(*AREA_YEAR).agg(
        sum_or_zero("est").alias("sector_est"),
        F.sum(expr(" + ".join(SIZE_BANDS))).alias("banded_est"),
    )
    status = (
        when(col("sector_est").isNull(), "no_detail")
        .when(col("totals_est").isNull(), "no_totals")
        .when(col("difference") == 0, "equal")
        .otherwise("different")
    )
    return (
        totals_df.select(*AREA_YEAR, col("est").alias("totals_est"))
        .join(detail_sums_df, AREA_YEAR, "full")
        .withColumn("difference", col("totals_est") - col("sector_est"))
        .withColumn("status", status)
    )
