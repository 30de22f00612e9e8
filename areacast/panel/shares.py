"""Industry and business size shares per area, computed from the cleaned sector detail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, try_divide

from areacast.columns import AREA_YEAR, SECTORS, SIZE_BANDS, sector_share_column


def compute_business_mix(
    detail_df: DataFrame, sectors: Sequence[str] = SECTORS
) -> DataFrame:
    """Compute ``est`` and a share column for each sector and size band, per area and year.

    Sectors not in ``sectors`` still count towards ``est``. Where ``est`` is 0, sector shares are 0
    and size shares are null.
    """
    return _aggregate_by_area_year(detail_df, sectors).selectExpr(
        *AREA_YEAR,
        "est",
        *(
            f"coalesce(try_divide(est_{code}, est), 0D) AS {sector_share_column(code)}"
            for code in sectors
        ),
        *(f"try_divide({band}, est) AS {band}_pct" for band in SIZE_BANDS),
    )


def size_mix(detail_df: DataFrame) -> DataFrame:
    """Compute only the size band shares. They sum to less than 1 where band data is unavailable."""
    return compute_business_mix(detail_df, sectors=())


def industry_mix(detail_df: DataFrame) -> DataFrame:
    """Return one row with ``est`` and ``share`` for each area-year and every sector in the data."""
    # Safe to collect: sector codes have two digits, so there are at most 100.
    sectors = sorted(
        row.naics for row in detail_df.select("naics").distinct().collect()
    )
    sector_structs_sql = ", ".join(
        f"('{sector_share_column(code)}', est_{code} AS est)" for code in sectors
    )
    return (
        _aggregate_by_area_year(detail_df, sectors)
        .selectExpr(
            *AREA_YEAR,
            "est AS area_est",
            f"inline(cast(array({sector_structs_sql}) AS array<struct<feature: string, est: bigint>>))",
        )
        .withColumn("share", coalesce(try_divide("est", "area_est"), lit(0.0)))
        .drop("area_est")
    )


def _aggregate_by_area_year(detail_df: DataFrame, sectors: Sequence[str]) -> DataFrame:
    """Compute all area-year sums at once, so partial aggregation reduces hot keys before the shuffle."""
    sum_exprs = [
        "sum(est) AS est",
        *(f"sum(if(sector = {int(code)}, est, 0)) AS est_{code}" for code in sectors),
        *(f"sum({band}) AS {band}" for band in SIZE_BANDS),
    ]
    counts_df = detail_df.selectExpr(
        *AREA_YEAR, "int(naics) AS sector", "coalesce(est, 0) AS est", *SIZE_BANDS
    )
    return counts_df.groupBy(*AREA_YEAR).agg(*map(expr, sum_exprs))
