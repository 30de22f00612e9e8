"""Feature distributions across areas and years."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from areacast.columns import (
    BUSINESS_MEASURES,
    MIDCAREER_COUNTS,
    RESIDENT_MEASURES,
    SECTOR_SHARES,
    SIZE_SHARES,
)
from areacast.functions.statistics import descending_sort_keys, sample_stddev
from areacast.functions.text import INTEGER_PATTERN, matches_pattern
from areacast.operators.ordering import exact_quantile, with_position
from areacast.operators.rows import melt, append_null_row, with_value_range
from areacast.preparation.scaling import Scaler
from areacast.preparation.selector import match_names
from areacast.runtime import checkpoint

# Regex for the share columns of each size class. Big businesses have 500 or more employees.
SIZE_CLASSES = {"small": r"^n(?!500_)\d+_\d+_pct$", "big": r"^n(500_999|1000)_pct$"}

VIOLIN_QUANTILES = {
    "z_min": 0.0,
    "z_q1": 0.25,
    "z_median": 0.5,
    "z_q3": 0.75,
    "z_max": 1.0,
}
YEARLY_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# A HyperLogLog sketch with 2^14 registers counts distinct areas with a standard error of 0.8%.
SKETCH_BITS = 14


def compute_area_means(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per area and ``feature``, with the mean across years as ``value``."""
    means = panel.groupBy("zip").agg(
        *(expr(f"avg(`{name}`) AS `{name}`") for name in features)
    )
    return melt(means, ["zip"], features)


def build_map_data(panel: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each measure's mean per area, with the value range for the map's colour scale."""
    means = compute_area_means(panel, measures)
    renamed = means.selectExpr("feature AS measure", "zip", "value AS mean_value")
    return with_value_range(renamed, "measure", "mean_value")


def size_scores(
    master: DataFrame, classes: Mapping[str, str] = SIZE_CLASSES
) -> DataFrame:
    """Compute each area's mean share per business size class and its z-score across areas."""
    columns_by_size = {
        size: match_names([pattern], master.columns)
        for size, pattern in classes.items()
    }
    mean_exprs = [
        expr(
            f"avg({' + '.join(f'coalesce({band}, 0D)' for band in bands)}) AS {size}_share"
        )
        for size, bands in columns_by_size.items()
    ]
    area_shares = checkpoint(master.groupBy("zip").agg(*mean_exprs))
    scaler = Scaler.fit(area_shares, [f"{size}_share" for size in classes])
    return area_shares.withColumns(
        {f"{size}_z": scaler.score(f"{size}_share") for size in classes}
    )


def standardized_quantiles(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact quartiles, minimum and maximum of each feature's standardized area means.

    Standardization preserves order, so it is applied to the five quantiles instead of every area.
    """
    means = compute_area_means(append_null_row(panel), features)
    flagged = means.withColumn("known", col("value").isNotNull())
    ranked = with_position(flagged, by=["feature", "known"], order=["value", "zip"])
    mean = avg("value")
    stddev = sample_stddev("value")
    return ranked.groupBy("feature").agg(
        count("value").alias("areas"),
        *(
            try_divide(exact_quantile("value", probability) - mean, stddev).alias(name)
            for name, probability in VIOLIN_QUANTILES.items()
        ),
    )


def estimate_yearly_quantiles(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate five quantiles per feature and year, using mergeable sketches to avoid a sort."""
    estimates = percentile_approx(
        "value", list(YEARLY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_exprs = (
        col("estimates")[i].alias(name) for i, name in enumerate(YEARLY_QUANTILES)
    )
    return (
        melt(panel, ["year"], features)
        .groupBy("year", "feature")
        .agg(count("value").alias("n"), estimates.alias("estimates"))
        .select("year", "feature", "n", *quantile_exprs)
    )


def estimate_industry_coverage(raw_detail: DataFrame) -> DataFrame:
    """Return the approximate distinct area count and maximum ``est`` per industry code and year."""
    area_count = hll_sketch_estimate(
        hll_sketch_agg(col("zip").try_cast("bigint"), SKETCH_BITS)
    )
    return (
        raw_detail.where("naics IS NOT NULL")
        .where(matches_pattern("zip", INTEGER_PATTERN))
        .groupBy("year", "naics")
        .agg(F.max("est").alias("max_est"), area_count.alias("areas"))
    )


def yearly_means(master: DataFrame) -> DataFrame:
    """Average the business and resident measures across areas for each year."""
    mean_exprs = (
        avg(name).alias(name) for name in [*BUSINESS_MEASURES, *RESIDENT_MEASURES]
    )
    total_midcareer = expr(
        " + ".join(f"coalesce({name}, 0D)" for name in MIDCAREER_COUNTS)
    )
    by_year = master.groupBy("year").agg(count("*").alias("areas"), *mean_exprs)
    return by_year.withColumn("total_midcareer", total_midcareer)


def rank_shares(master: DataFrame) -> DataFrame:
    """Rank industries and size bands separately by their mean share of establishments."""
    kind = when(col("feature").isin(SECTOR_SHARES), "industry").otherwise("size")
    rank_window = Window.partitionBy("kind").orderBy(
        descending_sort_keys(col("mean_share"))
    )
    return (
        melt(append_null_row(master), [], [*SECTOR_SHARES, *SIZE_SHARES])
        .groupBy("feature")
        .agg(avg("value").alias("mean_share"))
        .select(kind.alias("kind"), "feature", "mean_share")
        .withColumn("share_rank", row_number().over(rank_window))
    )
