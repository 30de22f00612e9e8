"""Reporting tables for charts and maps, built from predictions labelled by train/test split."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    row_number,
    sqrt,
    struct,
    when,
)

from areacast.columns import AREA_YEAR
from areacast.models.evaluation import compute_area_errors
from areacast.sources.regions import Regions


def get_highest_error_areas(
    predictions: DataFrame, regions: Regions, count: int = 5
) -> DataFrame:
    """Return the ``count`` areas with the highest test RMSE in each region.

    Spark applies the per-region limit within each task before the shuffle.
    """
    errors = compute_area_errors(predictions.where("split = 'test'")).withColumn(
        "rmse", sqrt("mse")
    )
    rank_window = Window.partitionBy("region_id").orderBy(desc("rmse"), "zip")
    return (
        regions.by_area(errors)
        .withColumn("error_rank", row_number().over(rank_window))
        .where(col("error_rank") <= count)
        .select("region_id", "error_rank", "zip", "years", "rmse", "bias")
    )


def build_chart_series(
    predictions: DataFrame, regions: Regions, forecast_cols: dict[str, str]
) -> DataFrame:
    """Build chart series of region totals: "actual", plus one per entry in ``forecast_cols``.

    ``forecast_cols`` maps each series name to the column to sum. A forecast series covers the test
    years and starts at the actual total of the region's last training year, so the lines connect.
    """
    series_cols = {"actual": "est_true", **forecast_cols}
    sums = (
        F.sum(column).cast("double").alias(name) for name, column in series_cols.items()
    )
    last_train_year = F.max(when(col("split") == "train", col("year")))
    totals = (
        regions.by_area_year(predictions)
        .groupBy("region_id", "year", "split")
        .agg(F.count("*").alias("areas"), F.sum("est_true").alias("truth"), *sums)
        .withColumn(
            "anchor_year", last_train_year.over(Window.partitionBy("region_id"))
        )
    )
    id_cols = [name for name in totals.columns if name not in series_cols]
    return (
        totals.unpivot(id_cols, list(series_cols), "line", "est")
        .withColumn("is_anchor", expr("line != 'actual' AND year <=> anchor_year"))
        .where("line = 'actual' OR split = 'test' OR is_anchor")
        .withColumn("est", expr("if(is_anchor, truth, est)"))
        .select("region_id", "line", "year", "is_anchor", "areas", "est")
    )


def build_final_year_map(forecasts: DataFrame, by: str) -> DataFrame:
    """Return ``est`` for each group's last year, with the min and max for a map's colour scale.

    ``by`` is the scenario or model column, so the per-group summary is small enough to broadcast.
    """
    last_year_ranges = (
        forecasts.groupBy(by, "year")
        .agg(F.min("est").alias("range_min"), F.max("est").alias("range_max"))
        .groupBy(by)
        .agg(F.max(struct("year", "range_min", "range_max")).alias("last"))
        .select(by, "last.*")
    )
    last_year_forecasts = forecasts.join(broadcast(last_year_ranges), [by, "year"])
    return last_year_forecasts.select(by, *AREA_YEAR, "est", "range_min", "range_max")
