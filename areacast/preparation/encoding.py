"""One-hot encoding of areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, count_if, explode

from areacast.operators.ordering import with_position
from areacast.preparation.scenarios import SCENARIOS, Scenario, expand_by_scenario


def encode_areas(df: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS) -> DataFrame:
    """Return a sparse one-hot area vector (``width``, ``hot_index``) per scenario and area-year.

    Areas seen in training are indexed in ascending order; unseen areas get a null index, meaning
    all zeros. The index mapping stays distributed, whereas ``StringIndexer`` would collect it.
    """
    areas_df = df.groupBy("zip").agg(collect_list("year").alias("years"))
    flagged_df = expand_by_scenario(areas_df, scenarios).selectExpr(
        "*", "array_min(years) <= cutoff AS known"
    )
    indexed_df = with_position(flagged_df, by=["scenario", "known"], order=["zip"])
    widths_df = indexed_df.groupBy("scenario").agg(count_if("known").alias("width"))
    return (
        indexed_df.join(broadcast(widths_df), "scenario")
        .withColumn("year", explode("years"))
        .selectExpr(
            "scenario",
            "zip",
            "year",
            "if(year <= cutoff, 'train', 'test') AS split",
            "width",
            "if(known, position, NULL) AS hot_index",
        )
    )
