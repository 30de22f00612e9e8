"""Lags and sliding windows over each area's annual time series.

Inputs have one row per area and year, so an area's row count is bounded by the number of years.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from areacast.columns import AREA_YEAR


class WindowShape(NamedTuple):
    """A sliding window of ``input_width + shift`` rows: inputs are its first rows, labels its last."""

    name: str
    input_width: int
    label_width: int
    shift: int


SINGLE_STEP_WINDOW = WindowShape("single", 1, 1, 1)
WIDE_WINDOW = WindowShape("wide", 5, 5, 1)
MULTI_STEP_WINDOW = WindowShape("multi", 3, 3, 3)


def area_window_spec(by: Sequence[str] = ()) -> WindowSpec:
    """Return a per-area window ordered by year. ``by`` separates multiple panels in one table."""
    return Window.partitionBy(*by, "zip").orderBy("year")


def lag_features(
    panel_df: DataFrame,
    current: Sequence[str],
    rows_back: int = 1,
    suffix: str = "",
    by: Sequence[str] = (),
) -> DataFrame:
    """Lag every column except the key and ``current`` columns by ``rows_back`` rows.

    Lags of the ``current`` columns are added as ``<name>_lag_<rows_back>``. Each area's first
    ``rows_back`` rows have no lagged row and are dropped; null values never cause a row to be dropped.
    """
    key_cols = [*by, *AREA_YEAR]
    value_cols = [name for name in panel_df.columns if name not in key_cols]
    lagged_struct = lag(struct(*value_cols), rows_back).over(area_window_spec(by))
    lagged_df = panel_df.select(*key_cols, *current, lagged_struct.alias("earlier"))
    return lagged_df.where(col("earlier").isNotNull()).selectExpr(
        *key_cols,
        *(
            f"`{name}`" if name in current else f"earlier.`{name}` AS `{name}{suffix}`"
            for name in value_cols
        ),
        *(f"earlier.`{name}` AS `{name}_lag_{rows_back}`" for name in current),
    )


def stack_lags(panel_df: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Return one row per input row and lag depth ``k``, with the lagged row as ``earlier``.

    ``has_gap`` indicates whether a calendar year is missing between the two rows.
    """
    row_struct = struct(*(name for name in panel_df.columns if name != "zip"))
    lags = [
        struct(
            lit(k).alias("k"),
            lag(row_struct, k).over(area_window_spec()).alias("earlier"),
        )
        for k in depths
    ]
    return (
        panel_df.withColumn("lags", array(*lags))
        .select(*panel_df.columns, inline("lags"))
        .where(col("earlier").isNotNull())
        .withColumn("has_gap", col("year") - col("earlier.year") > col("k"))
    )


def build_sliding_windows(
    panel_df: DataFrame, value: Column, shapes: Sequence[WindowShape]
) -> DataFrame:
    """Build all complete sliding windows for each area and shape, split into inputs and labels."""
    series_df = panel_df.groupBy("zip").agg(
        sort_array(collect_list(struct("year", value.alias("value")))).alias("series")
    )
    shape_structs = [
        struct(
            lit(shape.name).alias("shape"),
            lit(shape.input_width).alias("input_width"),
            lit(shape.label_width).alias("label_width"),
            lit(shape.input_width + shape.shift).alias("span"),
        )
        for shape in shapes
    ]
    last_start = size("series") - col("span") + 1
    label_start = col("start") + col("span") - col("label_width")
    windows_df = (
        series_df.select("*", inline(array(*shape_structs)))
        .where(last_start >= 1)
        .select("*", explode(sequence(lit(1), last_start)).alias("start"))
        .select(
            "shape",
            "zip",
            (col("start") == 1).alias("is_first"),
            F.slice("series", "start", "input_width").alias("head"),
            F.slice("series", label_start, "label_width").alias("tail"),
        )
    )
    return windows_df.selectExpr(
        "shape",
        "zip",
        "head[0].year AS start_year",
        "is_first",
        "head.year AS input_years",
        "head.value AS inputs",
        "tail.year AS label_years",
        "tail.value AS labels",
    )
