"""Helpers for filtering, deduplicating, unioning and reshaping DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

# A filter applied during cleaning as soon as area and year are available, before any shuffle.
RowFilter = Callable[[DataFrame], DataFrame]


def keep_all(rows: DataFrame) -> DataFrame:
    return rows


def get_latest_records(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``order_cols`` with nulls first.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_cols_sql = ", ".join(
        f"`{name}`" for name in rows.columns if name not in key_cols
    )
    latest = expr(
        f"max_by(struct({value_cols_sql}), struct({', '.join(order_cols)})) AS winner"
    )
    return rows.groupBy(*key_cols).agg(latest).selectExpr(*key_cols, "winner.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(rows: DataFrame, id_cols: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Unpivot ``features`` to long format: ``id_cols``, ``feature`` and a double ``value``."""
    cast_df = rows.selectExpr(
        *id_cols, *(f"double(`{name}`) AS `{name}`" for name in features)
    )
    return cast_df.unpivot(list(id_cols), list(features), "feature", "value")


def drop_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    Avoids ``dropna``, which builds a single predicate over all the columns: the optimizer runs out
    of memory rewriting it for every combination of forty aliased columns.
    """
    return rows.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that per-feature reports are complete even for empty input."""
    return union_all([rows, rows.sparkSession.range(1, numPartitions=1).select()])


def get_numeric_features(
    rows: DataFrame, exclude: Sequence[str] = ("zip",)
) -> list[str]:
    """Return numeric column names not in ``exclude``, skipping strings such as the noise flags."""
    numeric_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in exclude]


def with_value_range(rows: DataFrame, by: str, value_col: str) -> DataFrame:
    """Add per-group ``range_min`` and ``range_max`` of ``value_col``, to bound a map's colour scale.

    ``by`` must have bounded cardinality (e.g. measures or scenarios), as the ranges are broadcast.
    """
    ranges_df = rows.groupBy(by).agg(
        F.min(value_col).alias("range_min"), F.max(value_col).alias("range_max")
    )
    return rows.join(broadcast(ranges_df), by)


def get_distinct_years(rows: DataFrame) -> list[int]:
    """Return the distinct calendar years in ascending order."""
    return sorted(row.year for row in rows.select("year").distinct().collect())


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted parameters or scores, using Arrow to avoid a Python stage."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
