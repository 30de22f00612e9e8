"""Read and write Spark bucketed tables in plain directories.

Tables bucketed by area with the same bucket count support joins, aggregations and window
functions by area without a shuffle. Spark stores bucketing metadata only in its catalog, so a
directory is temporarily registered as an external table to write or open it. Dropping that table
does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from areacast.runtime import unless_set


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write one file per bucket. Input that is already bucketed this way is not reshuffled."""
    with _temp_catalog_table(df.sparkSession) as table_name, allow_bucketed_joins(
        df.sparkSession
    ):
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table_name, "parquet", path=path)


def read_buckets(
    spark: SparkSession, schema: StructType, path: str, key: str, num_buckets: int
) -> DataFrame:
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({columns_ddl}) USING parquet
            CLUSTERED BY (`{key}`) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"""
        )
        return spark.table(table_name)


def allow_bucketed_joins(spark: SparkSession) -> AbstractContextManager:
    """Temporarily allow joins on area and year to use bucketing by area alone."""
    return unless_set(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"areacast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
