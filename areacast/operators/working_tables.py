"""Intermediate tables for multi-step jobs, whose shuffle files would otherwise accumulate on disk."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from areacast.runtime import new_scratch_path, unless_set
from areacast.sources.filesystem import FileSystem

# Computes a DataFrame once, writes it to storage and returns the stored copy.
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def lasting_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and clean up the shuffle files."""
    return _materialize(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``lasting_table``, using a temporary directory deleted on exit."""
    temp_dir = new_scratch_path(spark)
    table_ids = count()
    try:
        yield lambda rows: _materialize(rows, f"{temp_dir}/{next(table_ids)}")
    finally:
        FileSystem(spark, temp_dir).remove(temp_dir)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    with unless_set(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
