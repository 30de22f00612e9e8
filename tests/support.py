"""Helpers for comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from areacast.sources.tables import RAW_SCHEMAS


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB against the raw tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(statement)


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result, expected.fetchall())


def assert_same_rows(
    result: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, comparing floats with absolute or relative ``tolerance``."""
    actual = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas and sort it by ``sort_cols``."""
    return df.toPandas().sort_values(list(sort_cols), ignore_index=True)


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run ``action`` and sum Spark's shuffle write metrics across all the jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    tracker = sc.statusTracker()
    sc.setJobGroup(job_group, "measured")
    action()
    sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark quickly evicts skipped stages from its status store.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)
    shuffle_writes = (
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes()) for stage in stages
    )
    return ShuffleMetrics(*map(sum, zip(*shuffle_writes, strict=True)))


def _normalize_value(value):
    if isinstance(value, datetime):
        return int(value.timestamp())
    return (
        [_normalize_value(item) for item in value]
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: list) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
