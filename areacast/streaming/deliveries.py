"""Streaming ingestion of totals files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from areacast.functions.statistics import sum_or_zero
from areacast.sources.totals_files import (
    CLASSIFIED_SCHEMA,
    GOOD,
    QUARANTINED,
    classify_lines,
)
from areacast.sources.workspace import Workspace
from areacast.streaming.sinks import build_stream_writer

DELIVERED_LINES_TABLE = "live/delivered_lines"


def ingest_files(
    files_df: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to partition ``outcome=good`` and invalid ones to ``outcome=quarantined``.

    Spark's file sink commits both atomically, exactly once per batch.
    """
    writer = build_stream_writer(
        classify_lines(files_df), workspace, DELIVERED_LINES_TABLE, trigger_interval
    )
    return (
        writer.partitionBy("outcome")
        .format("parquet")
        .start(workspace.path(DELIVERED_LINES_TABLE))
    )


def read_delivered_lines(workspace: Workspace) -> DataFrame:
    """Read all ingested lines. Filter with ``select_valid_lines`` or ``select_invalid_lines``."""
    return workspace.spark.read.schema(CLASSIFIED_SCHEMA).parquet(
        workspace.path(DELIVERED_LINES_TABLE)
    )


def summarize_deliveries(workspace: Workspace) -> DataFrame:
    """Return valid and quarantined line counts and total establishments for each file received."""
    is_valid = col("outcome") == GOOD
    return (
        read_delivered_lines(workspace)
        .groupBy("file_id", "year")
        .agg(
            count_if(is_valid).alias("good_lines"),
            count_if(col("outcome") == QUARANTINED).alias("bad_lines"),
            sum_or_zero(when(is_valid, col("est"))).alias("est_sum"),
        )
    )
