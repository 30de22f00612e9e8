"""Helpers for streaming queries that write to a workspace."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from areacast.operators.summaries import Batches
from areacast.operators.working_tables import working_tables
from areacast.runtime import unless_set
from areacast.sources.workspace import Workspace

# Maximum number of batch keys to push down as a filter when scanning a stored table.
PUSHED_KEYS = 1_000

# Approximate task size, in batch rows or in Parquet bytes of the target table.
ROWS_PER_TASK = 500_000
STORED_BYTES_PER_TASK = 2 << 20

_BLOCK_BITS = 14

# State grows with every row ever seen, so it lives in RocksDB instead of on the executors' heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_stream_writer(
    rows: DataFrame, workspace: Workspace, table: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a writer that runs every ``trigger_interval``, or uses ``availableNow`` if unset."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = workspace.path(f"progress/{table}")
    return rows.writeStream.trigger(**trigger).option(
        "checkpointLocation", checkpoint_path
    )


def for_each_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    workspace: Workspace,
    table: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch's new or updated rows and its id.

    The last batch is replayed after a crash, so ``process_batch`` must be idempotent.
    """
    writer = build_stream_writer(rows, workspace, table, trigger_interval).outputMode(
        "update"
    )
    with unless_set(rows.sparkSession, _STATE_STORE_CONF):
        return writer.foreachBatch(process_batch).start()


@contextmanager
def in_bounded_tasks(
    rows: DataFrame, workspace: Workspace, table: str
) -> Iterator[DataFrame]:
    """Yield the materialized batch, temporarily scaling parallelism to fit it and ``table``.

    A stateful stream fixes its partition count on first run and has no adaptive query execution.
    Once the stateful operators have run, its session config can be overridden until the next batch.
    """
    conf = rows.sparkSession.conf
    partitions_key = "spark.sql.shuffle.partitions"
    with working_tables(rows.sparkSession) as materialize:
        row_count = (rows := materialize(rows)).count()
        tasks_by_size = (
            row_count / ROWS_PER_TASK
            + workspace.keyed_bytes(table) / STORED_BYTES_PER_TASK
        )
        num_tasks = math.ceil(min(tasks_by_size, row_count / PUSHED_KEYS))
        overrides = {
            partitions_key: max(num_tasks, int(conf.get(partitions_key))),
            "spark.sql.files.maxPartitionBytes": STORED_BYTES_PER_TASK // 2,
            "spark.sql.files.openCostInBytes": STORED_BYTES_PER_TASK // 128,
        }
        original_conf = {key: conf.get(key) for key in overrides}
        try:
            for key, value in overrides.items():
                conf.set(key, value)
            yield rows
        finally:
            for key, value in original_conf.items():
                conf.set(key, value)


def lookup_by_keys(workspace: Workspace, table: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a keyed table whose hash-partitioning columns match ``keys_df``.

    Other partitions are pruned. For small batches, predicate pushdown also skips Parquet pages.
    """
    stored_df = workspace.read(table, touched_by=keys_df)
    leading_column = keys_df.columns[0]
    values = [
        value
        for (value,) in keys_df.select(leading_column).distinct().take(PUSHED_KEYS + 1)
    ]
    if len(values) <= PUSHED_KEYS:
        stored_df = stored_df.where(col(leading_column).isin(values))
    return stored_df.join(keys_df.distinct(), keys_df.columns, "left_semi")


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``row_id``, regardless of how late the duplicates arrive."""
    return _deduplicate_before_shuffle(rows).dropDuplicates(["row_id"])


def deduplicate_numeric_stream(rows: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_stream``, for high-volume, non-null numeric data.

    Each state entry covers a block of consecutive ids and uses two bytes per id seen.
    """

    def drop_seen_ids(
        _, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << _BLOCK_BITS, bool)
        if state.exists:
            seen[np.frombuffer(state.get[0], "<u2")] = True
        for pdf in batches:
            offsets = pdf["row_id"].to_numpy() % len(seen)
            yield pdf[~seen[offsets]].drop_duplicates("row_id")
            seen[offsets] = True
        state.update((np.flatnonzero(seen).astype("<u2").tobytes(),))

    with_block_df = _deduplicate_before_shuffle(rows).withColumn(
        "_block", shiftright("row_id", _BLOCK_BITS)
    )
    deduplicated_df = with_block_df.groupBy("_block").applyInPandasWithState(
        drop_seen_ids,
        with_block_df.schema,
        "ids binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated_df.drop("_block")


def _deduplicate_before_shuffle(rows: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch so that a heavily duplicated row does not skew the shuffle."""

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(pa.array(~batch["row_id"].to_pandas().duplicated()))

    return rows.mapInArrow(deduplicate_batches, rows.schema)
