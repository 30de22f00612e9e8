"""Aggregations whose state is a matrix or a weight vector, a poor fit for SQL aggregates.

Tasks reduce their Arrow batches to fixed-size summaries, which are merged by tree aggregation.
"""

import io
import math
import pickle
import threading
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from areacast.runtime import get_shared_dir
from areacast.sources.filesystem import FileSystem

Summary = TypeVar("Summary")
Batches = Iterator[pa.RecordBatch]

# Maximum number of partial summaries per key that any task, or the driver, receives.
FAN_IN = 16

_PACKAGE = "areacast"
_PARTIAL_SCHEMA = "slot bigint, summaries binary"
_shipped_sessions: WeakSet = WeakSet()
_ship_lock = threading.Lock()


def summarize(
    df: DataFrame,
    summarize_batches: Callable[[Batches], Iterable[tuple[Hashable, Summary]]],
    merge: Callable[[Summary, Summary], Summary],
) -> dict[Hashable, Summary]:
    """Run ``summarize_batches`` on each partition and merge by key. Key cardinality must be low.

    Summaries are merged in partition order, so the result doesn't depend on task completion order.
    ``df`` should be checkpointed or stored, as its partitions are counted before it is read.
    """
    ship_package(df.sparkSession)

    def merge_partials(
        partials: Iterable[tuple[int, bytes]],
    ) -> dict[Hashable, Summary]:
        entries = (
            entry
            for _, blob in sorted(partials)
            for entry in pickle.loads(blob).items()
        )
        return merge_by_key(entries, merge)

    def summarize_partition(batches: Batches) -> Batches:
        yield _serialize_partial(
            TaskContext.get().partitionId(),
            merge_by_key(summarize_batches(batches), merge),
        )

    def merge_group(group: pa.Table) -> pa.Table:
        slots = group["slot"].to_pylist()
        blobs = group["summaries"].to_pylist()
        merged = merge_partials(zip(slots, blobs, strict=True))
        return pa.table(_serialize_partial(slots[0] // FAN_IN, merged))

    partials_df = df.mapInArrow(summarize_partition, _PARTIAL_SCHEMA)
    num_partials = df.rdd.getNumPartitions()
    while num_partials > FAN_IN:
        groups = partials_df.withColumn("group", expr(f"slot DIV {FAN_IN}")).groupBy(
            "group"
        )
        partials_df = groups.applyInArrow(merge_group, _PARTIAL_SCHEMA)
        num_partials = math.ceil(num_partials / FAN_IN)
    return merge_partials(partials_df.collect())


def merge_by_key(
    entries: Iterable[tuple[Hashable, Summary]],
    merge: Callable[[Summary, Summary], Summary],
) -> dict[Hashable, Summary]:
    """Merge the summaries for each key in input order."""
    merged = {}
    for key, summary in entries:
        merged[key] = merge(merged[key], summary) if key in merged else summary
    return merged


def as_matrix(
    batch: pa.RecordBatch, column_names: Iterable[str], dtype: type = np.float64
) -> np.ndarray:
    """Convert the given columns to a 2D NumPy array, with nulls as NaN."""
    columns = [batch[name].to_numpy(zero_copy_only=False) for name in column_names]
    return np.array(columns, dtype=dtype).T


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, whether or not the executors have it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_sessions:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        path = f"{get_shared_dir(spark)}/{_PACKAGE}-{uuid.uuid4().hex}.zip"
        FileSystem(spark, path).create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_sessions.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _serialize_partial(slot: int, summaries: dict) -> pa.RecordBatch:
    return pa.record_batch({"slot": [slot], "summaries": [pickle.dumps(summaries)]})
