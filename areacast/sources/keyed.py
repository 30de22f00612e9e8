"""Merge-on-read Parquet tables that support upserts, hash-partitioned by key.

An upsert appends a layer to each affected partition, and a lookup reads only the partitions for
its keys. When layers accumulate, the newest are compacted. A large older layer is included only
once the newer layers together reach its size, so the cost of a batch scales with the batch size
rather than the table size.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from areacast.operators.rows import get_latest_records, union_all

PARTITION_COLUMN = "_partition"
INITIAL_PARTITIONS = 8
MAX_LAYERS = 8

# Above this average partition size, the table is rewritten with at least 4x as many partitions.
PARTITION_BYTES = 128 << 20


@dataclass(frozen=True)
class Layout:
    """Partition and layer metadata for a keyed table.

    ``layers`` maps each partition directory name to (version, bytes) pairs, oldest first. Rows are
    hash-partitioned by ``spread_by``, which must be functionally dependent on ``key``.
    """

    key: list[str]
    spread_by: list[str]
    partitions: int = INITIAL_PARTITIONS
    layers: dict[str, list[tuple[int, int]]] = field(default_factory=dict)

    def arranged(self, df: DataFrame, version: int) -> DataFrame:
        """Partition rows for writing and sort by key, so key filters can skip Parquet pages."""
        tagged = df.withColumns(
            {"_version": lit(version), PARTITION_COLUMN: self._partition}
        )
        return tagged.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
            PARTITION_COLUMN, *self.key
        )

    def read(
        self, spark: SparkSession, schema: StructType, folder: Callable[[int], str]
    ) -> DataFrame:
        """Return the latest record per key. Only layers after the base layer are deduplicated."""

        def read_layers(span: slice) -> DataFrame:
            selected = (
                (version, name)
                for name, layers in self.layers.items()
                for version, _ in layers[span]
            )
            reader = spark.read.schema(StructType([*schema]).add("_version", "integer"))
            return reader.parquet(
                *(f"{folder(version)}/{name}" for version, name in selected)
            )

        df = read_layers(slice(1))
        if any(len(layers) > 1 for layers in self.layers.values()):
            changes = read_layers(slice(1, None))
            latest_changes = get_latest_records(changes, self.key, ["_version"])
            df = union_all([df.join(changes, self.key, "left_anti"), latest_changes])
        return df.select(schema.names)

    def touched_by(self, keys: DataFrame) -> "Layout":
        """Prune the layout to the partitions for the ``spread_by`` values in ``keys``."""
        partition_ids = keys.select(self._partition).distinct().collect()
        names = {
            f"{PARTITION_COLUMN}={partition_id}" for (partition_id,) in partition_ids
        }
        return self._with(
            (name, layers) for name, layers in self.layers.items() if name in names
        )

    def since(self, version: int) -> "Layout":
        """Prune the layout to layers newer than ``version``, which include all later upserts."""
        return self._with(
            (name, [layer for layer in layers if layer[0] > version])
            for name, layers in self.layers.items()
        )

    def after(self, version: int, sizes: dict[str, int]) -> "Layout":
        """Return the layout with a new layer appended to each partition in ``sizes``."""
        updated = {
            name: [*self.layers.get(name, []), (version, sizes[name])] for name in sizes
        }
        return replace(self, layers=self.layers | updated)

    def due_for_rewrite(self) -> tuple["Layout", "Layout"]:
        """Return the layers to compact (possibly none) and the layout to append the result to."""
        if (total := self.size) > self.partitions * PARTITION_BYTES:
            return self, Layout(
                self.key, self.spread_by, math.ceil(4 * total / PARTITION_BYTES)
            )
        plan = [
            (name, layers, _layers_to_keep(layers))
            for name, layers in self.layers.items()
        ]
        to_compact = self._with(
            (name, layers[keep_count:]) for name, layers, keep_count in plan
        )
        return to_compact, self._with(
            (name, layers[:keep_count]) for name, layers, keep_count in plan
        )

    @property
    def size(self) -> int:
        return sum(size for layers in self.layers.values() for _, size in layers)

    @property
    def versions(self) -> set[int]:
        return {version for layers in self.layers.values() for version, _ in layers}

    @property
    def _partition(self) -> Column:
        """Partition ID. Values are hashed as strings so lookups don't depend on type width."""
        key_hash = xxhash64(*(col(name).cast("string") for name in self.spread_by))
        return pmod(key_hash, lit(self.partitions))

    def _with(self, layers: Iterable[tuple[str, list]]) -> "Layout":
        return replace(
            self, layers={name: entries for name, entries in layers if entries}
        )


def _layers_to_keep(layers: list[tuple[int, int]]) -> int:
    if len(layers) <= MAX_LAYERS:
        return len(layers)
    sizes = [size for _, size in layers]
    compactable_indices = (
        i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
    )
    return next(compactable_indices, len(layers) - 2)
