"""Versioned storage for a job's tables and models.

Every write goes to a new numbered Parquet directory, ``<root>/<name>/<version>``, and is committed
only once its ``_FINISHED.json`` exists. An interrupted job therefore leaves the previous version
current, and a table can be rebuilt from itself. This module never deletes data: ``superseded``
lists the directories that a retention job may remove. A table supports one writer at a time.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from areacast.operators.rows import union_all
from areacast.runtime import run_concurrently, new_scratch_path
from areacast.sources.buckets import read_buckets, write_buckets
from areacast.sources.filesystem import FileSystem
from areacast.sources.keyed import PARTITION_COLUMN, Layout

COMMIT_MARKER = "_FINISHED.json"

# Number of buckets per bucketed table. Defaults to one per core; 0 disables bucketing.
BUCKETS_CONF_KEY = "spark.areacast.buckets"


class MissingOutputError(LookupError):
    """A table or model expected from an upstream job is missing or uncommitted."""


@dataclass(frozen=True)
class _Version:
    """Metadata for one commit: a full table, a single year, or a keyed table's new ``layout``."""

    number: int
    schema: dict | None = None
    year: int | None = None
    buckets: tuple[str, int] | None = None
    layout: dict | None = None
    attributes: dict = field(default_factory=dict)


class Workspace:
    """Named, versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        cores = spark.sparkContext.defaultParallelism
        self._bucket_count = int(spark.conf.get(BUCKETS_CONF_KEY, str(cores)))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the application's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def names_under(self, prefix: str) -> list[str]:
        """List the names directly under ``prefix`` that have ever been written to."""
        return [
            f"{prefix}/{child}"
            for child in sorted(self._files.children(self.path(prefix)))
        ]

    def has(self, name: str) -> bool:
        return bool(self._current(name))

    def read(self, name: str, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the table's current snapshot with the schema it was written with.

        For a keyed table, partitions that contain none of the keys in ``touched_by`` are pruned.
        """
        dfs = []
        for version in self._require(name):
            if version.year is not None:
                dfs = [df.where(col("year") != version.year) for df in dfs]
            dfs.append(self._scan(name, version, touched_by))
        return union_all(dfs)

    def version(self, name: str) -> int:
        """Return the latest committed version number, for later use with ``changes``."""
        return self._require(name)[-1].number

    def changes(self, name: str, since: int | None) -> DataFrame:
        """Return the rows of a keyed table that were inserted or changed after version ``since``.

        ``previous`` holds the full earlier row, or null for a new key. If ``since`` is None, all
        keys are new. Only the newer layers and the earlier partitions they affect are read, so
        retain that version's directories, even if ``superseded``, until the changes are consumed.
        """
        current_version = self._keyed(name, self.version(name))
        schema = StructType.fromJson(current_version.schema)
        layout = Layout(**current_version.layout)
        delta_df = layout.since(since or 0).read(
            self.spark, schema, partial(self._folder, name)
        )
        if since is None:
            return delta_df.withColumn("previous", lit(None).cast(delta_df.schema))
        row_struct = struct(*schema.names)
        previous_df = self._scan(name, self._keyed(name, since), touched_by=delta_df)
        previous_df = previous_df.select(*layout.key, row_struct.alias("previous"))
        joined_df = delta_df.join(previous_df, layout.key, "left").select(
            *schema.names, "previous"
        )
        return joined_df.where(~row_struct.eqNullSafe(col("previous")))

    def keyed_bytes(self, name: str) -> int:
        """Return the size in bytes of a keyed table's layers, or 0 if there is no such table."""
        return sum(
            Layout(**version.layout).size
            for version in self._current(name)
            if version.layout
        )

    def attributes(self, name: str) -> dict:
        """Return the metadata stored with a table, such as a model's coefficients."""
        return self._require(name)[0].attributes

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        attributes: dict | None = None,
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back.

        ``bucket_by`` must name a column without hot keys; readers get the rows bucketed by it.
        """
        if partition_by and bucket_by:
            raise ValueError("A table is either partitioned or bucketed.")
        bucket_spec = (
            (bucket_by, self._bucket_count)
            if bucket_by and self._bucket_count
            else None
        )
        self._publish(
            name, df, partition_by, buckets=bucket_spec, attributes=attributes or {}
        )
        return self.read(name)

    def write_parts(
        self, name: str, column: str, partitions: dict[str, DataFrame]
    ) -> DataFrame:
        """Overwrite the table with DataFrames already split by ``column``, and read it back.

        Partition values must be safe to use unescaped in a path. Each partition is written by a
        separate job, which avoids a sort.
        """
        version = _Version(
            self._next_number(name), union_all(partitions.values()).schema.jsonValue()
        )
        version_dir = self._folder(name, version.number)

        def write_partition(value: str) -> None:
            partitions[value].drop(column).write.parquet(
                f"{version_dir}/{column}={value}"
            )

        run_concurrently(self.spark, write_partition, partitions)
        self._finish(name, version)
        return self.read(name)

    def write_year(self, name: str, df: DataFrame, year: int) -> DataFrame:
        """Overwrite one year of the table without rewriting the others, and read that year back."""
        bucket_spec = next((version.buckets for version in self._current(name)), None)
        self._publish(
            name, df.where(col("year") == year), year=year, buckets=bucket_spec
        )
        return self.read(name).where(col("year") == year)

    def write_keyed(
        self, name: str, df: DataFrame, key: Sequence[str], hash_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with a keyed one, hash-partitioned by ``hash_by`` or else ``key``."""
        self._add_layer(name, df, Layout(list(key), list(hash_by or key)))

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], hash_by: Sequence[str] = ()
    ) -> None:
        """Idempotently insert or replace the rows of ``df``, which must be unique by ``key``.

        Only the affected partitions are read or written. A plain table is first converted to a
        keyed table.
        """
        if not (current_versions := self._current(name)):
            return self.write_keyed(name, df, key, hash_by)
        if not current_versions[-1].layout:
            self.write_keyed(name, self.read(name), key, hash_by)
        self._add_layer(name, df, Layout(**self._require(name)[-1].layout))

    def write_files(
        self, name: str, save: Callable[[str], None], attributes: dict
    ) -> None:
        """Overwrite the table with the files that ``save`` writes to the new path passed to it."""
        version = _Version(
            self._next_number(name), StructType().jsonValue(), attributes=attributes
        )
        save(f"{self._folder(name, version.number)}/files")
        self._finish(name, version)

    def files(self, name: str) -> str:
        """Return the output path of the latest committed ``write_files`` call."""
        return f"{self._folder(name, self._require(name)[0].number)}/files"

    def mark(self, name: str, attributes: dict | None = None) -> None:
        """Commit a marker table with no rows or columns, whose existence acts as a flag."""
        self.write_files(name, lambda _: None, attributes or {})

    def clear(self, name: str) -> None:
        """Soft-delete the table so that it is treated as never written."""
        if self.has(name):
            self._finish(name, _Version(self._next_number(name)))

    def superseded(self, name: str) -> list[str]:
        """List the version directories that the table's current snapshot no longer needs."""
        base_version = next(iter(self._since_last_replacement(name)), _Version(0))
        active_layers = (
            Layout(**base_version.layout).versions if base_version.layout else set()
        )
        unused = (
            n
            for n in self._numbers(name)
            if n < base_version.number and n not in active_layers
        )
        return [self._folder(name, number) for number in unused]

    def _scan(
        self, name: str, version: _Version, touched_by: DataFrame | None
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        version_dir = self._folder(name, version.number)
        if version.layout:
            layout = Layout(**version.layout)
            layout = layout if touched_by is None else layout.touched_by(touched_by)
            return layout.read(
                self.spark, schema, lambda number: self._folder(name, number)
            )
        if version.buckets:
            return read_buckets(
                self.spark, schema, self._files.qualified(version_dir), *version.buckets
            )
        return self.spark.read.schema(schema).parquet(version_dir).select(schema.names)

    def _publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **metadata
    ) -> None:
        version = _Version(self._next_number(name), df.schema.jsonValue(), **metadata)
        version_dir = self._folder(name, version.number)
        if version.buckets:
            write_buckets(df, self._files.qualified(version_dir), *version.buckets)
        else:
            df.write.partitionBy(*partition_by).parquet(version_dir)
        self._finish(name, version)

    def _add_layer(
        self, name: str, df: DataFrame, layout: Layout, tidy: bool = True
    ) -> None:
        number = self._next_number(name)
        version_dir = self._folder(name, number)
        layout.arranged(df, number).write.partitionBy(PARTITION_COLUMN).parquet(
            version_dir
        )
        layout = layout.after(number, self._files.folder_sizes(version_dir))
        self._finish(
            name, _Version(number, df.schema.jsonValue(), layout=asdict(layout))
        )
        to_compact, remaining = layout.due_for_rewrite()
        if tidy and to_compact.layers:
            compacted_df = to_compact.read(
                self.spark, df.schema, lambda n: self._folder(name, n)
            )
            self._add_layer(name, compacted_df, remaining, tidy=False)

    def _finish(self, name: str, version: _Version) -> None:
        marker = f"{self._folder(name, version.number)}/{COMMIT_MARKER}"
        self._files.create(marker, json.dumps(asdict(version)).encode())

    def _folder(self, name: str, number: int) -> str:
        return f"{self.path(name)}/{number:06d}"

    def _numbers(self, name: str) -> list[int]:
        children = self._files.children(self.path(name))
        return sorted(int(child) for child in children if child.isdecimal())

    def _next_number(self, name: str) -> int:
        return max(self._numbers(name), default=0) + 1

    def _since_last_replacement(self, name: str) -> list[_Version]:
        versions = []
        for number in reversed(self._numbers(name)):
            if version := self._finished(name, number):
                versions.insert(0, version)
                if version.year is None:
                    break
        return versions

    def _finished(self, name: str, number: int) -> _Version | None:
        marker = f"{self._folder(name, number)}/{COMMIT_MARKER}"
        if not self._files.exists(marker):
            return None
        metadata = json.loads(self._files.read(marker)).items()
        return _Version(**{key: value for key, value in metadata if value is not None})

    def _keyed(self, name: str, number: int) -> _Version:
        version = self._finished(name, number)
        if version is None or not version.layout:
            raise MissingOutputError(
                f"'{name}' in {self.root} has no keyed version {number}."
            )
        return version

    def _current(self, name: str) -> list[_Version]:
        return [
            version for version in self._since_last_replacement(name) if version.schema
        ]

    def _require(self, name: str) -> list[_Version]:
        versions = self._current(name)
        if not versions:
            raise MissingOutputError(f"There is no finished '{name}' in {self.root}.")
        return versions
