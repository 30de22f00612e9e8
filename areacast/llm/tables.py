"""Corpus table schemas and DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from areacast.operators.bloom import BloomFilter
from areacast.operators.ordering import with_position
from areacast.runtime import checkpoint, new_scratch_path, unless_set

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}

ROW_KEY = ["row_id", "row_hash"]

_POSITIONS_PER_BLOCK = 1 << 18

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep text batches small, since several copies of each are held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared scratch directory and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the planner size statistics.
    Upstream shuffle files are no longer needed, so Spark is configured to clean them up.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession)
    with unless_set(spark, _MATERIALIZE_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus.

    Its compressed size is a poor estimate of its size in memory.
    """
    return rows.hint("merge")


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which distinguish documents despite duplicate or null ids."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("row_id"),
        xxhash64(col("doc_id").isNull(), "text").alias("row_hash"),
    ]


def build_row_bloom_filter(affected_rows: DataFrame) -> BloomFilter:
    """Build a Bloom filter on a materialized table's ``ROW_KEY`` so other rows skip the join."""
    return BloomFilter.of(affected_rows.select(ROW_KEY), affected_rows.count())


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def aggregate_by_key(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by a potentially skewed ``key``, for joining back to the input.

    Spark splits a skewed join only if both sides come directly from a shuffle. Recomputing the key
    hides the aggregate's partitioning from the planner, which forces that shuffle.
    """
    grouped = rows.groupBy(col(key).alias("grouping_key"))
    return grouped.agg(F.min(key).alias(key), *aggregates).drop("grouping_key")


def rank_within_groups(rows: DataFrame, group: Column, *order: Column) -> DataFrame:
    """Return each ``row`` with its ``group`` and consecutive 0-based ``position`` in that group.

    The number of groups must be small, but they can be any size because each is range-partitioned.
    """
    keyed = rows.select(
        row_struct(), group.alias("group"), struct(*order).alias("sort_key")
    )
    ranked = with_position(checkpoint(keyed), ["group"], ["sort_key"])
    return ranked.select("row", "group", "position")


def with_runs(ranked: DataFrame, key: str) -> DataFrame:
    """Add the ``first`` position and ``length`` of each row's run of equal ``key`` values.

    The input must have consecutive ``position`` values in key order. Null is treated as a regular
    key. The join key includes a position block, so long runs are distributed across tasks.
    """
    block_div = f"DIV {_POSITIONS_PER_BLOCK}"
    # Wrap the key in a struct for a null-safe join: structs match even when their fields are null.
    keyed = ranked.selectExpr(
        "*", f"struct({key}) AS run", f"position {block_div} AS block"
    )
    runs = keyed.groupBy("run").agg(
        F.min("position").alias("first"), count("*").alias("length")
    )
    blocks_expr = f"explode(sequence(first {block_div}, (first + length - 1) {block_div})) AS block"
    joined = keyed.join(
        disable_broadcast(runs.selectExpr("*", blocks_expr)), ["run", "block"]
    )
    return joined.drop("run", "block")
