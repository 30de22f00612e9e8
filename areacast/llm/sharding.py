"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table. Going
from ``n`` to ``n + 1`` shards moves one row in ``n + 1``, always into the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from areacast.llm.tables import rank_within_groups
from areacast.operators.summaries import ship_package

# Multiplier of the 64-bit linear congruential generator used in the published algorithm.
_JUMP_HASH_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key, in about ``ln(num_shards)`` jumps."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active):
        state = state * _JUMP_HASH_MULTIPLIER + 1
        target = (shard_ids[active] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = target < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = target[in_range]
    return shard_ids


def shard_id_column(spark: SparkSession, key: str, num_shards: int) -> Column:
    """Return the 0-based shard id. Keys are hashed as strings, so type widening moves no rows."""
    if not 1 <= num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit number.")
    ship_package(spark)

    def compute_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return arrow_udf(compute_shard_ids, "int")(_key_hash(key))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the consecutive 0-based row number within the shard.

    Slots are ordered by key hash, giving each shard a deterministic pseudorandom order. No task
    holds an entire shard. Rows with equal keys, including null, share a shard and get adjacent
    slots in arbitrary order. Only the key is read, and other columns are preserved. Empty input
    returns an empty DataFrame.
    """
    shard = shard_id_column(df.sparkSession, key, num_shards)
    ranked = rank_within_groups(
        df.drop("shard", "slot"), shard, _key_hash(key), col(key)
    )
    return ranked.selectExpr("row.*", "group AS shard", "position AS slot")


def get_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their ``shard`` and ``new_shard``."""
    before, after = (
        shard_id_column(df.sparkSession, key, n) for n in (num_shards, new_num_shards)
    )
    return df.withColumns({"shard": before, "new_shard": after}).where(
        "shard != new_shard"
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard. Each file holds a contiguous slot range."""
    sharded = assign_shards(df, num_shards, key).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def _key_hash(key: str) -> Column:
    return xxhash64(col(key).cast("string"))
