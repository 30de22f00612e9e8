"""A Bloom filter built on SQL functions, for filtering rows by a key set too large to broadcast.

It is a split-block filter: a key's hash selects one block of eight 64-bit words, and one bit in each.
Each block is a row, so the filter is built with an aggregation and probed with a broadcast join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from areacast.runtime import new_scratch_path

# Gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32

# Caps the broadcast bitset at 32 MB. Above 16 million keys, the false positive rate increases.
MAX_BLOCKS = 1 << 19

_BIT_MASKS = {
    f"_word_{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
    for n in range(8)
}
_ALL_BITS_SET = " AND ".join(
    f"({word} & {mask}) != 0" for word, mask in _BIT_MASKS.items()
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter defined by its key column names and types, block count and non-empty blocks."""

    key: list[tuple[str, str]]
    size: int
    blocks: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, count: int) -> "BloomFilter":
        """Build a filter sized for ``count`` keys from ``keys_df``, which may contain duplicates."""
        size = min(
            1 << (math.ceil(count / KEYS_PER_BLOCK) - 1).bit_length(), MAX_BLOCKS
        )
        word_aggs = (
            expr(f"bit_or({mask}) AS {word}") for word, mask in _BIT_MASKS.items()
        )
        blocks_df = (
            _with_hash_and_block(keys_df, keys_df.dtypes, size)
            .groupBy("_block")
            .agg(*word_aggs)
        )
        spark = keys_df.sparkSession
        path = new_scratch_path(keys_df.sparkSession)
        blocks_df.write.parquet(path)
        return cls(
            keys_df.dtypes, size, spark.read.schema(blocks_df.schema).parquet(path)
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus a few false positives, without a shuffle."""
        return self._beside_blocks(df, "inner").where(_ALL_BITS_SET).select(df.columns)

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the exact complement of ``keep``: rows whose key is definitely not in the set."""
        unmatched_df = self._beside_blocks(df, "left").where(
            f"({_ALL_BITS_SET}) IS NOT TRUE"
        )
        return unmatched_df.select(df.columns)

    def flag(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true for the rows ``keep`` would return."""
        might_contain = expr(f"({_ALL_BITS_SET}) IS TRUE").alias(name)
        return self._beside_blocks(df, "left").select(*df.columns, might_contain)

    def _beside_blocks(self, df: DataFrame, how: str) -> DataFrame:
        return _with_hash_and_block(df, self.key, self.size).join(
            broadcast(self.blocks), "_block", how
        )


def _with_hash_and_block(
    df: DataFrame, key: list[tuple[str, str]], size: int
) -> DataFrame:
    hashed_df = df.withColumn(
        "_hash", xxhash64(*(col(name).cast(dtype) for name, dtype in key))
    )
    return hashed_df.withColumn("_block", expr(f"xxhash64(_hash) & {size - 1}"))
