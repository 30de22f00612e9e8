"""Benchmark decontamination using SimHash.

A sliding window the length of each benchmark item moves over every text, one word at a time. A
multi-index finds all items whose fingerprints are within a Hamming radius of the window's, and
exact weighted shingle similarity verifies each candidate leak. Windows with too few benchmark
shingles to pass verification are pruned before fingerprinting, which doesn't affect the results.

The benchmark is broadcast to avoid shuffling document text. A benchmark too large to broadcast is
split into shards that are searched in separate passes, and only the matches are joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from areacast.llm.blocks import (
    map_text_blocks,
    row_blocks,
    window_hashes,
    append_columns,
)
from areacast.llm.item_search import ItemIndex, LeakRules, hash_normalized_words
from areacast.llm.tables import (
    ROW_KEY,
    disable_broadcast,
    row_key,
    stored,
    text_bytes,
    row_struct,
)
from areacast.operators.rows import union_all
from areacast.operators.summaries import Batches, ship_package

# Approximate limits on benchmark items and words per corpus pass, sized for a 32 MB broadcast.
ITEMS_PER_PASS = 16_000
WORDS_PER_PASS = 1_000_000

_ITEM_SCHEMA = "item_id bigint, width bigint, words array<bigint>, hashes array<bigint>"
_LEAK = pa.struct(
    {"item_id": pa.int64(), "similarity": pa.float64(), "start_word": pa.int64()}
)
_LEAKS_TYPE = "array<struct<item_id bigint, similarity double, start_word bigint>>"


def with_leaks(
    docs_df: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add or replace ``contaminated``, ``n_items`` and three columns for the most similar leak.

    The leak columns are ``item_id``, ``similarity`` and ``start_word``, and are null for clean
    text. Ties are broken by earliest start word, then by smallest item id. ``benchmark`` must have
    ``item_id`` and ``text`` columns.

    Matching ignores case and punctuation. A text shorter than an item is treated as one window,
    and an item shorter than a shingle must appear in full. Items with the same words are
    deduplicated to their smallest id, which may be null. Null or empty texts and items never
    match. Each row is searched in full regardless of its ``doc_id``, and its other columns are
    preserved. If the benchmark is empty, all rows are clean. Empty input returns an empty
    DataFrame.
    """
    leaks_df = _find_leaks(
        docs_df.drop("contaminated", "n_items", *_LEAK.names), benchmark, rules
    )
    best_match_expr = "array_min(transform(found, x -> (-x.similarity, x.start_word, x AS leak))).leak"
    return leaks_df.selectExpr(
        "row.*",
        "size(found) > 0 AS contaminated",
        "size(array_distinct(found.item_id)) AS n_items",
        *(f"{best_match_expr}.{name} AS {name}" for name in _LEAK.names),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that ``with_leaks`` flags as contaminated, leaving the columns unchanged."""
    return (
        _find_leaks(docs_df, benchmark, rules).where("size(found) = 0").select("row.*")
    )


@dataclass
class _BenchmarkShard:
    """A broadcast shard of benchmark items. Each worker builds the index once and caches it."""

    items: pa.Table
    rules: LeakRules

    @cached_property
    def searches(self) -> list[ItemIndex]:
        widths = pc.unique(self.items["width"]).to_pylist()
        items_by_width = {
            width: self.items.filter(pc.field("width") == width) for width in widths
        }
        return [
            ItemIndex(pa.concat_batches(items_by_width[n].to_batches()), n, self.rules)
            for n in widths
        ]

    def leaks(self, texts: list[bytes]) -> pa.Array:
        words = hash_normalized_words(texts)
        leaks_by_text = [[] for _ in texts]
        for text_indices, leaks in (
            batch for item_index in self.searches for batch in item_index.leaks(words)
        ):
            for text_index, leak in zip(
                text_indices, pa.table(leaks).to_pylist(), strict=True
            ):
                leaks_by_text[text_index].append(leak)
        return pa.array(leaks_by_text, pa.list_(_LEAK))


def _find_leaks(
    docs_df: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return each document as a ``row`` struct, with the leaks in its text as ``found``."""
    spark, shard_leak_dfs = docs_df.sparkSession, []
    *earlier_shard_dfs, last_shard_df = _shard_benchmark(benchmark, rules)
    for shard_df in earlier_shard_dfs:
        broadcast_shard = spark.sparkContext.broadcast(
            _BenchmarkShard(shard_df.toArrow(), rules)
        )
        shard_leak_dfs.append(
            stored(
                docs_df.select(
                    *row_key(), explode(_search_shard(spark, broadcast_shard))
                )
            )
        )
        broadcast_shard.destroy()
    broadcast_shard = spark.sparkContext.broadcast(
        _BenchmarkShard(last_shard_df.toArrow(), rules)
    )
    leaks_df = docs_df.select(
        *row_key(), row_struct(), _search_shard(spark, broadcast_shard).alias("found")
    )
    if not shard_leak_dfs:
        return leaks_df
    earlier_leaks_df = stored(
        union_all(shard_leak_dfs).groupBy(ROW_KEY).agg(collect_set("col").alias("more"))
    )
    joined_df = leaks_df.join(disable_broadcast(earlier_leaks_df), ROW_KEY, "left")
    return joined_df.withColumn("found", expr("concat(found, nvl(more, array()))"))


def _search_shard(spark: SparkSession, portion: Broadcast) -> Column:
    return map_text_blocks(spark, lambda texts: portion.value.leaks(texts), _LEAKS_TYPE)


def _shard_benchmark(benchmark: DataFrame, rules: LeakRules) -> Iterator[DataFrame]:
    """Deduplicate items, weight their shingles and hash-partition them into bounded shards.

    Shingles that occur in more items get lower weights, so a shared template is weak evidence of
    a leak.
    """

    def shingle_items(batches: Batches) -> Batches:
        for rows, texts in row_blocks(batches):
            hashed_words = hash_normalized_words(texts)
            item_words = np.split(hashed_words.hashes, hashed_words.bounds[1:-1])
            widths = np.clip(np.diff(hashed_words.bounds), 1, rules.shingle_words)
            yield append_columns(
                rows,
                width=widths,
                words=[words.view(np.int64) for words in item_words],
                hashes=[
                    hashes.view(np.int64)
                    for hashes in map(window_hashes, item_words, widths)
                ],
            )

    ship_package(benchmark.sparkSession)
    texts_df = benchmark.select(col("item_id").cast("bigint"), text_bytes())
    items_df = texts_df.mapInArrow(shingle_items, _ITEM_SCHEMA).where("size(words) > 0")
    items_df = items_df.groupBy("words", "width", "hashes").agg(
        F.min("item_id").alias("item_id")
    )
    items_df = stored(items_df.withColumn("item", xxhash64("words")))

    occurrences_df = items_df.select("item", explode("hashes").alias("shingle"))
    counts_df = occurrences_df.groupBy("item", "shingle").count()
    weights_df = counts_df.groupBy("shingle").agg(
        (1 / (1 + log(count("*")))).alias("weight")
    )
    shingles = collect_list(struct("shingle", "count", "weight")).alias("shingles")
    item_shingles_df = (
        counts_df.join(weights_df, "shingle").groupBy("item").agg(shingles)
    )
    weighted_items_df = items_df.drop("hashes").join(item_shingles_df, "item")

    num_items, num_words = items_df.selectExpr(
        "count(*)", "nvl(sum(size(words)), 0)"
    ).first()
    num_shards = max(num_items // ITEMS_PER_PASS, num_words // WORDS_PER_PASS) + 1
    for shard_id in range(num_shards):
        yield weighted_items_df.where(pmod("item", lit(num_shards)) == shard_id)
