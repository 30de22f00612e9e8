"""Hard negative mining for contrastive training, using a secondary sort on pair scores.

Each pair is encoded as a composite key that sorts by anchor, descending score and id. Spark
partitions the keys by anchor and sorts them during the shuffle. A single pass over the sorted
stream opens a score window for each positive and emits the negatives within it, keeping only the
open windows in memory.

Every anchor is scored against every row, in tiles of bounded size. Each tile emits only its local
top-k pairs per window, since no other pair can be in the global top-k. The windows depend on the
positives, so those are selected first by a similar sort.
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from areacast.llm.tables import disable_broadcast, stored
from areacast.operators.summaries import ship_package

# Approximate vector components per block (32 MB). A tile pairs an anchor block with a row block.
BLOCK_NUMBERS = 1 << 22

TRIPLET_SCHEMA = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
    "positive_score bigint, negative_score bigint"
)

_SCORE_BATCH_SIZE = 1 << 22
_KEYS_PER_SORT = 1_000_000
_KEY_LAYOUT = ">QQ?Q"
_SIGN_BIT = 1 << 63


@dataclass(frozen=True)
class MiningConfig:
    """Settings for positives per anchor, negatives per positive and the negative score window.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive, inclusive.
    Vector components are rounded down to multiples of ``1 / scale``, so scores are integers.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be at least 1.")
        if not 0 <= self.low_percent < self.high_percent <= 100:
            raise ValueError("The percentages must rise and lie between 0 and 100.")

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score range for negatives (empty if ``positive_score`` < 0)."""
        min_score = -(-self.low_percent * positive_score // 100)
        return min_score, self.high_percent * positive_score // 100


class _Pair(NamedTuple):
    anchor: int
    score: int
    is_negative: bool
    row: int

    def packed(self) -> bytes:
        """Encode the pair as a binary sort key.

        Positives sort first on equal scores, because a window may include its positive's score.
        """
        fields = (
            self.anchor + _SIGN_BIT,
            _SIGN_BIT - 1 - self.score,
            self.is_negative,
            self.row + _SIGN_BIT,
        )
        return struct.pack(_KEY_LAYOUT, *fields)

    @classmethod
    def unpacked(cls, key: bytes) -> "_Pair":
        anchor, inverted_score, is_negative, row = struct.unpack(_KEY_LAYOUT, key)
        return cls(
            anchor - _SIGN_BIT,
            _SIGN_BIT - 1 - inverted_score,
            is_negative,
            row - _SIGN_BIT,
        )


def mine_hard_negatives(
    vectors_df: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine ``TRIPLET_SCHEMA`` triplets from ``vec_id``, ``embedding`` and integer ``label``.

    Rows are ranked by inner product with the anchor, with ties broken by smallest id. An anchor's
    positives are the top-ranked other rows with the same label. Each positive is paired with the
    top-ranked rows in its score window that have a different label, with ``rank`` starting at 1.
    A positive that scores below zero gets no negatives.

    A row is dropped if its id, label or vector is null, or if a component is null or not finite.
    Rows are deduplicated by id, keeping the smallest by label and vector. Shorter vectors,
    including empty ones, are zero-padded. Other columns are ignored, and empty input returns an
    empty DataFrame. Raises ``ValueError`` if the vector norms are large enough that a score could
    overflow 64 bits.
    """
    spark = vectors_df.sparkSession
    ship_package(spark)
    quantized_df = stored(_quantize_vectors(vectors_df, is_anchor, mining.scale))
    anchors_df = quantized_df.where("is_anchor")
    tiles = _Tiles.over(quantized_df)

    positive_keys_df = tiles.keys(
        anchors_df, partial(_select_positive_candidates, mining)
    )
    top_positives_rdd = _partition_and_sort_pairs(
        positive_keys_df, tiles.visits * mining.positives
    ).mapPartitions(partial(_take_top_positives, mining))
    positives_df = stored(
        spark.createDataFrame(
            top_positives_rdd, "id long, tops array<long>, keys array<binary>"
        )
    )

    scored_anchors_df = anchors_df.join(
        disable_broadcast(positives_df.drop("keys")), "id"
    )
    negative_keys_df = tiles.keys(
        scored_anchors_df, partial(_select_negative_candidates, mining)
    )
    keys_df = negative_keys_df.union(positives_df.select(explode("keys")))
    sorted_pairs_rdd = _partition_and_sort_pairs(
        keys_df, tiles.visits * mining.positives * mining.negatives
    )
    return spark.createDataFrame(
        sorted_pairs_rdd.mapPartitions(partial(_generate_triplets, mining)),
        TRIPLET_SCHEMA,
    )


def _quantize_vectors(
    vectors_df: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("bigint").alias("id"),
        col("label").cast("bigint"),
        col("embedding").cast("array<double>"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    is_finite_expr = "forall(embedding, x -> abs(x) < double('Infinity'))"
    quantize_expr = f"transform(embedding, x -> floor({scale} * x)) AS vector"
    return (
        typed_df.where(f"id IS NOT NULL AND label IS NOT NULL AND {is_finite_expr}")
        .groupBy("id")
        .agg(expr(f"min(struct(label, {quantize_expr}, is_anchor)) AS least"))
        .select("id", "least.*")
    )


@dataclass(frozen=True)
class _Tiles:
    """Rows hash-partitioned into blocks by id, avoiding skew from labels or duplicate vectors."""

    rows: DataFrame
    anchors: int
    anchor_blocks: int
    row_blocks: int
    width: int
    exact_type: type

    @classmethod
    def over(cls, rows: DataFrame) -> "_Tiles":
        norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
        stats_df = rows.withColumn("norm", norm).selectExpr(
            "count(*)",
            "count_if(is_anchor)",
            "greatest(max(size(vector)), 1)",
            "nvl(max(norm) * max(if(is_anchor, norm, 0)), 0)",
        )
        num_rows, num_anchors, width, score_bound = stats_df.first()
        if score_bound >= 0.99 * _SIGN_BIT:
            raise ValueError(
                "Scores might not fit 64 bits. Normalize the vectors or lower scale."
            )
        rows_per_block = max(BLOCK_NUMBERS // width, 1)
        anchor_blocks = max(math.ceil(num_anchors / rows_per_block), 1)
        min_row_blocks = (
            rows.sparkSession.sparkContext.defaultParallelism // anchor_blocks
        )
        row_blocks = max(math.ceil(num_rows / rows_per_block), min_row_blocks, 1)
        # float64 matrix multiplication is much faster, and is exact for integers up to 2**53.
        exact_type = np.float64 if score_bound < 2**52 else np.int64
        return cls(rows, num_anchors, anchor_blocks, row_blocks, width, exact_type)

    @property
    def visits(self) -> int:
        """The number of (anchor, row block) combinations."""
        return self.anchors * self.row_blocks

    def keys(self, anchors: DataFrame, offers: Callable[..., np.ndarray]) -> DataFrame:
        """Return the packed ``key`` of each pair that ``offers`` selects per anchor and tile."""
        row_blocks = self.row_blocks
        anchor_blocks = self.anchor_blocks

        def replicate_to_tiles(
            df: DataFrame, num_copies: int, tile_expr: str
        ) -> GroupedData:
            replicated_df = df.selectExpr(
                "*", f"explode(sequence(0L, {num_copies - 1}L)) AS other"
            )
            tiled_df = replicated_df.withColumn("tile", expr(tile_expr)).drop(
                "other", "is_anchor"
            )
            # Both sides share a source table, so re-alias the columns to avoid self-join ambiguity.
            return (
                tiled_df.toDF(*tiled_df.columns)
                .repartition(row_blocks * anchor_blocks, "tile")
                .groupBy("tile")
            )

        left = replicate_to_tiles(
            anchors,
            row_blocks,
            f"pmod(xxhash64(id), {anchor_blocks}) * {row_blocks} + other",
        )
        right = replicate_to_tiles(
            self.rows,
            anchor_blocks,
            f"other * {row_blocks} + pmod(xxhash64(id), {row_blocks})",
        )
        score_tile = partial(
            _encode_candidate_keys, offers, self.width, self.exact_type
        )
        return left.cogroup(right).applyInArrow(
            lambda tile_anchors, rows: score_tile(tile_anchors, rows), "key binary"
        )


def _encode_candidate_keys(
    offers: Callable[..., np.ndarray],
    width: int,
    kind: type,
    anchors: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    rows, chunks = rows.sort_by("id"), []
    ids = rows["id"].to_numpy()
    labels = rows["label"].to_numpy()
    matrix = _to_matrix(rows, width, kind)
    batch_size = max(_SCORE_BATCH_SIZE // max(len(rows), 1), 1)
    for start in range(0, len(anchors), batch_size):
        anchor_batch = anchors.slice(start, batch_size)
        keys = []
        batch_scores = (_to_matrix(anchor_batch, width, kind) @ matrix.T).astype(
            np.int64, copy=False
        )
        for anchor, scores in zip(
            anchor_batch.drop_columns("vector").to_pylist(), batch_scores, strict=True
        ):
            is_negative = labels != anchor["label"]
            selected_indices = offers(anchor, ids, is_negative, scores)
            fields = (
                column[selected_indices].tolist()
                for column in (scores, is_negative, ids)
            )
            keys += (
                _Pair(anchor["id"], *pair).packed()
                for pair in zip(*fields, strict=True)
            )
        chunks.append(pa.array(keys, pa.binary()))
    return pa.table({"key": pa.chunked_array(chunks, pa.binary())})


def _to_matrix(rows: pa.Table, width: int, kind: type) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(rows), width), kind)
    lengths = vectors.value_lengths().to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _select_positive_candidates(
    mining: MiningConfig, anchor: dict, ids, differs, scores
) -> np.ndarray:
    return _top_k_indices(scores, ~differs & (ids != anchor["id"]), mining.positives)


def _select_negative_candidates(
    mining: MiningConfig, anchor: dict, ids, differs, scores
) -> np.ndarray:
    windows = set(map(mining.window, anchor["tops"]))
    masks = (
        differs & (min_score <= scores) & (scores <= max_score)
        for min_score, max_score in windows
    )
    return np.unique(
        np.concatenate(
            [_top_k_indices(scores, mask, mining.negatives) for mask in masks]
        )
    )


def _top_k_indices(
    scores: np.ndarray, is_eligible: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the top ``count`` eligible scores, breaking ties by lowest index."""
    indices = np.flatnonzero(is_eligible)
    if len(indices) <= count:
        return indices
    eligible_scores = scores[indices]
    cutoff = np.partition(eligible_scores, -count)[-count]
    return np.concatenate(
        [indices[eligible_scores > cutoff], indices[eligible_scores == cutoff]]
    )[:count]


def _partition_and_sort_pairs(keys_df: DataFrame, max_keys: int) -> RDD:
    """Partition pairs by anchor and sort each anchor's pairs by descending score."""
    parallelism = keys_df.sparkSession.sparkContext.defaultParallelism
    keyed_rdd = keys_df.rdd.map(lambda row: (bytes(row.key), None))
    sorted_rdd = keyed_rdd.repartitionAndSortWithinPartitions(
        max(max_keys // _KEYS_PER_SORT, parallelism), lambda key: zlib.crc32(key[:8])
    )
    return sorted_rdd.keys().map(_Pair.unpacked)


def _take_top_positives(
    mining: MiningConfig, pairs: Iterable[_Pair]
) -> Iterator[tuple]:
    for anchor, anchor_pairs in groupby(pairs, lambda pair: pair.anchor):
        top_pairs = list(islice(anchor_pairs, mining.positives))
        yield anchor, [pair.score for pair in top_pairs], [
            pair.packed() for pair in top_pairs
        ]


def _generate_triplets(mining: MiningConfig, pairs: Iterable[_Pair]) -> Iterator[tuple]:
    """Yield triplets from sorted pairs.

    A positive's window closes once it has enough negatives or scores drop below its lower bound.
    """
    for anchor, anchor_pairs in groupby(pairs, lambda pair: pair.anchor):
        negative_counts: dict[_Pair, int] = {}
        for pair in anchor_pairs:
            if not pair.is_negative:
                negative_counts[pair] = 0
                continue
            for positive, rank in list(negative_counts.items()):
                min_score, max_score = mining.window(positive.score)
                if min_score <= pair.score <= max_score:
                    negative_counts[positive] = rank = rank + 1
                    yield anchor, positive.row, rank, pair.row, positive.score, pair.score
                if pair.score < min_score or rank == mining.negatives:
                    del negative_counts[positive]
