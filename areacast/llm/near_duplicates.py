"""Near-duplicate detection using b-bit MinHash.

Identical shingle sets are first deduplicated into one node. Nodes that match in an LSH band share
a bucket. Within each bucket, packed signatures are compared by popcount in tiles of bounded size,
and candidate pairs are verified against the full shingle sets.

A bucket's pairs are never fully materialized. Each node first proposes only its nearest neighbour
in its tile, which connects a near-duplicate cluster with work linear in its size. A final pass then
checks the only pairs that can still change the result: those in one bucket but in different
components. Most fall just below the threshold, and two guaranteed bounds prune them before any text
is shuffled. Templated pages skew the LSH buckets, so they are rebucketed by their rarest shingles.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from areacast.llm.blocks import (
    expand_ranges,
    row_blocks,
    rebatch_by_key,
    append_columns,
)
from areacast.llm.components import connected_components
from areacast.llm.minhash import (
    SKETCH_SCHEMA,
    MinHash,
    symmetric_difference_lower_bound,
)
from areacast.llm.tables import (
    ROW_KEY,
    disable_broadcast,
    aggregate_by_key,
    build_row_bloom_filter,
    row_key,
    stored,
    text_bytes,
    row_struct,
)
from areacast.operators.summaries import Batches, ship_package

# Buckets are hash-partitioned into blocks of about this many nodes. A tile compares two blocks or,
# in the nearest-neighbour passes, a quarter-size block with itself.
BLOCK_NODES = 512

_PAIR_BATCH_SIZE = 1 << 15
_CANDIDATE_NODE_SCHEMA = (
    "node bigint, n_shingles bigint, signature binary, text binary, parities binary"
)
_PAIR_SCHEMA = "a bigint, b bigint"


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Null, empty and blank texts have no shingles and never match. Texts are compared in full,
    regardless of length. Rows with the same id and text count as one document. Different texts with
    the same id are separate documents, with the text hash as the tiebreaker. Null ids sort last.
    Other columns are ignored. Empty input gives empty output.
    """
    return _assign_groups(docs, minhash).drop(*ROW_KEY, "repeats")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row, with all columns, per document kept by ``find_near_duplicate_groups``.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    duplicates = stored(
        _assign_groups(docs, minhash)
        .where("repeats OR NOT kept")
        .select(*ROW_KEY, "kept")
    )
    keyed_docs = docs.select(*row_key(), row_struct())
    bloom_filter = build_row_bloom_filter(duplicates)
    keys_to_drop = disable_broadcast(duplicates.where("NOT kept"))
    deduplicated = (
        bloom_filter.keep(keyed_docs)
        .dropDuplicates(ROW_KEY)
        .join(keys_to_drop, ROW_KEY, "left_anti")
    )
    return bloom_filter.drop(keyed_docs).unionByName(deduplicated).select("row.*")


def _assign_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    ship_package(docs.sparkSession)

    def add_sketches(batches: Batches) -> Batches:
        return (
            append_columns(batch, **minhash.sketch(texts))
            for batch, texts in row_blocks(batches)
        )

    texts = docs.select(col("doc_id").cast("bigint"), *row_key(), text_bytes())
    schema = f"doc_id bigint, row_id bigint, row_hash bigint, {SKETCH_SCHEMA}"
    sketches = stored(texts.mapInArrow(add_sketches, schema)).withColumn(
        "rank", struct(col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
    )
    non_blank = sketches.where("n_shingles > 0")
    sketch_aggs = (
        any_value(name).alias(name) for name in ("n_shingles", "bands", "signature")
    )
    nodes = non_blank.groupBy("digest").agg(F.min("rank").alias("first"), *sketch_aggs)
    nodes = stored(nodes.withColumn("node", monotonically_increasing_id()))

    with_roots = _with_root(
        nodes.select("node", "digest", "first"), _find_components(nodes, texts, minhash)
    )
    canonical_docs = aggregate_by_key(
        with_roots, "root", F.min("first").alias("leader")
    )
    canonical_by_digest = with_roots.join(canonical_docs, "root").select(
        "digest", "leader"
    )
    group_cols = ["doc_id", *ROW_KEY, "n_shingles", "digest", "rank"]
    clustered = (
        non_blank.groupBy(group_cols)
        .count()
        .join(stored(canonical_by_digest), "digest")
    )
    blank = sketches.where("n_shingles = 0").groupBy(group_cols).count()
    return clustered.unionByName(blank.withColumn("leader", col("rank"))).selectExpr(
        "doc_id",
        "n_shingles",
        "if(leader.unnamed, NULL, leader.row_id) AS component_id",
        "rank = leader AS kept",
        "count > 1 AS repeats",
        *ROW_KEY,
    )


def _find_components(nodes: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Cluster near-duplicate nodes and return them in the ``connected_components`` format."""

    def add_parities(batches: Batches) -> Batches:
        for batch, block in row_blocks(batches):
            yield append_columns(batch, text=block, parities=minhash.parities(block))

    members = stored(
        _filter_candidate_buckets(
            nodes.selectExpr("node", "explode(bands) AS bucket", "true AS leads")
        )
    )
    candidate_nodes = nodes.join(
        disable_broadcast(members.select("node").distinct()), "node", "left_semi"
    )
    candidate_nodes = stored(
        candidate_nodes.select("node", "n_shingles", "signature", "first.*")
    )
    candidates = stored(
        build_row_bloom_filter(candidate_nodes)
        .keep(texts)
        .dropDuplicates(ROW_KEY)
        .join(disable_broadcast(candidate_nodes), ROW_KEY)
        .select("node", "n_shingles", "signature", "text")
        .mapInArrow(add_parities, _CANDIDATE_NODE_SCHEMA)
    )

    def merge_components(roots: DataFrame, members: DataFrame, last: bool) -> DataFrame:
        sketches = candidates.select(
            "node", "n_shingles", "signature", *["parities"] * last
        )
        with_sketches = members.join(disable_broadcast(sketches), "node")
        tiles = (_build_probe_tiles if last else _build_diagonal_tiles)(
            with_sketches
        ).repartition("tile")
        compare = partial(_compare_tiles, minhash, last)
        pairs = (
            tiles.sortWithinPartitions("tile")
            .mapInArrow(compare, _PAIR_SCHEMA)
            .distinct()
        )
        edges = stored(_verify_pairs(pairs, candidates, minhash))
        return roots if edges.isEmpty() else connected_components(roots.union(edges))

    # The final pass's comparison count selects the execution plan; it does not affect the result.
    members = members.withColumn("root", col("node"))
    roots, prev_work = members.select("node", "root").limit(0), float("inf")
    while True:
        roots = merge_components(roots, members, last=False)
        pending = _unsettled(
            _with_root(members.select("bucket", "node", "leads"), roots)
        )
        if pending.is_crowded:
            rebucketed = _unsettled(
                _with_root(
                    _rebucket_by_rare_shingles(pending.members, candidates, minhash),
                    roots,
                )
            )
            pending = rebucketed if rebucketed.work < pending.work else pending
        if not pending.is_crowded or pending.work > prev_work / 2:
            return (
                merge_components(roots, pending.members, last=True)
                if pending.work
                else roots
            )
        members, prev_work = pending.members, pending.work


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _filter_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, deduplicating buckets with identical members.

    A pair is a candidate only if at least one member has ``leads`` set. In LSH buckets, all do.
    """
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min(when(col("leads"), col("node"))).alias("lowest"),
        bit_xor(xxhash64("node", "leads")).alias("makeup"),
    )
    by_membership = buckets.where("size > 1 AND lowest IS NOT NULL").groupBy(
        "size", "lowest", "makeup"
    )
    unique_buckets = by_membership.agg(F.min("bucket").alias("bucket"))
    return members.join(unique_buckets.select("bucket", "size"), "bucket")


class _PendingBuckets(NamedTuple):
    members: DataFrame
    work: float
    is_crowded: bool


def _unsettled(members: DataFrame) -> _PendingBuckets:
    """Return the members of buckets that span components, and the number of comparisons needed.

    Every relevant pair has a node outside the bucket's largest component and a node with ``leads``
    set. Whichever group is smaller in the bucket becomes the probe side, flagged by ``asks``.
    """
    counts = F.count("*").alias("nodes"), count_if("leads").alias("leaders")
    buckets = aggregate_by_key(
        members.groupBy("bucket", "root").agg(*counts),
        "bucket",
        F.sum("nodes").alias("size"),
        F.sum("leaders").alias("leaders"),
        (F.sum("nodes") - F.max("nodes")).alias("outsiders"),
        F.max(struct("nodes", "root")).root.alias("main"),
    )
    pending = stored(
        members.join(buckets.where("outsiders > 0"), "bucket").selectExpr(
            *("bucket", "node", "root", "leads", "size"),
            "least(leaders, outsiders) AS askers",
            "if(leaders < outsiders, leads, root != main) AS asks",
        )
    )
    n_comparisons, count = pending.selectExpr(
        "nvl(sum(double(askers)), 0)", "count(*)"
    ).first()
    return _PendingBuckets(pending, n_comparisons, n_comparisons > BLOCK_NODES * count)


def _rebucket_by_rare_shingles(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Rebucket members by their rarest shingles, preserving all matches between components.

    This is prefix filtering: two matching sets land in the bucket of their rarest shared shingle.
    From that shingle onward, each has at least as many shingles as the required overlap. The
    smaller set has enough even to match a set of its own size, so it is flagged ``leads``. Shingles
    that occur in only one component cannot connect components and are ignored.
    """

    def hash_shingles(batches: Batches) -> Batches:
        for batch, block in row_blocks(batches):
            sets = [hashes.view(np.int64) for hashes in minhash.hashed_sets(block)]
            yield append_columns(batch, shingles=sets)

    nodes = members.select("node", "root").distinct()
    nodes = nodes.join(disable_broadcast(texts.select("node", "text")), "node")
    sets = stored(
        nodes.mapInArrow(hash_shingles, "node long, root long, shingles array<long>")
    )
    postings = sets.selectExpr(
        "node", "root", "bigint(size(shingles)) n", "explode(shingles) bucket"
    )
    spans_components = (F.min("root") < F.max("root")).alias("spans")
    frequencies = aggregate_by_key(
        postings, "bucket", F.count("*").alias("holders"), spans_components
    ).where("spans")
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "bucket")
    ranked = postings.join(frequencies, "bucket").withColumn(
        "rest", row_number().over(frequency_window)
    )

    n = col("n")
    remaining = col("rest").cast("bigint")
    prefixes = stored(
        ranked.where(minhash.suffices(remaining, n, remaining)).select(
            "bucket", "node", n, remaining
        )
    )
    with_min_size = prefixes.join(
        aggregate_by_key(prefixes, "bucket", F.min(n).alias("smallest")), "bucket"
    )
    eligible = with_min_size.where(
        minhash.suffices(remaining, n, greatest("smallest", remaining))
    )
    eligible = stored(
        eligible.select(
            "bucket", "node", minhash.suffices(remaining, n, n).alias("leads")
        )
    )
    return stored(_filter_candidate_buckets(eligible).drop("size"))


def _count_blocks(count: Column) -> Column:
    return ceil(count / BLOCK_NODES)


def _block(count: Column) -> Column:
    return pmod(xxhash64("bucket", "node"), _count_blocks(count))


def _assign_tiles(
    df: DataFrame, *blocks: Column | str, asks: bool, answers: bool
) -> DataFrame:
    tile = {
        "tile": xxhash64("bucket", *blocks),
        "asks": lit(asks),
        "answers": lit(answers),
    }
    return df.withColumns(tile).drop("bucket", "size", "askers", "leads", "block")


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each quarter-size block of a bucket with itself."""
    return _assign_tiles(members, _block(4 * col("size")), asks=True, answers=True)


def _build_probe_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each block of probe nodes with every block of their bucket."""

    def replicate_per_block(df: DataFrame, count: Column) -> DataFrame:
        return df.withColumn(
            "block", explode(sequence(lit(0), _count_blocks(count) - 1))
        )

    size, n_probes = col("size"), col("askers")
    probes = replicate_per_block(members.where("asks"), size)
    probes = _assign_tiles(probes, _block(n_probes), "block", asks=True, answers=False)
    targets = replicate_per_block(members, n_probes)
    return probes.union(
        _assign_tiles(targets, "block", _block(size), asks=False, answers=True)
    )


def _compare_tiles(minhash: MinHash, last: bool, batches: Batches) -> Batches:
    """Pair each probe node with its best candidate in another component, or all if ``last``."""
    for batch in rebatch_by_key(batches, "tile"):
        names = ("tile", "node", "root", "asks", "answers", "n_shingles")
        tile, node, root, is_probe, is_target, size = (
            np.asarray(batch[name]) for name in names
        )
        signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint64)
        signatures = signatures.reshape(len(tile), -1)
        for left, right in _iter_tile_pairs(tile, np.flatnonzero(is_probe)):
            max_overlap = np.minimum(size[left], size[right])
            eligible = minhash.suffices(max_overlap, size[left], size[right])
            eligible &= is_target[right] & (root[left] != root[right])
            left, right = left[eligible], right[eligible]
            estimates = minhash.estimate(signatures[left], signatures[right])
            is_candidate = estimates >= minhash.min_estimate
            left = left[is_candidate]
            right = right[is_candidate]
            estimates = estimates[is_candidate]
            if last:
                selected = _passes_parity_filter(minhash, batch, left, right)
            else:
                order = np.lexsort((node[right], -estimates, left))
                selected = order[np.diff(left[order], prepend=-1) > 0]
            low, high = np.sort([node[left[selected]], node[right[selected]]], axis=0)
            yield pa.record_batch({"a": low, "b": high})


def _iter_tile_pairs(
    tile: np.ndarray, probes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each probe row with every row in its tile, in batches of about ``_PAIR_BATCH_SIZE``."""
    starts, ends = (
        np.searchsorted(tile, tile[probes], side) for side in ("left", "right")
    )
    batch_ids = np.cumsum(ends - starts) // _PAIR_BATCH_SIZE
    for batch in np.split(
        np.arange(len(probes)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        probe_idx, targets = expand_ranges(starts[batch], ends[batch] - starts[batch])
        yield probes[batch[probe_idx]], targets


def _passes_parity_filter(
    minhash: MinHash, batch: pa.RecordBatch, left, right
) -> np.ndarray:
    """Return False for row pairs whose parity bitmaps prove they cannot meet the threshold."""
    size = np.asarray(batch["n_shingles"])
    min_diff = symmetric_difference_lower_bound(batch["parities"], left, right)
    return minhash.suffices(
        (size[left] + size[right] - min_diff) // 2, size[left], size[right]
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Batches) -> Batches:
        get_shingles = lru_cache(maxsize=2)(minhash.shingles)
        for batch in batches:
            sides = pa.RecordBatch.from_struct_array(
                pa.concat_arrays(batch.columns[-2:])
            )
            filtered = batch.filter(
                _passes_parity_filter(
                    minhash, sides, *np.split(np.arange(len(sides)), 2)
                )
            )
            text_pairs = zip(
                filtered["of_a"].field("text"),
                filtered["of_b"].field("text"),
                strict=True,
            )
            is_match = [
                minhash.are_linked(get_shingles(a.as_py()), get_shingles(b.as_py()))
                for a, b in text_pairs
            ]
            yield filtered.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    details = candidates.select("node", struct("n_shingles", "parities", "text"))
    for side in ("a", "b"):
        pairs = pairs.join(disable_broadcast(details.toDF(side, f"of_{side}")), side)
    return pairs.select("a", "b", "of_a", "of_b").mapInArrow(
        verify_batches, _PAIR_SCHEMA
    )
