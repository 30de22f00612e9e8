"""Suffix-array deduplication: remove long substrings that occur more than once in the corpus.

A global suffix sort shuffles hundreds of times the corpus size, and only suffixes with a common
prefix need to be sorted together. Spark therefore buckets suffixes by an anchor within their first
``width`` bytes, and shuffles each run of consecutive suffixes as one substring. Identical
substrings are full duplicates. Each task sorts the suffixes of its distinct substrings with the
difference-cover algorithm and compares the prefixes of adjacent suffixes. Hashes are used only for
partitioning; removal is based on exact byte comparison.

A substring alone in its bucket has nothing to match, so its text is never shuffled. A bucket too
large for one task is deduplicated, and its distinct substrings are rebucketed by longer anchors.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, count, struct

from areacast.llm.anchors import MAX_WIDTH, RUN_SCHEMA, compute_anchor_runs
from areacast.llm.blocks import (
    expand_ranges,
    row_blocks,
    rebatch_by_key,
    append_columns,
)
from areacast.llm.difference_cover import flag_repeated_prefixes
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

# Maximum bytes of text that a single bucket may send to a task.
BUCKET_BYTES = 1 << 17

_SORT_BATCH_BYTES = 1 << 16
_KEY_SCHEMA = "row_id bigint, row_hash bigint"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_REMOVAL_RESULT_TYPE = (
    "struct<spans array<struct<start bigint, end bigint>>, kept binary>"
)


def remove_repeated_spans(docs: DataFrame, width: int = 200) -> DataFrame:
    """Remove every byte covered by a ``width``-byte window that also occurs at another position.

    Adds or replaces ``removed_spans``, the merged spans as ``start`` and ``end`` byte offsets, and
    ``kept_bytes``, the remaining UTF-8 text; a span boundary may split a character. All occurrences
    are removed, including overlapping ones and those within one text. Matches never cross texts.

    Null text is treated as empty, and texts shorter than ``width`` are unchanged. A very long text
    is read in full, and its suffixes are distributed across tasks. Each row counts as a separate
    occurrence regardless of ``doc_id``, so duplicate rows match each other. Other columns are
    preserved. Empty input returns an empty DataFrame.
    """
    if not 1 <= width <= MAX_WIDTH:
        raise ValueError(f"width must lie between 1 and {MAX_WIDTH}.")
    ship_package(docs.sparkSession)
    spans = _find_repeated_spans(docs.select(*row_key(), text_bytes()), width)
    row_spans = spans.groupBy(ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    keyed_docs = docs.drop("removed_spans", "kept_bytes").select(
        *row_key(), row_struct()
    )
    result = arrow_udf(_remove_spans, _REMOVAL_RESULT_TYPE)(
        col("row.text").cast("binary"), "spans"
    )
    return keyed_docs.join(
        disable_broadcast(stored(row_spans)), ROW_KEY, "left"
    ).select(
        "row.*", result.spans.alias("removed_spans"), result.kept.alias("kept_bytes")
    )


def _find_repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows."""
    choices, span_dfs = max(2 * width // 3, 1), []
    substrings = stored(_fetch_candidate_substrings(texts, width, choices))
    while True:
        span_dfs.append(_find_spans_by_bucket(substrings.where("NOT crowded"), width))
        oversized = substrings.where("crowded")
        if oversized.isEmpty():
            return union_all(span_dfs)
        first_location = F.min(struct(*ROW_KEY, "start")).alias("place")
        distinct = stored(
            oversized.groupBy("text").agg(first_location, count("*").alias("copies"))
        )
        duplicates = oversized.join(distinct.where("copies > 1"), "text", "left_semi")
        span_dfs.append(
            stored(
                duplicates.selectExpr(*ROW_KEY, "start", "start + length(text) AS end")
            )
        )
        if choices == 1:
            return union_all(span_dfs)
        choices = max(choices // 6, 1)
        substrings = stored(
            _rebucket_substrings(distinct.select("place.*", "text"), width, choices)
        )


def _filter_candidate_runs(runs: DataFrame) -> DataFrame:
    """Keep runs that may contain a repeated window, and flag oversized buckets as ``crowded``."""
    buckets = runs.groupBy("anchor").agg(
        ((count("*") > 1) | F.max("recurs")).alias("shared"),
        (F.sum("size") > BUCKET_BYTES).alias("crowded"),
    )
    return runs.join(stored(buckets.where("shared").drop("shared")), "anchor").drop(
        "recurs"
    )


def _fetch_candidate_substrings(
    texts: DataFrame, width: int, choices: int
) -> DataFrame:
    """Identify shared buckets using only offsets, then fetch the substrings for those buckets."""

    def locate_runs(batches: Batches) -> Batches:
        for batch, block in row_blocks(batches):
            row_indices, runs = compute_anchor_runs(block, width, choices)
            yield append_columns(batch.take(row_indices), **runs)

    def fetch_text(batches: Batches) -> Batches:
        for batch, block in row_blocks(batches):
            runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
            row_indices = np.repeat(
                np.arange(len(block)), batch["runs"].value_lengths()
            )
            keys = {name: batch[name].take(row_indices) for name in ROW_KEY}
            yield append_columns(
                runs, **keys, text=_slice_runs(block, row_indices, runs)
            )

    runs = stored(texts.mapInArrow(locate_runs, f"{_KEY_SCHEMA}, {RUN_SCHEMA}"))
    run = struct("anchor", "start", "size", "crowded")
    candidates = stored(
        _filter_candidate_runs(runs)
        .groupBy(ROW_KEY)
        .agg(collect_set(run).alias("runs"))
    )
    schema = f"anchor bigint, start bigint, size int, crowded boolean, {_KEY_SCHEMA}, text binary"
    return texts.join(disable_broadcast(candidates), ROW_KEY).mapInArrow(
        fetch_text, schema
    )


def _rebucket_substrings(substrings: DataFrame, width: int, choices: int) -> DataFrame:
    def split_into_runs(batches: Batches) -> Batches:
        for batch, block in row_blocks(batches):
            row_indices, runs = compute_anchor_runs(block, width, choices)
            text = _slice_runs(block, row_indices, runs)
            runs["start"] += np.asarray(batch["start"])[row_indices]
            yield append_columns(
                batch.select(ROW_KEY).take(row_indices), **runs, text=text
            )

    schema = f"{_KEY_SCHEMA}, {RUN_SCHEMA}, text binary"
    return _filter_candidate_runs(
        stored(substrings.mapInArrow(split_into_runs, schema))
    )


def _slice_runs(
    texts: list[bytes], row_indices: np.ndarray, runs: dict | pa.RecordBatch
) -> pa.Array:
    slices = np.column_stack([row_indices, runs["start"], runs["size"]]).tolist()
    return pa.array(
        [texts[row][start : start + size] for row, start, size in slices], pa.binary()
    )


def _find_spans_by_bucket(substrings: DataFrame, width: int) -> DataFrame:
    partitioned = substrings.select("anchor", *ROW_KEY, "start", "text").repartition(
        "anchor"
    )
    schema = f"{_KEY_SCHEMA}, start bigint, end bigint"
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        partial(_sort_buckets, width), schema
    )


def _sort_buckets(width: int, batches: Batches) -> Batches:
    """Suffix-sort whole buckets, about ``_SORT_BATCH_BYTES`` at a time, yielding repeated spans."""
    for batch in rebatch_by_key(batches, "anchor"):
        anchors = np.asarray(batch["anchor"])
        sizes = np.asarray(pc.binary_length(batch["text"]))
        chunk_ids = (np.cumsum(sizes) - sizes)[
            np.searchsorted(anchors, anchors)
        ] // _SORT_BATCH_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield _find_spans_in_substrings(batch.slice(start, end - start), width)


def _find_spans_in_substrings(substrings: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return spans of the windows repeated in this batch. Identical substrings are sorted once."""
    encoded = substrings["text"].dictionary_encode()
    distinct = encoded.dictionary.to_pylist()
    row_codes = np.asarray(encoded.indices)
    sizes = np.array([len(text) for text in distinct])
    offsets = np.cumsum(sizes) - sizes
    codes, starts = expand_ranges(offsets, sizes - width + 1)
    is_repeated = flag_repeated_prefixes(
        np.frombuffer(b"".join(distinct), np.uint8), starts, width
    )
    is_repeated |= (np.bincount(row_codes) > 1)[codes]

    codes, starts = codes[is_repeated], starts[is_repeated]
    first_windows = np.flatnonzero(
        (np.diff(codes, prepend=-1) > 0) | (np.diff(starts, prepend=0) > width)
    )
    last_windows = np.append(first_windows, len(starts))[1:] - 1
    lo, hi = (
        np.searchsorted(codes[first_windows], row_codes, side)
        for side in ("left", "right")
    )
    row_indices, span_indices = expand_ranges(lo, hi - lo)
    shift = (
        np.asarray(substrings["start"])[row_indices] - offsets[row_codes[row_indices]]
    )
    return append_columns(
        substrings.select(ROW_KEY).take(row_indices),
        start=starts[first_windows[span_indices]] + shift,
        end=starts[last_windows[span_indices]] + shift + width,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed_spans, kept_bytes = [], []
    for text, row_spans in zip(texts, spans, strict=True):
        text, merged = text.as_py() or b"", (
            _merge_spans(row_spans.values) if row_spans.is_valid else []
        )
        bounds = [0, *(offset for span in merged for offset in span), len(text)]
        removed_spans.append(merged)
        kept_bytes.append(
            b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
        )
    columns = [
        pa.array(removed_spans, pa.list_(_SPAN)),
        pa.array(kept_bytes, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    starts = np.sort(spans.field("start"))
    ends = np.sort(spans.field("end"))
    is_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, is_gap)]
    ends = ends[np.append(is_gap, True)]
    return list(zip(starts.tolist(), ends.tolist(), strict=True))
