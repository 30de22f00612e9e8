"""Executor-side helpers for batching texts into size-bounded blocks and hashing their words."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from areacast.llm.tables import text_bytes
from areacast.operators.summaries import Batches, ship_package

# Intermediate arrays are many times larger than the text; this size keeps them in the CPU cache.
BLOCK_BYTES = 1 << 19

# Word delimiters, matching ``bytes.split``: space, and tab through carriage return.
WHITESPACE = b" \t\n\x0b\x0c\r"

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Masks for the first 0 to 8 bytes of a little-endian 64-bit integer.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_LONG_WORD_BYTES = 32
_WHITESPACE_PATTERN = re.compile(rb"\s")


class Words(NamedTuple):
    """Word hashes for a block of texts. Text ``i`` maps to ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def iter_text_blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield blocks of whole texts in order, flushing each block once it reaches ``BLOCK_BYTES``."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1]) + 1
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def iter_text_slices(text: bytes) -> Iterator[bytes]:
    """Yield one or more slices of about ``BLOCK_BYTES``, splitting only at whitespace."""
    start = 0
    while separator := _WHITESPACE_PATTERN.search(text, start + BLOCK_BYTES):
        yield text[start : separator.start()]
        start = separator.start()
    yield text[start:]


def row_blocks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield blocks of the binary ``text`` column, each paired with its rows' other columns."""
    for batch in batches:
        other_cols, offset = batch.drop_columns("text"), 0
        for texts in iter_text_blocks(batch["text"]):
            yield other_cols.slice(offset, len(texts)), texts
            offset += len(texts)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch rows sorted by ``key`` so no group spans batches. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        keys = np.asarray(rows[key])
        last_group_start = np.searchsorted(keys, keys[-1])
        pending = [rows.slice(last_group_start)]
        if last_group_start:
            yield rows.slice(0, last_group_start)
    yield from pending


def append_columns(rows: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """Return the record batch with ``columns`` appended."""
    return pa.record_batch(
        dict(zip(rows.schema.names, rows.columns, strict=True)) | columns
    )


def map_text_blocks(
    spark: SparkSession, measure: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``measure`` to each block of the ``text`` column in an Arrow UDF, without a shuffle."""
    ship_package(spark)

    def measure_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([measure(block) for block in iter_text_blocks(texts)])

    return arrow_udf(measure_batch, result_type)(text_bytes())


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively so that every output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * ODD_MULTIPLIER
    values = (values ^ (values >> 29)) * ODD_MULTIPLIER
    return values ^ (values >> 32)


def hash_words(texts: list[bytes]) -> Words:
    """Split texts on ``WHITESPACE`` and compute a 64-bit hash of each word."""
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 32) | (data - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)

    def read_chunk(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
        mask = PREFIX_BYTE_MASKS[np.minimum(lengths[word_indices] - offset, 8)]
        return uint64_view[starts[word_indices] + offset] & mask

    hashes = mix64(
        read_chunk(slice(None), 0) + lengths.astype(np.uint64) * ODD_MULTIPLIER
    )
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[remaining] = mix64(hashes[remaining] ^ read_chunk(remaining, offset))
        remaining = remaining[lengths[remaining] > offset + 8]
    for i in remaining:
        hashes[i] = xxhash.xxh3_64_intdigest(joined[starts[i] : starts[i] + lengths[i]])
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Words(hashes, np.searchsorted(starts, text_starts))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes, indexed by its first word."""
    num_windows = max(len(words) - width + 1, 0)
    hashes = words[:num_windows].copy()
    for offset in range(1, width):
        hashes *= ODD_MULTIPLIER
        hashes += words[offset : offset + num_windows]
    return hashes


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``start:start + count`` into parallel arrays of range index and value."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(counts) + counts)[range_idx],
    )
