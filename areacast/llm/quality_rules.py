"""Rule-based quality filtering using compression ratio bands.

Prose of a given length has a predictable compression ratio. Text that compresses far better is
repetitive, and text that compresses far worse is encoded or random data. Fixed-size chunks are
checked too, because a mix of the two would average out over the whole document.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from areacast.llm.blocks import map_text_blocks
from areacast.llm.text_counts import compute_text_counts

# (length in bytes, min ratio, max ratio) for prose, where ratio = compressed size / length.
PROSE_COMPRESSION_BANDS = (
    (32, 0.50, 1.50),
    (128, 0.40, 1.15),
    (256, 0.35, 1.02),
    (512, 0.30, 0.92),
    (1024, 0.25, 0.84),
    (2048, 0.20, 0.74),
    (4096, 0.17, 0.70),
    (16384, 0.13, 0.66),
    (65536, 0.10, 0.64),
)

_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_TYPE = (
    f"struct<{', '.join(f'{name} bigint' for name in _BASE_COUNTS)}, "
    "ratio double, side bigint, n_chunks bigint, n_low_chunks bigint, n_high_chunks bigint>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Limits between the lengths in ``bands`` are interpolated by log length."""

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_percent: int = 30
    zstd_level: int = 3

    def side_of_band(self, sizes: np.ndarray | int, ratios: np.ndarray) -> np.ndarray:
        """Return -1 for a ratio below the band for its size, 1 for above, and 0 for within."""
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        low, high = (
            np.interp(np.log(sizes), np.log(lengths), bounds)
            for bounds in (min_ratios, max_ratios)
        )
        return (ratios > high).astype(np.int64) - (ratios < low)


def with_quality_verdict(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the base counts, the compression metrics, ``base_failed``, ``reason`` and ``kept``.

    ``reason`` is the first failed rule, or null if the text passes. Each row is evaluated
    independently on its full text, without a shuffle, so duplicate rows get the same verdict and
    other columns have no effect. Null text is treated as empty: all its counts are 0 and it is too
    short. Existing columns with the same names are replaced. Empty input yields empty output.
    """
    return docs.withColumns(_build_verdict_columns(docs, rules))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``with_quality_verdict`` marks as kept, with their columns unchanged."""
    return docs.where(_build_verdict_columns(docs, rules)["kept"])


def _build_verdict_columns(docs: DataFrame, rules: QualityRules) -> dict[str, Column]:
    metrics = map_text_blocks(
        docs.sparkSession, partial(_compute_metrics, rules), _METRICS_TYPE
    )
    too_short = metrics.n_words < rules.min_words
    too_many_repeats = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    n_outlier_chunks = metrics.n_low_chunks + metrics.n_high_chunks
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(metrics.side < 0, "repetitive")
        .when(metrics.side > 0, "incompressible")
        .when(
            100 * n_outlier_chunks > rules.max_odd_chunk_percent * metrics.n_chunks,
            "odd_chunks",
        )
    )
    return {
        **{name: metrics[name] for name in _BASE_COUNTS},
        "base_failed": too_short | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
        "compression_ratio": metrics.ratio,
        "n_chunks": metrics.n_chunks,
        "n_repetitive_chunks": metrics.n_low_chunks,
        "n_incompressible_chunks": metrics.n_high_chunks,
    }


def _compute_metrics(rules: QualityRules, texts: list[bytes]) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=rules.zstd_level).compress
    sizes = np.array([max(len(text), 1) for text in texts])
    ratios = np.array([len(compress(text)) for text in texts]) / sizes

    compressed_chunk_sizes = [
        [len(compress(chunk)) for chunk in _split_into_chunks(t, rules.chunk_bytes)]
        for t in texts
    ]
    chunk_counts = np.array(
        [len(chunk_sizes) for chunk_sizes in compressed_chunk_sizes]
    )
    text_idx = np.repeat(np.arange(len(texts)), chunk_counts)
    chunk_sides = rules.side_of_band(
        rules.chunk_bytes, np.concatenate(compressed_chunk_sizes) / rules.chunk_bytes
    )

    counts = compute_text_counts(texts)
    metrics = {name: counts[name] for name in _BASE_COUNTS} | {
        "ratio": ratios,
        "side": rules.side_of_band(sizes, ratios),
        "n_chunks": chunk_counts,
        "n_low_chunks": np.bincount(text_idx[chunk_sides < 0], minlength=len(texts)),
        "n_high_chunks": np.bincount(text_idx[chunk_sides > 0], minlength=len(texts)),
    }
    return pa.record_batch(metrics).to_struct_array()


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split text longer than ``size`` into chunks of exactly that size; the last may overlap."""
    if len(text) <= size:
        return []
    starts = [*range(0, len(text) - size, size), len(text) - size]
    return [text[start : start + size] for start in starts]
