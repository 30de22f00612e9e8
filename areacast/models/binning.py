"""Feature binning, which defines the candidate split thresholds for a random forest."""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit

from areacast.columns import PREDICTORS, TARGET
from areacast.functions.statistics import correlation
from areacast.operators.rows import melt

# A bin index fits in one byte.
BINS = 256


class BinScale(NamedTuple):
    """A feature's bins: bin 0 for values up to ``floor``, then log-spaced in ``value - floor``.

    Quantile bins would merge the few largest areas, which account for most of the error.
    """

    feature: str
    floor: float
    log_least: float
    log_step: float


def fit_scales(df: DataFrame) -> list[BinScale]:
    """Fit one scale per predictor from its exact range. Empty input gives an empty list.

    Predictors most correlated with the target come first, so they win ties between splits. Many
    features separate the few largest areas equally well, but few generalize to later years.
    """
    abs_correlation = coalesce(
        F.round(F.abs(correlation("value", TARGET)), 6), lit(0.0)
    )
    stats_df = (
        melt(df, [TARGET], PREDICTORS)
        .groupBy("feature")
        .agg(
            expr("least(min(value), 0D) AS floor"),
            expr("nvl(min(nullif(abs(value), 0D)), 1D) AS least"),
            F.max("value").alias("most"),
            abs_correlation.alias("strength"),
        )
    )
    return _build_scales(stats_df.collect())


def fit_local_scales(target: np.ndarray, values: np.ndarray) -> list[BinScale]:
    """Fit scales as ``fit_scales`` does, for an in-memory matrix of the ``PREDICTORS``."""
    is_nonconstant = (np.ptp(values, axis=0) > 0) & (np.ptp(target) > 0)
    std_product = np.where(is_nonconstant, values.std(axis=0) * target.std(), np.inf)
    covariance = (target - target.mean()) @ (values - values.mean(axis=0)) / len(target)
    min_abs = np.abs(values).min(axis=0, where=values != 0, initial=np.inf)
    bounds = (
        values.min(axis=0, initial=0),
        np.where(min_abs < np.inf, min_abs, 1),
        values.max(axis=0),
    )
    columns = (
        column.tolist()
        for column in (*bounds, np.abs(covariance / std_product).round(6))
    )
    return _build_scales(zip(PREDICTORS, *columns, strict=True))


def _build_scales(
    stats: Iterable[tuple[str, float, float, float, float]],
) -> list[BinScale]:
    scales = []
    for feature, floor, min_abs, max_value, _ in sorted(
        stats, key=lambda row: (-row[-1], row[0])
    ):
        log_range = math.log(max((max_value - floor) / min_abs, 1))
        scales.append(
            BinScale(feature, floor, math.log(min_abs), log_range / (BINS - 2) or 1.0)
        )
    return scales


def bin_features(scales: list[BinScale]) -> Column:
    """Build the ``bins`` column, one byte per scale, clipping out-of-range values to the outer bins.

    As in Spark's sort order, null is lowest and NaN is highest. This uses a UDF because a SQL
    expression over all features would be too large for the JVM to compile, making it much slower.
    """

    def encode_bins(*columns: pa.Array) -> pa.Array:
        doubles = [
            column.cast(pa.float64(), safe=False).fill_null(-np.inf)
            for column in columns
        ]
        values = np.fmin([column.to_numpy() for column in doubles], np.inf).T
        packed = pa.py_buffer(bin_local_features(scales, values).tobytes())
        row_bins = pa.Array.from_buffers(
            pa.binary(len(scales)), len(values), [None, packed]
        )
        return row_bins.cast(pa.binary())

    return arrow_udf(encode_bins, "binary")(*PREDICTORS).alias("bins")


def bin_local_features(scales: list[BinScale], values: np.ndarray) -> np.ndarray:
    """Bin an in-memory matrix of the ``PREDICTORS``, as ``bin_features`` does for columns."""
    features, floor, log_min_abs, log_step = zip(*scales, strict=True)
    shifted = values[:, list(map(PREDICTORS.index, features))] - floor
    bins = 1.5 + (np.log(np.where(shifted > 0, shifted, 1)) - log_min_abs) / log_step
    return (np.clip(bins, 1, BINS - 1) * (shifted > 0)).astype(np.uint8)


def bin_matrix(bins: pa.Array) -> np.ndarray:
    """Decode a binary ``bins`` column into a matrix with one column per scale."""
    return np.frombuffer(b"".join(bins.to_numpy(False)), np.uint8).reshape(
        len(bins), -1
    )
