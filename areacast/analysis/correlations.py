"""Pearson correlations computed over pairwise-complete observations."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from areacast.functions.statistics import correlation, descending_sort_keys
from areacast.operators.rows import melt, create_small_df, append_null_row
from areacast.operators.summaries import Batches, as_matrix, summarize


def rank_by_correlation(
    panel: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute each feature's correlation with ``label`` and rank by absolute value."""
    is_complete = col("value").isNotNull() & col(label).isNotNull()
    pairs = melt(append_null_row(panel), [label], features).select(
        "feature",
        when(is_complete, col("value")).alias("x"),
        when(is_complete, col(label).cast("double")).alias("y"),
    )
    correlations = pairs.groupBy("feature").agg(
        F.count("x").alias("pairs"), correlation("x", "y").alias("correlation")
    )
    is_defined = col("correlation").isNotNull()
    rank_window = Window.partitionBy(is_defined).orderBy(
        descending_sort_keys(F.abs("correlation"))
    )
    return correlations.withColumn(
        "strength_rank", when(is_defined, row_number().over(rank_window))
    )


def compute_correlation_matrix(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the correlation matrix in a single pass, with one row per ordered feature pair."""

    def compute_batch_moments(batches: Batches) -> Iterator[tuple[str, _PairMoments]]:
        for batch in batches:
            yield "panel", _PairMoments.of(as_matrix(batch, features))

    summaries = summarize(
        panel.select(*features), compute_batch_moments, _PairMoments.merge
    )
    moments = summaries.get("panel", _PairMoments.of(np.empty((0, len(features)))))
    records = (
        (
            features[a],
            features[b],
            int(moments.count[a, b]),
            None if np.isnan(value) else value,
        )
        for (a, b), value in np.ndenumerate(moments.correlations())
    )
    schema = "feature_a string, feature_b string, pairs bigint, correlation double"
    return create_small_df(panel.sparkSession, records, schema)


@dataclass(frozen=True)
class _PairMoments:
    """Pairwise statistics: entry ``[a, b]`` summarizes column a where both a and b are non-null."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "_PairMoments":
        is_present = ~np.isnan(values)
        weight = is_present.astype(float)
        # Centre the values first to avoid catastrophic cancellation in the sums of squares.
        column_means = np.nansum(values, axis=0) / np.maximum(weight.sum(axis=0), 1)
        centred = np.where(is_present, values - column_means, 0.0)
        count = weight.T @ weight
        sums = centred.T @ weight
        mean_offset = sums / np.maximum(count, 1)

        def compute_pairwise_extrema(reducer: np.ufunc, initial: float) -> np.ndarray:
            column_extrema = reducer.reduce(values, initial=initial)
            extrema = np.repeat(column_extrema[:, None], len(column_extrema), axis=1)
            for col_index in np.flatnonzero(~is_present.all(axis=0)):
                extrema[:, col_index] = reducer.reduce(
                    values[is_present[:, col_index]], initial=initial
                )
            return extrema

        return cls(
            count=count,
            mean=column_means[:, None] + mean_offset,
            squares=np.square(centred).T @ weight - sums * mean_offset,
            products=centred.T @ centred - sums * mean_offset.T,
            low=compute_pairwise_extrema(np.fmin, np.inf),
            high=compute_pairwise_extrema(np.fmax, -np.inf),
        )

    def merge(self, other: "_PairMoments") -> "_PairMoments":
        count = self.count + other.count
        delta = other.mean - self.mean
        other_weight = other.count / np.maximum(count, 1)
        return _PairMoments(
            count=count,
            mean=self.mean + delta * other_weight,
            squares=self.squares
            + other.squares
            + delta * delta * self.count * other_weight,
            products=self.products
            + other.products
            + delta * delta.T * self.count * other_weight,
            low=np.minimum(self.low, other.low),
            high=np.maximum(self.high, other.high),
        )

    def correlations(self) -> np.ndarray:
        """Return the correlations, with NaN where either column is constant on the pair's rows."""
        squares = np.where(self.high > self.low, self.squares, np.nan)
        symmetric_products = (self.products + self.products.T) / 2
        return np.clip(symmetric_products / np.sqrt(squares * squares.T), -1.0, 1.0)
