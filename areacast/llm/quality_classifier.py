"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over transformed text statistics. Good prose clusters tightly while
low-quality text is spread around it, so per-class covariances outperform a linear boundary. The
covariances are shrunk as in Friedman, "Regularized Discriminant Analysis" (1989).
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, covar_pop

from areacast.llm.blocks import map_text_blocks
from areacast.llm.text_counts import compute_text_counts
from areacast.operators.summaries import ship_package

# (numerator, denominator) pairs. Each ratio is logit-transformed to make it roughly Gaussian.
RATIO_FEATURES = (
    ("n_words", "n_bytes"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)
FEATURES = (
    "log_words",
    "log_compression_ratio",
    *(f"{numerator}_in_{denominator}" for numerator, denominator in RATIO_FEATURES),
)

# Smooths ratios within this margin of 0 or 1, so a single digit doesn't make a text an outlier.
_RATIO_MARGIN = 0.02
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """The multivariate normal distribution of one class."""

    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def whitening(self) -> np.ndarray:
        """The cached inverse of the covariance's Cholesky factor."""
        return np.linalg.inv(np.linalg.cholesky(self.covariance))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density of each point, up to a constant shared by all classes."""
        mahalanobis = np.square((points - self.mean) @ self.whitening.T).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """A fitted model. If either label was unseen, ``classes`` is empty and the prior is used."""

    prior_log_odds: float
    classes: tuple[Gaussian, ...] = ()

    def probability(self, points: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature vector."""
        log_odds = np.full(len(points), self.prior_log_odds)
        if self.classes:
            log_odds += self.classes[1].log_density(points) - self.classes[
                0
            ].log_density(points)
        return np.exp(-np.logaddexp(0, -log_odds))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace ``statistics``, the ``FEATURES`` vector computed solely from the full text.

    Feature values are always finite. Null text is treated as empty.
    """
    return docs.withColumn(
        "statistics",
        map_text_blocks(docs.sparkSession, _compute_statistics, "array<double>"),
    )


def fit_discriminant(
    df: DataFrame, label_col: str, pooling: float = 0.05, shrinkage: float = 0.05
) -> QuadraticDiscriminant:
    """Fit the model on the ``statistics`` of all rows labelled 0 or 1, in a single aggregation.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the
    pooled diagonal by ``shrinkage``. This keeps it invertible even for a single row or identical
    rows. Rows with a null or any other label are ignored. Rows are not deduplicated.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1].")
    counts, means, covariances = _compute_class_moments(df, label_col)
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QuadraticDiscriminant(prior_log_odds)
    pooled = np.average(covariances, axis=0, weights=counts)
    target = np.diag(np.maximum(np.diag(pooled), _MIN_VARIANCE))
    shrunk = (1 - shrinkage) * (
        (1 - pooling) * covariances + pooling * pooled
    ) + shrinkage * target
    return QuadraticDiscriminant(prior_log_odds, tuple(map(Gaussian, means, shrunk)))


def with_quality_score(df: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Add or replace ``score``, the probability of label 1 given the row's ``statistics``.

    Every row gets a score in [0, 1] regardless of its other columns, and identical texts get equal
    scores. A model fitted without labelled rows returns 0.5. Empty input yields empty output.
    """
    ship_package(df.sparkSession)

    def score(statistics: pa.Array) -> pa.Array:
        points = statistics.flatten().to_numpy().reshape(-1, len(FEATURES))
        return pa.array(model.probability(points))

    return df.withColumn("score", arrow_udf(score, "double")("statistics"))


def _compute_statistics(texts: list[bytes]) -> pa.Array:
    counts = compute_text_counts(texts)
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = np.array([len(compress(text)) for text in texts])
    columns = [
        np.log1p(counts["n_words"]),
        np.log(compressed_sizes / (counts["n_bytes"] + 9)),
    ]
    for numerator, denominator in RATIO_FEATURES:
        ratio = np.minimum(counts[numerator] / np.maximum(counts[denominator], 1), 1)
        columns.append(np.log((ratio + _RATIO_MARGIN) / (1 - ratio + _RATIO_MARGIN)))
    return pa.array(list(np.column_stack(columns)), pa.list_(pa.float64()))


def _compute_class_moments(
    df: DataFrame, label_col: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_features = len(FEATURES)
    features = [col("statistics")[index] for index in range(n_features)]
    pairs = combinations_with_replacement(features, 2)
    labelled = df.select(col(label_col).alias("label"), "statistics").where(
        "label IN (0, 1)"
    )
    moments = labelled.groupBy(col("label").cast("int")).agg(
        F.count("*"),
        array(*map(avg, features)),
        array(*(covar_pop(*pair) for pair in pairs)),
    )
    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    upper_idx = np.triu_indices(n_features)
    for label, count, mean, upper_triangle in moments.collect():
        counts[label], means[label] = count, mean
        covariances[label][upper_idx] = covariances[label].T[upper_idx] = upper_triangle
    return counts, means, covariances
