"""Least squares using a distributed QR decomposition.

Any number of rows reduces to one small triangular matrix with the same sums of squares and
cross-products. Fitting any subset of columns and computing its errors then needs no further pass
over the data. Unlike the normal equations, the R factor retains enough precision to distinguish
shares that sum to exactly 1 from shares that nearly do.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np

# A linear combination of standardized columns is treated as constant if its std is below this.
RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Factor:
    """Sufficient statistics for least squares: the R factor of ``[1, values] = QR``."""

    rows: int
    triangle: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Factor":
        r_factor = np.linalg.qr(
            np.column_stack([np.ones(len(values)), values]), mode="r"
        )
        return cls(len(values), r_factor, values.min(axis=0), values.max(axis=0))

    def merge(self, other: "Factor") -> "Factor":
        """Return the factor for the combined rows of both factors."""
        return Factor(
            self.rows + other.rows,
            np.linalg.qr(np.vstack([self.triangle, other.triangle]), mode="r"),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def mean(self) -> np.ndarray:
        return self.triangle[0, 1:] / self.triangle[0, 0]

    @property
    def centered(self) -> np.ndarray:
        """The R factor of the mean-centered data, with constant columns set to zero."""
        return self.triangle[1:, 1:] * (self.high > self.low)

    @property
    def std(self) -> np.ndarray:
        return np.linalg.norm(self.centered, axis=0) / np.sqrt(max(self.rows - 1, 1))

    @property
    def scale(self) -> np.ndarray:
        """The standardization multiplier for each centered column: 1 / std, or 0 if constant."""
        std = self.std
        return np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)

    def around(self, origin: np.ndarray | float) -> np.ndarray:
        """Return a compact matrix with the same Gram matrix as the data minus ``origin``.

        For example, ``origin`` can be the mean of another dataset.
        """
        return np.vstack([self.centered, np.sqrt(self.rows) * (self.mean - origin)])


def merge_factors(factors: Iterable[Factor]) -> Factor:
    """Merge factors into one that covers all their rows. Requires at least one factor."""
    return reduce(Factor.merge, factors)


def least_norm(design: np.ndarray, target: np.ndarray, rows: int) -> np.ndarray:
    """Return the minimum-norm least-squares slopes for standardized columns.

    ``target`` has one column per fit. A batch of design matrices returns a batch of solutions.
    """
    u, singular_values, vt = np.linalg.svd(design, full_matrices=False)
    above_cutoff = singular_values > RANK_TOLERANCE * np.sqrt(rows)
    s_inv = np.divide(
        1.0, singular_values, out=np.zeros_like(singular_values), where=above_cutoff
    )
    return vt.mT @ (s_inv[..., None] * (u.mT @ target))


def least_norm_by_last_column(
    designs: np.ndarray, target: np.ndarray, rows: int
) -> np.ndarray:
    """Compute ``least_norm`` for one target and designs that differ only in their last column.

    Solves for the shared columns once, then adds each last column using Greville's update (1960).
    """
    shared_cols = designs[0, :, :-1]
    rhs = np.hstack([target, designs[:, :, -1].T])
    solution = least_norm(shared_cols, rhs, rows)
    slopes, proj_coefs = np.hsplit(solution, [1])
    residual, orthogonal = np.hsplit(rhs - shared_cols @ solution, [1])
    orth_sq_norm = np.square(orthogonal).sum(axis=0)
    coef_sq_norm = 1 + np.square(proj_coefs).sum(axis=0)
    is_independent = orth_sq_norm > RANK_TOLERANCE**2 * rows * coef_sq_norm
    last_slopes = np.where(
        is_independent, residual.T @ orthogonal, slopes.T @ proj_coefs
    )
    last_slopes /= np.where(is_independent, orth_sq_norm, coef_sq_norm)
    return np.vstack([slopes - proj_coefs * last_slopes, last_slopes]).T[..., None]


def null_space_basis(design: np.ndarray, rows: int) -> np.ndarray:
    """Return columns spanning the null space: slope changes that leave fitted values unchanged."""
    _, singular_values, vt = np.linalg.svd(design)
    return vt[np.count_nonzero(singular_values > RANK_TOLERANCE * np.sqrt(rows)) :].T
