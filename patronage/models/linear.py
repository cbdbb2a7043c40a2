"""Least squares and ridge regression using a single-pass tall-skinny QR decomposition (Demmel et al., 2012).

Unlike sums of cross products, the R factors stay accurate when one very large account dominates several features.
"""

from collections.abc import Hashable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from patronage.models.blocks import Block, Blocks, GroupedModels

# Singular values below this fraction of the largest are treated as rounding error from collinear features.
_COLLINEARITY_TOLERANCE = 1e-9


class Moments(NamedTuple):
    """Column summary statistics; ``triangle`` is the R factor of the columns with an intercept column prepended."""

    n: int
    triangle: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.triangle[0, 1:] / self.triangle[0, 0]

    @property
    def centred(self) -> np.ndarray:
        """The R factor of the centred columns, which has the same Gram matrix as they do."""
        return self.triangle[1:, 1:]

    @property
    def scale(self) -> np.ndarray:
        """The inverse population standard deviation, or 0 to exclude a constant column."""
        std = np.sqrt((self.centred**2).sum(axis=0) / self.n)
        return np.divide(
            1, std, out=np.zeros_like(std), where=(self.low < self.high) & (std > 0)
        )

    def standardised(self, matrix: np.ndarray) -> np.ndarray:
        """Return z-scores for a matrix that holds the leading columns of the summary."""
        n_columns = matrix.shape[1]
        return (matrix - self.mean[:n_columns]) * self.scale[:n_columns]


class LinearModel(NamedTuple):
    """A regression of the last column of ``moments`` on the standardised features, which ``whitener`` decorrelates."""

    moments: Moments
    penalty: float
    whitener: np.ndarray
    slopes: np.ndarray

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        return self.moments.mean[-1] + (
            self.moments.standardised(matrix) * self.slopes
        ).sum(axis=1)

    def left_out_error(self, matrix: np.ndarray, labels: np.ndarray) -> float:
        """Sum the squared leave-one-out residuals of training rows, using leverages to avoid refitting."""
        leverage = 1 / self.moments.n + (
            (self.moments.standardised(matrix) @ self.whitener) ** 2
        ).sum(axis=1)
        return (((labels - self(matrix)) / np.maximum(1 - leverage, 1e-15)) ** 2).sum()


def moments(blocks: Blocks, columns: Sequence[str]) -> dict[Hashable, Moments]:
    """Compute column summary statistics for each group in a single pass."""

    def summarise_block(block: Block) -> tuple:
        matrix = block.matrix(columns)
        r_factor = np.linalg.qr(
            np.column_stack([np.ones(len(matrix)), matrix]), mode="r"
        )
        return len(matrix), r_factor, matrix.min(axis=0), matrix.max(axis=0)

    def merge(left: tuple, right: tuple) -> tuple:
        a, b = Moments(*left), Moments(*right)
        r_factor = np.linalg.qr(np.vstack([a.triangle, b.triangle]), mode="r")
        return a.n + b.n, r_factor, np.minimum(a.low, b.low), np.maximum(a.high, b.high)

    return {
        group: Moments(*values)
        for group, values in blocks.reduce(summarise_block, merge).items()
    }


def fit_linear(
    df: DataFrame,
    group_column: str,
    key_column: str,
    features: Sequence[str],
    label: str,
    penalties: Sequence[float] = (0.0,),
) -> GroupedModels:
    """Fit a linear model per group with an unpenalised intercept, selecting the penalty by leave-one-out error."""
    with Blocks(df, group_column, key_column, [*features, label]) as blocks:
        candidates = {
            group: [_solve_ridge(summary, penalty) for penalty in sorted(penalties)]
            for group, summary in moments(blocks, [*features, label]).items()
        }

        def compute_loo_errors(block: Block) -> np.ndarray:
            matrix = block.matrix(features)
            labels = block.columns[label]
            return np.array(
                [
                    model.left_out_error(matrix, labels)
                    for model in candidates[block.group]
                ]
            )

        errors = (
            blocks.reduce(compute_loo_errors)
            if len(penalties) > 1
            else dict.fromkeys(candidates, np.zeros(1))
        )
    # Treat errors that differ only by rounding as equal, and break ties with the smallest penalty.
    best_indices = {
        group: np.isclose(
            group_errors, group_errors.min(), rtol=1e-12, atol=1e-20
        ).argmax()
        for group, group_errors in errors.items()
    }
    return GroupedModels(
        features,
        {group: candidates[group][index] for group, index in best_indices.items()},
    )


def _solve_ridge(summary: Moments, penalty: float) -> LinearModel:
    """Solve ridge regression by SVD, dropping collinear directions to get the minimum-norm solution."""
    u, singular_values, vt = np.linalg.svd(
        (summary.centred * summary.scale)[:, :-1], full_matrices=False
    )
    rank_mask = singular_values > _COLLINEARITY_TOLERANCE * singular_values.max(
        initial=0
    )
    regularised = np.sqrt(singular_values[rank_mask] ** 2 + penalty)
    whitener = vt[rank_mask].T / regularised
    coefficients = whitener @ (
        singular_values[rank_mask]
        / regularised
        * (summary.centred[:, -1] @ u[:, rank_mask])
    )
    return LinearModel(summary, float(penalty), whitener, coefficients)
