"""Ordinary least squares regression computed with a single aggregation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.functions.aggregates import varies

# Components of the standardised features with less than this fraction of the largest variance are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    def predict(self) -> Column:
        """Return a column expression for the predicted value."""
        return sum(
            (F.col(feature) * weight for feature, weight in self.coefficients.items()),
            F.lit(self.intercept),
        )

    def rounded(self, decimals: int) -> "LinearModel":
        """Return a rounded copy of the model, removing floating-point noise caused by Spark's summation order."""
        weights = {
            feature: round(weight, decimals)
            for feature, weight in self.coefficients.items()
        }
        return LinearModel(round(self.intercept, decimals), weights)


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Regress ``label_col`` on non-null ``feature_cols`` with an intercept, collecting only means and covariances.

    The solution is exact even for constant or collinear features, where MLlib falls back to an iterative solver.
    """
    columns = [*feature_cols, label_col]
    means, has_variance, covariances = df.agg(
        F.array(*map(F.avg, columns)),
        F.array(*map(varies, feature_cols)),
        F.array(
            *(F.covar_pop(x, y) for x, y in combinations_with_replacement(columns, 2))
        ),
    ).first()
    if means[-1] is None:
        return LinearModel(0.0, dict.fromkeys(feature_cols, 0.0))

    cov_matrix = np.zeros((len(columns), len(columns)))
    cov_matrix[np.triu_indices(len(columns))] = cov_matrix.T[
        np.triu_indices(len(columns))
    ] = covariances
    active_idx = np.flatnonzero(has_variance)
    std = np.sqrt(cov_matrix[active_idx, active_idx])
    corr_matrix = cov_matrix[np.ix_(active_idx, active_idx)] / np.outer(std, std)
    weights = np.zeros(len(feature_cols))
    weights[active_idx] = (
        np.linalg.pinv(corr_matrix, _COLLINEARITY_TOLERANCE, hermitian=True)
        @ (cov_matrix[active_idx, -1] / std)
        / std
    )
    return LinearModel(
        float(means[-1] - weights @ means[:-1]),
        dict(zip(feature_cols, weights.tolist())),
    )
