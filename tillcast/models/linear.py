"""Ordinary least squares by QR decomposition, which stays accurate for nearly dependent features.

Any number of rows of intercept, features and target reduce to one triangular factor, and factors merge by being
stacked and reduced again. The same solver therefore serves a series within its task and a table across a cluster.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillcast.models.partial_fits import summarize
from tillcast.schemas import FEATURES

# Variation below this share of a feature's size is rounding noise, not information.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature, in the features' order."""

    intercept: float
    coefficients: list[float]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predictions for a matrix with one column per feature."""
        return self.intercept + features @ self.coefficients

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the `prediction` column, as a plain expression of the features."""
        terms = (
            col(name) * weight
            for name, weight in zip(FEATURES, self.coefficients, strict=True)
        )
        return rows.withColumn("prediction", sum(terms, lit(self.intercept)))


def fit_linear(features: np.ndarray, targets: np.ndarray) -> LinearModel:
    """Fit without penalty. Constant or dependent features are no obstacle: the smallest solution is taken."""
    return _model_from_factor(
        _qr_factor_with_intercept(np.column_stack([features, targets]))
    )


def fit_linear_distributed(train: DataFrame) -> LinearModel:
    """The same for rows with the features and a target, from one factor per task."""
    factor = summarize(
        train,
        [*FEATURES, "target"],
        _qr_factor_with_intercept,
        lambda *both: _qr_factor(np.vstack(both)),
    )
    if not (factor[0, 0] and np.isfinite(factor).all()):
        raise ValueError("The train rows are absent or not finite")
    return _model_from_factor(factor)


def _qr_factor_with_intercept(rows: np.ndarray) -> np.ndarray:
    return _qr_factor(np.column_stack([np.ones(len(rows)), rows]))


def _qr_factor(rows: np.ndarray) -> np.ndarray:
    """The R of a QR decomposition, by modified Gram-Schmidt steps in extended precision."""
    columns = np.array(rows.T, np.longdouble, order="C")
    factor = np.zeros((len(columns), len(columns)), np.longdouble)
    for number, column in enumerate(columns):
        if length := np.sqrt(column @ column):
            direction = column / length
            factor[number, number:] = columns[number:] @ direction
            columns[number:] -= np.outer(factor[number, number:], direction)
    return factor


def _model_from_factor(factor: np.ndarray) -> LinearModel:
    """The factor's first row holds the columns' means, and the others stand for the centred rows."""
    means = factor[0, 1:] / factor[0, 0]
    centred = factor[1:, 1:] / factor[0, 0]
    centre = means[:-1]
    spread = np.sqrt((centred[:, :-1] ** 2).sum(axis=0))
    varies = np.flatnonzero(spread > _RANK_TOLERANCE * np.abs(centre))
    weights = np.zeros(len(centre))
    weights[varies] = (
        _solve_least_squares(
            centred[:, varies] / spread[varies], centred[:, -1].astype(float)
        )
        / spread[varies]
    )
    return LinearModel(float(means[-1] - centre @ weights), weights.tolist())


def _solve_least_squares(design: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Least squares along the design's principal axes. Turning it in extended precision keeps the shortest intact."""
    _, lengths, axes = np.linalg.svd(design.astype(float), full_matrices=False)
    kept = lengths > _RANK_TOLERANCE * lengths.max(initial=0.0)
    basis = axes[kept].T / lengths[kept]
    turned = (design @ basis).astype(float)
    return basis @ np.linalg.solve(turned.T @ turned, turned.T @ targets)
