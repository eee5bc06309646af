"""Date-only forecasting model: a piecewise-linear trend with weekly and yearly seasonality.

Follows Taylor and Letham, "Forecasting at Scale" (2018), fitted by penalised least squares. The solver only needs
the normal equations, which are aggregated within a task for per-series fits, or by Spark for a whole table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import tau
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    cos,
    count,
    greatest,
    lit,
    percentile,
    sin,
    unix_date,
)

from tillcast.models.partial_fits import summarize

# Number of trend changepoints, evenly spaced by row over the first CHANGEPOINT_RANGE fraction of the history.
NUM_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
# Each entry is (period in days, Fourier order, prior scale of the first harmonic).
SEASONALITIES = ((7.0, 3, 1.0), (365.25, 10, 0.1))

_CHANGEPOINT_FRACTIONS = np.linspace(0, CHANGEPOINT_RANGE, NUM_CHANGEPOINTS + 1)[1:]
_FREQUENCIES = np.array(
    [
        tau * k / period
        for period, order, _ in SEASONALITIES
        for k in range(1, order + 1)
    ]
)
_FOURIER_PRIOR = np.tile(
    [scale / k for _, order, scale in SEASONALITIES for k in range(1, order + 1)], 2
)
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 5e-5
_MIN_VARIANCE = 1e-8
_MIN_SLOPE_CHANGE = 1e-5


@dataclass(frozen=True)
class SeasonalModel:
    """A piecewise-linear trend combined with Fourier seasonality.

    The trend starts at `level`, and `bends` holds its slope changes at the changepoints in `bend_days`. Days are
    counted from 1970-01-01. `waves` holds the sine coefficients followed by the cosine coefficients, in target units
    for an additive model or as fractions of the trend for a multiplicative one.
    """

    first_day: float
    level: float
    slope: float
    bend_days: list[float]
    bends: list[float]
    frequencies: list[float]
    waves: list[float]
    multiplicative: bool

    def predict(self, days: np.ndarray) -> np.ndarray:
        """Return predictions for an array of epoch days."""
        trend = _trend_terms(days, self.first_day, np.array(self.bend_days)) @ [
            self.level,
            self.slope,
            *self.bends,
        ]
        seasonal = _fourier_terms(days, np.array(self.frequencies)) @ self.waves
        return trend * (1 + seasonal) if self.multiplicative else trend + seasonal

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `prediction` column as a native Spark expression over event_date."""
        day = unix_date("event_date")
        base_trend = self.level + self.slope * (day - self.first_day)
        hinges = [
            greatest(day - changepoint, lit(0.0)) for changepoint in self.bend_days
        ]
        trend = sum(
            (delta * hinge for delta, hinge in zip(self.bends, hinges, strict=True)),
            base_trend,
        )
        terms = [
            trig_fn(day * frequency)
            for trig_fn in (sin, cos)
            for frequency in self.frequencies
        ]
        seasonal = sum(
            weight * term for weight, term in zip(self.waves, terms, strict=True)
        )
        return df.withColumn(
            "prediction",
            trend * (1 + seasonal) if self.multiplicative else trend + seasonal,
        )


class _SeriesStats(NamedTuple):
    """Summary statistics needed to build and scale the design matrix of a series."""

    rows: int
    first_day: float
    last_day: float
    bend_days: list[float]
    largest: float
    mean: float
    mean_size: float


# Applies a function to matrices of (day, target) rows and sums the results over the whole series.
_SumAggregator = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


def fit_seasonal(
    days: np.ndarray, targets: np.ndarray, flexibility: float, seasonality: str
) -> SeasonalModel:
    """Fit one series locally within a task. `flexibility` is the scale of the Laplace prior on slope changes."""
    abs_targets = np.abs(targets)
    changepoints = np.quantile(days, _CHANGEPOINT_FRACTIONS).tolist()
    stats = _SeriesStats(
        len(days),
        days.min(),
        days.max(),
        changepoints,
        abs_targets.max(),
        targets.mean(),
        abs_targets.mean(),
    )
    return _fit(
        stats,
        lambda summary_fn: summary_fn(np.column_stack([days, targets])),
        flexibility,
        seasonality,
    )


def fit_seasonal_distributed(
    train_df: DataFrame, flexibility: float, seasonality: str
) -> SeasonalModel:
    """Fit on a DataFrame with event_date and target, summing the normal equations across partitions."""
    day = unix_date("event_date")
    abs_target = F.abs("target")
    day_aggs = [
        count("*"),
        F.min(day),
        F.max(day),
        percentile(day, _CHANGEPOINT_FRACTIONS.tolist()),
    ]
    stats = _SeriesStats(
        *train_df.agg(
            *day_aggs, F.max(abs_target), avg("target"), avg(abs_target)
        ).first()
    )
    return _fit(
        stats,
        partial(summarize, train_df, [day, "target"], merge=np.add),
        flexibility,
        seasonality,
    )


def _fit(
    stats: _SeriesStats, aggregate: _SumAggregator, flexibility: float, seasonality: str
) -> SeasonalModel:
    """Fit the model with the maximum absolute target and the time span both scaled to 1, as the priors assume.

    A multiplicative model is linearised around the previous solution until convergence. The step is halved
    whenever it fails to reduce the loss.
    """
    if stats.first_day == stats.last_day or not np.isfinite(stats.mean):
        raise ValueError("A trend needs at least two days, and finite targets")
    if flexibility <= 0 or seasonality not in ("additive", "multiplicative"):
        raise ValueError(
            f"Unusable settings: flexibility {flexibility}, {seasonality} seasonality"
        )
    multiplicative = seasonality == "multiplicative"
    first_day = float(stats.first_day)
    changepoints = np.unique(stats.bend_days)
    y_scale = stats.largest or 1.0
    t_scales = np.r_[1.0, np.full(len(changepoints) + 1, stats.last_day - first_day)]

    def build_normal_equations(estimate: np.ndarray, batch: np.ndarray) -> np.ndarray:
        x_trend = _trend_terms(batch[:, 0], first_day, changepoints) / t_scales
        x_fourier = _fourier_terms(batch[:, 0], _FREQUENCIES)
        targets = batch[:, 1:] / y_scale
        if multiplicative:
            trend = x_trend @ estimate[: len(t_scales), None]
            seasonal = x_fourier @ estimate[len(t_scales) :, None]
            x_trend = x_trend * (1 + seasonal)
            x_fourier = x_fourier * trend
            targets = targets + trend * seasonal
        augmented = np.hstack([x_trend, x_fourier, targets])
        return augmented.T @ augmented

    fourier_penalty = (
        _FOURIER_PRIOR * (1.0 if multiplicative else stats.mean_size / y_scale or 1.0)
    ) ** -2.0
    weights = np.r_[
        stats.mean / y_scale, np.zeros(len(changepoints) + 1 + len(fourier_penalty))
    ]
    abs_deltas = np.full(len(changepoints), flexibility)
    best_weights, best_loss = weights, np.inf
    for _ in range(_MAX_ITERATIONS):
        gram = aggregate(partial(build_normal_equations, weights)) / stats.rows
        _, deltas, fourier_weights = np.split(weights, [2, len(t_scales)])
        prior_loss = (
            2 * np.abs(deltas).sum() / flexibility
            + fourier_penalty @ fourier_weights**2
        )
        if (
            loss := stats.rows * np.log(_residual_variance(gram, weights)) + prior_loss
        ) < best_loss:
            best_weights, best_loss = weights, loss
            weights, abs_deltas = _solve(
                gram, stats.rows, weights, abs_deltas, flexibility, fourier_penalty
            )
        else:
            weights = (weights + best_weights) / 2
        if not multiplicative or _has_converged(gram, weights - best_weights):
            break

    trend_weights, fourier_weights = np.split(weights, [len(t_scales)])
    level, slope, *deltas = (trend_weights / t_scales * y_scale).tolist()
    fourier_weights = fourier_weights if multiplicative else fourier_weights * y_scale
    return SeasonalModel(
        first_day,
        level,
        slope,
        changepoints.tolist(),
        deltas,
        _FREQUENCIES.tolist(),
        fourier_weights.tolist(),
        multiplicative,
    )


def _solve(
    gram: np.ndarray,
    row_count: int,
    weights: np.ndarray,
    abs_deltas: np.ndarray,
    flexibility: float,
    fourier_penalty: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for the weights and absolute slope changes, given the row-averaged Gram matrix of the terms and target.

    Each iteration solves a ridge problem, reweighting the slope changes to approximate the Laplace (L1) penalty.
    Level and slope are not penalised.
    """
    for _ in range(_MAX_ITERATIONS):
        variance = _residual_variance(gram, weights)
        prev_weights = weights
        penalty = (
            variance
            / row_count
            * np.concatenate(
                [[0.0, 0.0], 1 / (flexibility * abs_deltas), fourier_penalty]
            )
        )
        weights = np.linalg.solve(gram[:-1, :-1] + np.diag(penalty), gram[:-1, -1])
        abs_deltas = np.abs(weights[2 : 2 + len(abs_deltas)]) + _MIN_SLOPE_CHANGE
        if _has_converged(gram, weights - prev_weights):
            break
    return weights, abs_deltas


def _residual_variance(gram: np.ndarray, weights: np.ndarray) -> float:
    residual_weights = np.append(weights, -1.0)
    return max(residual_weights @ gram @ residual_weights, _MIN_VARIANCE)


def _has_converged(gram: np.ndarray, update: np.ndarray) -> bool:
    """Return whether the RMS change in fitted values caused by a weight update is below the tolerance."""
    return update @ gram[:-1, :-1] @ update < _CONVERGENCE_TOLERANCE**2


def _trend_terms(
    days: np.ndarray, first_day: float, changepoints: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(days)),
            days - first_day,
            np.maximum(days[:, None] - changepoints, 0),
        ]
    )


def _fourier_terms(days: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    angles = days[:, None] * frequencies
    return np.hstack([np.sin(angles), np.cos(angles)])
