"""The four model families and their hyperparameter grids."""

from collections.abc import Mapping
from dataclasses import dataclass, field

LINEAR = "Linear Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"
SEASONAL = "Seasonal Trend"

SEED = 42
# Floating-point sums vary slightly between runs. Training inputs are rounded so that this noise cannot break ties.
SIGNIFICANT_DIGITS = 10

# Errors an estimator raises for invalid data or hyperparameters. Any other error is unexpected and fails the job.
FIT_ERRORS = (ValueError, ArithmeticError)

Hyperparameters = Mapping[str, int | float | str]


@dataclass(frozen=True)
class Candidate:
    """One hyperparameter combination for a model family. `number` is its 1-based grid position, used to break ties."""

    model_name: str
    number: int
    settings: Hyperparameters = field(default_factory=dict, compare=False)


def build_grid(model_name: str, *param_sets: Hyperparameters) -> tuple[Candidate, ...]:
    """Build a numbered candidate for each hyperparameter combination of a model family."""
    return tuple(
        Candidate(model_name, number, params)
        for number, params in enumerate(param_sets, start=1)
    )


# Default hyperparameter grid for each family. Candidates are numbered in the order listed.
GRIDS = {
    LINEAR: build_grid(LINEAR, {}),
    FOREST: build_grid(
        FOREST,
        {"trees": 100, "depth": 8, "min_leaf": 1},
        {"trees": 200, "depth": 10, "min_leaf": 1},
        {"trees": 300, "depth": 12, "min_leaf": 2},
    ),
    BOOSTING: build_grid(
        BOOSTING,
        {"iterations": 100, "step": 0.1, "depth": 5},
        {"iterations": 200, "step": 0.05, "depth": 6},
    ),
    SEASONAL: build_grid(
        SEASONAL,
        {"flexibility": 0.01, "seasonality": "additive"},
        {"flexibility": 0.05, "seasonality": "additive"},
        {"flexibility": 0.10, "seasonality": "additive"},
        {"flexibility": 0.20, "seasonality": "multiplicative"},
    ),
}
MODEL_NAMES = tuple(GRIDS)
ALL_CANDIDATES = tuple(candidate for grid in GRIDS.values() for candidate in grid)
DEFAULT_CANDIDATES = tuple(grid[0] for grid in GRIDS.values())
