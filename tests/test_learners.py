"""The learners that run within tasks, against exhaustive searches and known signals."""

from math import tau

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import predict_forest, predict_least_squares, rmse
from tests.support import stump
from tillcast.models.candidates import GRIDS, SEASONAL
from tillcast.models.forest import LEAF, NODE_TYPE, Forest
from tillcast.models.linear import fit_linear
from tillcast.models.seasonal import fit_seasonal
from tillcast.models.trees import fit_boosting, fit_forest


def make_nonlinear_data(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(seed)
    features = random.uniform(0, 10, (count, 12))
    return features, 40 * (features[:, 0] > 5) + features[:, 3] * features[
        :, 7
    ] + random.normal(0, 2, count)


def fit_exhaustive_tree(
    features: np.ndarray, targets: np.ndarray, depth: int
) -> np.ndarray:
    """The fitted values of a regression tree that tries every possible split."""
    fitted = np.full(len(targets), targets.mean())
    sides = [
        column <= bound for column in features.T for bound in np.unique(column)[:-1]
    ]
    if depth and sides:
        left = min(
            sides,
            key=lambda side: targets[side].var() * side.sum()
            + targets[~side].var() * (~side).sum(),
        )
        for side in (left, ~left):
            fitted[side] = fit_exhaustive_tree(features[side], targets[side], depth - 1)
    return fitted


def tree_depth(nodes: list[dict], position: int = 0) -> int:
    node = nodes[position]
    if node["feature_index"] == LEAF:
        return 0
    return 1 + max(
        tree_depth(nodes, node["left_child"]), tree_depth(nodes, node["right_child"])
    )


def test_least_squares_recovers_an_exact_relation():
    features, _ = make_nonlinear_data(60, seed=1)
    model = fit_linear(features, 7 + features @ np.arange(12))
    assert model.intercept == pytest.approx(7)
    assert model.coefficients == pytest.approx(list(range(12)), abs=1e-9)


@pytest.mark.parametrize("count", [1, 5, 60])
def test_least_squares_copes_with_constant_and_dependent_features(count):
    features, targets = make_nonlinear_data(count, seed=2)
    features[:, 1] = 0.1
    features[:, 2] = 2 * features[:, 0] - features[:, 3]
    expected = predict_least_squares(features, targets, features)
    assert fit_linear(features, targets).predict(features) == pytest.approx(expected)


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(0, 10**6), count=st.integers(1, 60), depth=st.integers(0, 4))
def test_boosting_equals_an_exhaustive_search(seed, count, depth):
    features, targets = make_nonlinear_data(count, seed)
    features = features.round()
    expected = np.full(count, targets.mean())
    for _ in range(3):
        expected += 0.3 * fit_exhaustive_tree(features, targets - expected, depth)
    model = fit_boosting(features, targets, iterations=3, step=0.3, depth=depth)
    assert model.predict(features) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "fit",
    [
        lambda features, targets: fit_forest(
            features, targets, trees=60, depth=8, min_leaf=1
        ),
        lambda features, targets: fit_boosting(
            features, targets, iterations=60, step=0.1, depth=4
        ),
    ],
    ids=["forest", "boosting"],
)
def test_trees_predict_unseen_rows_and_ignore_rounding_noise(fit):
    features, targets = make_nonlinear_data(600, seed=3)
    unseen, truth = make_nonlinear_data(300, seed=4)
    predictions = fit(features, targets).predict(unseen)
    assert rmse(predictions, truth) < 0.4 * truth.std()
    assert fit(np.nextafter(features, 99), np.nextafter(targets, 0)).predict(
        unseen
    ) == pytest.approx(predictions)


def test_a_forest_keeps_to_its_settings():
    features, targets = make_nonlinear_data(200, seed=5)
    forest = fit_forest(features, targets, trees=30, depth=3, min_leaf=1)
    assert [tree_depth(nodes) for nodes in forest.trees.to_pylist()] == [3] * 30
    predictions = forest.predict(features * 100 - 500)
    assert targets.min() <= predictions.min() and predictions.max() <= targets.max()
    unsplit = fit_forest(features, targets, trees=3, depth=3, min_leaf=101)
    assert [tree_depth(nodes) for nodes in unsplit.trees.to_pylist()] == [0] * 3


def test_scoring_in_blocks_equals_walking_each_tree():
    features, targets = make_nonlinear_data(700, seed=6)
    forest = fit_forest(features, targets, trees=50, depth=6, min_leaf=2)
    trees = forest.trees.to_pylist()
    assert forest.predict(features) == pytest.approx(
        [predict_forest(trees, row) for row in features]
    )


def test_equal_features_give_exactly_equal_predictions_in_batches_of_any_size():
    features, targets = make_nonlinear_data(50, seed=6)
    forest = fit_forest(features, targets, trees=100, depth=4, min_leaf=1)
    assert forest.predict(features).tolist() == [
        forest.predict(row[None])[0] for row in features
    ]


@pytest.mark.parametrize(
    ("root", "fault"),
    [
        ((0, 1.0, 0, 1, 0.0), "do not form trees"),
        ((0, 1.0, 1, 3, 0.0), "do not form trees"),
        ((12, 1.0, 1, 2, 0.0), "unknown features"),
    ],
    ids=["loop", "missing child", "thirteenth feature"],
)
def test_malformed_trees_are_refused(root, fault):
    with pytest.raises(ValueError, match=fault):
        Forest(pa.array([[root, *stump(0, 1.0, 2.0, 3.0)[1:]]], pa.list_(NODE_TYPE)))


@pytest.mark.parametrize("seasonality", ["additive", "multiplicative"])
def test_the_seasonal_model_continues_a_bent_trend_with_both_cycles(seasonality):
    days = np.array([day for day in range(14000, 15200) if day % 7 != 2], dtype=float)
    trend = 500 + 0.1 * (days - 14000) + 0.5 * np.maximum(days - 14500, 0)
    season = 0.2 * np.sin(tau * days / 7) + 0.15 * np.cos(tau * days / 365.25)
    signal = (
        trend * (1 + season)
        if seasonality == "multiplicative"
        else trend + 500 * season
    )
    observed = signal + np.random.default_rng(7).normal(0, 10, len(days))
    model = fit_seasonal(days[:-90], observed[:-90], 0.05, seasonality)
    assert rmse(model.predict(days[-90:]), signal[-90:]) < 10


def test_more_flexibility_lets_the_trend_bend_more():
    days = np.arange(400.0)
    targets = (
        100 + np.abs(days % 100 - 50) + np.random.default_rng(8).normal(0, 5, len(days))
    )
    bending = [
        np.abs(fit_seasonal(days, targets, scale, "additive").bends).sum()
        for scale in (0.01, 0.1, 1.0)
    ]
    assert bending == sorted(bending) and bending[0] < bending[-1] / 10


@pytest.mark.parametrize(
    "candidate", GRIDS[SEASONAL], ids=lambda candidate: candidate.number
)
@pytest.mark.parametrize(
    "targets",
    [[0.0] * 50, [3.0] * 50, [1.0, 9.0], [0.0] * 49 + [1e12]],
    ids=["zero", "flat", "short", "spike"],
)
def test_the_seasonal_model_fits_odd_series_no_worse_than_their_mean(
    candidate, targets
):
    days = np.arange(len(targets)) * 7.0
    targets = np.array(targets)
    model = fit_seasonal(days, targets, **candidate.settings)
    assert np.isfinite(model.predict(days + 400)).all()
    assert rmse(model.predict(days), targets) <= targets.std() + 1e-6
