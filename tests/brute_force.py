"""Simple, unoptimised reference implementations for verifying the library's results."""

import statistics
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

import numpy as np

from tillcast.schemas import FEATURES


def rmse(predictions, targets) -> float:
    return float(np.sqrt(np.mean((np.asarray(predictions) - np.asarray(targets)) ** 2)))


def predict_least_squares(
    features: np.ndarray, targets: np.ndarray, test_features: np.ndarray
) -> np.ndarray:
    """Fit a linear regression with an intercept and return predictions for `test_features`."""
    weights = (
        np.linalg.pinv(np.column_stack([np.ones(len(features)), features]), rcond=1e-13)
        @ targets
    )
    return weights[0] + test_features @ weights[1:]


def predict_forest(trees: Sequence[list[dict]], features: Sequence[float]) -> float:
    predictions = []
    for nodes in trees:
        node = nodes[0]
        while node["feature_index"] >= 0:
            node = nodes[
                node[
                    (
                        "left_child"
                        if features[node["feature_index"]] <= node["threshold"]
                        else "right_child"
                    )
                ]
            ]
        predictions.append(node["prediction"])
    return statistics.fmean(predictions)


def forecast_ahead(
    trees: Sequence[list[dict]], values: list[float], last_day: date, horizon: int
) -> list[tuple]:
    """Forecast recursively using the serving-time window frames and return (step, day, prediction) tuples."""
    values, forecasts = list(values), []
    for step in range(1, horizon + 1):
        day = last_day + timedelta(days=step)
        features = [values[-1], values[-7], values[-14], values[-28]]
        features += [
            statistics.fmean(values[-6:]),
            statistics.stdev(values[-6:]),
            statistics.fmean(values[-27:]),
        ]
        features += [
            day.isoweekday() % 7 + 1,
            day.isocalendar().week,
            day.month,
            (day.month + 2) // 3,
        ]
        values.append(predict_forest(trees, [*features, day.isoweekday() >= 6]))
        forecasts.append((step, day, values[-1]))
    return forecasts


def replay_registry(events: Iterable[tuple]) -> list[tuple]:
    """Replay events in order and return (name, version, stage, stage_set_at, registered_at, run_id) per version."""
    versions: dict[tuple, dict] = {}
    for _, name, version, stage, archive_existing, run_id, ts in sorted(
        events, key=lambda event: (event[6], event[0])
    ):
        if stage == "Production" and archive_existing:
            for (other_name, _), other_state in versions.items():
                if other_name == name and other_state["stage"] == "Production":
                    other_state.update(stage="Archived", set_at=ts)
        state = versions.setdefault(
            (name, version),
            {"stage": None, "set_at": None, "since": ts, "run_id": None},
        )
        state.update(stage=stage, set_at=ts, run_id=state["run_id"] or run_id)
    return [(*key, *state.values()) for key, state in versions.items()]


def group_series_by(key: str, rows: Iterable[dict]) -> dict[object, list[dict]]:
    """Group rows by `key`, with each series sorted by date."""
    series = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["event_date"]):
        series[row[key]].append(row)
    return dict(series)


def split(rows: Sequence) -> tuple[Sequence, Sequence, Sequence]:
    """Split date-ordered rows 70/15/15 into train, validation and test sets."""
    train_end = int(len(rows) * 0.70)
    valid_end = int(len(rows) * 0.85)
    return rows[:train_end], rows[train_end:valid_end], rows[valid_end:]


def feature_matrix(rows: Iterable[dict]) -> np.ndarray:
    return np.array([[row[name] for name in FEATURES] for row in rows], dtype=float)


def column(rows: Iterable[dict], name: str = "target") -> np.ndarray:
    return np.array([row[name] for row in rows])
