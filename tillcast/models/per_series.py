"""Train a separate model for each series in a single Spark stage.

Spark ML fits one model at a time, which does not scale to thousands of products. Instead, Spark groups the rows by
series and each group is fitted locally within a task. The rows are daily aggregates, so a group has at most one row
per calendar day, even when sales are heavily skewed toward one product or country.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    date_from_unix_date,
    explode,
    inline,
    lit,
    unix_date,
)

from tillcast.models.candidates import (
    BOOSTING,
    FIT_ERRORS,
    FOREST,
    LINEAR,
    SEASONAL,
    Candidate,
)
from tillcast.models.forest import Forest, as_matrix, feature_array
from tillcast.models.linear import LinearModel, fit_linear
from tillcast.models.seasonal import SeasonalModel, fit_seasonal
from tillcast.models.trees import fit_boosting, fit_forest
from tillcast.operators.splits import SPLITS, TEST, TRAIN, VALID
from tillcast.schemas import FEATURES, to_ddl
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import arrow_schema

SeriesModel = LinearModel | Forest | SeasonalModel

_LEARNERS = {
    LINEAR: fit_linear,
    FOREST: fit_forest,
    BOOSTING: fit_boosting,
    SEASONAL: fit_seasonal,
}

_SCORE_SCHEMA = {
    "model_name": "string",
    "candidate": "int",
    **{f"{split}_rows": "bigint" for split in SPLITS},
    **{f"{split}_rmse": "double" for split in SPLITS},
    "chosen": "boolean",
    "failure": "string",
}
_CHOSEN_FIT_SCHEMA = {
    "test_days": "array<int>",
    "test_targets": "array<double>",
    "test_predictions": "array<double>",
    "intercept": "double",
    "coefficients": "array<double>",
}


@dataclass(frozen=True, eq=False)
class SeriesFits:
    """Fit results, one row per series and candidate. `chosen` flags the best fit per series and model family."""

    table: DataFrame
    keys: tuple[str, ...]

    def scores(self) -> DataFrame:
        """Return the row count and RMSE of each split, or the `failure` message if the fit failed."""
        return self.table.select(*self.keys, *_SCORE_SCHEMA)

    def test_forecasts(self) -> DataFrame:
        """Return one row per chosen fit and test day, with its scores, event_date, target and prediction."""
        exploded = inline(arrays_zip("test_days", "test_targets", "test_predictions"))
        forecasts_df = self.table.filter("chosen").select(
            *self.keys, *_SCORE_SCHEMA, exploded.alias("day", "target", "prediction")
        )
        return forecasts_df.withColumn("event_date", date_from_unix_date("day")).drop(
            "day"
        )

    def coefficients(self) -> DataFrame:
        """Return the intercept and one coefficient column per feature for each chosen linear fit."""
        coef_cols = [
            col("coefficients")[index].alias(name)
            for index, name in enumerate(FEATURES)
        ]
        return self.table.filter(col("intercept").isNotNull()).select(
            *self.keys, "intercept", *coef_cols
        )


def repartition_by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by series key with a fixed partition count, so AQE cannot coalesce these small, CPU-heavy tasks.

    When called before feature engineering, one shuffle of the daily totals serves both the windows and the fits.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)


def fit_per_series(
    df: DataFrame,
    candidates: Sequence[Candidate],
    keys: Sequence[str],
    refit: bool = False,
) -> SeriesFits:
    """Fit the candidates on each series' train split and select the best per model family by validation RMSE.

    With `refit`, the selected candidate is retrained on the train and validation splits before predicting the test
    split. A failed fit does not affect the others. The result is checkpointed to avoid recomputing the fits.
    """
    families: dict[str, list[Candidate]] = {}
    for candidate in candidates:
        families.setdefault(candidate.model_name, []).append(candidate)
    column_types = (
        {key: df.schema[key].dataType.simpleString() for key in keys}
        | _SCORE_SCHEMA
        | _CHOSEN_FIT_SCHEMA
    )
    schema = arrow_schema(column_types)

    def fit_group(group: pa.Table) -> pa.Table:
        group_key = {name: group[name][0].as_py() for name in (*keys, "model_name")}
        records = _evaluate_family(
            _Series(group), families[group_key["model_name"]], refit
        )
        return pa.Table.from_pylist([group_key | record for record in records], schema)

    family_col = explode(lit(list(families))).alias("model_name")
    grouped = (
        repartition_by_series(df, keys)
        .select(*keys, family_col, *_series_columns(candidates))
        .groupBy(*keys, "model_name")
    )
    return SeriesFits(
        materialize(grouped.applyInArrow(fit_group, to_ddl(column_types))), tuple(keys)
    )


def _series_columns(candidates: Sequence[Candidate]) -> list[Column | str]:
    columns = [unix_date("event_date").alias("day"), "split", "target"]
    if any(candidate.model_name != SEASONAL for candidate in candidates):
        columns.append(feature_array().alias("features"))
    return columns


class _Series:
    """A single series held as NumPy arrays, sorted by date."""

    def __init__(self, group: pa.Table):
        group = group.sort_by("day")
        split_labels = group["split"].to_numpy()
        self.rows_in = {split: split_labels == split for split in SPLITS}
        self.days = group["day"].to_numpy()
        self.targets = group["target"].to_numpy()
        has_features = "features" in group.column_names
        self.features = (
            as_matrix(group["features"].combine_chunks(), len(FEATURES))
            if has_features
            else None
        )

    def learn(self, candidate: Candidate, *splits: str) -> SeriesModel:
        train_mask = np.any([self.rows_in[split] for split in splits], axis=0)
        inputs = self._inputs(candidate)[train_mask]
        targets = self.targets[train_mask]
        if not (
            train_mask.any()
            and np.isfinite(inputs).all()
            and np.isfinite(targets).all()
        ):
            raise ValueError("The train rows are absent or not finite")
        return _LEARNERS[candidate.model_name](inputs, targets, **candidate.settings)

    def learn_and_predict(
        self, candidate: Candidate, *splits: str
    ) -> tuple[SeriesModel, np.ndarray]:
        model = self.learn(candidate, *splits)
        predictions = model.predict(self._inputs(candidate))
        if not np.isfinite(predictions).all():
            raise ArithmeticError("The predictions are not finite")
        return model, predictions

    def rmse(self, predictions: np.ndarray, split: str) -> float | None:
        errors = (predictions - self.targets)[self.rows_in[split]]
        return float(np.sqrt(np.mean(errors**2))) if len(errors) else None

    def _inputs(self, candidate: Candidate) -> np.ndarray:
        return (
            self.days.astype(float)
            if candidate.model_name == SEASONAL
            else self.features
        )


def _evaluate_family(
    series: _Series, candidates: Sequence[Candidate], refit: bool
) -> list[dict]:
    """Evaluate one model family on one series and return a result record per candidate."""
    row_counts = {
        f"{split}_rows": int(mask.sum()) for split, mask in series.rows_in.items()
    }
    records = {
        candidate: {"candidate": candidate.number, "chosen": False} | row_counts
        for candidate in candidates
    }
    fitted = {}
    for candidate, record in records.items():
        try:
            model, predictions = series.learn_and_predict(candidate, TRAIN)
        except FIT_ERRORS as error:
            record["failure"] = str(error)
        else:
            fitted[candidate] = model, predictions
            record.update(
                {f"{split}_rmse": series.rmse(predictions, split) for split in SPLITS}
            )
    if not fitted:
        return list(records.values())

    best = min(
        fitted,
        key=lambda candidate: (
            records[candidate]["valid_rmse"] or 0.0,
            candidate.number,
        ),
    )
    model, predictions = fitted[best]
    if refit:
        try:
            model, predictions = series.learn_and_predict(best, TRAIN, VALID)
        except FIT_ERRORS as error:
            records[best]["failure"] = f"Kept the fit to the train rows: {error}"
    test_mask = series.rows_in[TEST]
    records[best].update(
        chosen=True,
        test_rmse=series.rmse(predictions, TEST),
        test_days=series.days[test_mask],
        test_targets=series.targets[test_mask],
        test_predictions=predictions[test_mask],
    )
    if isinstance(model, LinearModel):
        records[best].update(intercept=model.intercept, coefficients=model.coefficients)
    return list(records.values())
