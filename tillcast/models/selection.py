"""Model selection for a single series: fit candidates concurrently and select by validation error."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillcast.functions.metrics import error_metrics
from tillcast.models.candidates import FIT_ERRORS, SEASONAL, Candidate
from tillcast.models.pipelines import fit_candidate
from tillcast.models.store import Model
from tillcast.operators.evaluation import flag_lowest_error
from tillcast.operators.splits import TEST, TRAIN, VALID, in_split, split_sizes
from tillcast.runtime import log, report, run_concurrently
from tillcast.schemas import PREDICTION
from tillcast.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class SplitSeries:
    """Checkpointed modelling data for one series, with its train_rows, valid_rows and test_rows counts."""

    rows: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def of(cls, df: DataFrame) -> "SplitSeries":
        """Checkpoint the data for reuse across fits and report the row count of each split."""
        df = materialize(df)
        (row_counts,) = report("Split", df.agg(*split_sizes()))
        return cls(df, row_counts.asDict())

    def part(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.filter(in_split(*splits))


@dataclass(frozen=True, eq=False)
class TuningResult:
    """Results of evaluating candidates on a series. A failed candidate has no model and null predictions."""

    series: SplitSeries
    models: Mapping[Candidate, Model]
    held_out: DataFrame

    def forecasts(self, *splits: str) -> DataFrame:
        """Return the target and prediction for each candidate and day in the given held-out splits."""
        return self.held_out.filter(in_split(*splits))

    def errors(self, split: str, digits: int | None = None) -> DataFrame:
        """Return the row counts of all splits and the three error metrics on `split` for each candidate."""
        count_cols = [
            lit(count).cast("bigint").alias(name)
            for name, count in self.series.sizes.items()
        ]
        return (
            self.forecasts(split)
            .groupBy("model_name", "candidate")
            .agg(*count_cols, *error_metrics(digits=digits))
        )

    def scores(self) -> DataFrame:
        """Return the validation `errors`, with the best candidate per model family flagged as `chosen`."""
        return flag_lowest_error(
            self.errors(VALID), "rmse", ["model_name"], "candidate"
        )


def try_candidates(
    series: SplitSeries, candidates: Sequence[Candidate]
) -> TuningResult:
    """Fit each candidate on the train split and predict the validation and test splits."""
    models = _fit_all(series, candidates, TRAIN) if series.sizes["train_rows"] else {}
    forecast_dfs = [
        predict_candidate(candidate, models.get(candidate), series.part(VALID, TEST))
        for candidate in candidates
    ]
    return TuningResult(
        series, models, materialize(reduce(DataFrame.unionByName, forecast_dfs))
    )


def tune(series: SplitSeries, candidates: Sequence[Candidate]) -> TuningResult:
    """Evaluate the candidates, report their validation scores and keep the best per model family.

    A seasonal model uses only dates, so it goes stale over the validation period. If selected, it is refitted on
    the train and validation splits before predicting the test split.
    """
    result = try_candidates(series, candidates)
    scores = report("Validation", result.scores())
    chosen = {
        Candidate(score["model_name"], score["candidate"])
        for score in scores
        if score["chosen"]
    }
    # A single candidate needs no validation, so it also works for a series too short to have a validation split.
    is_single = len(candidates) == 1
    best_models = {
        candidate: model
        for candidate, model in result.models.items()
        if is_single or candidate in chosen
    }
    held_out_df = result.held_out.filter(
        reduce(or_, map(_matches_candidate, best_models), lit(False))
    )

    seasonal_candidates = [
        candidate for candidate in best_models if candidate.model_name == SEASONAL
    ]
    for candidate, model in _fit_all(series, seasonal_candidates, TRAIN, VALID).items():
        best_models[candidate] = model
        is_stale = _matches_candidate(candidate) & in_split(TEST)
        held_out_df = materialize(
            held_out_df.filter(~is_stale).unionByName(
                predict_candidate(candidate, model, series.part(TEST))
            )
        )
    return TuningResult(series, best_models, held_out_df)


def predict_candidate(
    candidate: Candidate, model: Model | None, df: DataFrame
) -> DataFrame:
    """Return predictions labelled with the candidate and each row's split. Predictions are null if `model` is None."""
    scored_df = (
        df.withColumn("prediction", lit(None).cast("double"))
        if model is None
        else model.transform(df)
    )
    candidate_cols = [
        lit(candidate.model_name).alias("model_name"),
        lit(candidate.number).alias("candidate"),
    ]
    return scored_df.select(*candidate_cols, "split", *PREDICTION)


def _fit_all(
    series: SplitSeries, candidates: Sequence[Candidate], *splits: str
) -> dict[Candidate, Model]:
    row_count = sum(series.sizes[f"{split}_rows"] for split in splits)

    def try_fit(candidate: Candidate) -> dict[Candidate, Model]:
        try:
            return {
                candidate: fit_candidate(candidate, series.part(*splits), row_count)
            }
        except (*FIT_ERRORS, IllegalArgumentException) as error:
            log.warning(
                "%s candidate %d failed: %s",
                candidate.model_name,
                candidate.number,
                error,
            )
            return {}

    return reduce(
        or_,
        run_concurrently(
            series.rows.sparkSession, [partial(try_fit, c) for c in candidates]
        ),
        {},
    )


def _matches_candidate(candidate: Candidate) -> Column:
    return (col("model_name") == candidate.model_name) & (
        col("candidate") == candidate.number
    )
