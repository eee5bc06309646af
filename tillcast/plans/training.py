"""Train on the shop's daily revenue: tune each model family, then compare and log the best models."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.calendar import to_naive_utc
from tillcast.functions.metrics import error_metrics
from tillcast.models.candidates import ALL_CANDIDATES, DEFAULT_CANDIDATES, Candidate
from tillcast.models.selection import (
    SplitSeries,
    TuningResult,
    predict_candidate,
    try_candidates,
    tune,
)
from tillcast.models.store import load_model, save_model
from tillcast.operators.evaluation import (
    METRIC_DIGITS,
    pivot_forecasts,
    rank_models,
    rank_per_metric,
)
from tillcast.operators.series import build_silver_series
from tillcast.operators.splits import TEST, VALID, build_modelling_table
from tillcast.operators.tracking import CANDIDATE_TAG, MODEL_PATH_TAG, results_to_runs
from tillcast.plans.silver import refresh_silver
from tillcast.runtime import report, run_concurrently
from tillcast.schemas import PREDICTION, RUN
from tillcast.sources.layout import Layout
from tillcast.sources.silver import SilverLayer
from tillcast.sources.tables import create_local_df, write_table
from tillcast.sources.tracking import log_runs, get_run_table

EXPERIMENT = "shop_revenue"

_RUN_DETAILS_SCHEMA = {"model_name": "string", "candidate": "int"} | {
    name: RUN[name] for name in ("run_id", "params", "tags")
}


def train_models(
    spark: SparkSession,
    base: str,
    bronze: str | None = None,
    candidates: Sequence[Candidate] = ALL_CANDIDATES,
    experiment: str = EXPERIMENT,
    keep_silver: bool = False,
) -> DataFrame:
    """Rebuild silver, tune each model family, save and log the best models, and return their test set comparison.

    Also writes two gold tables for charts: the metrics in long format and the forecasts in wide format.
    With `keep_silver`, the existing silver lines are reused, including any batches merged into them.
    """
    layout = Layout(base)
    if not keep_silver:
        refresh_silver(
            spark, bronze or layout.bronze, layout.silver, with_customers=False
        )
    lines = SilverLayer(spark, layout.silver).read_lines()
    best = tune(
        SplitSeries.of(build_modelling_table(build_silver_series(lines))), candidates
    )

    predictions = best.forecasts(TEST).select("model_name", *PREDICTION, "candidate")
    metrics = best.errors(TEST, METRIC_DIGITS).drop("candidate")
    families = list(dict.fromkeys(candidate.model_name for candidate in candidates))
    wide_forecasts = pivot_forecasts(
        predictions.withColumnRenamed("target", "actual"), families
    )
    comparison, *_ = run_concurrently(
        spark,
        [
            lambda: write_table(rank_models(metrics), layout.gold("model_comparison")),
            lambda: write_table(predictions, layout.test_predictions, ["model_name"]),
            lambda: write_table(
                rank_per_metric(metrics), layout.gold("model_metrics_long")
            ),
            lambda: write_table(wide_forecasts, layout.gold("forecast_comparison")),
            lambda: record_runs(best, layout, experiment),
        ],
    )
    return comparison


def forecast_family(
    series: SplitSeries, family: Sequence[Candidate], base: str
) -> TuningResult:
    """Tune one model family, report the best model's held-out metrics and overwrite the family's gold predictions."""
    (model_name,) = {candidate.model_name for candidate in family}
    best = tune(series, family)
    metrics = (
        best.forecasts(VALID, TEST).groupBy("model_name", "split").agg(*error_metrics())
    )
    partition_path = f"{Layout(base).test_predictions}/model_name={model_name}"
    run_concurrently(
        series.rows.sparkSession,
        [
            lambda: report("Held-out errors", metrics),
            lambda: write_table(
                best.forecasts(TEST).select(*PREDICTION, "candidate"), partition_path
            ),
        ],
    )
    return best


def record_runs(
    trial: TuningResult,
    layout: Layout,
    experiment: str = EXPERIMENT,
    run_id_factory: Callable[[Candidate], str] = lambda _: uuid.uuid4().hex,
) -> list[str]:
    """Save each fitted model under its run ID (a new UUID by default) and log its parameters, test metrics and path."""
    spark = trial.held_out.sparkSession
    run_ids = {candidate: run_id_factory(candidate) for candidate in trial.models}

    def save(candidate: Candidate, run_id: str) -> tuple:
        save_model(
            spark, trial.models[candidate], layout.model(run_id), candidate.model_name
        )
        tags = {MODEL_PATH_TAG: layout.model(run_id), CANDIDATE_TAG: candidate.number}
        return (
            candidate.model_name,
            candidate.number,
            run_id,
            _stringify_values(candidate.settings),
            _stringify_values(tags),
        )

    if details := run_concurrently(
        spark,
        [partial(save, candidate, run_id) for candidate, run_id in run_ids.items()],
    ):
        results = trial.errors(TEST).join(
            create_local_df(spark, _RUN_DETAILS_SCHEMA, details),
            ["model_name", "candidate"],
        )
        log_runs(
            get_run_table(spark, layout),
            uuid.uuid4().hex,
            results_to_runs(results, experiment, to_naive_utc()),
        )
    return list(run_ids.values())


def check_reload(
    series: SplitSeries, base: str, candidates: Sequence[Candidate] = DEFAULT_CANDIDATES
) -> DataFrame:
    """Save and reload each fitted model, and return the original and reloaded test predictions side by side."""
    spark = series.rows.sparkSession
    trial = try_candidates(series, candidates)

    def reload_and_predict(candidate: Candidate) -> DataFrame:
        reloaded_model = None
        if candidate in trial.models:
            path = Layout(base).model(
                f"{candidate.model_name.lower().replace(' ', '_')}_{candidate.number}"
            )
            save_model(spark, trial.models[candidate], path, candidate.model_name)
            reloaded_model = load_model(spark, path)
        return predict_candidate(candidate, reloaded_model, series.part(TEST))

    forecast_dfs = run_concurrently(
        spark, [partial(reload_and_predict, candidate) for candidate in candidates]
    )
    reloaded = reduce(DataFrame.unionByName, forecast_dfs).withColumnRenamed(
        "prediction", "reloaded_prediction"
    )
    comparison = trial.forecasts(TEST).join(
        reloaded.drop("split", "target"), ["model_name", "candidate", "event_date"]
    )
    return comparison.select("model_name", *PREDICTION, "reloaded_prediction")


def _stringify_values(values: Mapping[str, object]) -> dict[str, str]:
    return {name: str(value) for name, value in values.items()}
