"""Release a model: register the best logged run as a version and publish it to the production path."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_element_at

from tillcast.functions.calendar import to_naive_utc
from tillcast.models.candidates import FOREST, GRIDS, Candidate
from tillcast.models.selection import SplitSeries, try_candidates
from tillcast.models.store import load_model, save_model
from tillcast.operators.registry import build_release_events, get_version_stages
from tillcast.operators.splits import TEST
from tillcast.operators.tracking import (
    CANDIDATE_TAG,
    MODEL_PATH_TAG,
    select_best_runs,
    metric_columns,
)
from tillcast.plans.training import EXPERIMENT, record_runs
from tillcast.runtime import iter_concurrent_results, log
from tillcast.sources.layout import Layout
from tillcast.sources.tables import create_local_df
from tillcast.sources.tracking import ModelRegistry, get_run_table

_VERSION_KEYS = ["registered_name", "version_no"]
_RELEASE_SCHEMA = {
    "version_no": "bigint",
    "trained_run": "string",
    "test_rows": "bigint",
    "reloaded_rmse": "double",
}


class ModelVersion(NamedTuple):
    """A registered model version and its source run."""

    registered_name: str
    version_no: int
    run_id: str


def promote_best_runs(
    runs: DataFrame,
    registry: ModelRegistry,
    release: str,
    model_name: str = FOREST,
    released_at: datetime | None = None,
) -> DataFrame:
    """Register and promote each experiment's best run; return the new versions with their run_id.

    `release` is the idempotency key: calling again with the same name registers no additional versions.
    """
    history = registry.events().filter(col("release") != release)
    registry.record(
        release,
        build_release_events(
            history, select_best_runs(runs, model_name), to_naive_utc(released_at)
        ),
    )
    new_versions = registry.events().filter(
        (col("release") == release) & col("run_id").isNotNull()
    )
    return new_versions.select(*ModelVersion._fields)


def get_registry_snapshot(
    registry: ModelRegistry, new_versions: DataFrame
) -> DataFrame:
    """Return each version's current stage and run, with `is_new` flagging those in `new_versions`."""
    new_flags = new_versions.select(*_VERSION_KEYS, lit(True).alias("is_new"))
    versions = (
        get_version_stages(registry.events())
        .join(new_flags, _VERSION_KEYS, "left")
        .fillna(False, "is_new")
    )
    return versions.select(*_VERSION_KEYS, "stage", "run_id", "is_new")


def release_best_run(
    spark: SparkSession,
    base: str,
    release: str,
    model_name: str = FOREST,
    experiment: str = EXPERIMENT,
) -> ModelVersion | None:
    """Promote the experiment's best run and publish its saved model; return None if there is no matching run.

    The published run is the one recorded in the registry for this release, even when resuming after an interruption.
    Rerunning a superseded release publishes nothing.
    """
    layout = Layout(base)
    registry = ModelRegistry(spark, layout.registry)
    runs = get_run_table(spark, layout).read().filter(col("experiment") == experiment)
    if select_best_runs(runs, model_name).isEmpty():
        log.warning("%s has no %s run to release", experiment, model_name)
        return None

    experiment_filter = col("registered_name") == experiment
    registered = (
        promote_best_runs(runs, registry, release, model_name)
        .filter(experiment_filter)
        .first()
    )
    if registered is None:
        raise ValueError(f"The release name {release} is taken by another experiment")
    version = ModelVersion(*registered)
    latest_version_no = (
        registry.events().filter(experiment_filter).agg(F.max("version_no")).first()[0]
    )
    if version.version_no < latest_version_no:
        log.warning(
            "Release %s is superseded by version %d, which stays in production",
            release,
            latest_version_no,
        )
        return version

    model_path = runs.filter(col("run_id") == version.run_id).first()["tags"][
        MODEL_PATH_TAG
    ]
    save_model(
        spark, load_model(spark, model_path), layout.production_model, model_name
    )
    log.info(
        "Published run %s as version %d of %s",
        version.run_id,
        version.version_no,
        experiment,
    )
    return version


def evaluate_production_rmse(base: str, df: DataFrame) -> float:
    """Load the production model and compute its RMSE on `df`, using an evaluator independent of the training code."""
    scored = load_model(df.sparkSession, Layout(base).production_model).transform(df)
    return RegressionEvaluator(labelCol="target", metricName="rmse").evaluate(scored)


def release_in_turn(
    series: SplitSeries,
    base: str,
    candidates: Sequence[Candidate] = GRIDS[FOREST],
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Log each candidate as a run in order, each time releasing the best run so far and verifying the published model.

    Later candidates train while earlier ones are released. Returns one row per release with the version's final stage
    and the test RMSE of the newly trained run, the selected run (`chosen_release` is its candidate number) and
    the published model.
    """
    spark = series.rows.sparkSession
    layout = Layout(base)
    trials = iter_concurrent_results(
        spark,
        [partial(try_candidates, series, [candidate]) for candidate in candidates],
    )
    releases = []
    for trial, candidate in zip(trials, candidates, strict=True):
        for run_id in record_runs(trial, layout, experiment):
            version = release_best_run(
                spark, base, run_id, candidate.model_name, experiment
            )
            reloaded_rmse = evaluate_production_rmse(base, series.part(TEST))
            releases.append(
                (version.version_no, run_id, series.sizes["test_rows"], reloaded_rmse)
            )
    return _describe_releases(
        create_local_df(spark, _RELEASE_SCHEMA, releases), layout, experiment
    )


def _describe_releases(
    releases: DataFrame, layout: Layout, experiment: str
) -> DataFrame:
    """Add stages and metrics, read from the stored registry and run table to reflect what was actually persisted."""
    spark = releases.sparkSession
    events = (
        ModelRegistry(spark, layout.registry)
        .events()
        .filter(col("registered_name") == experiment)
    )
    runs = (
        get_run_table(spark, layout).read().select("run_id", "tags", *metric_columns())
    )
    trained_runs = runs.select(
        col("run_id").alias("trained_run"), col("rmse").alias("trained_rmse")
    )
    candidate_no = try_element_at("tags", lit(CANDIDATE_TAG)).try_cast("int")
    chosen_runs = runs.select(
        "run_id", candidate_no.alias("chosen_release"), col("rmse").alias("chosen_rmse")
    )
    return (
        releases.join(get_version_stages(events), "version_no")
        .join(trained_runs, "trained_run")
        .join(chosen_runs, "run_id")
        .select(
            "version_no",
            "stage",
            "test_rows",
            "trained_rmse",
            "chosen_release",
            "chosen_rmse",
            "reloaded_rmse",
        )
    )
