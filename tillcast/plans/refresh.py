"""Retrain on new invoice lines and replace the production model only if the new model performs better."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillcast.functions.calendar import to_naive_utc
from tillcast.functions.metrics import error_metrics
from tillcast.models.candidates import FOREST, GRIDS, Candidate
from tillcast.models.selection import SplitSeries, tune
from tillcast.models.store import load_model, save_model
from tillcast.operators.registry import (
    PRODUCTION,
    build_release_events,
    get_version_stages,
)
from tillcast.operators.series import build_silver_series
from tillcast.operators.splits import TEST, build_modelling_table
from tillcast.plans.silver import merge_feed
from tillcast.plans.stages import once
from tillcast.plans.training import EXPERIMENT, record_runs
from tillcast.runtime import log, report
from tillcast.schemas import DAILY_REVENUE
from tillcast.sources import files
from tillcast.sources.layout import Layout
from tillcast.sources.scratch import materialize
from tillcast.sources.silver import SilverLayer
from tillcast.sources.tables import create_local_df, read_table, write_table
from tillcast.sources.tracking import ModelRegistry

_COMPARISON_SCHEMA = DAILY_REVENUE | {
    "old_prediction": "double",
    "new_prediction": "double",
}
_OUTCOME_SCHEMA = _COMPARISON_SCHEMA | {
    "production_version": "bigint",
    "served_prediction": "double",
}


def adopt_model(
    spark: SparkSession, base: str, model_path: str, experiment: str = EXPERIMENT
) -> None:
    """Promote an externally trained forest to production as a version with no run. Only the first call takes effect."""
    _register_version(
        spark, Layout(base), "adopted", experiment, None, model_path, promote=True
    )


def refresh_model(
    spark: SparkSession,
    base: str,
    name: str,
    feed: DataFrame | None = None,
    forests: Sequence[Candidate] = GRIDS[FOREST],
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Merge the feed into silver, train a forest, register it, and publish it if its test RMSE is strictly lower.

    Returns the test set with both models' predictions, plus the resulting production version and its predictions.
    Rerunning with the same `name` resumes from the stored model comparison and does not register another version.
    If any split is empty, training is skipped and the result is empty.
    """
    layout = Layout(base)
    run_id = f"refresh-{files.plain_name(name)}"
    silver = SilverLayer(spark, layout.silver)
    if feed is not None:
        merge_feed(feed, silver)
    series = SplitSeries.of(
        build_modelling_table(build_silver_series(silver.read_lines()))
    )
    if not all(series.sizes.values()):
        return create_local_df(spark, _OUTCOME_SCHEMA)

    def train_and_compare() -> None:
        record_runs(tune(series, forests), layout, experiment, lambda _: run_id)
        comparison = _with_predictions(
            series.part(TEST), layout.production_model, "old_prediction"
        )
        write_table(
            _with_predictions(comparison, layout.model(run_id), "new_prediction"),
            layout.gold(run_id),
        )

    once(spark, layout, run_id, train_and_compare)
    comparison = read_table(
        spark, layout.gold(run_id), dict(series.rows.dtypes) | _COMPARISON_SCHEMA
    )
    long_df = comparison.unpivot(
        "target", ["old_prediction", "new_prediction"], "model", "prediction"
    )
    rmse = {
        row["model"]: row["rmse"]
        for row in report("Test errors", long_df.groupBy("model").agg(*error_metrics()))
    }
    is_better = rmse["new_prediction"] < rmse["old_prediction"]
    version = _register_version(
        spark,
        layout,
        run_id,
        experiment,
        run_id,
        layout.model(run_id),
        promote=is_better,
    )
    served = _with_predictions(comparison, layout.production_model, "served_prediction")
    return materialize(
        served.withColumn("production_version", lit(version).cast("bigint")).select(
            *_OUTCOME_SCHEMA
        )
    )


def _with_predictions(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    scored = load_model(df.sparkSession, model_path).transform(df)
    return scored.select(*df.columns, col("prediction").alias(output_col))


def _register_version(
    spark: SparkSession,
    layout: Layout,
    release: str,
    experiment: str,
    run_id: str | None,
    source: str,
    promote: bool,
) -> int | None:
    """Register a version, publish it if its registry stage is Production, and return the current production version."""
    registry = ModelRegistry(spark, layout.registry)
    run = create_local_df(
        spark, {"experiment": "string", "run_id": "string"}, [(experiment, run_id)]
    )
    events = build_release_events(
        registry.events().filter(col("release") != release), run, to_naive_utc()
    )
    registry.record(
        release, events if promote else events.filter(col("stage") != PRODUCTION)
    )

    history = registry.events().filter(col("registered_name") == experiment)
    release_version = (
        history.filter(col("release") == release).agg(F.max("version_no")).first()[0]
    )
    prod_version = (
        get_version_stages(history)
        .filter(col("stage") == PRODUCTION)
        .agg(F.max("version_no"))
        .first()[0]
    )
    if release_version == prod_version:
        save_model(spark, load_model(spark, source), layout.production_model, FOREST)
    log.info(
        "Registered version %s of %s; version %s is in production",
        release_version,
        experiment,
        prod_version,
    )
    return prod_version
