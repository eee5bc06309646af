"""Bootstrap job: runs the full pipeline from CSV exports through the first nightly forecast."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.calendar import to_naive_utc
from tillcast.models.candidates import FOREST, GRIDS, Candidate
from tillcast.models.selection import SplitSeries, tune
from tillcast.operators.series import build_silver_series
from tillcast.operators.splits import build_modelling_table
from tillcast.plans.ingest import ingest_exports
from tillcast.plans.nightly import NightlyForecast
from tillcast.plans.release import release_best_run
from tillcast.plans.silver import refresh_silver
from tillcast.plans.stages import once
from tillcast.plans.training import record_runs
from tillcast.sources import files
from tillcast.sources.layout import Layout
from tillcast.sources.silver import SilverLayer


def bootstrap(
    spark: SparkSession,
    landing: str,
    base: str,
    run_at: datetime | None = None,
    forests: Sequence[Candidate] = GRIDS[FOREST],
) -> DataFrame:
    """Ingest and clean exports, train and release a random forest, run the nightly job and return its predictions.

    Each stage writes a completion marker and is skipped on rerun; reruns reuse the first attempt's `run_at`.
    If the history is too short to train on, no model is released and there are no predictions.
    """
    layout = Layout(base)
    nightly_job = NightlyForecast(spark, base)
    run_stage = partial(once, spark, layout)

    def train() -> None:
        lines_df = SilverLayer(spark, layout.silver).read_lines()
        record_runs(
            tune(
                SplitSeries.of(build_modelling_table(build_silver_series(lines_df))),
                forests,
            ),
            layout,
        )

    state_path = f"{base}/bootstrap.json"
    run_stage(
        "start",
        lambda: files.write_json(
            spark, state_path, {"run_at": to_naive_utc(run_at).isoformat()}
        ),
    )
    first_run_at = datetime.fromisoformat(files.read_json(spark, state_path)["run_at"])
    run_stage("bronze", lambda: ingest_exports(spark, landing, layout.bronze))
    run_stage("silver", lambda: refresh_silver(spark, layout.bronze, layout.silver))
    run_stage("training", train)
    run_stage("release", lambda: release_best_run(spark, base, "bootstrap"))
    if files.exists(spark, layout.production_model):
        run_stage("forecast", lambda: nightly_job.run(first_run_at))
    return (
        nightly_job.all_predictions()
        .filter(col("run_date") == first_run_at.date())
        .drop("run_date")
    )
