"""Nightly forecast job: builds features from bronze, checks drift and writes predictions, actuals and the log."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from tillcast.functions.calendar import to_naive_utc, timestamp_ntz_literal
from tillcast.models.store import Model, load_model
from tillcast.operators.features import (
    DRIFT_THRESHOLD,
    SERVING_FRAMES,
    build_features,
    compute_drift_statistics,
)
from tillcast.operators.series import (
    build_daily_ledger,
    build_serving_series,
    ledger_to_series,
)
from tillcast.runtime import log, report, run_concurrently
from tillcast.schemas import PREDICTION
from tillcast.sources.bronze import read_bronze
from tillcast.sources.layout import Layout, get_run_date_path
from tillcast.sources.prediction_log import restart_log
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_if_present, write_table


@dataclass
class NightlyForecast:
    """The nightly job for one base directory. `bronze` and `model_path` default to their standard paths under it.

    Every write is an idempotent overwrite, so an interrupted run can simply be rerun. An instance scans bronze
    once, however many dates it runs for; create a new instance to pick up new data or a new model.
    """

    spark: SparkSession
    base: str
    bronze: str | None = None
    model_path: str | None = None

    def run(
        self, run_at: datetime | None = None, as_of: date | None = None
    ) -> DataFrame:
        """Run the job and return its predictions. `run_at` defaults to now; `as_of` excludes later and undated lines."""
        features_df, _ = run_concurrently(
            self.spark, [lambda: self.write_features(as_of), lambda: self._model]
        )
        return self.publish(features_df, to_naive_utc(run_at))

    def catch_up(self, run_dates: Iterable[date]) -> None:
        """Backfill missed runs, oldest first. Each uses only the lines dated on or before its run date."""
        for run_date in sorted(run_dates):
            self.run(datetime.combine(run_date, time.max), as_of=run_date)

    def write_features(self, as_of: date | None = None) -> DataFrame:
        """Overwrite the feature table and report row counts per stage. This is the first phase of a run."""
        ledger_df = (
            self._ledger
            if as_of is None
            else self._ledger.filter(col("event_date") <= as_of)
        )
        daily_df = ledger_to_series(ledger_df)
        features_df = build_features(daily_df, SERVING_FRAMES)
        written_df, _ = run_concurrently(
            self.spark,
            [
                lambda: write_table(features_df, self._layout.features),
                lambda: report(
                    "Rows", _count_rows_by_stage(ledger_df, daily_df, features_df)
                ),
            ],
        )
        return written_df

    def publish(self, features_df: DataFrame, run_at: datetime) -> DataFrame:
        """Check drift, score, and overwrite the run date's predictions, the actuals and the log (the second phase)."""

        def write_predictions() -> DataFrame:
            output_path = get_run_date_path(self._layout.predictions, run_at.date())
            return write_table(
                self._model.transform(features_df).select(*PREDICTION), output_path
            )

        actuals_df = features_df.select("event_date", col("target").alias("actual"))
        steps = [
            write_predictions,
            lambda: write_table(actuals_df, self._layout.actuals),
            lambda: check_drift(features_df),
        ]
        predictions_df = run_concurrently(self.spark, steps)[0]
        # Write the log last, because new log lines trigger a monitoring stream to read the actuals.
        restart_log(
            predictions_df.withColumn("logged_at", timestamp_ntz_literal(run_at)),
            self._layout,
        )
        return predictions_df

    def latest_days(self, n: int) -> list[date]:
        """Return the last `n` dates that have lines in bronze, oldest first."""
        date_rows = (
            self._ledger.select("event_date")
            .dropna()
            .orderBy(desc("event_date"))
            .take(n)
        )
        return sorted(event_date for (event_date,) in date_rows)

    def all_predictions(self) -> DataFrame:
        """Read the predictions for all run dates."""
        return read_if_present(
            self.spark, self._layout.predictions, {"run_date": "date"} | PREDICTION
        )

    @property
    def _layout(self) -> Layout:
        return Layout(self.base)

    @cached_property
    def _ledger(self) -> DataFrame:
        return materialize(
            build_daily_ledger(
                read_bronze(self.spark, self.bronze or self._layout.bronze, check=True)
            )
        )

    @cached_property
    def _model(self) -> Model:
        return load_model(self.spark, self.model_path or self._layout.production_model)


def check_drift(features_df: DataFrame) -> bool:
    """Report a feature table's drift statistics, warn if the threshold is exceeded, and return the alert flag."""
    (drift_stats,) = report("Drift", compute_drift_statistics(features_df))
    if drift_stats["alert"]:
        log.warning(
            "lag_1 deviates by %.2f, above the limit of %.0f",
            drift_stats["std_lag1"],
            DRIFT_THRESHOLD,
        )
    return drift_stats["alert"]


def score_products(
    spark: SparkSession,
    base: str,
    bronze: str | None = None,
    model_path: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Score every day of every product's series and overwrite the run date's product predictions."""
    layout = Layout(base)
    keys = ["stock_code"]
    features_df = build_features(
        build_serving_series(read_bronze(spark, bronze or layout.bronze), keys),
        SERVING_FRAMES,
        keys,
    )
    scored_df = load_model(spark, model_path or layout.production_model).transform(
        features_df
    )
    output_path = get_run_date_path(
        layout.product_predictions, run_date or to_naive_utc().date()
    )
    return write_table(scored_df.select(*keys, *PREDICTION), output_path)


def _count_rows_by_stage(
    ledger_df: DataFrame, daily_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Count rows per stage from the daily aggregates, avoiding a rescan. Clean lines have both a date and revenue."""
    counts_df = (
        ledger_df.select("raw_lines")
        .unionByName(
            daily_df.selectExpr("line_count AS clean_lines", "1 AS daily_rows"),
            allowMissingColumns=True,
        )
        .unionByName(
            features_df.selectExpr("1 AS feature_rows"), allowMissingColumns=True
        )
    )
    return counts_df.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns]
    )
