"""Multi-series training jobs: per product, per country, pooled across products, and monthly backtests.

Each job takes silver lines and the `key` column that identifies each series.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillcast.functions.calendar import month_start
from tillcast.functions.metrics import error_metrics, mae, rmse
from tillcast.models.candidates import (
    DEFAULT_CANDIDATES,
    FOREST,
    GRIDS,
    LINEAR,
    SEASONAL,
    Candidate,
)
from tillcast.models.per_series import SeriesFits, fit_per_series, repartition_by_series
from tillcast.models.pipelines import fit_candidate
from tillcast.models.store import save_model
from tillcast.operators.evaluation import flag_lowest_error
from tillcast.operators.features import TRAINING_FRAMES, build_features
from tillcast.operators.series import build_silver_series
from tillcast.operators.splits import (
    SPLITS,
    TEST,
    TRAIN,
    VALID,
    in_split,
    build_modelling_table,
    build_monthly_folds,
    split_by_shared_dates,
    split_by_time,
)
from tillcast.runtime import report, run_concurrently
from tillcast.schemas import PREDICTION
from tillcast.sources.layout import Layout
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import write_table


def linear_per_series(
    lines: DataFrame, key: str, base: str, min_rows: int = 40
) -> DataFrame:
    """Fit a linear model to each series, write the coefficients and return each split's size and RMSE."""
    fits = fit_per_series(
        build_modelling_table(_build_segment_series(lines, key), [key], min_rows),
        GRIDS[LINEAR],
        [key],
    )
    write_table(fits.coefficients(), Layout(base).gold(f"linear_coefficients_by_{key}"))
    return fits.scores().drop("model_name", "candidate", "chosen", "failure")


def seasonal_per_series(
    lines: DataFrame,
    key: str,
    base: str,
    min_days: int = 100,
    candidates: Sequence[Candidate] = GRIDS[SEASONAL],
) -> DataFrame:
    """Tune the seasonal model per series, refit the best candidates, then write and return their test predictions.

    Also writes a table with each candidate's error metrics or failure reason.
    """
    layout = Layout(base)
    fits = fit_per_series(
        split_by_time(_build_segment_series(lines, key), [key], min_days, SPLITS),
        candidates,
        [key],
        refit=True,
    )
    predictions = fits.test_forecasts().select(key, *PREDICTION, "candidate")
    saved_predictions, _ = run_concurrently(
        lines.sparkSession,
        [
            lambda: write_table(
                predictions, layout.gold(f"seasonal_predictions_by_{key}")
            ),
            lambda: write_table(
                fits.scores(), layout.gold(f"seasonal_scores_by_{key}")
            ),
        ],
    )
    return saved_predictions


def choose_family_per_series(
    lines: DataFrame,
    key: str,
    base: str,
    min_rows: int = 100,
    candidates: Sequence[Candidate] = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Select the best model family per series, write its test predictions and return each family's error metrics."""
    fits = fit_per_series(
        build_modelling_table(_build_segment_series(lines, key), [key], min_rows),
        candidates,
        [key],
    )
    family_fits = SeriesFits(
        flag_lowest_error(
            fits.table.filter("chosen"), "valid_rmse", [key], "model_name"
        ),
        fits.keys,
    )
    predictions = family_fits.test_forecasts().select(key, "model_name", *PREDICTION)
    write_table(predictions, Layout(base).gold(f"chosen_predictions_by_{key}"))
    return family_fits.scores().drop("candidate", "failure")


def pool_series(
    lines: DataFrame, key: str, base: str, candidate: Candidate = GRIDS[FOREST][0]
) -> DataFrame:
    """Fit and save one pooled model for all series, report its error metrics and return its test predictions."""
    spark = lines.sparkSession
    df = split_by_shared_dates(
        materialize(
            build_features(_build_segment_series(lines, key), TRAINING_FRAMES, [key])
        )
    )
    train = df.filter(in_split(TRAIN))
    train_count = train.count()
    if not train_count:
        return train.withColumn("prediction", lit(None).cast("double")).select(
            key, *PREDICTION
        )
    model = fit_candidate(candidate, train, train_count, [key])

    def evaluate() -> DataFrame:
        held_out = materialize(
            model.transform(df.filter(in_split(VALID, TEST))).select(
                key, "split", *PREDICTION
            )
        )
        report("Held-out errors", held_out.groupBy("split").agg(*error_metrics()))
        return held_out.filter(in_split(TEST)).drop("split")

    path = Layout(base).model(f"pooled_by_{key}")
    predictions, _ = run_concurrently(
        spark, [evaluate, lambda: save_model(spark, model, path, candidate.model_name)]
    )
    return predictions


def backtest(
    lines: DataFrame,
    keys: Sequence[str] = (),
    min_train_rows: int = 180,
    candidate: Candidate = GRIDS[LINEAR][0],
) -> DataFrame:
    """Run a monthly expanding-window backtest; return each month's error metrics and the lag_1 baseline RMSE.

    A separate model is fitted for each series and month, all in a single stage.
    """
    fold_keys = [*keys, "month_start"]
    features = materialize(
        build_features(build_silver_series(lines, keys), TRAINING_FRAMES, keys)
    )
    forecasts = fit_per_series(
        build_monthly_folds(features, min_train_rows, keys), [candidate], fold_keys
    ).test_forecasts()
    metrics = forecasts.groupBy(*fold_keys, "train_rows", "test_rows").agg(
        mae().alias("mae"), rmse().alias("rmse")
    )
    by_month = features.groupBy(*keys, month_start("event_date").alias("month_start"))
    return metrics.join(
        by_month.agg(rmse(prediction="lag_1").alias("naive_rmse")), fold_keys
    )


def _build_segment_series(lines: DataFrame, key: str) -> DataFrame:
    return repartition_by_series(build_silver_series(lines, [key]), [key])
