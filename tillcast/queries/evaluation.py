"""Error metrics and model comparisons for holdout forecasts stored by previous training sessions."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.candidates import MODEL_NAMES
from tillcast.operators import evaluation
from tillcast.operators.splits import TEST
from tillcast.sources.inputs import read_input
from tillcast.sources.layout import Layout
from tillcast.sources.scratch import scratch_folder
from tillcast.sources.tables import write_table


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and MAPE for each stored forecast series."""
    return evaluation.compute_series_errors(_read_holdout(spark, data_dir))


def validation_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate with the lowest validation RMSE for each session and model."""
    return evaluation.select_best_candidates(_read_holdout(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each session's models by test RMSE, then write and return the comparison table."""
    errors = evaluation.compute_model_errors(
        _read_holdout(spark, data_dir), evaluation.METRIC_DIGITS
    )
    output_dir = Layout(scratch_folder(spark, "comparison")).gold("model_comparison")
    return write_table(evaluation.rank_models(errors, ["session_id"]), output_dir)


def model_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test MAE and RMSE in long format, ranked per session and metric."""
    errors = evaluation.compute_model_errors(
        _read_holdout(spark, data_dir), evaluation.METRIC_DIGITS
    )
    return evaluation.rank_per_metric(errors, ["session_id"])


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual revenue and one forecast column per model for test dates shared by all four models."""
    forecasts = evaluation.filter_valid_forecasts(_read_holdout(spark, data_dir), TEST)
    return evaluation.pivot_forecasts(forecasts, MODEL_NAMES, ["session_id"])


def forecast_intervals(
    spark: SparkSession, data_dir: str, level: float = evaluation.INTERVAL_PERCENT
) -> DataFrame:
    """Return test forecasts with prediction intervals calibrated on validation errors, plus a coverage flag."""
    return evaluation.with_prediction_intervals(_read_holdout(spark, data_dir), level)


def _read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "holdout_forecasts")
