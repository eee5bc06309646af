"""Holdout forecast evaluation: error metrics, candidate selection and model comparison."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from tillcast.functions.metrics import error_metrics, rmse
from tillcast.functions.parsing import is_finite
from tillcast.operators.ranking import rank_all, with_rank
from tillcast.operators.splits import TEST, VALID, in_split
from tillcast.sources.scratch import materialize

# Decimal places used when comparing and publishing error metrics.
METRIC_DIGITS = 4
# Features that also serve as naive baseline forecasts.
BASELINES = ("lag_1", "lag_7", "rolling_mean_7", "rolling_mean_28")
INTERVAL_PERCENT = 80

_MODEL_KEYS = ("session_id", "model_name")


def filter_valid_forecasts(holdout: DataFrame, phase: str | None = None) -> DataFrame:
    """Return forecasts with a finite actual and prediction, optionally filtered to one phase."""
    finite_df = holdout.filter(is_finite(col("actual")) & is_finite(col("prediction")))
    return finite_df if phase is None else finite_df.filter(col("phase") == phase)


def compute_series_errors(holdout: DataFrame) -> DataFrame:
    """Compute error metrics per session, model, phase and candidate."""
    by_series = filter_valid_forecasts(holdout).groupBy(
        *_MODEL_KEYS, "phase", "candidate"
    )
    return by_series.agg(count("*").alias("row_count"), *error_metrics("actual"))


def select_best_candidates(holdout: DataFrame) -> DataFrame:
    """Select the candidate with the lowest validation RMSE per session and model. Ties go to the earlier one."""
    by_candidate = (
        filter_valid_forecasts(holdout, VALID)
        .filter(col("candidate").isNotNull())
        .groupBy(*_MODEL_KEYS, "candidate")
    )
    scores = by_candidate.agg(
        F.round(rmse("actual"), METRIC_DIGITS).alias("valid_rmse"),
        count("*").alias("valid_rows"),
    )
    best_candidates = scores.groupBy(*_MODEL_KEYS).agg(
        F.min(struct("valid_rmse", "candidate", "valid_rows")).alias("best"),
        count("*").alias("candidates_compared"),
    )
    return best_candidates.select(
        *_MODEL_KEYS,
        "best.candidate",
        "best.valid_rmse",
        "best.valid_rows",
        "candidates_compared",
    )


def with_prediction_intervals(
    holdout: DataFrame, level: float = INTERVAL_PERCENT
) -> DataFrame:
    """Return test forecasts with a `level` percent prediction interval and a coverage flag.

    Uses split conformal prediction: the margin is the k-th smallest of the n absolute validation errors of the
    model's best candidate, where k = ceil((n + 1) * level / 100). The bounds are null if there are fewer than k errors.
    """
    if not 0 < level <= 100:
        raise ValueError("The level is a percentage above 0")
    coverage = Fraction(str(level)) / 100
    abs_error = F.abs(col("prediction") - col("actual"))
    numerator_sql = f"(CAST(valid_rows AS decimal(18)) + 1) * {coverage.numerator}BD + {coverage.denominator - 1}BD"
    best_candidates = select_best_candidates(holdout).selectExpr(
        *_MODEL_KEYS,
        "candidate",
        f"({numerator_sql}) DIV {coverage.denominator}BD AS k",
    )
    validation_forecasts = filter_valid_forecasts(holdout, VALID).join(
        best_candidates, [*_MODEL_KEYS, "candidate"]
    )
    errors = validation_forecasts.select(
        *_MODEL_KEYS,
        "k",
        abs_error.alias("margin"),
        monotonically_increasing_id().alias("row_no"),
    )
    # Rank globally across models so that a model's errors do not have to fit in a single task.
    ranked_errors = rank_all(materialize(errors), [*_MODEL_KEYS, "margin", "row_no"])
    quantile_ranks = ranked_errors.groupBy(*_MODEL_KEYS).agg(
        (F.min("place") + F.min("k") - 1).alias("place")
    )
    margins = ranked_errors.join(quantile_ranks, [*_MODEL_KEYS, "place"]).select(
        *_MODEL_KEYS, "margin"
    )
    test_forecasts = filter_valid_forecasts(holdout, TEST).join(
        margins, list(_MODEL_KEYS), "left"
    )
    return test_forecasts.select(
        *(*_MODEL_KEYS, "event_date", "actual", "prediction"),
        (col("prediction") - col("margin")).alias("lower_bound"),
        (col("prediction") + col("margin")).alias("upper_bound"),
        (abs_error <= col("margin")).alias("is_covered"),
    )


def flag_lowest_error(
    scores: DataFrame, error_col: str, group_cols: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Add a `chosen` flag marking the lowest non-null error in each group. Intended for small groups."""
    window = Window.partitionBy(*group_cols).orderBy(
        asc_nulls_last(error_col), tie_breaker
    )
    return scores.withColumn(
        "chosen", (row_number().over(window) == 1) & col(error_col).isNotNull()
    )


def compute_model_errors(holdout: DataFrame, digits: int | None = None) -> DataFrame:
    """Compute test errors per session and model, with one column per metric."""
    return (
        filter_valid_forecasts(holdout, TEST)
        .groupBy(*_MODEL_KEYS)
        .agg(*error_metrics("actual", digits=digits))
    )


def rank_models(errors: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rank the models in each group by ascending RMSE, then by name."""
    metric_cols = [
        name for name in errors.columns if name not in (*group_cols, "model_name")
    ]
    return with_rank(errors, group_cols, ["rmse", "model_name"]).select(
        *group_cols, "model_name", "place", *metric_cols
    )


def rank_per_metric(errors: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot MAE and RMSE to long format and rank the models per group and metric."""
    metric_cols = [col("mae").alias("MAE"), col("rmse").alias("RMSE")]
    unpivoted_df = errors.unpivot(
        [*group_cols, "model_name"], metric_cols, "metric", "metric_value"
    )
    return with_rank(
        unpivoted_df, [*group_cols, "metric"], ["metric_value", "model_name"]
    )


def pivot_forecasts(
    forecasts: DataFrame, model_names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one column per model for dates common to all models, taking the actual from the first model.

    Uses a single aggregation instead of one join per model, so duplicate dates are averaged rather than fanned out.
    """

    def avg_for_model(model_name: str, col_name: str) -> Column:
        return avg(when(col("model_name") == model_name, col(col_name)))

    by_day = forecasts.filter(col("model_name").isin(*model_names)).groupBy(
        *group_cols, "event_date"
    )
    prediction_cols = [
        avg_for_model(name, "prediction").alias(name.lower().replace(" ", "_"))
        for name in model_names
    ]
    return by_day.agg(
        avg_for_model(model_names[0], "actual").alias("actual"), *prediction_cols
    ).dropna()


def compute_baseline_errors(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute validation and test errors using each baseline feature as the prediction."""
    holdout = features.filter(in_split(VALID, TEST))
    forecasts = holdout.unpivot(
        [*keys, "split", "target"], list(BASELINES), "baseline", "prediction"
    )
    return forecasts.groupBy(*keys, "baseline", "split").agg(
        count("*").alias("row_count"), *error_metrics()
    )
