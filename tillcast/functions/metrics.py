"""Aggregate expressions for forecast error metrics. All support map-side aggregation and skip rows with null inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, stddev_samp, try_divide, when

# Actuals this close to zero have no meaningful percentage error.
MAPE_EPSILON = 1e-8


def mae(actual: str = "target", prediction: str = "prediction") -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(col(prediction) - col(actual)))


def rmse(actual: str = "target", prediction: str = "prediction") -> Column:
    """Compute the root mean squared error."""
    error = col(prediction) - col(actual)
    return sqrt(avg(error * error))


def mape_percent(actual: str = "target", prediction: str = "prediction") -> Column:
    """Compute the mean absolute percentage error, excluding rows whose actual is zero or near zero."""
    y_true = col(actual)
    return 100 * avg(
        when(F.abs(y_true) > MAPE_EPSILON, F.abs((col(prediction) - y_true) / y_true))
    )


def error_metrics(
    actual: str = "target", prediction: str = "prediction", digits: int | None = None
) -> list[Column]:
    """Return the mae, rmse and mape_percent columns, rounded if `digits` is given."""
    metrics = {
        "mae": mae(actual, prediction),
        "rmse": rmse(actual, prediction),
        "mape_percent": mape_percent(actual, prediction),
    }
    return _round_and_alias(metrics, digits)


def prediction_statistics(digits: int | None = None) -> list[Column]:
    """Return the mean, min, max and sample standard deviation of the predictions, rounded if `digits` is given."""
    statistics = {
        "mean_prediction": avg("prediction"),
        "min_prediction": F.min("prediction"),
        "max_prediction": F.max("prediction"),
        "std_prediction": stddev_samp("prediction"),
    }
    return _round_and_alias(statistics, digits)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return try_divide(100.0 * part, total)


def _round_and_alias(exprs: dict[str, Column], digits: int | None) -> list[Column]:
    return [
        (expr if digits is None else F.round(expr, digits)).alias(name)
        for name, expr in exprs.items()
    ]
