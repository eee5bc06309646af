"""Distributed training of a single model. Random forests and gradient boosting use Spark ML pipelines."""

from collections.abc import Sequence
from math import ceil

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log10, rint

from tillcast.models.candidates import (
    BOOSTING,
    FOREST,
    LINEAR,
    SEASONAL,
    SEED,
    SIGNIFICANT_DIGITS,
    Candidate,
)
from tillcast.models.linear import fit_linear_distributed
from tillcast.models.seasonal import fit_seasonal_distributed
from tillcast.models.store import Model
from tillcast.schemas import FEATURE_ROW, FEATURES
from tillcast.sources.scratch import materialize

# Each task sends statistics for all active nodes at every tree level, so it needs enough rows to amortise that cost.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 500_000
PREFERRED_TASKS = 64

# Estimator class and fixed parameters for each model family.
# Caching node IDs avoids sending the whole forest to the executors at every level. The cache's lineage is bounded
# by the tree depth and starts from checkpointed data, so it needs no further checkpointing.
_ESTIMATORS = {
    FOREST: (
        RandomForestRegressor,
        {"seed": SEED, "cacheNodeIds": True, "checkpointInterval": -1},
    ),
    BOOSTING: (GBTRegressor, {"seed": SEED}),
}
_PARAMETER_NAMES = {
    "trees": "numTrees",
    "depth": "maxDepth",
    "min_leaf": "minInstancesPerNode",
    "iterations": "maxIter",
    "step": "stepSize",
}


def fit_candidate(
    candidate: Candidate, train_df: DataFrame, row_count: int, keys: Sequence[str] = ()
) -> Model:
    """Fit one model on all training rows, which may span multiple series identified by `keys`."""
    if candidate.model_name == LINEAR:
        return fit_linear_distributed(train_df)
    if candidate.model_name == SEASONAL:
        return fit_seasonal_distributed(train_df, **candidate.settings)
    return build_pipeline(candidate).fit(
        prepare_training_data(train_df, row_count, keys)
    )


def build_pipeline(candidate: Candidate) -> Pipeline:
    """Build an unfitted, seeded pipeline for a random forest or gradient boosting candidate."""
    estimator_cls, fixed_params = _ESTIMATORS[candidate.model_name]
    hyperparams = {
        _PARAMETER_NAMES[name]: value for name, value in candidate.settings.items()
    }
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(
        stages=[
            assembler,
            estimator_cls(labelCol="target", **fixed_params, **hyperparams),
        ]
    )


def prepare_training_data(
    train_df: DataFrame, row_count: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint the training data with deterministic partitioning and sort order.

    Spark ML draws bootstrap samples by partition and row position. A layout that depends only on the data keeps the
    samples identical across reruns, cluster sizes and task retries.
    """
    double_cols = [name for name, dtype in FEATURE_ROW.items() if dtype == "double"]
    sorted_df = (
        train_df.withColumns(
            {name: _round_significant(col(name)) for name in double_cols}
        )
        .repartition(_task_count(row_count), *keys, "event_date")
        .sortWithinPartitions(*keys, "event_date")
    )
    return materialize(sorted_df.select("target", *FEATURES))


def _task_count(row_count: int) -> int:
    """Return the task count, preferring a power of two because it divides evenly across common core counts."""
    num_tasks = 1
    while (
        num_tasks < PREFERRED_TASKS and row_count >= 2 * num_tasks * MIN_ROWS_PER_TASK
    ):
        num_tasks *= 2
    return max(num_tasks, ceil(row_count / MAX_ROWS_PER_TASK))


def _round_significant(value: Column) -> Column:
    magnitude = floor(log10(greatest(F.abs(value), lit(1e-100))))
    scale = F.pow(10.0, SIGNIFICANT_DIGITS - 1 - magnitude)
    return rint(value * scale) / scale
