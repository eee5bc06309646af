"""Recursive multi-step forecasting, where each prediction is fed back as history for the next step."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    col,
    collect_list,
    date_add,
    desc,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from tillcast.functions.calendar import calendar_features
from tillcast.models.forest import (
    Forest,
    BroadcastForest,
    average_across_shards,
    as_matrix,
)
from tillcast.models.store import Model
from tillcast.operators.features import (
    HISTORY_ROWS,
    LAGS,
    SERVING_FRAMES,
    WindowFrames,
    features_from_history,
)
from tillcast.operators.ranking import top_k_per_group
from tillcast.sources.scratch import materialize

HORIZON_DAYS = 14


def forecast_ahead(
    series_df: DataFrame,
    model: Model,
    keys: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
    frames: WindowFrames = SERVING_FRAMES,
) -> DataFrame:
    """Forecast `horizon` calendar days past the end of each series that has a full history window.

    Each series is aggregated to one row holding its last 28 values, which is all the features need. Each step then
    appends to that row, so no further shuffle is required.
    """
    if horizon < 1:
        raise ValueError("The horizon is at least one day")
    latest_df = top_k_per_group(series_df, HISTORY_ROWS, keys, [desc("event_date")])
    history_df = latest_df.groupBy(*keys).agg(
        F.max("event_date").alias("last_day"),
        sort_array(collect_list(struct("event_date", "target")))["target"].alias(
            "history"
        ),
    )
    forecast_fn = (
        _forecast_single_pass
        if isinstance(model, BroadcastForest)
        else _forecast_stepwise
    )
    extended_df = forecast_fn(
        history_df.filter(size("history") == HISTORY_ROWS), model, horizon, frames
    )

    predictions = posexplode(F.slice("history", HISTORY_ROWS + 1, horizon)).alias(
        "position", "prediction"
    )
    step = col("position") + 1
    return extended_df.select(*keys, "last_day", predictions).select(
        *keys,
        step.alias("step"),
        date_add("last_day", step).alias("event_date"),
        "prediction"
    )


def _forecast_stepwise(
    tails: DataFrame, model: Model, horizon: int, frames: WindowFrames
) -> DataFrame:
    """Forecast with any model, at the cost of one checkpointed pass per step."""
    for step in range(1, horizon + 1):
        day = date_add("last_day", step)
        features_df = tails.withColumns(
            {"event_date": day} | features_from_history(col("history"), day, frames)
        )
        extended_df = model.transform(features_df).withColumn(
            "history", array_append("history", col("prediction"))
        )
        tails = materialize(extended_df.select(*tails.columns))
    return tails


def _forecast_single_pass(
    tails: DataFrame, forest: BroadcastForest, horizon: int, frames: WindowFrames
) -> DataFrame:
    """Forecast all steps in one pass with a broadcast forest of any size, vectorised over batches of series."""
    shards = forest.shards

    @arrow_udf("array<double>")
    def extend_history(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        predict = average_across_shards(shards, Forest.predict)
        for history, calendar in batches:
            values = as_matrix(history, HISTORY_ROWS)
            date_features = (
                calendar.flatten().to_numpy().reshape(len(values), horizon, -1)
            )
            for step in range(horizon):
                short_window = values[:, -frames.short :]
                long_window = values[:, -frames.long :]
                rolling_stats = [
                    short_window.mean(axis=1),
                    short_window.std(axis=1, ddof=1),
                    long_window.mean(axis=1),
                ]
                features = np.column_stack(
                    [
                        *(values[:, -lag] for lag in LAGS),
                        *rolling_stats,
                        date_features[:, step],
                    ]
                )
                values = np.column_stack([values, predict(features)])
            offsets = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
            yield pa.ListArray.from_arrays(offsets, values.ravel())

    def build_calendar_array(step: Column) -> Column:
        return array(*calendar_features(date_add("last_day", step)).values())

    calendar_col = flatten(
        transform(sequence(lit(1), lit(horizon)), build_calendar_array)
    )
    return tails.withColumn("history", extend_history("history", calendar_col))
