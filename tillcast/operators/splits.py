"""Chronological splits. Each adds a `split` label so that models are never evaluated on dates before their training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    lit,
    rank,
    row_number,
    when,
)

from tillcast.functions.calendar import month_start
from tillcast.operators.features import TRAINING_FRAMES, build_features

TRAIN = "train"
VALID = "valid"
TEST = "test"
SPLITS = (TRAIN, VALID, TEST)
# Cumulative fractions of a series at which the training and validation splits end.
TRAIN_END = 0.70
VALID_END = 0.85


def in_split(*splits: str) -> Column:
    """Return a predicate matching rows in any of the given splits."""
    return col("split").isin(*splits)


def split_sizes() -> list[Column]:
    """Return aggregate expressions for `train_rows`, `valid_rows` and `test_rows`."""
    return [count_if(in_split(split)).alias(f"{split}_rows") for split in SPLITS]


def split_by_time(
    df: DataFrame,
    keys: Sequence[str] = (),
    min_rows: int = 0,
    require: Sequence[str] = (),
) -> DataFrame:
    """Number each series' rows by date (`row_num`) and label them 70% train, 15% valid and 15% test.

    A series is dropped if it has fewer than `min_rows` rows or if a split named in `require` would be empty.
    """
    date_window = Window.partitionBy(*keys).orderBy("event_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = df.withColumns(
        {
            "row_num": row_number().over(date_window).cast("bigint"),
            "series_rows": count("*").over(full_window),
        }
    )
    row_num = col("row_num")
    row_count = col("series_rows")
    train_end = floor(row_count * TRAIN_END)
    valid_end = floor(row_count * VALID_END)
    sizes = {
        TRAIN: train_end,
        VALID: valid_end - train_end,
        TEST: row_count - valid_end,
    }
    for split in require:
        numbered_df = numbered_df.filter(sizes[split] > 0)
    label = _split_label(row_num, train_end, valid_end)
    return numbered_df.filter(row_count >= min_rows).select(
        row_num, label.alias("split"), *df.columns
    )


def build_modelling_table(
    series_df: DataFrame,
    keys: Sequence[str] = (),
    min_rows: int = 0,
    require: Sequence[str] = SPLITS,
) -> DataFrame:
    """Build training features from daily revenue and split them chronologically."""
    return split_by_time(
        build_features(series_df, TRAINING_FRAMES, keys), keys, min_rows, require
    )


def split_by_shared_dates(df: DataFrame) -> DataFrame:
    """Split the distinct dates rather than each series, so that all series share their cut-off dates."""
    event_date = col("event_date")
    dates_df = split_by_time(df.select(event_date).distinct())
    train_end, valid_end = dates_df.agg(
        *[F.max(when(in_split(split), event_date)) for split in (TRAIN, VALID)]
    ).first()
    return df.withColumn(
        "split", _split_label(event_date, lit(train_end), lit(valid_end))
    )


def build_monthly_folds(
    df: DataFrame, min_train_rows: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Build an expanding-window fold per series and `month_start`: test on that month, train on all earlier rows.

    Only months with at least `min_train_rows` earlier rows get a fold. A row is replicated once per fold that uses
    it, so the fan-out is bounded by the number of months.
    """
    month_window = Window.partitionBy(*keys).orderBy("own_month")
    ranked_df = df.withColumn("own_month", month_start("event_date")).withColumn(
        "fold", when(rank().over(month_window) > min_train_rows, col("own_month"))
    )
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    folds_df = ranked_df.withColumn("folds", collect_set("fold").over(full_window))
    exploded_df = folds_df.withColumn(
        "month_start", explode(F.filter("folds", lambda fold: fold >= col("own_month")))
    )
    label = when(col("own_month") < col("month_start"), TRAIN).otherwise(TEST)
    return exploded_df.select("month_start", label.alias("split"), *df.columns)


def _split_label(order_col: Column, train_end: Column, valid_end: Column) -> Column:
    return (
        when(order_col <= train_end, TRAIN)
        .when(order_col <= valid_end, VALID)
        .otherwise(TEST)
    )
