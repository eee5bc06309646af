"""Model registry state, derived from its event log.

Events apply per registered model, ordered by event_at and then event_id. Each event sets its version's stage. A
promotion with archive_existing also archives the model's other versions that are in Production at that time.

A model's history is never replayed in a single task. A version's final stage is that of its latest event, unless
that stage is Production and an archiving promotion follows. The latest event is found by aggregation, and the next
archiving promotion by searching sorted range partitions.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from tillcast.functions.calendar import timestamp_ntz_literal
from tillcast.operators.ranking import partition_by_range
from tillcast.schemas import REGISTRY_EVENT

UNSTAGED = "None"
PRODUCTION = "Production"
ARCHIVED = "Archived"

_NAME_COLUMN = "registered_name"


def get_version_stages(events: DataFrame) -> DataFrame:
    """Return each version's current stage, stage transition time, registration time and source run."""
    is_promotion = col("stage") == PRODUCTION
    promotions = _with_archived_at(events.filter(is_promotion))
    history = promotions.unionByName(
        events.filter(~is_promotion), allowMissingColumns=True
    )
    sort_key = struct("event_at", "event_id")
    versions = history.groupBy(_NAME_COLUMN, "version_no").agg(
        F.max(struct("event_at", "event_id", "stage", "archived_at")).alias("last"),
        F.min("event_at").alias("registered_at"),
        min_by("run_id", when(col("run_id").isNotNull(), sort_key)).alias("run_id"),
    )
    return versions.select(
        _NAME_COLUMN,
        "version_no",
        when(col("last.archived_at").isNotNull(), ARCHIVED)
        .otherwise(col("last.stage"))
        .alias("stage"),
        coalesce("last.archived_at", "last.event_at").alias("stage_set_at"),
        "registered_at",
        "run_id",
    )


def build_release_events(
    history: DataFrame, runs: DataFrame, released_at: datetime
) -> DataFrame:
    """Build events that register each run as its experiment's next version and promote it, archiving others.

    `runs` must have one run per experiment. New events sort after the model's entire history, even if it extends past
    `released_at`. Their IDs exceed all existing IDs and are non-consecutive, to avoid numbering them in a single task.
    """
    latest_per_model = history.groupBy(_NAME_COLUMN).agg(
        F.max("version_no").alias("last_version"), F.max("event_at").alias("last_at")
    )
    next_event_id = zeroifnull(history.agg(F.max("event_id")).scalar()) + 1
    versions = (
        runs.withColumnRenamed("experiment", _NAME_COLUMN)
        .join(latest_per_model, _NAME_COLUMN, "left")
        .select(
            _NAME_COLUMN,
            (zeroifnull("last_version") + 1).alias("version_no"),
            greatest("last_at", timestamp_ntz_literal(released_at)).alias("event_at"),
            col("run_id").alias("source_run"),
            (next_event_id + 2 * monotonically_increasing_id()).alias("first_id"),
        )
    )
    registration = _event_struct(col("first_id"), UNSTAGED, False, col("source_run"))
    promotion = _event_struct(
        col("first_id") + 1, PRODUCTION, True, lit(None).cast("string")
    )
    return versions.select("*", inline(array(registration, promotion))).select(
        *REGISTRY_EVENT
    )


def _event_struct(
    event_id: Column, stage: str, archive_existing: bool, run_id: Column
) -> Column:
    return struct(
        event_id.alias("event_id"),
        lit(stage).alias("stage"),
        lit(archive_existing).alias("archive_existing"),
        run_id.alias("run_id"),
    )


def _with_archived_at(promotions: DataFrame) -> DataFrame:
    """Add the time of the model's next archiving promotion, found in the same range partition or a later one."""
    partitioned_df = partition_by_range(
        promotions, [_NAME_COLUMN, "event_at", "event_id"]
    )
    partitioned_df = partitioned_df.withColumn(
        "archiving", when(col("archive_existing"), struct(_NAME_COLUMN, "event_at"))
    )

    def find_next_archiving_event(order_col: str, *partition_cols: str) -> Column:
        lookahead_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.min("archiving").over(lookahead_window)

    first_per_partition = partitioned_df.groupBy("range_no").agg(
        F.min("archiving").alias("archiving")
    )
    next_across_partitions = first_per_partition.select(
        "range_no", find_next_archiving_event("range_no").alias("beyond_range")
    )
    next_within_partition = partitioned_df.withColumn(
        "within_range", find_next_archiving_event("serial", "range_no", _NAME_COLUMN)
    )
    next_event = coalesce("within_range", "beyond_range")
    archived_at = when(
        next_event[_NAME_COLUMN] == col(_NAME_COLUMN), next_event["event_at"]
    )
    return next_within_partition.join(
        broadcast(next_across_partitions), "range_no"
    ).select(*promotions.columns, archived_at.alias("archived_at"))
