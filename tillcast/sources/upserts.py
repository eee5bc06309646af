"""Upserts into a partitioned Parquet table, for clusters without a transactional table format."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, year

from tillcast.runtime import log
from tillcast.schemas import Columns
from tillcast.sources import files
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import (
    append_rows,
    read_if_present,
    read_table,
    replace_partitions,
    write_table,
)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def replace_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that inserts incoming rows, replacing any existing rows with the same key."""
    return lambda existing_df, updates_df: existing_df.join(
        updates_df, list(keys), "left_anti"
    ).unionByName(updates_df)


@dataclass(frozen=True, eq=False)
class UpsertTable:
    """A single-writer table that applies each batch of updates exactly once, using `delivery` as the idempotency key.

    An upsert reads and rewrites only the affected partitions. Their new contents are staged before any existing
    file is replaced, so an interrupted upsert is completed by the next one. Staged rows and the commit markers
    of applied batches are stored in directories that Parquet readers ignore.

    `partition_value` must be a non-null int derived from the row's key, so that a row never changes partition.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_name: str
    partition_value: Column

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self._partitioned_rows().drop(self.partition_name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, clearing the record of applied batches."""
        write_table(self._arranged(df), self.path, [self.partition_name])

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing data. The caller must ensure that their keys are new."""
        self.finish_staged()
        append_rows(self._arranged(df), self.path, [self.partition_name])

    def upsert(
        self, delivery: str, updates_df: DataFrame, merge_fn: MergeFunction
    ) -> None:
        """Overwrite affected partitions with `merge_fn(existing_df, updates_df)`. Skip batches already applied."""
        self.finish_staged()
        if self._is_applied(files.plain_name(delivery)):
            log.info("%s already holds delivery %s", self.path, delivery)
            return
        updates_df = materialize(updates_df)
        affected_partitions = updates_df.agg(collect_set(self.partition_value)).first()[
            0
        ]
        if not affected_partitions:
            self._mark_applied(delivery)
            return
        existing_df = (
            self._partitioned_rows()
            .filter(col(self.partition_name).isin(affected_partitions))
            .drop(self.partition_name)
        )
        self._arranged(merge_fn(existing_df, updates_df)).write.parquet(
            self._staged_rows, "overwrite"
        )
        files.write_text(self.spark, self._staged_name, delivery)
        self.finish_staged()

    def finish_staged(self) -> None:
        """Commit a batch that was staged but not applied. Call this before deriving updates from `read`."""
        delivery = files.exists(self.spark, self._staged_name) and files.read_text(
            self.spark, self._staged_name
        )
        if delivery and not self._is_applied(delivery):
            staged_df = read_table(self.spark, self._staged_rows, self._stored_columns)
            replace_partitions(staged_df, self.path, [self.partition_name])
            self._mark_applied(delivery)

    def applied_deliveries(self) -> int:
        """Commit any staged batch and return the number of applied batches."""
        self.finish_staged()
        return files.count_glob_matches(self.spark, f"{self.path}/_applied/[^.]*")

    @property
    def _stored_columns(self) -> Columns:
        return {**self.columns, self.partition_name: "int"}

    @property
    def _staged_rows(self) -> str:
        return f"{self.path}/_staged/rows"

    @property
    def _staged_name(self) -> str:
        return f"{self.path}/_staged/delivery"

    def _is_applied(self, delivery: str) -> bool:
        return files.exists(self.spark, f"{self.path}/_applied/{delivery}")

    def _mark_applied(self, delivery: str) -> None:
        files.write_text(self.spark, f"{self.path}/_applied/{delivery}")
        log.info("Applied delivery %s to %s", delivery, self.path)

    def _partitioned_rows(self) -> DataFrame:
        return read_if_present(self.spark, self.path, self._stored_columns)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to avoid small files and split skewed partitions across tasks."""
        df = df.select(
            *self.columns, self.partition_value.cast("int").alias(self.partition_name)
        )
        return df.hint("rebalance", self.partition_name)


def get_daily_table(spark: SparkSession, path: str, columns: Columns) -> UpsertTable:
    """Return a table with one row per event_date, partitioned by year."""
    return UpsertTable(spark, path, columns, "event_year", year("event_date"))
