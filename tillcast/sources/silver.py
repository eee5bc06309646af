"""The silver layer: cleaned, deduplicated invoice lines, partitioned by year and sorted by time within files."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from tillcast.functions.calendar import to_calendar_date, timestamp_ntz_literal
from tillcast.schemas import CLEAN_LINE
from tillcast.sources import files
from tillcast.sources.tables import append_rows, read_table, write_table

_YEAR_COLUMN = "invoice_year"
_TABLE_SCHEMA = CLEAN_LINE | {"merged_month": "date", _YEAR_COLUMN: "int"}


@dataclass(frozen=True)
class SilverTable:
    """A silver table of invoice lines. `merged_month` is null unless an incremental load added the line."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self.path)

    def read(self, with_merged_month: bool = False) -> DataFrame:
        """Read all invoice lines."""
        lines_df = read_table(self.spark, self.path, _TABLE_SCHEMA).drop(_YEAR_COLUMN)
        return lines_df if with_merged_month else lines_df.drop("merged_month")

    def read_days(self, days: Collection[date | None]) -> DataFrame:
        """Read lines for the given days, using partition pruning and predicate pushdown. None matches null dates."""
        sorted_dates = sorted(day for day in days if day is not None)
        partition_filter = col(_YEAR_COLUMN).isin(
            sorted({day.year for day in sorted_dates})
        )
        date_filter = to_calendar_date("invoice_date").isin(sorted_dates)
        if sorted_dates:
            end_timestamp = datetime.combine(sorted_dates[-1], time.max)
            date_filter &= col("invoice_date").between(
                timestamp_ntz_literal(sorted_dates[0]),
                timestamp_ntz_literal(end_timestamp),
            )
        if None in days:
            partition_filter |= col(_YEAR_COLUMN).isNull()
            date_filter |= col("invoice_date").isNull()
        return (
            read_table(self.spark, self.path, _TABLE_SCHEMA)
            .filter(partition_filter & date_filter)
            .select(*CLEAN_LINE)
        )

    def replace(self, lines_df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        write_table(_arranged(lines_df), self.path, [_YEAR_COLUMN])
        return self.read()

    def append(self, lines_df: DataFrame, merged_month: date) -> None:
        """Append lines from an incremental load."""
        append_rows(_arranged(lines_df, merged_month), self.path, [_YEAR_COLUMN])


@dataclass(frozen=True)
class SilverLayer:
    """The tables in a silver directory, and the floor price used to impute zero prices when they were built."""

    spark: SparkSession
    folder: str

    @property
    def lines(self) -> SilverTable:
        """The table of all invoice lines, including guest purchases."""
        return SilverTable(self.spark, f"{self.folder}/lines")

    @property
    def known_customers(self) -> SilverTable:
        """The table of invoice lines for registered customers."""
        return SilverTable(self.spark, f"{self.folder}/known_customers")

    def replace_lines(
        self, lines_df: DataFrame, floor_price: float | None
    ) -> DataFrame:
        """Overwrite the lines table and read it back. The floor price is written last and acts as a success marker."""
        written_df = self.lines.replace(lines_df)
        files.write_json(self.spark, self._settings, {"floor_price": floor_price})
        return written_df

    def read_lines(self) -> DataFrame:
        """Read the lines table. Raise if its build is incomplete, since a partial write would otherwise go unnoticed."""
        self._require_built()
        return self.lines.read()

    def floor_price(self) -> float | None:
        """Return the price that incremental loads must use to impute zero prices."""
        self._require_built()
        return files.read_json(self.spark, self._settings)["floor_price"]

    @property
    def _settings(self) -> str:
        return f"{self.lines.path}/_cleaning.json"

    def _require_built(self) -> None:
        if not files.exists(self.spark, self._settings):
            raise FileNotFoundError(
                f"No silver lines in {self.folder}, or their build did not finish"
            )


def _arranged(lines_df: DataFrame, merged_month: date | None = None) -> DataFrame:
    output_df = lines_df.select(
        *CLEAN_LINE,
        lit(merged_month).cast("date").alias("merged_month"),
        year("invoice_date").alias(_YEAR_COLUMN),
    )
    return output_df.sortWithinPartitions(_YEAR_COLUMN, "invoice_date")
