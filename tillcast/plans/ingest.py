"""Bronze ingestion from CSV exports or from sheets that were converted to Parquet upstream."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.operators.exports import to_bronze_rows, conform_sheet
from tillcast.runtime import log
from tillcast.schemas import RAW_LINE
from tillcast.sources.bronze import (
    ACCEPTED,
    read_ingested,
    read_quarantine,
    overwrite_sheets,
    get_latest_sheet_deliveries,
)
from tillcast.sources.exports import read_exports_by_sheet
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import create_local_df


def ingest_exports(spark: SparkSession, landing: str, bronze: str) -> DataFrame:
    """Overwrite each sheet that has lines in `landing`, including its quarantined rows; return all accepted lines."""
    sheet_dfs = {
        sheet: to_bronze_rows(lines_df)
        for sheet, lines_df in read_exports_by_sheet(spark, landing).items()
    }
    overwrite_sheets(spark, sheet_dfs, bronze, delivery=landing)
    if quarantined_count := read_quarantine(spark, bronze).count():
        log.warning(
            "%d broken lines are in the quarantine of %s", quarantined_count, bronze
        )
    return read_ingested(spark, bronze)


def ingest_sequentially(
    spark: SparkSession, landings: Sequence[str], bronze: str
) -> DataFrame:
    """Ingest deliveries in order and return the union of the bronze snapshots taken after each.

    `after_delivery` and `loaded_by` (the delivery that last wrote the line's sheet) are 1-based indices into `landings`.
    """
    delivery_nums, snapshots = {}, []
    for delivery_num, landing in enumerate(landings, start=1):
        delivery_nums[landing] = delivery_num
        lines_df = ingest_exports(spark, landing, bronze)
        lineage = [
            (sheet, delivery_nums.get(delivery))
            for sheet, delivery in get_latest_sheet_deliveries(spark, bronze).items()
        ]
        lines_df = lines_df.join(
            create_local_df(spark, {"sheet": "string", "loaded_by": "int"}, lineage),
            "sheet",
        )
        snapshots.append(
            materialize(
                lines_df.select(
                    lit(delivery_num).alias("after_delivery"),
                    "sheet",
                    "loaded_by",
                    *RAW_LINE,
                )
            )
        )
    return reduce(DataFrame.unionByName, snapshots)


def import_sheets(
    spark: SparkSession, sheets: Mapping[str, str], bronze: str
) -> DataFrame:
    """Overwrite the named sheets from Parquet tables that still have the source column names and inferred types."""
    sheet_dfs = {}
    for sheet, path in sheets.items():
        metadata_cols = {"file_name": lit(path), "status": lit(ACCEPTED)}
        sheet_dfs[sheet] = conform_sheet(spark.read.parquet(path)).withColumns(
            metadata_cols
        )
    overwrite_sheets(spark, sheet_dfs, bronze, delivery=", ".join(sheets.values()))
    return read_ingested(spark, bronze)
