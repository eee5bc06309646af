"""Bronze layer: raw invoice lines, typed but not cleaned, in one Parquet table per sheet.

Under `lines/sheet=<sheet>`, ingestion writes valid rows to `status=accepted` and quarantined rows to `status=rejected`
in a single pass over the CSV text. Sheets delivered as Parquet tables with the standard schema are read in
place from `invoice_<sheet>.parquet`.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillcast.runtime import run_concurrently
from tillcast.schemas import RAW_LINE, Columns
from tillcast.sources import files
from tillcast.sources.inputs import get_input_path
from tillcast.sources.tables import validate_schema, read_with_split_size, write_table

SHEETS = ("sheet1", "sheet2")
ACCEPTED = "accepted"
REJECTED = "rejected"
PARTITION_COLUMNS = ("sheet", "status")
# Input split size per task. A wide shuffle buffers the whole split, at roughly 15 times its Parquet size.
SPLIT_BYTES = 32 * 2**20

_SOURCE_COLUMNS = {"file_name": "string", "sheet": "string"}
_REJECTION_COLUMNS = {"reason": "string", "csv_text": "string"}
_TABLE_SCHEMA = _SOURCE_COLUMNS | RAW_LINE | _REJECTION_COLUMNS | {"status": "string"}
_COMPLETION_MARKER = "_finished"


def get_ingested_path(folder: str) -> str:
    """Return the ingestion output path within a bronze folder."""
    return f"{folder}/lines"


def read_bronze(spark: SparkSession, folder: str, check: bool = False) -> DataFrame:
    """Read the invoice lines from all sheets. If `check` is set, validate the stored schemas first."""
    if delivered_paths := _get_delivered_sheet_paths(spark, folder):
        if check:
            for path in delivered_paths.values():
                validate_schema(spark, path, RAW_LINE)
        # Spark can read multiple tables in one scan only if they are unpartitioned.
        if any(
            "=" in next(files.iter_visible_names(spark, path), "")
            for path in delivered_paths.values()
        ):
            return read_bronze_by_sheet(spark, folder).drop("sheet")
        return _read_lines(spark, RAW_LINE, *delivered_paths.values())
    if check and files.count_glob_matches(
        spark, f"{get_ingested_path(folder)}/sheet=*/status={ACCEPTED}"
    ):
        validate_schema(spark, get_ingested_path(folder), RAW_LINE)
    return read_ingested(spark, folder).select(*RAW_LINE)


def read_bronze_by_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the invoice lines from all sheets, with a `sheet` column identifying their source."""
    if delivered_paths := _get_delivered_sheet_paths(spark, folder):
        sheet_dfs = [
            _read_lines(spark, RAW_LINE, delivered_paths[name]).withColumn(
                "sheet", lit(name)
            )
            for name in SHEETS
        ]
        return reduce(DataFrame.unionByName, sheet_dfs)
    return read_ingested(spark, folder).select(*RAW_LINE, "sheet")


def overwrite_sheets(
    spark: SparkSession, sheets: Mapping[str, DataFrame], folder: str, delivery: str
) -> None:
    """Overwrite only the given sheets, including their quarantined rows. Each DataFrame needs a `status` column.

    A sheet's completion marker holds the delivery ID and is written last. The layer cannot be read until it exists.
    """
    if _is_written_by_stream(spark, folder):
        raise FileExistsError(
            f"{folder} is filled by a stream; ingest into a folder of its own"
        )

    def overwrite_sheet(sheet: str) -> None:
        write_table(
            sheets[sheet].drop("sheet"), _get_sheet_path(folder, sheet), ["status"]
        )
        files.write_text(
            spark, f"{_get_sheet_path(folder, sheet)}/{_COMPLETION_MARKER}", delivery
        )

    run_concurrently(spark, [partial(overwrite_sheet, sheet) for sheet in sheets])
    files.write_text(spark, f"{get_ingested_path(folder)}/{_COMPLETION_MARKER}")


def get_latest_sheet_deliveries(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each sheet to the ID of the delivery that last overwrote it."""
    sheets = files.list_partition_values(spark, get_ingested_path(folder), "sheet")
    try:
        return {
            sheet: files.read_text(
                spark, f"{_get_sheet_path(folder, sheet)}/{_COMPLETION_MARKER}"
            )
            for sheet in sheets
        }
    except FileNotFoundError as error:
        raise FileNotFoundError(
            f"The ingest of a sheet in {folder} did not finish"
        ) from error


def is_written_by_batch(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder was written by `overwrite_sheets`."""
    return files.exists(spark, f"{get_ingested_path(folder)}/{_COMPLETION_MARKER}")


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines accepted during ingestion, with their source file and sheet."""
    return _read_by_status(spark, folder, ACCEPTED).select(*_SOURCE_COLUMNS, *RAW_LINE)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined lines, with their source file, sheet, rejection reason and raw CSV text."""
    return _read_by_status(spark, folder, REJECTED).select(
        *_SOURCE_COLUMNS, *_REJECTION_COLUMNS
    )


def _get_delivered_sheet_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of each sheet delivered as Parquet, or an empty dict if the folder holds ingestion output."""
    paths = {sheet: get_input_path(folder, f"invoice_{sheet}") for sheet in SHEETS}
    if any(files.exists(spark, path) for path in paths.values()):
        if files.exists(spark, get_ingested_path(folder)):
            raise ValueError(
                f"{folder} holds both delivered and ingested sheets; keep them in separate folders"
            )
        return paths
    if is_written_by_batch(spark, folder):
        get_latest_sheet_deliveries(spark, folder)
        return {}
    if _is_written_by_stream(spark, folder):
        return {}
    raise FileNotFoundError(
        f"No bronze sheets in {folder}, or their ingest did not finish"
    )


def _is_written_by_stream(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{get_ingested_path(folder)}/_spark_metadata")


def _read_lines(spark: SparkSession, columns: Columns, *paths: str) -> DataFrame:
    return read_with_split_size(spark, paths, columns, SPLIT_BYTES)


def _get_sheet_path(folder: str, sheet: str) -> str:
    return (
        f"{get_ingested_path(folder)}/{files.format_partition_folder('sheet', sheet)}"
    )


def _read_by_status(spark: SparkSession, folder: str, status: str) -> DataFrame:
    # Spark reads an empty partition value as null.
    return (
        _read_lines(spark, _TABLE_SCHEMA, get_ingested_path(folder))
        .filter(col("status") == status)
        .fillna("", ["sheet"])
    )
