"""Read and write CSV exports in the landing folder.

Each export is a file in `sheet=<sheet>/`. Exports too large for one file arrive as part files under
`sheet=<sheet>/file_name=<export>/`. A landing folder must not mix the two layouts.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit, replace, url_decode
from pyspark.sql.streaming import DataStreamReader

from tillcast.schemas import EXPORT_LINE
from tillcast.sources import files
from tillcast.sources.tables import create_local_df


def restore_exports(lines_df: DataFrame, landing_dir: str) -> None:
    """Restore archived export lines to a landing folder: one file per export, or several for a very large one."""
    partition_columns = ["sheet", "file_name"]
    sorted_df = lines_df.hint("rebalance", *partition_columns).sortWithinPartitions(
        *partition_columns, "line_no"
    )
    sorted_df.select(*partition_columns, "csv_text").write.partitionBy(
        *partition_columns
    ).text(landing_dir)


def read_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the raw lines of all exports, with columns `file_name`, `sheet` and `csv_text`.

    CSV parsing is deferred so that malformed lines can be quarantined verbatim.
    """
    if _find_first_export(spark, landing_dir):
        return _read_export_lines(spark, spark.read, landing_dir)
    if not files.exists(spark, landing_dir) or any(
        files.iter_visible_names(spark, landing_dir)
    ):
        raise FileNotFoundError(f"Expected exports in {landing_dir}/sheet=<sheet>/")
    return create_local_df(spark, EXPORT_LINE).drop("line_no")


def read_exports_by_sheet(
    spark: SparkSession, landing_dir: str
) -> dict[str, DataFrame]:
    """Return the raw export lines keyed by sheet. Empty sheets are skipped, but header-only sheets are kept."""
    lines_df = read_exports(spark, landing_dir)
    sheet_dfs = {
        name: lines_df.filter(col("sheet") == name)
        for name in files.list_partition_values(spark, landing_dir, "sheet")
    }
    return {
        name: sheet_df for name, sheet_df in sheet_dfs.items() if not sheet_df.isEmpty()
    }


def stream_exports(
    spark: SparkSession, reader: DataStreamReader, landing_dir: str
) -> DataFrame:
    """Read the raw export lines as a stream. Assume one file per export if the landing folder is still empty."""
    return _read_export_lines(spark, reader, landing_dir)


def _find_first_export(spark: SparkSession, landing_dir: str) -> str:
    """Return the name of the first export found, without a full listing, or an empty string if there is none."""
    sheet_dirs = (
        name
        for name in files.iter_visible_names(spark, landing_dir)
        if name.startswith("sheet=")
    )
    return next(
        (
            name
            for sheet_dir in sheet_dirs
            for name in files.iter_visible_names(spark, f"{landing_dir}/{sheet_dir}")
        ),
        "",
    )


def _read_export_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    if _find_first_export(spark, landing_dir).startswith("file_name="):
        lines_df = reader.schema("value string, sheet string, file_name string").text(
            landing_dir
        )
        file_name = col("file_name")
    else:
        lines_df = reader.schema("value string, sheet string").text(landing_dir)
        # Spark returns a URI-encoded name in which "+" is literal. Escape it so it is not decoded as a space.
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    # Spark reads an empty partition value as null.
    return lines_df.select(
        coalesce(file_name, lit("")).alias("file_name"),
        coalesce("sheet", lit("")).alias("sheet"),
        col("value").alias("csv_text"),
    )
