"""The input tables of a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillcast import schemas
from tillcast.sources.tables import read_table

INPUT_TABLES = {
    "invoice_sheet1": schemas.RAW_LINE,
    "invoice_sheet2": schemas.RAW_LINE,
    "invoice_feed": schemas.FEED_MESSAGE,
    "export_lines": schemas.EXPORT_LINE,
    "score_requests": schemas.SCORE_REQUEST,
    "production_forest": schemas.TREE,
    "prediction_log": schemas.LOG_LINE,
    "revenue_actuals": schemas.ACTUAL,
    "holdout_forecasts": schemas.HOLDOUT_FORECAST,
    "tracking_runs": schemas.RUN,
    "registry_events": schemas.REGISTRY_EVENT,
}


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_table(
        spark, get_input_path(data_dir, table_name), INPUT_TABLES[table_name]
    )
