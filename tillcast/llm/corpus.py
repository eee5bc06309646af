"""Readers for the tables in a corpus directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.inputs import get_input_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read text documents with `doc_id`, `text`, `lang`, `source` and any additional columns."""
    return spark.read.parquet(get_input_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages with `page_id`, `url` and `html` columns."""
    return spark.read.parquet(get_input_path(data_dir, "pages"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read embedding vectors with `vec_id` and `embedding` columns."""
    return spark.read.parquet(get_input_path(data_dir, "embeddings"))
