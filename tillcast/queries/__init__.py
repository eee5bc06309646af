"""Predefined queries and jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The data directory is read-only. Jobs write to a new directory under `spark.checkpoint.dir` and return their output.
Each module has a companion `*_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingest",
    "cleaning",
    "sales",
    "estimates",
    "features",
    "forecasting",
    "training",
    "evaluation",
    "tracking",
    "serving",
    "monitoring",
    "feed",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
