"""Shared job utilities for running independent steps concurrently and logging summaries."""

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

Result = TypeVar("Result")

log = logging.getLogger("tillcast")

MAX_CONCURRENT_STEPS = 8


def iter_concurrent_results(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> Iterator[Result]:
    """Run independent steps in a thread pool and yield results in submission order as they become available."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        for future in futures:
            yield future.result()


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so that one step's straggler tasks do not leave the cluster idle."""
    return list(iter_concurrent_results(spark, steps))


def report(title: str, summary_df: DataFrame) -> list[Row]:
    """Collect, log and return the summary rows. The row count must not grow with the input size."""
    rows = summary_df.collect()
    for row in rows:
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    return rows
