"""Distributed fitting by partial aggregation: each task reduces its rows to a small matrix used to fit the model."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Each task returns one summary, so this limits how much data is collected to the driver.
MAX_TASKS = 2048


def summarize(
    rows: DataFrame,
    columns: Sequence[Column | str],
    summary_of: Callable[[np.ndarray], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply `summary_of` to each batch as a matrix of `columns`, and combine the results with `merge`. Nulls become NaN."""
    empty_summary = summary_of(np.empty((0, len(columns))))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            summary_of(batch.to_tensor(null_to_nan=True).to_numpy())
            for batch in batches
        )
        yield pa.record_batch(
            {"summary": [pickle.dumps(reduce(merge, summaries, empty_summary))]}
        )

    numeric_df = rows.select(*columns).toDF(
        *(f"column_{i}" for i in range(len(columns)))
    )
    numeric_df = numeric_df.select(
        *(col(name).cast("double") for name in numeric_df.columns)
    ).coalesce(MAX_TASKS)
    partial_summaries = numeric_df.mapInArrow(
        summarize_partition, "summary binary"
    ).collect()
    return reduce(
        merge,
        (pickle.loads(summary) for (summary,) in partial_summaries),
        empty_summary,
    )
