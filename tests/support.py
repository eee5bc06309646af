"""Helpers for building small test inputs and comparing results."""

import csv
import json
import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillcast.models.candidates import (
    BOOSTING,
    FOREST,
    GRIDS,
    LINEAR,
    SEASONAL,
    build_grid,
)
from tillcast.models.forest import NODE_TYPE
from tillcast.operators.exports import HEADER
from tillcast.schemas import RAW_LINE, TREE, Columns
from tillcast.sources.inputs import INPUT_TABLES, get_input_path

Rows = DataFrame | pa.Table | Iterable[Sequence]

FIRST_SALE = datetime(2010, 1, 4, 9, 30)

# Small hyperparameter grids for job-level tests, where ensemble size does not matter.
SMALL_FORESTS = build_grid(
    FOREST,
    {"trees": 6, "depth": 3, "min_leaf": 1},
    {"trees": 1, "depth": 1, "min_leaf": 1},
)
SMALL_BOOSTING = build_grid(BOOSTING, {"iterations": 3, "step": 0.5, "depth": 2})
SMALL_GRIDS = GRIDS[LINEAR] + SMALL_FORESTS + SMALL_BOOSTING + GRIDS[SEASONAL]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
    "map<string,double>": pa.map_(pa.string(), pa.float64()),
    TREE["nodes"]: pa.list_(NODE_TYPE),
}


def line(day: int = 0, **fields) -> tuple:
    """Build a raw invoice line dated `day` days after the first sale, with `fields` overriding the defaults."""
    defaults = (
        "1001",
        "10001",
        "MUG",
        2,
        FIRST_SALE + timedelta(days=day),
        1.5,
        7.0,
        "Albrenia",
    )
    return tuple((dict(zip(RAW_LINE, defaults, strict=True)) | fields).values())


def make_daily_sales(num_days: int, seed: int = 0, **fields) -> list[tuple]:
    """Build one invoice line per day, priced with an upward trend, weekly seasonality and Gaussian noise."""
    rng = Random(seed)
    prices = [
        100 + 0.2 * offset + 30 * (offset % 7) + rng.gauss(0, 3)
        for offset in range(num_days)
    ]
    return [line(offset, price=price, **fields) for offset, price in enumerate(prices)]


def stump(
    feature_index: int, threshold: float, left_value: float, right_value: float
) -> list[tuple]:
    """Return the nodes of a decision tree with a single split."""
    return [
        (feature_index, threshold, 1, 2, 0.0),
        (-1, 0.0, -1, -1, left_value),
        (-1, 0.0, -1, -1, right_value),
    ]


def arrow_table(schema: Columns, rows: Sequence[Sequence]) -> pa.Table:
    indexed_columns = enumerate(schema.items())
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in indexed_columns
        }
    )


def make_daily_series(values: Iterable[float], *keys) -> list[tuple]:
    """Build time series rows with one value per day, starting on the date of the first sale."""
    return [(*keys, day(offset), float(value)) for offset, value in enumerate(values)]


def day(offset: int) -> date:
    return FIRST_SALE.date() + timedelta(days=offset)


def write_parquet(path: Path, schema: Columns, rows: Sequence[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def write_inputs(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write all input tables to `data_dir` and return its path. Tables not passed in are written empty."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(
            Path(get_input_path(str(data_dir), name)), schema, tables.get(name, [])
        )
    return str(data_dir)


def write_export(
    landing_dir: Path, sheet: str, file_name: str, lines: Iterable[tuple | str]
) -> str:
    """Write a CSV export to the landing directory. String lines are treated as raw comma-separated fields."""
    (landing_dir / f"sheet={sheet}").mkdir(parents=True, exist_ok=True)
    with open(
        landing_dir / f"sheet={sheet}" / file_name, "w", encoding="utf-8", newline=""
    ) as csv_file:
        csv.writer(csv_file).writerows(
            row.split(",") if isinstance(row, str) else row for row in (HEADER, *lines)
        )
    return str(landing_dir)


def log_line(prediction: object, hour: int = 7) -> str:
    timestamp = f"2013-01-01T{hour:02}:00:00+00:00"
    return json.dumps(
        {"timestamp": timestamp, "event_date": "2013-02-01", "prediction": prediction}
    )


def read_log_records(log_dir: Path | str) -> list[dict]:
    return [
        json.loads(json_line)
        for part_file in Path(log_dir).rglob("*.json")
        for json_line in part_file.read_text().splitlines()
    ]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{get_input_path(data_dir, name)}')"
            )
        return pa.table(connection.sql(statement))


def tuples(rows: Rows) -> list[tuple]:
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def assert_same_rows(actual: Rows, expected: Rows, tolerance=1e-9) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats within `tolerance`."""
    actual = sorted(tuples(actual), key=_sort_key)
    expected = sorted(tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def selected_parameters(request: pytest.FixtureRequest) -> list[dict]:
    """Return the parameters of each parametrized test in the requesting module that is selected for this run."""
    items = [item for item in request.session.items if item.module is request.module]
    return [item.callspec.params for item in items if hasattr(item, "callspec")]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner: object, function_name: str, call: int = 1):
    """Patch a module or class function to crash from call number `call` onward, and assert that the block raises."""
    original = getattr(owner, function_name)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) >= call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, function_name, inject_crash)
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
