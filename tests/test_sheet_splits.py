"""Tests that large sheets are scanned in small input splits to limit the rows each task buffers for a shuffle."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timezone, lit, spark_partition_id

from tests import support
from tests.support import (
    arrow_table,
    assert_same_rows,
    line,
    settings,
    stump,
    make_daily_sales,
    tuples,
    write_inputs,
)
from tillcast.models.candidates import BOOSTING, FOREST, GRIDS
from tillcast.operators import cleaning
from tillcast.queries import all_queries, training
from tillcast.queries.cleaning import cleaning_step_counts, duplicate_lines
from tillcast.queries.common import silver_of
from tillcast.schemas import RAW_LINE
from tillcast.sources import bronze
from tillcast.sources.inputs import get_input_path

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Synthetic invoice lines. An unused column of zeros pads each row to 256 KB, so a 32 MB split holds 128 rows.
LINES = [
    line(price=0.0),
    line(invoice="C1002"),
    line(invoice_date=None),
    line(country=None),
    *make_daily_sales(296),
]
SHEET_LINES = {"invoice_sheet1": LINES[:20], "invoice_sheet2": LINES}
PADDING = bytes(2**18)
LINES_PER_SPLIT = 128

QUERIES = [
    "cleaning_recipe_gap",
    "revenue_by_year",
    "rolling_origin_backtest",
    "seasonal_trend_forecast",
    "top_countries_by_revenue",
    "training_features",
    "training_serving_skew",
    "invoice_status_share",
    "linear_forecast",
    "model_reload_check",
    "naive_baseline_metrics",
    "random_forest_forecast",
    "gradient_boosting_forecast",
    "model_release_job",
    "revenue_by_month",
    "revenue_by_quarter",
    "cancellation_impact",
    "country_backtest",
]


def write_sheets(data_dir) -> str:
    return write_inputs(
        data_dir, production_forest=[(0, stump(0, 1.0, 2.0, 3.0))], **SHEET_LINES
    )


def largest_task(rows: DataFrame) -> int:
    return max(
        count
        for _, count in tuples(
            rows.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    )


@pytest.fixture(scope="module")
def plain_dir(tmp_path_factory):
    return write_sheets(tmp_path_factory.mktemp("plain"))


@pytest.fixture(scope="module")
def padded_dir(tmp_path_factory):
    data_dir = write_sheets(tmp_path_factory.mktemp("padded"))
    for name, rows in SHEET_LINES.items():
        table = arrow_table(RAW_LINE, rows).append_column(
            "padding", pa.array([PADDING] * len(rows))
        )
        pq.write_table(
            table,
            get_input_path(data_dir, name),
            row_group_size=4,
            compression="none",
            use_dictionary=False,
        )
    return data_dir


@pytest.fixture(autouse=True)
def full_splits(spark):
    """Force full-size splits, which Spark normally uses only with enough data for every core, as in large sheets."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture(autouse=True)
def small_ensembles(monkeypatch):
    """Use small ensembles, since ensemble size does not affect how the sheets are read."""
    first_candidates = [
        candidate for candidate in support.SMALL_GRIDS if candidate.number == 1
    ]
    monkeypatch.setattr(
        training,
        "GRIDS",
        GRIDS | {FOREST: support.SMALL_FORESTS, BOOSTING: support.SMALL_BOOSTING},
    )
    monkeypatch.setattr(
        training,
        "check_reload",
        partial(training.check_reload, candidates=first_candidates),
    )
    release_small_forests = partial(
        training.release_in_turn, candidates=support.SMALL_FORESTS
    )
    monkeypatch.setattr(training, "release_in_turn", release_small_forests)


@pytest.fixture
def widen_shuffle(spark, monkeypatch):
    """Return a function that forces the buffered shuffle path for small sheets.

    The function returns a list that captures the invoice line DataFrames repartitioned after the call.
    """
    df_class = type(spark.range(0))
    shuffle_inputs = []
    original_repartition = df_class.repartition

    def repartition_spy(rows: DataFrame, *args) -> DataFrame:
        if "invoice" in rows.columns:
            shuffle_inputs.append(rows)
        return original_repartition(rows, *args)

    def force_buffered_shuffle(lines_per_slice: int) -> list[DataFrame]:
        monkeypatch.setattr(cleaning, "LINES_PER_SLICE", lines_per_slice)
        monkeypatch.setattr(cleaning, "UNBUFFERED_TASKS", 1)
        monkeypatch.setattr(cleaning, "grouping_tasks", lambda size: 2)
        monkeypatch.setattr(df_class, "repartition", repartition_spy)
        return shuffle_inputs

    return force_buffered_shuffle


@pytest.mark.parametrize("name", QUERIES)
def test_small_splits_limit_shuffle_input_per_task_without_changing_results(
    spark, plain_dir, padded_dir, monkeypatch, name
):
    query = all_queries()[name]
    expected = tuples(query(spark, plain_dir))
    scans = []
    original_repartition = cleaning.dealt_out
    monkeypatch.setattr(
        cleaning,
        "dealt_out",
        lambda lines: scans.append(lines) or original_repartition(lines),
    )
    assert_same_rows(query(spark, padded_dir), expected)
    assert expected and max(map(largest_task, scans)) <= LINES_PER_SPLIT


@pytest.mark.parametrize(
    "read",
    [bronze.read_bronze, bronze.read_bronze_by_sheet],
    ids=lambda read: read.__name__,
)
def test_scan_reads_each_row_once_and_preserves_session_config(
    spark, plain_dir, padded_dir, read
):
    original_conf = spark.conf.getAll
    bronze_df = read(spark, padded_dir)
    assert spark.conf.getAll == original_conf
    assert largest_task(bronze_df) <= LINES_PER_SPLIT
    assert_same_rows(bronze_df, read(spark, plain_dir))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert bronze_df.select(current_timezone()).first()[0] == "Asia/Tokyo"


@pytest.mark.parametrize("size", ["8m", "8MB", "8192k", "8388608", "8388608b"])
def test_scan_respects_smaller_session_split_size(spark, padded_dir, size):
    with settings(spark, {SPLIT_SETTING: size}):
        assert (
            largest_task(bronze.read_bronze(spark, padded_dir)) == LINES_PER_SPLIT // 4
        )


def test_scan_inherits_other_session_config(spark, padded_dir):
    spark.conf.set("spark.sql.files.minPartitionNum", "8")
    assert largest_task(bronze.read_bronze(spark, padded_dir)) < LINES_PER_SPLIT // 2


def test_split_size_applies_to_ingested_sheets(spark, plain_dir, tmp_path, monkeypatch):
    bronze_df = bronze.read_bronze(spark, plain_dir)
    accepted_df = bronze_df.withColumn("status", lit(bronze.ACCEPTED)).coalesce(1)
    bronze.overwrite_sheets(
        spark, dict.fromkeys(bronze.SHEETS, accepted_df), str(tmp_path), "first"
    )
    monkeypatch.setattr(bronze, "SPLIT_BYTES", 4096)
    ingested_df = bronze.read_bronze(spark, str(tmp_path))
    assert largest_task(ingested_df) == bronze_df.count()
    assert_same_rows(ingested_df, tuples(bronze_df) * 2)


@pytest.mark.parametrize("name", QUERIES)
def test_row_group_slicing_limits_buffered_rows_without_changing_results(
    spark, plain_dir, widen_shuffle, name
):
    query = all_queries()[name]
    expected = tuples(query(spark, plain_dir))
    shuffle_inputs = widen_shuffle(lines_per_slice=len(LINES) // 3)
    assert_same_rows(query(spark, plain_dir), expected)
    assert expected and max(map(largest_task, shuffle_inputs)) < len(LINES) // 2


@pytest.mark.parametrize(
    "query",
    [silver_of, cleaning_step_counts, duplicate_lines],
    ids=lambda query: query.__name__,
)
def test_slicing_preserves_duplicates_and_rows_with_nulls(
    spark, awkward_dir, widen_shuffle, query
):
    expected = tuples(query(spark, awkward_dir))
    shuffle_inputs = widen_shuffle(lines_per_slice=1)
    assert_same_rows(query(spark, awkward_dir), expected)
    assert expected and largest_task(shuffle_inputs[0]) < shuffle_inputs[0].count()


def test_split_large_partitions_is_noop_for_empty_or_small_input(
    spark, plain_dir, empty_dir
):
    for data_dir in (empty_dir, plain_dir):
        lines_df = cleaning.kept_lines(bronze.read_bronze(spark, data_dir))
        assert cleaning.split_large_partitions(lines_df) is lines_df
