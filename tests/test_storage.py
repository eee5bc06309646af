"""Tests for upsert recovery from a failure at any step, and for the scratch directory."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day, line, stopped_at
from tillcast.operators.tracking import build_holdout_runs
from tillcast.plans.maintenance import DailyProductSalesTable
from tillcast.schemas import DAILY_REVENUE, FEED_MESSAGE, HOLDOUT_FORECAST, RAW_LINE
from tillcast.sources import files, upserts
from tillcast.sources.layout import Layout
from tillcast.sources.scratch import CHECKPOINT_DIR_KEY, scratch_folder
from tillcast.sources.tables import create_local_df
from tillcast.sources.tracking import log_runs, get_run_table

OLD = date(2010, 5, 1)
RECENT = date(2011, 5, 1)
NEW = date(2012, 5, 1)


def add_up(stored, changes):
    return (
        stored.unionByName(changes)
        .groupBy("event_date")
        .agg(F.sum("target").alias("target"))
    )


def mock_cluster_session(conf: dict[str, str]):
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


@pytest.mark.parametrize(
    "stop",
    [
        (files, "write_text", 1),
        (upserts, "replace_partitions", 1),
        (files, "write_text", 2),
    ],
    ids=["while staging", "before publishing", "after publishing"],
)
def test_interrupted_upsert_is_applied_exactly_once(spark, tmp_path, stop):
    table = upserts.get_daily_table(spark, str(tmp_path / "days"), DAILY_REVENUE)
    table.replace(create_local_df(spark, DAILY_REVENUE, [(OLD, 1.0), (RECENT, 2.0)]))
    unaffected_files = sorted((tmp_path / "days" / "event_year=2010").iterdir())
    changes = create_local_df(spark, DAILY_REVENUE, [(RECENT, 10.0), (NEW, 20.0)])

    with stopped_at(*stop):
        table.upsert("first", changes, add_up)
    table.upsert(
        "second", create_local_df(spark, DAILY_REVENUE, [(RECENT, 100.0)]), add_up
    )
    table.upsert("first", changes, add_up)

    assert_same_rows(table.read(), [(OLD, 1.0), (RECENT, 112.0), (NEW, 20.0)])
    assert sorted((tmp_path / "days" / "event_year=2010").iterdir()) == unaffected_files


def test_add_feed_is_idempotent(spark, tmp_path):
    received_at = datetime(2012, 1, 9)
    messages = [(1, received_at, *line(price=0.0))] * 2 + [
        (2, received_at, *line(price=0.25))
    ]
    table = DailyProductSalesTable(spark, str(tmp_path))
    table.initialize(create_local_df(spark, RAW_LINE, [line()]))
    for _ in range(2):
        table.add_feed(create_local_df(spark, FEED_MESSAGE, messages))
    assert_same_rows(table.read(), [(10001, day(0), 3, 6.5, received_at)])


@pytest.mark.parametrize(
    "stop", [(upserts.UpsertTable, "upsert"), (upserts, "replace_partitions")]
)
def test_late_message_for_processed_month_is_counted_once_after_failure(
    spark, tmp_path, stop
):
    received_at = datetime(2012, 1, 9)
    table = DailyProductSalesTable(spark, str(tmp_path))

    def add_messages(*ids: int) -> None:
        table.add_feed(
            create_local_df(
                spark,
                FEED_MESSAGE,
                [(message_id, received_at, *line()) for message_id in ids],
            )
        )

    table.initialize(create_local_df(spark, RAW_LINE, [line()]))
    add_messages(1)
    with stopped_at(*stop):
        add_messages(1, 2)
    add_messages(3)
    add_messages(1, 2, 3)
    assert_same_rows(table.read(), [(10001, day(0), 4, 12.0, received_at)])


def test_logging_new_runs_preserves_existing_files_and_is_idempotent(spark, tmp_path):
    table = get_run_table(spark, Layout(str(tmp_path)))

    def log_and_list_files(batch_id: str, errors: dict[int, float]) -> set:
        rows = [
            (session, "Forest", "test", None, day(0), 10.0, 10.0 + error)
            for session, error in errors.items()
        ]
        log_runs(
            table,
            batch_id,
            build_holdout_runs(
                create_local_df(spark, HOLDOUT_FORECAST, rows), datetime(2013, 1, 1)
            ),
        )
        return set(tmp_path.glob("tracking/runs/run_bucket=*/*.parquet"))

    first_files = log_and_list_files("first", dict.fromkeys(range(20), 1.0))
    second_files = log_and_list_files("second", dict.fromkeys(range(20, 40), 1.0))
    assert (
        first_files
        < second_files
        == log_and_list_files("second", dict.fromkeys(range(20, 40), 1.0))
    )
    assert (
        len(
            {
                path.parent
                for path in second_files - log_and_list_files("third", {7: 3.0})
            }
        )
        == 1
    )
    expected = [
        (f"{session}:Forest", 3.0 if session == 7 else 1.0) for session in range(40)
    ]
    assert_same_rows(table.read().selectExpr("run_id", "metrics.RMSE"), expected)


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "_hidden", "*", "a b"])
def test_rejects_unsafe_path_components(name):
    with pytest.raises(ValueError):
        files.plain_name(name)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert scratch_folder(configured_session, "job").startswith(
        "hdfs:///shared/tillcast/job-"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_folder(mock_cluster_session({}), "job")
