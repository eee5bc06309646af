"""Tests for streaming query restarts, including recovery from mid-batch failures. Malformed input is synthetic."""

import json
import os
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.awkward_tables import record
from tests.support import (
    FIRST_SALE,
    assert_same_rows,
    day,
    line,
    log_line,
    stopped_at,
    stump,
    write_export,
    write_inputs,
    write_parquet,
)
from tillcast.plans.monitoring import summarize_log
from tillcast.queries.common import production_forest
from tillcast.schemas import ACTUAL, FEED_MESSAGE, LOG_LINE, SCORE_REQUEST, TREE
from tillcast.sources import feed as feed_source
from tillcast.sources import files, snapshots, upserts
from tillcast.sources.bronze import read_bronze, read_quarantine
from tillcast.sources.layout import Layout
from tillcast.sources.prediction_log import read_responses, restart_log
from tillcast.sources.tables import create_local_df, write_table
from tillcast.streaming import monitoring, revenue
from tillcast.streaming.ingest import start_ingest
from tillcast.streaming.monitoring import (
    MonitoringTables,
    start_matching,
    start_monitoring,
)
from tillcast.streaming.running import TriggerConfig
from tillcast.streaming.serving import start_scoring

NIGHTLY_ENTRY = {
    "logged_at": "timestamp_ntz",
    "event_date": "date",
    "prediction": "double",
}


def write_feed_file(
    base_dir: Path,
    name: str,
    lines: dict[int, tuple],
    received_at: datetime = FIRST_SALE,
) -> str:
    """Write invoice lines, keyed by message ID, to a Parquet feed file and return the feed directory."""
    messages = [
        (message_id, received_at, *fields) for message_id, fields in lines.items()
    ]
    write_parquet(base_dir / "feed" / f"{name}.parquet", FEED_MESSAGE, messages)
    return str(base_dir / "feed")


def test_each_export_is_ingested_once_regardless_of_modification_time(spark, tmp_path):
    bronze_dir = str(tmp_path / "bronze")
    for i, modified_at in enumerate([datetime(2012, 1, 1), datetime(2010, 1, 1)]):
        landing_dir = write_export(
            tmp_path / "landing", "sheet1", f"{i}.csv", [line(i), "too,short"]
        )
        os.utime(f"{landing_dir}/sheet=sheet1/{i}.csv", (0, modified_at.timestamp()))
        start_ingest(spark, landing_dir, bronze_dir).awaitTermination()
    assert_same_rows(read_bronze(spark, bronze_dir, check=True), [line(0), line(1)])
    assert_same_rows(
        read_quarantine(spark, bronze_dir).select("file_name"), [("0.csv",), ("1.csv",)]
    )


def test_new_floor_price_updates_earlier_days_and_redeliveries_are_ignored(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    feed_dir = write_feed_file(tmp_path, "first", {1: line(0, price=0.0), 2: line(1)})
    with stopped_at(upserts, "replace_partitions"):
        revenue.start_daily_revenue(spark, feed_dir, output_dir).awaitTermination()
    write_feed_file(
        tmp_path,
        "second",
        {2: line(1), 3: line(1), 4: line(invoice_date=None, price=-0.25)},
    )
    revenue.start_daily_revenue(spark, feed_dir, output_dir).awaitTermination()
    assert_same_rows(
        revenue.get_revenue_table(spark, output_dir).read(),
        [(day(0), 1, 0.5), (day(1), 2, 6.0)],
    )


def test_skewed_redeliveries_are_deduplicated_in_jvm_before_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_write(df, *args):
        df.explain()
        return write_table(df, *args)

    monkeypatch.setattr(feed_source, "write_table", explain_and_write)
    output_dir = str(tmp_path / "out")
    messages = [(i if i % 3 else 0, FIRST_SALE, *line()) for i in range(30_000)]
    write_parquet(tmp_path / "feed" / "storm.parquet", FEED_MESSAGE, messages)
    query = revenue.start_daily_revenue(spark, str(tmp_path / "feed"), output_dir)
    query.awaitTermination()
    assert_same_rows(
        revenue.get_revenue_table(spark, output_dir).read(),
        [(day(0), 20_001, 60_003.0)],
    )
    plan = capsys.readouterr().out
    assert re.search(r"Exchange hashpartitioning\(message_id.*\n.*HashAggregate", plan)
    assert not re.search("Python|Arrow", plan) and not query.lastProgress.stateOperators


def test_duplicates_are_dropped_and_late_lines_accepted_after_any_delay(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    write_feed_file(tmp_path, "first", {1: line()})
    feed_dir = write_feed_file(
        tmp_path, "years later", {2: line(-400)}, datetime(2030, 1, 1)
    )
    with stopped_at(snapshots, "commit_pointer", call=2):
        revenue.start_daily_revenue(
            spark, feed_dir, output_dir, TriggerConfig(files_per_batch=1)
        ).awaitTermination()
    write_feed_file(tmp_path, "first again", {1: line()})
    revenue.start_daily_revenue(spark, feed_dir, output_dir).awaitTermination()
    assert_same_rows(
        revenue.get_revenue_table(spark, output_dir).read(),
        [(day(-400), 1, 3.0), (day(0), 1, 3.0)],
    )


def test_daily_close_counts_retried_batch_once(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    cutoff = datetime(2010, 1, 7)
    write_feed_file(
        tmp_path, "in time", {1: line()}, cutoff - timedelta(microseconds=1)
    )
    feed_dir = write_feed_file(
        tmp_path, "late", {2: line(), 3: line(1, price=0.0)}, cutoff
    )
    with stopped_at(upserts.UpsertTable, "_mark_applied"):
        revenue.start_daily_close(spark, feed_dir, output_dir).awaitTermination()
    write_feed_file(tmp_path, "again", {2: line()}, cutoff)
    revenue.start_daily_close(spark, feed_dir, output_dir).awaitTermination()
    assert_same_rows(
        revenue.get_daily_close_table(spark, output_dir).read(),
        [(day(0), 1, 1, 3.0), (day(1), 1, 0, 0.0)],
    )
    assert_same_rows(revenue.read_late_lines(spark, output_dir), [(2, cutoff, *line())])


def test_features_initialize_from_sheets_and_late_line_updates_next_day(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    sheet_rows = [line(offset) for offset in range(30)]
    data_dir = write_inputs(
        tmp_path,
        invoice_sheet1=sheet_rows,
        production_forest=[(0, stump(0, 4.0, 10.0, 50.0))],
    )
    (tmp_path / "feed").mkdir()

    def run_feature_stream():
        query = revenue.start_features(
            spark,
            data_dir,
            str(tmp_path / "feed"),
            production_forest(data_dir),
            output_dir,
        )
        query.awaitTermination()
        return (
            revenue.get_feature_table(spark, output_dir)
            .read()
            .select("event_date", "target", "lag_1", "prediction")
        )

    assert_same_rows(
        run_feature_stream(), [(day(28), 3.0, 3.0, 10.0), (day(29), 3.0, 3.0, 10.0)]
    )
    write_feed_file(tmp_path, "late", {1: line(28)})
    for _ in range(2):
        assert_same_rows(
            run_feature_stream(), [(day(28), 6.0, 3.0, 10.0), (day(29), 3.0, 6.0, 50.0)]
        )


def test_request_is_logged_once_when_batch_is_retried(spark, tmp_path):
    model_path = write_parquet(
        tmp_path / "model", TREE, [(0, stump(0, 3.0, 10.0, 50.0))]
    )
    input_dir, log_dir, quarantine_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "log", "rejected", "checkpoint")
    )

    def submit_and_score(request_id: int) -> None:
        requests = [
            (request_id, FIRST_SALE, json.dumps([record()])),
            (-request_id, FIRST_SALE, "ping"),
        ]
        write_parquet(Path(input_dir, f"{request_id}.parquet"), SCORE_REQUEST, requests)
        start_scoring(
            spark, input_dir, model_path, log_dir, quarantine_dir, checkpoint_dir
        ).awaitTermination()

    with stopped_at(files, "rename"):
        submit_and_score(1)
    with stopped_at(type(spark.range(1)), "unpersist"):
        submit_and_score(1)
    files_before_restart = set(Path(log_dir).glob("generation-*/*/*.json"))
    submit_and_score(2)
    assert files_before_restart and files_before_restart < set(
        Path(log_dir).glob("generation-*/*/*.json")
    )
    assert_same_rows(
        read_responses(spark, log_dir).select("request_id", "prediction"),
        [(1, 10.0), (2, 10.0)],
    )
    assert_same_rows(
        spark.read.parquet(quarantine_dir).select("request_id"), [(-1,), (-2,)]
    )


def test_monitoring_accumulates_statistics_across_restarts(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    log_dir = tmp_path / "log"
    actuals_path = write_parquet(
        tmp_path / "actuals", ACTUAL, [(date(2013, 2, 1), 20.0)]
    )
    for segment, predictions in enumerate([(10.0, 20.0), (30.0,)]):
        (log_dir / str(segment)).mkdir(parents=True)
        (log_dir / str(segment) / "part.json").write_text(
            "\n".join(map(log_line, predictions))
        )
        start_monitoring(
            spark, str(log_dir), actuals_path, output_dir
        ).awaitTermination()
    expected = (
        date(2013, 1, 1),
        3,
        20.0,
        10.0,
        30.0,
        10.0,
        3,
        20 / 3,
        (200 / 3) ** 0.5,
    )
    assert_same_rows(MonitoringTables(spark, output_dir).metrics(), [expected])


@pytest.mark.parametrize(
    "stop", [(monitoring, "write_table", 3), (snapshots, "commit_pointer", 1)]
)
def test_monitoring_loses_no_entries_when_nightly_job_replaces_log_mid_batch(
    spark, tmp_path, stop
):
    layout = Layout(str(tmp_path))
    output_dir = str(tmp_path / "out")
    restart_log(
        create_local_df(spark, NIGHTLY_ENTRY, [(FIRST_SALE, day(0), 10.0)]), layout
    )
    with stopped_at(*stop):
        start_monitoring(
            spark, layout.prediction_log, None, output_dir
        ).awaitTermination()
    restart_log(
        create_local_df(spark, NIGHTLY_ENTRY, [(FIRST_SALE, day(0), 20.0)]), layout
    )
    actuals_path = write_parquet(tmp_path / "actuals", ACTUAL, [(day(0), 40.0)])
    start_monitoring(
        spark, layout.prediction_log, actuals_path, output_dir
    ).awaitTermination()
    metrics_df = (
        MonitoringTables(spark, output_dir)
        .metrics()
        .select("total_predictions", "mean_prediction", "n_compared", "mae")
    )
    assert_same_rows(metrics_df, [(2, 15.0, 2, 25.0)])


def test_monitoring_matches_batch_job_after_actuals_are_inserted_updated_or_deleted(
    spark, tmp_path
):
    layout = Layout(str(tmp_path))
    output_dir = str(tmp_path / "out")
    entries = [
        (FIRST_SALE, day(0), 10.0),
        (FIRST_SALE, day(40), 20.0),
        (FIRST_SALE, None, 30.0),
    ]
    restart_log(create_local_df(spark, NIGHTLY_ENTRY, entries), layout)
    for actuals, mae in (
        ([(day(0), 40.0)], 30.0),
        ([(day(0), 40.0), (day(40), 30.0)], 20.0),
        ([(day(40), 0.0)], 20.0),
    ):
        actuals_path = write_parquet(tmp_path / "actuals", ACTUAL, actuals)
        start_monitoring(
            spark, layout.prediction_log, actuals_path, output_dir
        ).awaitTermination()
        tables = MonitoringTables(spark, output_dir)
        assert_same_rows(
            tables.metrics().select("total_predictions", "n_compared", "mae"),
            [(3, len(actuals), mae)],
        )
        batch_df = summarize_log(spark, layout.prediction_log, actuals_path).select(
            *tables.errors().columns
        )
        assert_same_rows(tables.errors(), batch_df, tolerance=0.005)


def test_late_actual_is_joined_to_log_entries_after_failure(spark, tmp_path):
    log_dir, actuals_dir, output_dir = (
        str(tmp_path / name) for name in ("log.parquet", "actuals", "out")
    )
    tables = MonitoringTables(spark, output_dir)
    write_parquet(
        Path(log_dir, "lines.parquet"),
        LOG_LINE,
        [(1, log_line(10.0)), (2, "{torn"), (3, log_line(50.0))],
    )
    write_parquet(Path(actuals_dir, "other day.parquet"), ACTUAL, [(day(0), 1.0)])
    start_matching(spark, log_dir, actuals_dir, output_dir).awaitTermination()
    assert_same_rows(
        tables.matched_entries().select("entry_no", "error"), [(1, None), (3, None)]
    )
    assert_same_rows(tables.errors(), [(0, None, None, None)])

    write_parquet(Path(actuals_dir, "late.parquet"), ACTUAL, [(date(2013, 2, 1), 20.0)])
    with stopped_at(snapshots, "commit_pointer", call=2):
        start_matching(spark, log_dir, actuals_dir, output_dir).awaitTermination()
    start_matching(spark, log_dir, actuals_dir, output_dir).awaitTermination()
    assert_same_rows(
        tables.matched_entries().select("entry_no", "error"), [(1, -10.0), (3, 30.0)]
    )
    assert_same_rows(tables.errors(), [(2, 20.0, 500**0.5, 100.0)])
