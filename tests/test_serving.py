"""Tests for request scoring and prediction log monitoring. Malformed payloads and log lines are synthetic."""

import json
from datetime import date, datetime

import pytest

from tests.awkward_tables import record
from tests.support import (
    assert_same_rows,
    read_log_records,
    log_line,
    stump,
    make_daily_sales,
    tuples,
    write_inputs,
    write_parquet,
)
from tillcast.plans.maintenance import LatestPredictionsTable
from tillcast.plans.monitoring import (
    NoLogError,
    load_log,
    recent_log_entries,
    summarize_log,
    summarize_origins,
)
from tillcast.plans.service import refresh_predictions_from_log, serve_day
from tillcast.plans.serving import score_requests
from tillcast.queries.common import production_forest
from tillcast.schemas import ACTUAL, LOG_LINE, SCORE_REQUEST, TREE
from tillcast.sources.actuals import validate_actuals
from tillcast.sources.inputs import get_input_path
from tillcast.sources.layout import Layout
from tillcast.sources.prediction_log import read_log_lines
from tillcast.sources.tables import SchemaMismatchError, create_local_df

RECEIVED_AT = datetime(2013, 3, 10, 2, 30)


@pytest.fixture
def score(spark, tmp_path):
    model_path = write_parquet(
        tmp_path / "model", TREE, [(0, stump(0, 3.0, 10.0, 50.0))]
    )
    output_dirs = str(tmp_path / "log"), str(tmp_path / "rejected")
    return lambda requests_path, **options: score_requests(
        spark, requests_path, model_path, *output_dirs, **options
    )


def test_scoring_appends_to_log_and_is_idempotent_for_named_segments(
    spark, tmp_path, score
):
    payloads = [
        json.dumps([record(lag_1=9), record()]),
        json.dumps([record(), record(month="2")]),
        "[]",
    ]
    rows = [
        (request_id, RECEIVED_AT, payload)
        for request_id, payload in enumerate(payloads)
    ]
    requests_path = write_parquet(tmp_path / "requests", SCORE_REQUEST, rows)

    responses_df = score(requests_path, segment="morning")
    assert_same_rows(
        responses_df,
        [
            (0, 1, RECEIVED_AT, date(2010, 2, 10), 50.0),
            (0, 2, RECEIVED_AT, date(2010, 2, 10), 10.0),
        ],
    )
    score(requests_path, segment="morning")
    assert len(read_log_records(tmp_path / "log")) == 2
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).select(
        "request_id", "reason", "payload"
    )
    assert_same_rows(
        rejected_df, [(1, "bad_record", payloads[1]), (2, "bad_payload", "[]")]
    )

    assert score(requests_path).count() == 2
    assert len(read_log_records(tmp_path / "log")) == 4


def test_scores_request_bodies_from_json_files(tmp_path, score):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("first.json", "retry.json", "ignored.txt"):
        (input_dir / name).write_text(json.dumps([record()], indent=2))
    responses = score(str(input_dir), json_files=True).collect()
    assert [response["prediction"] for response in responses] == [10.0, 10.0]
    assert responses[0]["request_id"] != responses[1]["request_id"]


def test_missing_log_raises_for_summary_and_returns_no_recent_entries(spark, tmp_path):
    with pytest.raises(NoLogError):
        summarize_log(spark, str(tmp_path / "log"))
    assert recent_log_entries(spark, str(tmp_path / "log")).isEmpty()


def test_only_error_metrics_are_null_without_actuals(spark, tmp_path):
    log_path = tmp_path / "log.jsonl"
    log_path.write_text("\n".join([log_line(10.0), log_line(20.0, hour=8), "{torn"]))
    event_date = date(2013, 2, 1)
    assert tuples(summarize_log(spark, str(log_path), str(tmp_path / "absent"))) == [
        (
            2,
            datetime(2013, 1, 1, 8),
            event_date,
            event_date,
            15.0,
            10.0,
            20.0,
            7.07,
            0,
            None,
            None,
            None,
        )
    ]
    assert tuples(
        recent_log_entries(spark, str(log_path), n=1).select("prediction")
    ) == [(20.0,)]


@pytest.mark.parametrize("torn_lines", [5, 500])
def test_recent_entries_skip_any_number_of_truncated_lines(spark, tmp_path, torn_lines):
    lines = (
        [log_line(float(i)) for i in range(100)]
        + ["{torn"] * torn_lines
        + [log_line(1.0)]
    )
    log_path = write_parquet(tmp_path / "log.parquet", LOG_LINE, list(enumerate(lines)))
    assert_same_rows(
        recent_log_entries(spark, log_path, n=3).select("entry_no"),
        [(98,), (99,), (100 + torn_lines,)],
    )


def test_load_log_preserves_raw_text_of_skipped_lines(spark, tmp_path):
    log_path = write_parquet(
        tmp_path / "log.parquet",
        LOG_LINE,
        [(1, log_line(1.0)), (2, log_line("1.0")), (3, "")],
    )
    assert load_log(spark, log_path, str(tmp_path)).count() == 1
    skipped_df = spark.read.parquet(
        str(tmp_path / "log_lines" / "status=skipped")
    ).select("entry_no", "json_text")
    assert_same_rows(skipped_df, [(2, log_line("1.0")), (3, "")])


def test_late_entry_does_not_overwrite_newer_prediction(spark, tmp_path):
    table = LatestPredictionsTable(spark, str(tmp_path))
    table.apply(
        "first",
        create_local_df(
            spark, LOG_LINE, [(1, log_line(10.0, hour=9)), (2, log_line(20.0, hour=9))]
        ),
    )
    table.apply("late", create_local_df(spark, LOG_LINE, [(3, log_line(30.0, hour=8))]))
    latest_df = table.read(create_local_df(spark, ACTUAL, [(date(2013, 2, 1), 25.0)]))
    assert tuples(latest_df.select("entry_no", "prediction", "error")) == [
        (2, 20.0, -5.0)
    ]


def test_serve_day_is_idempotent_and_log_keeps_append_order_regardless_of_timestamps(
    spark, tmp_path
):
    batch_time = datetime(2013, 1, 1, 2)
    requested_date = date(2010, 2, 10)
    payloads = {1: [record(lag_1=9), record()], 2: [record(lag_1=9)]}
    requests = [
        (i, datetime(2013, 3, 9 - i), json.dumps(records))
        for i, records in payloads.items()
    ]
    forest = [(0, stump(0, 3.0, 10.0, 50.0))]
    data_dir = write_inputs(
        tmp_path / "data",
        invoice_sheet1=make_daily_sales(30),
        score_requests=requests,
        production_forest=forest,
    )
    layout = Layout(str(tmp_path / "base"))
    for _ in range(2):
        serve_day(
            spark,
            layout.base,
            get_input_path(data_dir, "score_requests"),
            data_dir,
            production_forest(data_dir),
            batch_time,
            2,
        )
        assert sorted(
            tuples(refresh_predictions_from_log(spark, layout.base, recent=2))
        ) == [
            (1, batch_time, date(2010, 2, 1), 50.0, False, True),
            (2, batch_time, date(2010, 2, 2), 50.0, False, True),
            (3, datetime(2013, 3, 8), requested_date, 50.0, False, False),
            (4, datetime(2013, 3, 8), requested_date, 10.0, True, True),
            (5, datetime(2013, 3, 7), requested_date, 50.0, True, False),
        ]
        summary_df = summarize_origins(spark, layout.prediction_log, layout.actuals)
        expected = [
            ("batch", 2, 50.0, 2),
            ("request", 3, 110 / 3, 0),
            ("all", 5, 42.0, 2),
        ]
        assert_same_rows([row[:4] for row in summary_df.collect()], expected)

    assert_same_rows(
        load_log(spark, layout.prediction_log, str(tmp_path)).select("entry_no"),
        zip(range(6, 11)),
    )
    latest_table = LatestPredictionsTable(spark, str(tmp_path))
    latest_table.catch_up(read_log_lines(spark, layout.prediction_log), batches=2)
    assert_same_rows(
        latest_table.read(create_local_df(spark, ACTUAL)).select("entry_no"),
        [(6,), (7,), (9,)],
    )


def test_external_log_is_numbered_by_line_and_rejects_appends(spark, tmp_path, score):
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "old.jsonl").write_text(
        "\n".join([log_line(10.0, hour=9), "{torn", log_line(20.0, hour=8)])
    )
    assert tuples(
        recent_log_entries(spark, str(tmp_path / "log"), n=1).select(
            "entry_no", "prediction"
        )
    ) == [(3, 20.0)]
    with pytest.raises(FileExistsError, match="another program"):
        score(write_parquet(tmp_path / "requests", SCORE_REQUEST, []))


def test_validate_actuals_checks_key_uniqueness_and_size_before_broadcast(
    spark, capsys
):
    actuals = [(date(2013, 2, 1), 20.0), (date(2013, 2, 2), 30.0)]
    with pytest.raises(SchemaMismatchError, match="3 for 2 days"):
        validate_actuals(create_local_df(spark, ACTUAL, [*actuals, actuals[0]]))
    for limit in (1, 2):
        validate_actuals(create_local_df(spark, ACTUAL, actuals), limit).explain(
            extended=True
        )
        assert ("strategy=broadcast" in capsys.readouterr().out) == (limit == 2)
