"""Tests for the nightly job's outputs, logging and failure recovery."""

import json
import logging
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.support import (
    assert_same_rows,
    day,
    line,
    read_log_records,
    stopped_at,
    stump,
    tuples,
    write_inputs,
)
from tillcast.plans import nightly
from tillcast.plans.nightly import NightlyForecast
from tillcast.queries.common import production_forest
from tillcast.sources.layout import Layout
from tillcast.sources.prediction_log import read_log_lines


def make_nightly_job(spark, root_dir: Path, lines: list[tuple]) -> NightlyForecast:
    data_dir = write_inputs(
        root_dir / "data",
        invoice_sheet2=lines,
        production_forest=[(0, stump(0, 56.0, 1.0, 2.0))],
    )
    return NightlyForecast(
        spark, str(root_dir / "base"), data_dir, production_forest(data_dir)
    )


def make_linear_sales(n_days: int) -> list[tuple]:
    """Return one invoice line per day, with daily revenue of 2, 4, 6 and so on."""
    return [line(day_offset, price=day_offset + 1.0) for day_offset in range(n_days)]


def test_run_partitions_by_utc_date_and_logs_each_stage(spark, tmp_path, caplog):
    job = make_nightly_job(
        spark,
        tmp_path,
        make_linear_sales(30) + [line(invoice_date=None), line(quantity=None)],
    )
    with caplog.at_level(logging.INFO, "tillcast"):
        job.run(datetime(2013, 5, 1, 23, 30, tzinfo=timezone(timedelta(hours=-2))))

    layout = Layout(job.base)
    run_date = datetime(2013, 5, 2).date()
    assert_same_rows(
        job.all_predictions(),
        [(run_date, day(28), 58.0, 1.0), (run_date, day(29), 60.0, 2.0)],
    )
    assert_same_rows(
        spark.read.parquet(layout.actuals), [(day(28), 58.0), (day(29), 60.0)]
    )
    assert spark.read.parquet(layout.features).count() == 2
    assert min(read_log_records(layout.prediction_log), key=json.dumps) == {
        "entry_no": 1,
        "timestamp": "2013-05-02T01:30:00.000000+00:00",
        "event_date": "2010-02-01",
        "prediction": 1.0,
        "origin": "batch",
    }
    assert "raw_lines=32, clean_lines=30, daily_rows=30, feature_rows=2" in caplog.text
    assert "alert=False" in caplog.text


def test_spike_logs_drift_warning_but_is_still_scored(spark, tmp_path, caplog):
    assert (
        make_nightly_job(spark, tmp_path, make_linear_sales(30) + [line(28, price=1e6)])
        .run()
        .count()
        == 2
    )
    assert "above the limit of 100000" in caplog.text


def test_retry_completes_interrupted_run_without_modifying_other_partitions(
    spark, tmp_path
):
    job = make_nightly_job(spark, tmp_path, make_linear_sales(31))
    job.catch_up([day(28)])
    first_partition = Path(Layout(job.base).predictions, f"run_date={day(28)}")
    original_files = sorted(first_partition.iterdir())
    with stopped_at(nightly, "restart_log"):
        job.catch_up([day(29)])
    job.catch_up([day(29)])

    assert sorted(tuples(job.all_predictions().groupBy("run_date").count())) == [
        (day(28), 1),
        (day(29), 2),
    ]
    assert sorted(first_partition.iterdir()) == original_files
    assert read_log_lines(spark, Layout(job.base).prediction_log).count() == 2
