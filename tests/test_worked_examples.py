"""Small test cases with hand-computed results, independent of the reference SQL used by the other tests."""

from datetime import datetime, timedelta

from tests.awkward_tables import NAN
from tests.support import FIRST_SALE, assert_same_rows, day, line, write_inputs
from tillcast.models.candidates import FOREST, LINEAR, MODEL_NAMES
from tillcast.queries import cleaning, evaluation, sales, tracking


def forecast(
    phase: str,
    error: float,
    candidate=None,
    model=FOREST,
    session=1,
    on=0,
    actual=100.0,
) -> tuple:
    return session, model, phase, candidate, day(on), actual, actual + error


def test_products_without_a_code_leave_a_gap_in_the_ranking(spark, tmp_path):
    quantities = [
        ("10001", 5),
        ("10001A", -4),
        ("123", 3),
        ("45", 5),
        ("10003", 7),
        ("10002", 7),
        ("10004", None),
    ]
    data_dir = write_inputs(
        tmp_path,
        invoice_sheet1=[line(stock_code=code, quantity=n) for code, n in quantities],
    )
    assert_same_rows(
        sales.top_products_by_quantity(spark, data_dir),
        [
            (1, 10001, "MUG", 9),
            (3, 10002, "MUG", 7),
            (4, 10003, "MUG", 7),
            (5, 10004, "MUG", None),
        ],
    )


def test_customer_spend_share_excludes_guests(spark, tmp_path):
    lines = [
        line(0, customer_id=7.0, price=10.0),
        line(3, customer_id=7.0, price=15.0, invoice="C1002", quantity=-2),
        line(1, customer_id=9.0, price=12.5),
        line(2, customer_id=8.0, price=12.5),
        line(customer_id=6.0, price=None, invoice_date=None),
        line(customer_id=None, price=500.0),
    ]
    timestamps = [FIRST_SALE + timedelta(days=offset) for offset in range(4)]
    assert_same_rows(
        sales.customer_summary(spark, write_inputs(tmp_path, invoice_sheet1=lines)),
        [
            (7, 1, 50.0, 50.0, 2, 1, timestamps[0], timestamps[3]),
            (8, 2, 25.0, 25.0, 1, 1, timestamps[2], timestamps[2]),
            (9, 3, 25.0, 25.0, 1, 1, timestamps[1], timestamps[1]),
            (6, 4, 0.0, 0.0, 1, 1, None, None),
        ],
    )


def test_head_tail_preview_sorts_nulls_first_and_numbers_duplicates_consecutively(
    spark, tmp_path
):
    null_date_line = line(invoice_date=None)
    null_invoice_line = line(0, invoice=None)
    lines = [line(offset) for offset in (9, 8, 7, 6, 5, 4, 3, 2, 0, 0)] + [
        null_date_line,
        line(0, invoice=" nan "),
    ]
    head = [
        null_date_line,
        null_invoice_line,
        *(line(offset) for offset in (0, 0, 2, 3, 4, 5, 6, 7)),
    ]
    tail = [line(offset) for offset in (9, 8, 7, 6, 5, 4, 3, 2, 0, 0)]
    assert_same_rows(
        cleaning.head_tail_preview(
            spark,
            write_inputs(tmp_path, invoice_sheet1=lines[:5], invoice_sheet2=lines[5:]),
        ),
        [
            (side, rank, *row)
            for side, rows in (("head", head), ("tail", tail))
            for rank, row in enumerate(rows, 1)
        ],
    )


def test_best_run_breaks_ties_by_latest_timestamp_then_smallest_id(spark, tmp_path):
    early = datetime(2013, 1, 1)
    late = datetime(2013, 1, 2)
    runs = [
        ("a", early, 2.0),
        ("c", late, 2.0),
        ("b", late, 2.0),
        ("A", late, 2.5),
        ("0", late, NAN),
    ]
    rows = [
        (run_id, "shop", FOREST, logged_at, {}, {"RMSE": rmse}, {})
        for run_id, logged_at, rmse in runs
    ]
    best = tracking.best_run(spark, write_inputs(tmp_path, tracking_runs=rows))
    assert_same_rows(best, [("shop", "b", late, None, 2.0, None, None, 4)])


def test_selection_breaks_ties_at_four_decimals_by_lowest_candidate_number(
    spark, tmp_path
):
    errors = [(1, 6.0), (2, 5.00004), (3, 1.0), (3, -7.0), (4, NAN), (None, 0.0)]
    rows = [forecast("valid", error, candidate) for candidate, error in errors] + [
        forecast("test", 0.0, 1)
    ]
    selected = evaluation.validation_selection(
        spark, write_inputs(tmp_path, holdout_forecasts=rows)
    )
    assert_same_rows(selected, [(1, FOREST, 2, 5.0, 1, 3)])


def test_comparison_averages_duplicate_days_and_drops_days_missing_a_model(
    spark, tmp_path
):
    rows = [
        forecast("test", error, model=model)
        for model, error in zip(MODEL_NAMES, (1, 2, 3, 4), strict=True)
    ]
    rows += [
        forecast("test", 8.0),
        forecast("test", 8.0),
        forecast("test", 3.0, model=LINEAR, actual=110.0),
    ]
    rows += [forecast("test", 0.0, model=model, on=1) for model in MODEL_NAMES[:3]]
    comparison = evaluation.forecast_comparison(
        spark, write_inputs(tmp_path, holdout_forecasts=rows)
    )
    assert_same_rows(comparison, [(1, day(0), 105.0, 107.0, 106.0, 103.0, 104.0)])


def test_prediction_interval_uses_kth_error_of_selected_candidate_given_enough_samples(
    spark, tmp_path
):
    rows = [forecast("valid", error, 2) for error in (1, -2, 2, 3, -4, 5, 6, -7, 9)] + [
        forecast("valid", 50, 1)
    ]
    rows += [forecast("valid", 1, 1, session=2)] * 3
    rows += [
        forecast("test", 7),
        forecast("test", -8),
        forecast("test", 0, session=2),
        forecast("test", 0, session=3),
    ]
    data_dir = write_inputs(tmp_path, holdout_forecasts=rows)
    null_intervals = [(2, None, None, None), (3, None, None, None)]
    for level, expected in {
        80: [(1, 100.0, 114.0, True), (1, 85.0, 99.0, False)],
        80.5: [(1, 98.0, 116.0, True), (1, 83.0, 101.0, True)],
    }.items():
        intervals = evaluation.forecast_intervals(spark, data_dir, level)
        assert_same_rows(
            intervals.select("session_id", "lower_bound", "upper_bound", "is_covered"),
            expected + null_intervals,
        )
