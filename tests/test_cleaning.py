"""Tests for the serving and silver cleaning pipelines and the data quality reports, using hand-computed expected results."""

import pytest

from tests.awkward_tables import NAN
from tests.support import FIRST_SALE, assert_same_rows, line, tuples
from tillcast.functions.lines import JUNK_DESCRIPTIONS
from tillcast.operators import cleaning, quality, sales
from tillcast.operators.series import build_serving_series
from tillcast.schemas import RAW_LINE
from tillcast.sources.tables import create_local_df

CLEANED_COLUMNS = ("stock_code", "description", "quantity", "price", "customer_id")


@pytest.fixture(scope="module")
def raw(spark):
    field_values = [
        ("5001", "48213A", "*BLUE JUG", 6, 2.55, 17.0),
        ("5001", "48213A", "*BLUE JUG", 6, 2.55, 17.0),
        ("C5002", "SHIP", " nan ", -1, 0.0, NAN),
        ("5003", "123", "?", 2, -1.5, None),
        ("5004", "123", "MUG", 2, 1.0, None),
        ("5005", "1234567", "None", 3, 0.5, 1.0),
        ("c5006", "00042", "CAKE", 4, 0.0, 2.0),
    ]
    lines = [
        line(**dict(zip(("invoice", *CLEANED_COLUMNS), values, strict=True)))
        for values in field_values
    ]
    return create_local_df(spark, RAW_LINE, lines)


def test_serving_cleaning_repairs_values_without_dropping_rows(raw):
    assert_same_rows(
        cleaning.clean_for_serving(raw).select(*CLEANED_COLUMNS),
        [
            (48213, "BLUE JUG", 6, 2.55, 17),
            (48213, "BLUE JUG", 6, 2.55, 17),
            (None, None, 1, 0.5, 0),
            (None, None, 2, 1.5, 0),
            (None, "MUG", 2, 1.0, 0),
            (12345, None, 3, 0.5, 1),
            (42, "CAKE", 4, 0.5, 2),
        ],
    )
    assert_same_rows(build_serving_series(raw), [(FIRST_SALE.date(), 7, 39.60)])


def test_silver_cleaning_computes_floor_price_after_filtering(raw):
    assert_same_rows(
        cleaning.silver_lines(raw).select(*CLEANED_COLUMNS),
        [
            (48213, "BLUE JUG", 6, 2.55, 17),
            (None, "MUG", 2, 1.0, 0),
            (42, "CAKE", 4, 1.0, 2),
        ],
    )


def test_floor_price_is_computed_before_dropping_unknown_customers(raw):
    assert_same_rows(
        cleaning.known_customers(cleaning.silver_lines(raw)).select("price"),
        [(2.55,), (1.0,)],
    )


def test_cancellation_prefix_is_case_sensitive(raw):
    assert tuples(
        sales.status_share(sales.with_amounts(cleaning.silver_lines(raw)))
    ) == [("Completed", 3, 100.0)]


def test_step_report_computes_drop_rate_relative_to_step_input(raw):
    assert_same_rows(
        quality.build_step_report(quality.compute_cleaning_funnel(raw)),
        [
            ("stock_code", 7, 1, 6, 100 / 7),
            ("description", 6, 2, 4, 100 / 3),
            ("duplicates", 4, 1, 3, 25.0),
            ("unknown_customer", 4, 1, 3, 25.0),
            ("customer_duplicates", 3, 1, 2, 100 / 3),
        ],
    )


def test_junk_descriptions_require_exact_match(spark):
    near_matches = {
        "?????": "?????",
        "? ": "? ",
        "?LOST": "?LOST",
        "*?": "?",
        "**MUG": "*MUG",
        "NULL": "NULL",
    }
    raw_df = create_local_df(
        spark,
        RAW_LINE,
        [line(description=text) for text in (*JUNK_DESCRIPTIONS, *near_matches)],
    )
    expected = [None] * len(JUNK_DESCRIPTIONS) + list(near_matches.values())
    assert_same_rows(
        cleaning.clean_for_serving(raw_df).select("description"),
        [(text,) for text in expected],
    )


def test_normalize_missing_is_idempotent(raw):
    normalized_df = cleaning.normalize_missing(raw)
    assert_same_rows(cleaning.normalize_missing(normalized_df), normalized_df)


def test_zero_prices_become_null_when_no_valid_price_exists(spark):
    raw_df = create_local_df(spark, RAW_LINE, [line(price=0.0), line(price=NAN)])
    assert tuples(cleaning.clean_for_serving(raw_df).select("price")) == [
        (None,),
        (None,),
    ]
    assert build_serving_series(raw_df).isEmpty()
