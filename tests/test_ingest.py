"""Tests for ingesting exports into bronze and building silver. The malformed lines are synthetic."""

from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import NAN
from tests.support import (
    FIRST_SALE,
    arrow_table,
    assert_same_rows,
    line,
    stopped_at,
    tuples,
    write_export,
    write_inputs,
)
from tillcast.operators.exports import HEADER
from tillcast.plans.analysis import analyse_sales
from tillcast.plans.ingest import import_sheets, ingest_exports
from tillcast.plans.silver import build_silver, merge_feed, refresh_silver
from tillcast.queries import cleaning
from tillcast.schemas import FEED_MESSAGE, RAW_LINE
from tillcast.sources import files
from tillcast.sources.bronze import read_bronze, read_bronze_by_sheet, read_quarantine
from tillcast.sources.silver import SilverTable
from tillcast.sources.tables import SchemaMismatchError, create_local_df
from tillcast.streaming.ingest import start_ingest

TRUNCATED_LINE = "1002,10001,MUG"
UNPARSEABLE_LINE = "1003,10001,MUG,six,2010-01-04 09:30:00,1.5,7.0,Albrenia"


def test_ingest_quarantines_malformed_lines_and_overwrites_on_rerun(spark, tmp_path):
    bronze = tmp_path / "bronze"
    bronze.mkdir()
    (bronze / "notes.txt").write_text("not written by ingest")
    quoted_line = line(description='5" MUG, BLUE')
    write_export(tmp_path / "landing", "sheet2", "b.csv", [quoted_line])
    landing = write_export(
        tmp_path / "landing",
        "sheet1",
        "a+é 5%.csv",
        [line(), TRUNCATED_LINE, UNPARSEABLE_LINE],
    )

    valid_df = ingest_exports(spark, landing, str(bronze))
    assert_same_rows(
        valid_df, [("a+é 5%.csv", "sheet1", *line()), ("b.csv", "sheet2", *quoted_line)]
    )
    assert_same_rows(
        read_quarantine(spark, str(bronze)),
        [
            ("a+é 5%.csv", "sheet1", "wrong_width", TRUNCATED_LINE),
            ("a+é 5%.csv", "sheet1", "bad_value", UNPARSEABLE_LINE),
        ],
    )

    write_export(tmp_path / "landing", "sheet1", "a+é 5%.csv", [line(1)])
    ingest_exports(spark, landing, str(bronze))
    assert_same_rows(
        read_bronze_by_sheet(spark, str(bronze)),
        [(*line(1), "sheet1"), (*quoted_line, "sheet2")],
    )
    assert read_quarantine(spark, str(bronze)).isEmpty()
    assert (bronze / "notes.txt").exists()
    with pytest.raises(FileExistsError):
        start_ingest(spark, landing, str(bronze))


def test_ingest_overwrites_only_sheet_partitions_with_input_lines(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    for sheet in ("sheet1", "sheet2", "a%2Fb é"):
        landing = write_export(
            tmp_path / "all", sheet, "a.csv", [line(), TRUNCATED_LINE]
        )
    ingest_exports(spark, landing, bronze)
    original_files = sorted((tmp_path / "bronze" / "lines" / "sheet=sheet2").rglob("*"))

    header_only = write_export(tmp_path / "correction", "sheet1", "b.csv", [])
    (tmp_path / "correction" / "sheet=sheet2").mkdir()
    with stopped_at(files, "write_text"):
        ingest_exports(spark, header_only, bronze)
    with pytest.raises(FileNotFoundError, match="did not finish"):
        read_bronze(spark, bronze)
    ingest_exports(spark, header_only, bronze)

    assert_same_rows(
        read_bronze_by_sheet(spark, bronze), [(*line(), "sheet2"), (*line(), "a/b é")]
    )
    assert_same_rows(
        read_quarantine(spark, bronze).select("sheet"), [("sheet2",), ("a/b é",)]
    )
    assert (
        sorted((tmp_path / "bronze" / "lines" / "sheet=sheet2").rglob("*"))
        == original_files
    )


def test_invalid_directory_raises_instead_of_returning_empty_layer(spark, tmp_path):
    (tmp_path / "loose.csv").write_text(HEADER)
    with pytest.raises(FileNotFoundError, match="sheet=<sheet>"):
        ingest_exports(spark, str(tmp_path), str(tmp_path / "bronze"))
    with pytest.raises(FileNotFoundError, match="No bronze sheets"):
        read_bronze(spark, str(tmp_path))


def test_imports_sheets_with_export_column_names_and_inferred_types(
    lenient_spark, tmp_path
):
    inferred_rows = {
        "sheet1": (
            1001,
            10001,
            "MUG",
            2,
            FIRST_SALE.replace(tzinfo=UTC),
            1.5,
            7,
            "Albrenia",
        ),
        "sheet2": (
            "1001",
            "10001",
            "MUG",
            NAN,
            "2010-01-04 09:30:00",
            1.5,
            7.0,
            "Albrenia",
        ),
    }
    for sheet, values in inferred_rows.items():
        pq.write_table(
            pa.table([[value] for value in values], HEADER.split(",")), tmp_path / sheet
        )
    import_sheets(
        lenient_spark,
        {sheet: str(tmp_path / sheet) for sheet in inferred_rows},
        str(tmp_path / "bronze"),
    )
    imported_df = read_bronze_by_sheet(lenient_spark, str(tmp_path / "bronze"))
    assert_same_rows(
        imported_df, [(*line(), "sheet1"), (*line(quantity=None), "sheet2")]
    )


def test_read_bronze_supports_partitioned_sheets(spark, tmp_path):
    lines = {"sheet1": line(), "sheet2": line(country="Norvath")}
    for sheet, row in lines.items():
        pq.write_to_dataset(
            arrow_table(RAW_LINE, [row]),
            tmp_path / f"invoice_{sheet}.parquet",
            ["country"],
        )
    assert_same_rows(read_bronze(spark, str(tmp_path), check=True), lines.values())


def test_build_silver_rejects_schema_mismatch(spark, tmp_path):
    data_dir = write_inputs(tmp_path)
    pq.write_table(pa.table({"invoice": [1001]}), tmp_path / "invoice_sheet2.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="invoice is bigint, expected string; stock_code is absent",
    ):
        build_silver(spark, data_dir, str(tmp_path / "silver"))


def test_build_silver_writes_customer_table_and_quality_reports(
    spark, awkward_dir, tmp_path
):
    layer = build_silver(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        layer.known_customers.read(), layer.lines.read().filter("customer_id != 0")
    )
    reports = {
        "missing_values": cleaning.null_profile,
        "cleaning_steps": cleaning.cleaning_step_counts,
    }
    for table, query in reports.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / table)), query(spark, awkward_dir)
        )


def test_keep_silver_preserves_merged_lines_and_rejects_incomplete_table(
    spark, tmp_path
):
    data_dir = write_inputs(tmp_path / "data", invoice_sheet1=[line()])
    layer = refresh_silver(spark, data_dir, str(tmp_path / "silver"))
    merge_feed(
        create_local_df(spark, FEED_MESSAGE, [(1, datetime(2012, 1, 9), *line(1))]),
        layer,
    )
    reports_df = analyse_sales(spark, str(tmp_path), keep_silver=True)
    assert tuples(reports_df.filter("report = 'revenue_by_year'")) == [
        ("revenue_by_year", 1, "2010", 6.0)
    ]

    with stopped_at(files, "write_json"):
        refresh_silver(spark, data_dir, layer.folder)
    with pytest.raises(FileNotFoundError, match="did not finish"):
        analyse_sales(spark, str(tmp_path), keep_silver=True)


def test_retry_completes_merge_interrupted_between_table_writes(spark, tmp_path):
    existing_lines = [line(price=0.5), line(invoice_date=None, country=None)]
    layer = build_silver(
        spark,
        write_inputs(tmp_path, invoice_sheet1=existing_lines),
        str(tmp_path / "silver"),
    )
    january = [
        line(price=0.0),
        existing_lines[1],
        line(800, price=0.25),
        line(801, customer_id=None),
    ]
    february = [line(800, price=-0.25), line(802, price=0.0)]
    messages = [
        (1, datetime(2012, month, 9), *row)
        for month, rows in ((1, january), (2, february))
        for row in rows
    ]
    feed_df = create_local_df(spark, FEED_MESSAGE, messages)

    with stopped_at(SilverTable, "append", call=2):
        merge_feed(feed_df, layer)
    merged_rows = tuples(
        merge_feed(feed_df, layer).select("price", "customer_id", "merged_month")
    )

    known_customer_rows = [
        (0.5, 7, None),
        (1.5, 7, None),
        (0.25, 7, date(2012, 1, 1)),
        (0.5, 7, date(2012, 2, 1)),
    ]
    assert_same_rows(merged_rows, [*known_customer_rows, (1.5, 0, date(2012, 1, 1))])
    assert_same_rows(
        layer.known_customers.read(True).select("price", "customer_id", "merged_month"),
        known_customer_rows,
    )
