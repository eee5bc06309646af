"""Tests that sheets too large for one task are repartitioned before duplicate lines are grouped."""

import re

import pytest

from tests.support import assert_same_rows, line, tuples, write_inputs
from tillcast.operators.cleaning import grouping_tasks
from tillcast.queries import cleaning, common, features, sales
from tillcast.sources import files
from tillcast.sources.bronze import read_bronze

QUERIES = [
    cleaning.cleaning_step_counts,
    cleaning.duplicate_lines,
    common.silver_of,
    cleaning.cleaning_recipe_gap,
    sales.revenue_by_year,
    sales.top_countries_by_revenue,
    features.training_features,
    sales.invoice_status_share,
    sales.revenue_by_month,
    sales.revenue_by_quarter,
    sales.cancellation_impact,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_repartitions_before_grouping_without_changing_results(
    spark, awkward_dir, monkeypatch, capsys, query
):
    expected = tuples(query(spark, awkward_dir))
    monkeypatch.setattr("tillcast.operators.cleaning.BYTES_PER_TASK", 1000)
    result_df = query(spark, awkward_dir)
    result_df.explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*invoice#.*description#.*\), (\w+),",
        capsys.readouterr().out,
    )
    assert set(shuffles) == {"REPARTITION_BY_NUM"}
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("megabytes", [50, 500, 3_000, 1_000_000])
def test_partition_size_is_bounded_for_any_input_size(megabytes):
    assert 2 < megabytes / grouping_tasks(megabytes * 2**20) <= 16


def test_size_estimate_counts_only_input_files(spark, tmp_path):
    data_dir = tmp_path / "two words"
    data_dir.mkdir()
    raw_df = read_bronze(
        spark, write_inputs(data_dir, invoice_sheet1=[line()], invoice_sheet2=[line(1)])
    )
    assert files.estimate_size_bytes(raw_df) == sum(
        path.stat().st_size for path in data_dir.glob("invoice_sheet*")
    )
    assert files.estimate_size_bytes(spark.range(3)) == 0
