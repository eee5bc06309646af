"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import settings, tuples
from tillcast.operators.ranking import descending_order, rank_all
from tillcast.queries import cleaning, features, monitoring, sales, serving, tracking


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Return a function that captures a query's physical plan, disabling auto-broadcast to simulate large tables."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "9999",
    }

    def explain(query) -> str:
        with settings(spark, spark_conf):
            query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


def shuffle_inputs(plan: str) -> list[str]:
    return re.findall(r"- Exchange .*\n.*?- (.*)", plan)


def test_daily_revenue_scans_three_columns_once(plan_of):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(features.daily_revenue))
    assert schemas == ["struct<quantity:int,invoice_date:timestamp_ntz,price:double>"]


def test_year_and_stock_code_filters_are_pushed_down(plan_of):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: (.*?), ReadSchema", plan_of(sales.revenue_by_month))
    )
    assert "GreaterThanOrEqual(invoice_date,2010-01-01T00:00)" in pushed_filters
    assert "GreaterThanOrEqual(stock_code,0)" in pushed_filters


@pytest.mark.parametrize(
    "query",
    [
        cleaning.cleaning_step_counts,
        cleaning.duplicate_lines,
        sales.cancellation_impact,
        sales.top_countries_by_orders,
        sales.top_customers_by_spend,
        sales.top_products_by_revenue,
        monitoring.daily_forecast_errors,
        monitoring.latest_prediction_metrics,
        serving.request_feature_drift,
        tracking.best_run,
    ],
    ids=lambda query: query.__name__,
)
def test_partial_aggregation_runs_in_jvm_before_every_shuffle(plan_of, query):
    plan = plan_of(query)
    assert shuffle_inputs(plan) and all(
        "Aggregate" in node for node in shuffle_inputs(plan)
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SortMergeJoin", plan)


def test_top_n_limit_is_applied_per_partition(plan_of):
    assert "TakeOrderedAndProject(limit=10" in plan_of(sales.top_products_by_revenue)
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(sales.top_products_per_market)
    )


def test_distinct_invoices_are_partitioned_by_country_and_invoice(plan_of):
    assert re.search(
        r"hashpartitioning\(country#\d+, invoice#\d+",
        plan_of(sales.top_countries_by_orders),
    )


def test_product_features_share_one_sort_and_window(plan_of):
    plan = plan_of(features.product_drift_check)
    assert plan.count("- Sort [") == plan.count("- Window [") == 1


def test_each_log_line_is_parsed_once(plan_of):
    assert plan_of(monitoring.monitoring_metrics_job).count("from_json(") == 1


def test_ranks_are_exact_when_ties_span_range_partitions(spark):
    df = spark.range(3000).withColumn("spent", expr("IF(id % 3 = 0, 50d, id % 101)"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = rank_all(df, descending_order("spent", "id")).withColumn(
            "task", spark_partition_id()
        )
        sorted_rows = sorted(tuples(ranked_df), key=lambda row: (-row[1], row[0]))
    assert [rank for _, _, rank, _ in sorted_rows] == list(range(1, 3001))
    assert (
        len({partition_id for _, spent, _, partition_id in sorted_rows if spent == 50})
        > 1
    )
