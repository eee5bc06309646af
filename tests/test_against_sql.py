"""Compare every query that has a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

import pytest

from tests.support import assert_same_rows, run_sql, selected_parameters
from tillcast.queries import (
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    forecasting,
    forecasting_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    sales,
    sales_sql,
    serving,
    serving_sql,
    tracking,
    tracking_sql,
)

REFERENCE_SQL = {
    ingest.bronze_ingest: ingest_sql.BRONZE_LINES,
    ingest.bronze_ingest_stream: ingest_sql.BRONZE_LINES_WITH_FILE,
    ingest.ingest_file_audit: ingest_sql.FILE_AUDIT,
    cleaning.normalize_missing_values: cleaning_sql.NORMALIZED_LINES,
    cleaning.serving_clean_lines: cleaning_sql.SERVING_LINES,
    cleaning.silver_build: cleaning_sql.SILVER_LINES,
    cleaning.silver_known_customers: cleaning_sql.KNOWN_CUSTOMER_LINES,
    cleaning.null_profile: cleaning_sql.NULL_PROFILE,
    cleaning.cleaning_step_counts: cleaning_sql.STEP_COUNTS,
    cleaning.duplicate_lines: cleaning_sql.DUPLICATE_LINES,
    cleaning.head_tail_preview: cleaning_sql.HEAD_AND_TAIL,
    cleaning.cleaning_recipe_gap: cleaning_sql.SERIES_RECONCILIATION,
    sales.sales_analysis_job: sales_sql.ALL_REPORTS,
    sales.product_lookup: sales_sql.PRODUCT_LOOKUP,
    sales.invoice_status_share: sales_sql.STATUS_SHARE,
    sales.top_products_by_quantity: sales_sql.PRODUCTS_BY_QUANTITY,
    sales.top_products_by_invoices: sales_sql.PRODUCTS_BY_INVOICES,
    sales.top_products_by_revenue: sales_sql.PRODUCTS_BY_REVENUE,
    sales.top_products_per_market: sales_sql.PRODUCTS_PER_MARKET,
    sales.top_countries_by_orders: sales_sql.COUNTRIES_BY_ORDERS,
    sales.top_countries_by_revenue: sales_sql.COUNTRIES_BY_REVENUE,
    sales.revenue_by_year: sales_sql.YEARLY_REVENUE,
    sales.revenue_by_quarter: sales_sql.QUARTERLY_REVENUE,
    sales.revenue_by_month: sales_sql.MONTHLY_REVENUE,
    sales.top_customers_by_spend: sales_sql.CUSTOMERS_BY_SPEND,
    sales.top_customers_by_invoices: sales_sql.CUSTOMERS_BY_INVOICES,
    sales.customer_summary: sales_sql.CUSTOMER_RANKING,
    sales.cancellation_impact: sales_sql.CANCELLATION_BREAKDOWN,
    features.daily_revenue: features_sql.DAILY_REVENUE,
    features.serving_features: features_sql.SERVING_FEATURES,
    features.training_features: features_sql.TRAINING_FEATURES,
    features.chronological_split: features_sql.CHRONOLOGICAL_SPLIT,
    features.naive_baseline_metrics: features_sql.BASELINE_ERRORS,
    features.product_baseline_metrics: features_sql.PRODUCT_BASELINE_ERRORS,
    features.drift_check: features_sql.DRIFT,
    features.product_series_features: features_sql.PRODUCT_FEATURES,
    features.product_drift_check: features_sql.PRODUCT_DRIFT,
    features.country_calendar_features: features_sql.COUNTRY_CALENDAR_FEATURES,
    forecasting.daily_forecast_job: forecasting_sql.DAILY_PREDICTIONS,
    forecasting.daily_forecast_restart: forecasting_sql.PREDICTIONS_PER_RUN_DATE,
    forecasting.product_forecast_scoring: forecasting_sql.PRODUCT_PREDICTIONS,
    forecasting.training_serving_skew: forecasting_sql.TRAINING_SERVING_SKEW,
    evaluation.regression_metrics: evaluation_sql.SERIES_ERRORS,
    evaluation.validation_selection: evaluation_sql.BEST_CANDIDATES,
    evaluation.model_comparison: evaluation_sql.MODEL_RANKING,
    evaluation.model_metrics_long: evaluation_sql.METRIC_RANKING,
    evaluation.forecast_comparison: evaluation_sql.FORECAST_COMPARISON,
    evaluation.forecast_intervals: evaluation_sql.FORECAST_INTERVALS,
    tracking.run_logging: tracking_sql.LOGGED_RUNS,
    tracking.best_run: tracking_sql.BEST_RUNS,
    tracking.current_model_stages: tracking_sql.VERSION_STAGES,
    tracking.register_and_promote: tracking_sql.REGISTRY_AFTER_RELEASE,
    serving.request_validation: serving_sql.REQUEST_OUTCOMES,
    serving.request_feature_drift: serving_sql.WEEKLY_REQUEST_DRIFT,
    serving.request_scoring_job: serving_sql.RESPONSES,
    serving.prediction_explanation: serving_sql.FEATURE_EFFECTS,
    serving.request_scoring_stream: serving_sql.LOGGED_RESPONSES,
    serving.forecast_service_cycle: serving_sql.SERVICE_SUMMARY,
    serving.service_log_job: serving_sql.SERVICE_LOG,
    monitoring.monitoring_metrics_job: monitoring_sql.LOG_SUMMARY,
    monitoring.latest_prediction_metrics: monitoring_sql.LATEST_PREDICTION_SUMMARY,
    monitoring.recent_predictions: monitoring_sql.RECENT_ENTRIES,
    monitoring.prediction_log_load: monitoring_sql.LOG_ENTRIES,
    monitoring.daily_forecast_errors: monitoring_sql.ERRORS_BY_DAY,
    monitoring.latest_prediction_upsert: monitoring_sql.LATEST_PREDICTIONS,
    monitoring.monitoring_metrics_stream: monitoring_sql.SUMMARY_BY_LOG_DATE,
    monitoring.late_actuals_stream: monitoring_sql.MATCHED_ENTRIES,
    feed.daily_revenue_stream: feed_sql.FEED_REVENUE,
    feed.daily_close_stream: feed_sql.CLOSED_DAYS,
    feed.features_stream: feed_sql.CURRENT_FEATURES,
    feed.silver_merge: feed_sql.MERGED_SILVER_LINES,
    feed.product_daily_upsert: feed_sql.PRODUCT_DAYS,
}


@pytest.fixture(scope="module")
def outcomes(request, pool, spark, lenient_spark, small_dir, awkward_dir, empty_dir):
    """Map each selected test case to a future holding its Spark result and its reference SQL result."""
    setups = {
        "sample": (lenient_spark, small_dir),
        "awkward": (spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_query_and_reference(tables, query):
        session, data_dir = setups[tables]
        return query(session, data_dir).toArrow(), run_sql(
            REFERENCE_SQL[query], data_dir
        )

    return {
        (case["tables"], case["query"]): pool.submit(run_query_and_reference, **case)
        for case in selected_parameters(request)
    }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(outcomes, tables, query):
    result, expected = outcomes[tables, query].result()
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
