"""Cleaning and data quality queries for the invoice sheets."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import cleaning, quality
from tillcast.operators.series import (
    reconcile_series,
    build_serving_series,
    build_silver_series,
)
from tillcast.plans.silver import build_silver
from tillcast.queries.common import silver_of
from tillcast.sources.bronze import SHEETS, read_bronze, read_bronze_by_sheet
from tillcast.sources.scratch import scratch_folder
from tillcast.sources.silver import SilverLayer


def normalize_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines from both sheets with missing-value placeholders converted to null."""
    return cleaning.normalize_missing(read_bronze(spark, data_dir))


def serving_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the serving cleaning rules to all lines, without dropping any."""
    return cleaning.clean_for_serving(read_bronze(spark, data_dir))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full silver layer, including quality reports, and return the written lines."""
    return build_silver(spark, data_dir, scratch_folder(spark, "silver")).lines.read()


def silver_known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver table for customer analysis, which excludes guest customers."""
    table = SilverLayer(spark, scratch_folder(spark, "silver")).known_customers
    return table.replace(cleaning.known_customers(silver_of(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each raw column, plus a total row."""
    return quality.build_null_report(
        quality.profile_raw_lines(read_bronze(spark, data_dir))
    )


def cleaning_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, removed and output row counts for each silver cleaning step."""
    return quality.build_step_report(
        quality.compute_cleaning_funnel(read_bronze(spark, data_dir))
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lines with per-sheet counts, which distinguish repeated entries from overlap between sheets."""
    return quality.find_duplicate_lines(read_bronze_by_sheet(spark, data_dir), SHEETS)


def head_tail_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest and ten latest lines."""
    return quality.head_and_tail(normalize_missing_values(spark, data_dir))


def cleaning_recipe_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily line counts and revenue under the serving cleaning rules and the stricter silver rules."""
    raw = read_bronze(spark, data_dir)
    return reconcile_series(
        build_serving_series(raw), build_silver_series(cleaning.silver_lines(raw))
    )
