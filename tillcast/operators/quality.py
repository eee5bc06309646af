"""Data quality reports for the bronze sheets: missing values, rows dropped by cleaning, duplicates and previews."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    struct,
    when,
)

from tillcast.functions import lines as rules
from tillcast.functions.metrics import percent
from tillcast.operators.cleaning import (
    dealt_out,
    floor_price,
    kept_lines,
    filter_product_lines,
    normalize_missing,
    clean_for_serving,
)
from tillcast.operators.ranking import top_k
from tillcast.schemas import CLEAN_LINE, RAW_LINE

# Maps each cleaning step to its input and output row count columns.
CLEANING_STEPS = {
    "stock_code": ("lines", "coded_lines"),
    "description": ("coded_lines", "kept_lines"),
    "duplicates": ("kept_lines", "silver_lines"),
    "unknown_customer": ("kept_lines", "kept_customer_lines"),
    "customer_duplicates": ("kept_customer_lines", "silver_customer_lines"),
}
PREVIEW_ORDER = (
    "invoice_date",
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "price",
    "customer_id",
    "country",
)


def profile_raw_lines(raw_df: DataFrame) -> DataFrame:
    """Compute a one-row profile in a single scan: nulls per column, lines passing each rule and the floor price."""
    is_valid = rules.has_product_code() & rules.has_description()
    return normalize_missing(raw_df).agg(
        count("*").alias("lines"),
        count_if(rules.has_product_code()).alias("coded_lines"),
        count_if(is_valid).alias("kept_lines"),
        count_if(is_valid & (rules.clean_customer_id() != rules.GUEST_ID)).alias(
            "kept_customer_lines"
        ),
        F.min(when(is_valid, rules.positive_price())).alias("floor_price"),
        *[count_if(col(name).isNull()).alias(f"null_{name}") for name in RAW_LINE],
    )


def build_null_report(profile: DataFrame) -> DataFrame:
    """Unpivot `profile_raw_lines` output to one row per column with its type and null count, plus a total row."""

    def build_row(
        name: str, data_type: str | None, value_count: Column, null_count: Column
    ) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).cast("string").alias("data_type"),
            value_count.alias("value_count"),
            null_count.alias("null_count"),
        )

    line_count = col("lines")
    null_counts = {name: col(f"null_{name}") for name in RAW_LINE}
    rows = [
        build_row(name, data_type, line_count, null_counts[name])
        for name, data_type in RAW_LINE.items()
    ]
    rows.append(
        build_row(
            "total", None, line_count * len(RAW_LINE), reduce(add, null_counts.values())
        )
    )
    report = profile.select(inline(array(*rows)))
    return report.withColumn(
        "null_percent", percent(col("null_count"), col("value_count"))
    )


def compute_cleaning_funnel(raw_df: DataFrame) -> DataFrame:
    """Compute the counts referenced by CLEANING_STEPS as a single row.

    Lines that fail the cleaning rules keep their field values to avoid partition skew.
    """
    has_code = col("coded")
    is_valid = col("kept")
    copy_count = col("copies")
    flagged_df = raw_df.withColumn("coded", rules.has_product_code()).withColumn(
        "kept", has_code & rules.has_description()
    )
    cleaned_df = clean_for_serving(
        flagged_df, floor_price(filter_product_lines(raw_df))
    ).select(has_code, is_valid, *CLEAN_LINE)
    distinct_lines = (
        dealt_out(cleaned_df)
        .groupBy(has_code, is_valid, *CLEAN_LINE)
        .agg(count("*").alias("copies"))
    )

    def count_lines_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, copy_count)), lit(0))

    return distinct_lines.agg(
        count_lines_where(lit(True)).alias("lines"),
        count_lines_where(has_code).alias("coded_lines"),
        count_lines_where(is_valid).alias("kept_lines"),
        count_lines_where(is_valid & rules.is_known_customer()).alias(
            "kept_customer_lines"
        ),
        count_if(is_valid).alias("silver_lines"),
        count_if(is_valid & rules.is_known_customer()).alias("silver_customer_lines"),
    )


def build_step_report(funnel_counts: DataFrame) -> DataFrame:
    """Unpivot the funnel counts to one row per cleaning step with its input, removed and output row counts."""
    steps = [
        struct(
            lit(step).alias("step"),
            col(input_col).alias("rows_in"),
            (col(input_col) - col(output_col)).alias("rows_removed"),
            col(output_col).alias("rows_out"),
        )
        for step, (input_col, output_col) in CLEANING_STEPS.items()
    ]
    report = funnel_counts.select(inline(array(*steps)))
    return report.withColumn(
        "removed_percent", percent(col("rows_removed"), col("rows_in"))
    )


def find_duplicate_lines(raw_df: DataFrame, sheets: Sequence[str]) -> DataFrame:
    """Return the silver lines deduplicated from multiple raw lines, with their occurrence count in each sheet."""
    sheet_counts = [
        count_if(col("sheet") == sheet).alias(f"copies_{sheet}") for sheet in sheets
    ]
    distinct_lines = (
        dealt_out(kept_lines(raw_df))
        .groupBy(*CLEAN_LINE)
        .agg(count("*").alias("copies"), *sheet_counts)
    )
    return distinct_lines.filter(col("copies") > 1).drop("copies")


def head_and_tail(
    df: DataFrame, n: int = 10, order_by: Sequence[str] = PREVIEW_ORDER
) -> DataFrame:
    """Return the first and last n rows, with their `side` (head or tail) and their rank from that end as `place`."""
    head = _first_rows(df, n, order_by, asc_nulls_first)
    tail = _first_rows(df, n, order_by, desc_nulls_last)
    return head.select(lit("head").alias("side"), "*").unionByName(
        tail.select(lit("tail").alias("side"), "*")
    )


def _first_rows(
    df: DataFrame, n: int, order_by: Sequence[str], direction: Callable[[str], Column]
) -> DataFrame:
    """Return the first n rows, prefiltering on the leading sort column to enable data skipping."""
    leading_col = order_by[0]
    leading_values = (
        df.select(leading_col)
        .orderBy(direction(leading_col))
        .limit(n)
        .select(col(leading_col).cast("string"))
        .collect()
    )
    predicates = [
        col(leading_col).eqNullSafe(lit(value).cast(df.schema[leading_col].dataType))
        for (value,) in set(leading_values)
    ]
    return top_k(
        df.filter(reduce(or_, predicates, lit(False))),
        n,
        [direction(name) for name in order_by],
    )
