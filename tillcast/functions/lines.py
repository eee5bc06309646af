"""Cleaning and validation rules for invoice line fields. The expressions assume the standard column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnan,
    lit,
    nanvl,
    nullif,
    regexp_extract,
    substr,
    trim,
    when,
)

# Placeholders for missing values in the exports, compared after trimming spaces.
MISSING_TOKENS = ("", "nan", "NaN", "None", "none")

# Inventory notes that appear in the description field instead of a product name.
JUNK_DESCRIPTIONS = (
    "21494",
    "22719",
    "22467",
    "20713",
    "?",
    "??",
    "???",
    "????",
    "?missing",
    "?? missing",
    "???missing",
    "????missing",
    "? sold as sets?",
    "?sold as sets?",
    "?lost",
    "???lost",
    "????damages????",
    "?display?",
    "?sold individually?",
)

GUEST_ID = 0
CANCELLATION_PREFIX = "C"

_INT_MIN = -(2**31)
_BIGINT_BOUND = float(2**63)


def is_not_missing(text: Column) -> Column:
    """Check that the text is not a missing-value token. Returns null for null input."""
    return ~trim(text).isin(*MISSING_TOKENS)


def missing_text_to_null(col_name: str) -> Column:
    """Replace missing-value tokens with null, leaving other text unchanged."""
    return when(is_not_missing(col(col_name)), col(col_name))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def has_product_code() -> Column:
    """Check whether the raw stock code starts with an ASCII digit. Uses a range for Parquet predicate pushdown."""
    stock_code = col("stock_code")
    return (stock_code >= "0") & (stock_code < ":")


def has_description() -> Column:
    """Check that the raw description is neither missing nor listed in `JUNK_DESCRIPTIONS`."""
    description = col("description")
    return is_not_missing(description) & ~description.isin(*JUNK_DESCRIPTIONS)


def extract_product_code() -> Column:
    """Extract the first five consecutive digits of a code starting with a digit, so colour variants share a product."""
    digits = regexp_extract("stock_code", r"(?s)\A(?=[0-9]).*?([0-9]{5})", 1)
    return nullif(digits, lit("")).cast("int")


def clean_description() -> Column:
    """Strip a single leading asterisk from the description."""
    description = col("description")
    return when(description.startswith("*"), substr(description, lit(2))).otherwise(
        description
    )


def units() -> Column:
    """Return the absolute quantity as a double, to avoid integer overflow in abs and in sums."""
    return F.abs(col("quantity").cast("double"))


def absolute_quantity() -> Column:
    """Return the absolute quantity as an int, or null for the minimum int, whose absolute value would overflow."""
    return when(col("quantity") > _INT_MIN, F.abs("quantity"))


def positive_price() -> Column:
    """Return the absolute price, or null if the price is zero, NaN or null."""
    price = col("price")
    return when((price != 0) & ~isnan(price), F.abs(price))


def unit_price(floor_price: Column) -> Column:
    """Return the absolute price, replacing zero with `floor_price`."""
    return when(col("price") == 0, floor_price).otherwise(positive_price())


def clean_customer_id() -> Column:
    """Cast the customer ID to bigint, using `GUEST_ID` if missing or out of range. NaN compares above any bound."""
    customer_id = col("customer_id")
    in_range = (customer_id >= -_BIGINT_BOUND) & (customer_id < _BIGINT_BOUND)
    return when(in_range, customer_id.cast("bigint")).otherwise(GUEST_ID)


def is_known_customer() -> Column:
    """Check whether a cleaned line belongs to a registered customer."""
    return col("customer_id") != GUEST_ID


def is_cancelled() -> Column:
    """Check whether the line belongs to a cancellation. Returns null if the invoice number is null."""
    return col("invoice").startswith(CANCELLATION_PREFIX)


def line_revenue() -> Column:
    """Compute the revenue of a cleaned line. Cancellations add to revenue because cleaning drops their sign."""
    return col("quantity") * col("price")
