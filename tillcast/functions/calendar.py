"""Date and time helpers. Timestamps are stored as naive UTC, so nothing here depends on the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    dayofweek,
    lit,
    month,
    quarter,
    timestamp_add,
    trunc,
    unix_micros,
    weekofyear,
)

SUNDAY = 1
SATURDAY = 7


def to_naive_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime (default: now) to naive UTC. Naive inputs are assumed to be UTC already."""
    dt = dt or datetime.now(UTC)
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a timestamp_ntz literal. A date is treated as midnight of that day."""
    return lit(
        (to_naive_utc(value) if isinstance(value, datetime) else value).isoformat()
    ).cast("timestamp_ntz")


def to_utc_ntz(timestamp_col: Column) -> Column:
    """Convert a time-zone-aware timestamp to timestamp_ntz in UTC."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp_col),
        timestamp_ntz_literal(date(1970, 1, 1)),
    )


def to_calendar_date(col_name: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(col_name).cast("date")


def week_start(col_name: str) -> Column:
    """Truncate the column to the Monday of its week."""
    return trunc(to_calendar_date(col_name), "week")


def month_start(col_name: str) -> Column:
    """Truncate the column to the first day of its month."""
    return trunc(to_calendar_date(col_name), "month")


def in_months(col_name: str, start_date: date, months: int = 1) -> Column:
    """Check whether a timestamp falls in the `months` months from `start_date`. Uses a range for predicate pushdown."""
    end = add_months(lit(start_date), months).cast("timestamp_ntz")
    return (col(col_name) >= timestamp_ntz_literal(start_date)) & (col(col_name) < end)


def in_years(col_name: str, years: Iterable[int]) -> Column:
    """Check whether a timestamp falls in any of the given calendar years."""
    return reduce(
        or_, (in_months(col_name, date(year, 1, 1), 12) for year in years), lit(False)
    )


def calendar_features(date_col: Column) -> dict[str, Column]:
    """Return the features derived from the date alone. Weekdays start at Sunday = 1; weeks are ISO weeks."""
    return {
        "day_of_week": dayofweek(date_col),
        "week_of_year": weekofyear(date_col),
        "month": month(date_col),
        "quarter": quarter(date_col),
        "is_weekend": dayofweek(date_col).isin(SUNDAY, SATURDAY).cast("int"),
    }
