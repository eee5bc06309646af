"""Strict string parsers. Invalid input returns null, regardless of the session's ANSI mode and time zone.

Spark's casts accept padding, missing components and suffixes, so each parser validates the format first.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    sha2,
    substr,
    substring,
    transform,
    when,
)

from tillcast.functions.calendar import to_utc_ntz

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
_OFFSET = r"Z|[+-][0-9]{2}(?::?[0-9]{2})?"
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# In valid JSON, this only matches the name of a non-numeric field that is not the first in its object.
_NON_NUMERIC_FIELD = (
    r',[ \t\r\n]*+("(?:\w++|\\u)++")(?=[ \t\r\n]*+:[ \t\r\n]*+["\[{tf])'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _full_match_or_null(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def is_finite(number: Column) -> Column:
    """Return whether a double is neither NaN nor infinite, or null for null input."""
    return (number > float("-inf")) & (number < float("inf"))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return _full_match_or_null(text, _INTEGER).try_cast("int")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    number = _full_match_or_null(text, _DECIMAL).try_cast("double")
    return when(is_finite(number), number)


def parse_day(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return _full_match_or_null(text, _DAY).try_cast("date")


def parse_clock_time(text: Column) -> Column:
    """Parse a timestamp without time zone in yyyy-MM-dd HH:mm:ss format."""
    return _full_match_or_null(text, _DAY + " [0-9]{2}:[0-9]{2}:[0-9]{2}").try_cast(
        "timestamp_ntz"
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC. Timestamps without an offset are assumed to be UTC."""
    validated = _full_match_or_null(text, f"{_DAY}[T ]{_ISO_TIME}(?:{_OFFSET})?")
    minute_prefix = substring(validated, 1, 16)
    suffix = substr(text, lit(17))
    default_seconds = when(suffix.startswith(":"), "").otherwise(":00")
    default_zone = when(suffix.rlike("[Z+-]"), "").otherwise("Z")
    return to_utc_ntz(
        concat(minute_prefix, default_seconds, suffix, default_zone).try_cast(
            "timestamp"
        )
    )


def parse_json(text: Column, schema: str) -> Column:
    """Parse the text as exactly one standard JSON document with the given schema.

    `from_json` stops after the first value, so it accepts partial lines that were concatenated. To reject them, the
    text is wrapped as the first entry of a two-entry map whose second key is the text's SHA-256. Trailing content
    either adds an entry or closes the map before that key, which the text itself cannot contain.
    """

    def parse_with_checksum(checksum: Column) -> Column:
        def extract_document(entries: Column) -> Column:
            return when(
                map_keys(entries) == array(lit("document"), checksum),
                map_values(entries)[0],
            )

        envelope = concat(
            lit('{"document":'), text, lit(',"'), checksum, lit('":null}')
        )
        return bind_once(
            from_json(envelope, f"map<string, {schema}>", _STRICT_JSON_OPTIONS),
            extract_document,
        )

    return bind_once(sha2(text, 256), parse_with_checksum)


def parse_json_fields(text: Column, schema: str) -> Column:
    """Like `parse_json`, for records with numeric fields. Duplicate fields use the last value, or null if non-numeric.

    `from_json` would keep an earlier numeric value, so a null is inserted before each later non-numeric value.
    """
    return bind_once(
        regexp_replace(text, _NON_NUMERIC_FIELD, ",$1:null,$1"),
        lambda col: parse_json(col, schema),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive expression, evaluating it once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a select expression so that predicate pushdown does not duplicate it in downstream filters."""
    return explode(array(value))
