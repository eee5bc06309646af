"""Parse and validate scoring requests: JSON arrays of records, each with a date and the twelve features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    forall,
    format_string,
    posexplode,
    size,
    to_json,
    transform,
    when,
)

from tillcast.functions.calendar import week_start
from tillcast.functions.parsing import (
    with_pushdown_barrier,
    is_finite,
    parse_day,
    parse_json,
    parse_json_fields,
)
from tillcast.operators.features import compute_drift_statistics
from tillcast.schemas import FEATURES, REQUEST_RECORD, SCORE_REQUEST, to_struct_ddl

OK = "ok"
BAD_PAYLOAD = "bad_payload"
BAD_RECORD = "bad_record"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate each payload, adding `records`, `record_count`, a `bad_records` count and `outcome`.

    Anything other than a non-empty JSON array is a bad_payload with null counts. A single invalid record rejects
    the whole request. JSON leaves duplicate keys undefined; the last value is used here.
    """
    records = col("records")
    parsed_df = requests.select(
        "*", with_pushdown_barrier(_parse_records(col("payload"))).alias("records")
    )
    has_records = size(records) > 0
    requests_with_counts = parsed_df.withColumns(
        {
            "record_count": when(has_records, size(records)),
            "bad_records": with_pushdown_barrier(
                when(
                    has_records,
                    size(records) - size(F.filter(records, _is_valid_record)),
                )
            ),
        }
    )
    invalid_count = col("bad_records")
    return requests_with_counts.withColumn(
        "outcome",
        when(invalid_count == 0, OK)
        .when(invalid_count > 0, BAD_RECORD)
        .otherwise(BAD_PAYLOAD),
    )


def explode_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Explode accepted requests to one row per record, with IDs that link each prediction to its input record."""
    accepted_df = validated_df.filter(col("outcome") == OK)
    return accepted_df.select(
        "request_id", "received_at", posexplode("records").alias("position", "record")
    ).select(
        "request_id",
        (col("position") + 1).alias("record_no"),
        "received_at",
        col("record.event_date").try_cast("date").alias("event_date"),
        *[f"record.{name}" for name in FEATURES],
    )


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their original payload and the rejection reason."""
    rejected_df = validated_df.filter(col("outcome") != OK)
    return rejected_df.select(
        *SCORE_REQUEST, col("outcome").alias("reason"), "record_count", "bad_records"
    )


def compute_weekly_drift(records: DataFrame) -> DataFrame:
    """Compute drift statistics for request features, grouped by the week they were received."""
    records_with_week = records.withColumn("week_start", week_start("received_at"))
    return compute_drift_statistics(
        records_with_week, ["week_start"]
    ).withColumnRenamed("feature_rows", "record_count")


def _parse_records(payload: Column) -> Column:
    """Parse the payload into an array of records. Fields with the wrong JSON type become null.

    A non-object element makes schema-based parsing fail for the whole array. Only then is the payload reparsed as
    an array of variants, to distinguish an array with invalid elements from a non-array payload. Variants reject
    objects with duplicate keys, so the final and slowest fallback looks up each element by index.
    """
    record_schema = to_struct_ddl(REQUEST_RECORD)

    def parse_if_object(item: Column, index: Column) -> Column:
        event_date = call_function(
            "get_json_object", payload, format_string("$[%d].event_date", index)
        )
        return when(event_date.isNotNull(), parse_json_fields(item, record_schema))

    return coalesce(
        parse_json_fields(payload, f"array<{record_schema}>"),
        transform(
            parse_json(payload, "array<variant>"),
            lambda item: parse_json(to_json(item), record_schema),
        ),
        transform(parse_json(payload, "array<string>"), parse_if_object),
    )


def _is_valid_record(record: Column) -> Column:
    features = array(*[record[name] for name in FEATURES])
    return forall(features, is_finite) & parse_day(record["event_date"]).isNotNull()
