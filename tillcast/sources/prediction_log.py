"""The prediction log: a JSON Lines directory shared by the nightly job, request scoring and their streaming jobs.

Each run appends a *segment*, a subdirectory whose lines have a unique `entry_no` that increases without gaps in append
order. Segments are written to a staging directory and then renamed, so they appear atomically and are immutable.

The nightly job starts a new *generation* of segments, and the latest generation is the current log. Older generations
are retained so that a lagging monitoring stream can still read them. Concurrent writers are not supported.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, regexp_extract
from pyspark.sql.streaming import DataStreamReader

from tillcast.functions.parsing import parse_iso_timestamp
from tillcast.operators.ranking import rank_all, with_rank
from tillcast.schemas import LOG_DOCUMENT, LOG_LINE, to_ddl
from tillcast.sources import files
from tillcast.sources.layout import Layout
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import create_local_df, read_table

BATCH_ORIGIN = "batch"
REQUEST_ORIGIN = "request"
RESPONSE_COLUMNS = ("request_id", "record_no", "logged_at", "event_date", "prediction")

_GENERATION_PREFIX = "generation-"
_ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


class _LogEndPosition(NamedTuple):
    """The latest generation number (0 if none), its segment count, and the last assigned entry_no."""

    generation: int
    segments: int
    entry_no: int


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the log as entry_no and json_text, or return an empty DataFrame if it does not exist.

    The path may also be a `.parquet` archive of numbered lines, or contain externally written JSON Lines files.
    External lines are numbered by file name, then by position within the file.
    """
    if not files.exists(spark, path):
        return create_local_df(spark, LOG_LINE)
    if is_archive(path):
        return read_table(spark, path, LOG_LINE)
    if generation := _get_end_position(spark, path).generation:
        return _parse_entry_numbers(
            spark.read.text(
                _get_generation_path(path, generation), recursiveFileLookup=True
            )
        )
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row_no"),
    )
    ranked_df = rank_all(lines_df, ["file_path", "file_block_start", "row_no"])
    return ranked_df.select(
        col("place").alias("entry_no"), col("value").alias("json_text")
    )


def stream_log_lines(reader: DataStreamReader, path: str) -> DataFrame:
    """The lines of all generations, or of an archive, as a stream. Lines of another program have no number here."""
    if is_archive(path):
        return reader.schema(to_ddl(LOG_LINE)).parquet(path, recursiveFileLookup=True)
    return _parse_entry_numbers(
        reader.schema("value string").text(path, recursiveFileLookup=True)
    )


def is_archive(path: str) -> bool:
    """Return whether the path points to a Parquet log archive."""
    return path.rstrip("/").endswith(".parquet")


def restart_log(predictions_df: DataFrame, layout: Layout) -> None:
    """Start a new log generation from a nightly run's logged_at, event_date and prediction, ordered by date."""
    spark = predictions_df.sparkSession
    path = layout.prediction_log
    end = _get_end_position(spark, path)._replace(segments=0)
    ranked_df = with_rank(predictions_df, [], ["event_date"])
    staging_dir, _ = _stage_segment(
        ranked_df, predictions_df.count(), path, end, BATCH_ORIGIN, "nightly"
    )
    files.rename(spark, staging_dir, _get_generation_path(path, end.generation + 1))


def append_responses(responses_df: DataFrame, path: str, segment: str) -> None:
    """Append scoring responses as a named segment, numbered by request_id and record_no within sorted ranges."""
    spark = responses_df.sparkSession
    end = _get_end_position(responses_df.sparkSession, path)
    if not end.generation and any(files.iter_visible_names(spark, path)):
        raise FileExistsError(
            f"{path} holds a log that another program wrote; append to a folder of its own"
        )
    responses_df = materialize(responses_df)
    ranked_df = rank_all(responses_df, ["request_id", "record_no"])
    staging_dir, name = _stage_segment(
        ranked_df, responses_df.count(), path, end, REQUEST_ORIGIN, segment
    )
    if end.generation:
        files.rename(
            spark,
            f"{staging_dir}/{name}",
            f"{_get_generation_path(path, end.generation)}/{name}",
        )
    else:
        files.rename(spark, staging_dir, _get_generation_path(path, 1))


def has_segment(
    spark: SparkSession, path: str, segment: str, ever: bool = False
) -> bool:
    """Return whether the response segment exists in the latest generation, or in any generation if `ever` is set."""
    generation_glob = (
        f"{path}/{_GENERATION_PREFIX}*"
        if ever
        else _get_generation_path(path, _get_end_position(spark, path).generation)
    )
    return (
        files.count_glob_matches(
            spark, f"{generation_glob}/{_build_segment_glob(segment)}"
        )
        > 0
    )


def read_responses(
    spark: SparkSession, path: str, segment: str | None = None
) -> DataFrame:
    """Read the responses that `append_responses` wrote to the current log, optionally limited to one segment."""
    if generation := _get_end_position(spark, path).generation:
        input_path = f"{_get_generation_path(path, generation)}/{_build_segment_glob(segment) if segment else ''}"
        documents_df = spark.read.json(
            input_path, to_ddl(LOG_DOCUMENT), recursiveFileLookup=True
        )
    else:
        documents_df = create_local_df(spark, LOG_DOCUMENT)
    parsed_columns = {
        "logged_at": parse_iso_timestamp(col("timestamp")),
        "event_date": col("event_date").try_cast("date"),
    }
    return (
        documents_df.filter(col("origin") == REQUEST_ORIGIN)
        .withColumns(parsed_columns)
        .select(*RESPONSE_COLUMNS)
    )


def _get_generation_path(path: str, generation: int) -> str:
    return f"{path}/{_GENERATION_PREFIX}{generation:06}"


def _build_segment_glob(segment: str) -> str:
    return f"*~{REQUEST_ORIGIN}~{files.plain_name(segment)}"


def _get_end_position(spark: SparkSession, path: str) -> _LogEndPosition:
    generations = (
        name.removeprefix(_GENERATION_PREFIX)
        for name in files.iter_visible_names(spark, path)
        if _GENERATION_PREFIX in name
    )
    generation = max(
        (int(number) for number in generations if number.isdigit()), default=0
    )
    segments = (
        list(files.iter_visible_names(spark, _get_generation_path(path, generation)))
        if generation
        else []
    )
    return _LogEndPosition(
        generation,
        len(segments),
        max((int(name.split("~")[1]) for name in segments), default=0),
    )


def _parse_entry_numbers(lines_df: DataFrame) -> DataFrame:
    entry_no = regexp_extract("value", r'\A\{"entry_no":([0-9]+),', 1).try_cast(
        "bigint"
    )
    return lines_df.select(entry_no.alias("entry_no"), col("value").alias("json_text"))


def _stage_segment(
    entries_df: DataFrame,
    entry_count: int,
    path: str,
    end: _LogEndPosition,
    origin: str,
    label: str,
) -> tuple[str, str]:
    """Stage entries ranked by `place` as a segment. Return the new hidden staging directory and the segment name."""
    name = f"{end.segments + 1:06}~{end.entry_no + entry_count}~{origin}~{files.plain_name(label)}"
    documents_df = entries_df.withColumnRenamed("logged_at", "timestamp").withColumn(
        "origin", lit(origin)
    )
    fields = [field for field in LOG_DOCUMENT if field in documents_df.columns]
    documents_df = documents_df.select(
        (col("place") + end.entry_no).alias("entry_no"), *fields
    )
    staging_dir = f"{path}/_staged/{uuid.uuid4().hex}"
    documents_df.write.option("timestampNTZFormat", _ISO_UTC_FORMAT).json(
        f"{staging_dir}/{name}"
    )
    return staging_dir, name
