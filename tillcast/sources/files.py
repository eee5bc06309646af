"""Utilities for marker files and small documents on any Hadoop-compatible file system."""

import json
import re
from collections.abc import Iterator
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class CorruptFileError(OSError):
    """Raised when a file fails checksum validation, for example after an interrupted write."""


def plain_name(name: str) -> str:
    """Validate and return a name for use as a path component, rejecting path traversal and glob patterns."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(
            f"Expected a name of letters, digits, dots, dashes and underscores, not {name!r}"
        )
    return name


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names in a folder, skipping those Spark treats as hidden. A missing folder yields nothing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
                yield name


def estimate_size_bytes(df: DataFrame, max_lookups: int = 200) -> int:
    """Estimate the total size of the input files, sampling evenly if there are many. Return 0 for a stream."""
    spark = df.sparkSession
    paths = [] if df.isStreaming else sorted(df.inputFiles())
    sampled_files = (
        _get_fs_and_path(spark, unquote(path))
        for path in paths[:: len(paths) // max_lookups + 1]
    )
    sizes = [
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in sampled_files
    ]
    return sum(sizes) * len(paths) // max(len(sizes), 1)


def format_partition_folder(column: str, value: str) -> str:
    """Return the Hive-style partition folder name, escaping the value to prevent path traversal."""
    escaped = re.sub(
        r"[^\w.\x80-\U0010FFFF-]", lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{column}={escaped or _HIVE_DEFAULT_PARTITION}"


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the sorted values of a partition column under a folder."""
    values = (
        name.partition("=")[2]
        for name in iter_visible_names(spark, folder)
        if name.startswith(f"{column}=")
    )
    return sorted(
        {
            "" if value == _HIVE_DEFAULT_PARTITION else unquote(value, "latin-1")
            for value in values
        }
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a fully written folder to its final path, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, new_path)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(
            f"Could not publish {new_path}; is another writer at work?"
        )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file, overwriting any existing one. Omit `text` to create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No file at {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        raise CorruptFileError(f"{path} is damaged") from error
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a document to a single JSON file."""
    write_text(spark, path, json.dumps(document) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by `write_json`."""
    return json.loads(read_text(spark, path))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
