"""Crash-safe replacement of small artifacts, such as a model or a stream's running totals.

A directory has two slots, each with a versioned pointer file that is written after the slot's data. The readable
pointer with the higher version is current, and the next version is written to the other slot. Readers therefore never
use a partially written slot or a corrupt pointer, and the next write repairs both.
"""

from dataclasses import dataclass
from json import JSONDecodeError
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillcast.schemas import Columns
from tillcast.sources import files
from tillcast.sources.tables import create_local_df, read_table, write_table

_SLOTS = ("a", "b")

Pointer = dict[str, Any]


def read_current_pointer(spark: SparkSession, folder: str) -> Pointer:
    """Return the latest valid pointer, including its `slot` and `version`, or an empty dict if there is none."""
    pointers = []
    for slot in _SLOTS:
        try:
            pointers.append(files.read_json(spark, _get_pointer_path(folder, slot)))
        except (FileNotFoundError, JSONDecodeError, files.CorruptFileError):
            continue
    return max(pointers, key=lambda pointer: pointer["version"], default={})


def get_next_pointer(spark: SparkSession, folder: str) -> Pointer:
    """Return the `slot` and `version` for the next write."""
    version = read_current_pointer(spark, folder).get("version", 0)
    return {"slot": _SLOTS[version % len(_SLOTS)], "version": version + 1}


def commit_pointer(spark: SparkSession, folder: str, pointer: Pointer) -> None:
    """Write the pointer file that makes a fully written slot current."""
    files.write_json(spark, _get_pointer_path(folder, pointer["slot"]), pointer)


@dataclass(frozen=True, eq=False)
class Snapshot:
    """A table of running totals, committed atomically with the ID of the last batch it includes."""

    spark: SparkSession
    folder: str
    columns: Columns

    def read(self) -> tuple[DataFrame, int]:
        """Return the snapshot and its last batch ID, or an empty DataFrame and -1 before the first write."""
        if pointer := read_current_pointer(self.spark, self.folder):
            return (
                read_table(
                    self.spark, f"{self.folder}/{pointer['slot']}", self.columns
                ),
                pointer["batch"],
            )
        return create_local_df(self.spark, self.columns), -1

    def replace(self, df: DataFrame, batch: int) -> DataFrame:
        """Commit a new snapshot and read it back. `df` may be derived from the current snapshot."""
        pointer = get_next_pointer(self.spark, self.folder) | {"batch": batch}
        written_df = write_table(
            df.select(*self.columns), f"{self.folder}/{pointer['slot']}"
        )
        commit_pointer(self.spark, self.folder, pointer)
        return written_df


def _get_pointer_path(folder: str, slot: str) -> str:
    return f"{folder}/metadata-{slot}.json"
