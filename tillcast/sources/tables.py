"""Read and write plain Parquet tables. Reads use an explicit schema to avoid a schema inference job."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.schemas import Columns, to_ddl
from tillcast.sources import files

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


class SchemaMismatchError(ValueError):
    """Raised when a column is missing from a stored table or has an unexpected type."""


def arrow_schema(columns: Columns) -> pa.Schema:
    """Return the Arrow schema that Spark uses for the given columns."""
    return to_arrow_schema(StructType.fromDDL(to_ddl(columns)))


def create_local_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame as a local relation. Arrow avoids the Python tasks that a plain list would launch."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def validate_schema(spark: SparkSession, path: str, columns: Columns) -> None:
    """Raise on missing columns or type mismatches. An explicit schema alone would read missing columns as null."""
    actual_types = dict(spark.read.parquet(path).dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {expected_type}"
        for name, expected_type in columns.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{path}: " + "; ".join(mismatches))


def read_table(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read the given columns of a table that must exist."""
    return spark.read.schema(to_ddl(columns)).parquet(path).selectExpr(*columns)


def read_with_split_size(
    spark: SparkSession, paths: Sequence[str], columns: Columns, split_bytes: int
) -> DataFrame:
    """Read tables in one scan with splits of at most `split_bytes`. A larger row group is still read by one task.

    Spark has no per-read split size option: a scan uses the config of the session that opened its files. The files are
    therefore opened in a separate session, leaving the caller's config unchanged.
    """

    def read_parquet(session: SparkSession) -> DataFrame:
        return session.read.schema(to_ddl(columns)).parquet(*paths).selectExpr(*columns)

    df = read_parquet(spark)
    if (
        _get_max_partition_bytes(spark) <= split_bytes
        or files.estimate_size_bytes(df) <= split_bytes
    ):
        return df
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set(MAX_PARTITION_BYTES_KEY, str(split_bytes))
    # A union inherits the session of its left input. The optimizer prunes that input because it is empty.
    return df.limit(0).unionByName(read_parquet(scan_session))


def read_if_present(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist."""
    return (
        read_table(spark, path, columns)
        if files.exists(spark, path)
        else create_local_df(spark, columns)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table and read it back."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in `rows`, using dynamic partition overwrite."""
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_by)
    )


def append_rows(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table, creating it if necessary."""
    rows.write.parquet(path, "append", list(partition_by))


def _get_max_partition_bytes(spark: SparkSession) -> int:
    number, unit = re.search(
        r"(\d+)([kmgtp]?)", spark.conf.get(MAX_PARTITION_BYTES_KEY).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
