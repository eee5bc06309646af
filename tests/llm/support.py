"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Sequence
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.sources.tables import create_local_df

DOCUMENT = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}
# Names that collide with the operators' output and intermediate columns, plus two that need quoting.
CLASHING_NAMES = (
    "block count digest epoch fingerprint found hash ids kept key_high label length lot n_words node offset place "
    "position root row_no score shard size slot start target weight whole_row words a.b c`d"
).split()


def random_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def fold(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, with extra columns to expose name collisions."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    extra_cols = (lit("extra").alias(name) for name in CLASHING_NAMES)
    return (
        create_local_df(spark, DOCUMENT, padded_rows)
        .select("*", *extra_cols)
        .coalesce(partitions)
    )


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(query))


EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n", "en", None),
    (None, random_text(1, 12), "en", "books"),
    (None, None, None, None),
    (5, random_text(2, 30), "en", "books"),
    (5, random_text(2, 30), "en", "books"),
    (5, random_text(3, 9), "en", "web"),
    (6, random_text(2, 30), None, None),
    (-7, "ÉCOLE Straße İ K x 日本語 \U0001f600 á \0 <|endoftext|>", "en", "Web"),
    (2**62, random_text(4, 60_000), "en", "books"),
]
