"""Corpus pipeline from raw documents to training sequences: language filtering, near-deduplication, mixing and packing.

Every stage takes `(spark, docs, sf_dir)`. All stages except the last preserve their input columns, regardless of column
names, and every stage returns an empty DataFrame for empty input.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.corpus import read_documents
from tillcast.llm.language_id import filter_by_language_score, train_language_model
from tillcast.llm.mixing import mix_sources
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.queries import SOURCE_WEIGHTS, build_packing_manifest
from tillcast.runtime import log
from tillcast.sources import files
from tillcast.sources.scratch import scratch_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on rows with a `lang` label and drop documents that match no known language.

    Null texts and texts without letters are dropped. The filter depends only on the text, so duplicate rows are either
    all kept or all dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Rows with no ID or no words are not clustered."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to match each source's target share of words. Upsampling produces duplicate rows.

    A null source is treated as a separate source. Texts without words are never sampled.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).documents(added=())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including duplicates, to a sequence. Null text encodes to just the end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output as Parquet under `work_dir`.

    `work_dir` defaults to a new directory in the shared scratch folder. Given the same `work_dir` and documents, an
    interrupted run resumes after its last completed stage. Existing output is never overwritten or deleted.
    """
    docs = read_documents(spark, sf_dir)
    work_dir = work_dir or scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        path = _resolve_output_path(spark, f"{work_dir}/{name}")
        if not files.exists(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        log.info("Stage %s is finished, in %s", name, path)
    return docs


def _resolve_output_path(spark: SparkSession, path: str) -> str:
    """Return the first of `path`, `path.2`, `path.3`, ... that is complete or unused, skipping partial writes."""
    candidates = (f"{path}.{attempt}" if attempt > 1 else path for attempt in count(1))
    return next(
        p
        for p in candidates
        if files.exists(spark, f"{p}/_SUCCESS") or not files.exists(spark, p)
    )
