"""Corpus operators configured with their production parameters, each a function of `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    size,
)

from tillcast.llm.corpus import read_documents, read_embeddings, read_pages
from tillcast.llm.html_examples import generate_example_blocks
from tillcast.llm.html_text import extract_main_text, train_block_tree
from tillcast.llm.language_id import predict_language, train_language_model
from tillcast.llm.license_templates import BASE_PHRASES
from tillcast.llm.licenses import scan_licenses
from tillcast.llm.mixing import mix_sources, cyclic_weights
from tillcast.llm.near_duplicates import near_duplicate_groups
from tillcast.llm.neighbours import build_index, nearest_neighbours
from tillcast.llm.packing import tokenize_and_split, pack_pieces
from tillcast.llm.sharding import shard_documents
from tillcast.llm.simhash import compute_fingerprints, with_near_duplicate_counts
from tillcast.llm.token_files import read_token_files, write_token_files
from tillcast.llm.tokenizing import read_tokenizer
from tillcast.sources.scratch import scratch_folder

SOURCE_WEIGHTS = cyclic_weights((5, 2, 1))
STORAGE_TOKENIZER = "byte_bpe_50k.json"
STORAGE_END_ID = 2
TRAINING_TOKENIZER = "word_bpe_49k.json"
TRAINING_END_ID = 0
SEQUENCE_TOKENS = 2048
SHARDS = 16
NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained after deduplication."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans. The 25% of documents marked `held_out` are excluded from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = predict_language(
        col("text"), train_language_model(docs.filter(~is_held_out))
    )
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used from each document in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    return mix_sources(read_documents(spark, data_dir), SOURCE_WEIGHTS).usage()


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files, then read back each one's offset, token count and checksum."""
    path = scratch_folder(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        path,
        read_tokenizer(STORAGE_TOKENIZER),
        STORAGE_END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, license labels and best match score."""

    def join_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        join_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(
        read_pages(spark, data_dir), train_block_tree(generate_example_blocks(spark))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbours(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NEIGHBOURS,
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards, balanced by row count and stratified by source."""
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return shard_documents(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the number of other documents within Hamming distance 3."""
    return with_near_duplicate_counts(
        compute_fingerprints(read_documents(spark, data_dir))
    ).select("doc_id", "fingerprint", "n_near")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the location of each piece."""
    return build_packing_manifest(read_documents(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(
        docs, read_tokenizer(TRAINING_TOKENIZER), TRAINING_END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


QUERIES = (
    duplicate_groups,
    document_languages,
    source_mix,
    stored_tokens,
    license_labels,
    page_texts,
    similar_vectors,
    stratified_shards,
    document_fingerprints,
    packed_sequences,
)
