"""Group near-duplicate documents using a chosen-path similarity join on word shingles.

1. Compute a MinHash signature for each text in one pass, and deduplicate documents with identical shingle sets.
2. Run a few prepass trees that compare small chunks within their initial nodes, merging dense near-duplicate groups.
3. Run the full `chosen_path` trees to search for the remaining edges between the components found so far.

Within a leaf, a sketch of one byte per MinHash value prunes dissimilar pairs. The remaining documents form candidate
clusters, which are verified on their full shingle sets. Each task emits only a spanning forest of the verified edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
    xxhash64,
)

from tillcast.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    run_offsets,
    split_batches_by_bytes,
    rebatch_by_key,
)
from tillcast.llm.chosen_path import (
    SIGNATURE_LENGTH,
    ChosenPathSettings,
    assign_initial_nodes,
    build_leaf_tiles,
)
from tillcast.llm.components import connected_components, local_connected_components
from tillcast.llm.joins import broadcast_if_small, join_narrow
from tillcast.llm.rows import columns_except, deduplicate_by_key
from tillcast.llm.shingles import (
    TEXT_BYTES_PER_BATCH,
    intersection_sizes,
    shingle_sets,
    minhash_signatures,
)
from tillcast.sources.scratch import materialize

DEFAULT_SETTINGS = ChosenPathSettings()
PREPASS_TREES = range(-3, 0)
SCOUTING_LOT = 128


def near_duplicate_groups(
    docs: DataFrame, settings: ChosenPathSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest ID in the connected component) and `kept` per row.

    Two documents share an edge if the Jaccard similarity of their full shingle sets is at or above the threshold. A
    text that is null or has no words has no shingles and no edges. A row with a null ID has no edges either: it is
    kept, with a null component. Duplicate rows each get the same result. Different texts with the same ID are compared
    separately, and their edges are attributed to that ID. Other columns are ignored, and empty input yields no rows.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
    schema = "doc_id long, n_shingles long, digest binary, signature array<int>, sketch binary"
    signatures = texts.mapInArrow(partial(_compute_batch_signatures, settings), schema)
    signatures = materialize(
        signatures.withColumn("row_no", monotonically_increasing_id())
    )
    is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    members = _label_exact_duplicates(signatures.filter(is_comparable))
    representatives = members.filter("is_first").select(
        "doc_id", "label", "signature", "sketch"
    )

    prepass_components = connected_components(
        _verify_candidate_clusters(
            _find_prepass_clusters(representatives, settings), texts, settings
        )
    )
    labelled_df = materialize(_label_with_roots(representatives, prepass_components))
    final_components = connected_components(
        _relabel_links(
            _verify_candidate_clusters(
                _find_candidate_clusters(labelled_df, settings), texts, settings
            ),
            prepass_components,
        )
    )

    singletons = signatures.filter(~is_comparable).select(
        "doc_id", "n_shingles", col("doc_id").alias("label")
    )
    groups = _map_ids_to_roots(
        _map_ids_to_roots(members.select(singletons.columns), prepass_components),
        final_components,
    ).unionByName(singletons)
    return groups.selectExpr(
        "doc_id", "n_shingles", "label AS component_id", "doc_id <=> label AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: ChosenPathSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the documents that `near_duplicate_groups` marks as `kept`, with all their columns.

    Rows with the same ID and text are deduplicated. Rows with a null ID are all retained.
    """
    groups = materialize(
        near_duplicate_groups(docs, settings).select("doc_id", "kept").dropna()
    )
    duplicate_ids = materialize(
        groups.groupBy("doc_id").agg(bool_or("kept").alias("kept")).filter("NOT kept")
    )
    retained_docs = join_narrow(
        docs,
        duplicate_ids.select("doc_id"),
        duplicate_ids.count(),
        ["doc_id"],
        "left_anti",
    )
    return deduplicate_by_key(retained_docs, groups, ["doc_id"], also=["text"]).select(
        *columns_except(docs)
    )


def _label_exact_duplicates(signed: DataFrame) -> DataFrame:
    """Label each row with the smallest ID sharing its shingle set. Per set, flag one row with that ID as `is_first`."""
    first_aggs = [
        F.min("doc_id").alias("first_id"),
        min_by("row_no", "doc_id").alias("first_row"),
    ]
    digest_groups = signed.groupBy("digest").agg(*first_aggs, count("*").alias("rows"))
    duplicate_groups = materialize(digest_groups.filter("rows > 1").drop("rows"))
    return join_narrow(
        signed, duplicate_groups, duplicate_groups.count(), ["digest"], "left"
    ).withColumns(
        {
            "label": coalesce("first_id", "doc_id"),
            "is_first": expr("first_row IS NULL OR first_row = row_no"),
        }
    )


def _label_with_roots(signatures: DataFrame, components: DataFrame) -> DataFrame:
    """Label signatures with their component roots, avoiding a shuffle of unmatched rows where possible."""
    roots = components.withColumnRenamed("vertex", "doc_id")
    joined_df = join_narrow(signatures, roots, components.count(), ["doc_id"], "left")
    return joined_df.withColumn("label", coalesce("root", "label")).drop("root")


def _map_ids_to_roots(
    df: DataFrame, components: DataFrame, column: str = "label"
) -> DataFrame:
    """Replace the IDs in `column` with their component roots."""
    roots = broadcast_if_small(
        components.withColumnRenamed("vertex", column), components.count()
    )
    return (
        df.join(roots, column, "left")
        .withColumn(column, coalesce("root", column))
        .drop("root")
    )


def _relabel_links(edges: DataFrame, components: DataFrame) -> DataFrame:
    return _map_ids_to_roots(
        _map_ids_to_roots(edges, components, "left"), components, "right"
    )


def _find_prepass_clusters(
    signatures: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    members = assign_initial_nodes(
        signatures, PREPASS_TREES, settings
    ).withColumnRenamed("node", "tile")
    sort_keys = ["tile", xxhash64("tile", "doc_id")]

    def cluster_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.union1d(
                run_offsets(batch["tile"].to_numpy()),
                np.arange(0, batch.num_rows, SCOUTING_LOT),
            )
            yield _cluster_by_sketch(batch, bounds, settings.least_agreement)

    return (
        members.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(cluster_chunks, "ids array<long>")
    )


def _find_candidate_clusters(
    signatures: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    members = build_leaf_tiles(signatures, settings).join(
        signatures.select("doc_id", "label", "sketch").hint("merge"), "doc_id"
    )

    def cluster_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            yield _cluster_by_sketch(
                batch, run_offsets(batch["tile"].to_numpy()), settings.least_agreement
            )

    return (
        members.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(cluster_tiles, "ids array<long>")
    )


def _verify_candidate_clusters(
    clusters: DataFrame, texts: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Verify each candidate cluster on its full shingle sets, only once even if several trees found it.

    Range partitioning spreads large clusters across partitions to limit skew.
    """
    keyed_clusters = clusters.select(xxhash64("ids").alias("cluster"), "ids")
    members = materialize(
        keyed_clusters.select("cluster", explode("ids").alias("doc_id")).distinct()
    )
    n_members = members.count()
    candidate_texts = join_narrow(
        texts, members, n_members, ["doc_id"], "left_semi"
    ).distinct()
    cluster_texts = candidate_texts.join(
        broadcast_if_small(members, n_members), "doc_id"
    )
    sorted_df = cluster_texts.repartitionByRange("cluster").sortWithinPartitions(
        "cluster", "doc_id"
    )
    return sorted_df.mapInArrow(
        partial(_verify_cluster_batches, settings), "left long, right long"
    )


def _compute_batch_signatures(
    settings: ChosenPathSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
        hashes, bounds = shingle_sets(batch["text"], settings.shingle_words)
        minhashes = minhash_signatures(
            hashes, bounds, SIGNATURE_LENGTH, settings.seed
        ).ravel()
        row_offsets = np.arange(batch.num_rows + 1) * SIGNATURE_LENGTH
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(bounds),
                "digest": [
                    xxhash.xxh3_128_digest(hashes[start:stop])
                    for start, stop in pairwise(bounds.tolist())
                ],
                "signature": list_array(minhashes.view(np.int32), row_offsets),
                "sketch": binary_array(minhashes.astype(np.uint8), row_offsets),
            }
        )


def _cluster_by_sketch(
    batch: pa.RecordBatch, bounds: np.ndarray, min_matching_bytes: int
) -> pa.RecordBatch:
    """Compare sketches pairwise within each range of `bounds`, and return the sorted IDs of each candidate cluster."""
    ids = batch["doc_id"].to_numpy()
    labels = batch["label"].to_numpy()
    sketches = flatten_bytes(batch["sketch"])[0].reshape(len(ids), SIGNATURE_LENGTH)
    rows = np.arange(len(ids))
    group_ends = np.repeat(bounds[1:], np.diff(bounds))
    pairs = [np.empty((2, 0), np.int64)]
    for offset in range(1, np.diff(bounds).max(initial=0)):
        rows = rows[rows + offset < group_ends[rows]]
        left = rows[labels[rows] != labels[rows + offset]]
        byte_matches = sketches.take(left, axis=0) == sketches.take(
            left + offset, axis=0
        )
        left = left[
            byte_matches.view(np.uint8).sum(axis=1, dtype=np.uint8)
            >= min_matching_bytes
        ]
        pairs.append(np.stack([left, left + offset]))
    roots = local_connected_components(len(ids), *np.concatenate(pairs, axis=1))
    clustered_rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
    clustered_rows = clustered_rows[
        np.lexsort((ids[clustered_rows], roots[clustered_rows]))
    ]
    return pa.record_batch(
        {"ids": list_array(ids[clustered_rows], run_offsets(roots[clustered_rows]))}
    )


def _verify_cluster_batches(
    settings: ChosenPathSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cluster"):
        ids = batch["doc_id"].to_numpy()
        hashes, bounds = shingle_sets(batch["text"], settings.shingle_words)
        roots = ids.copy()
        for start, stop in pairwise(run_offsets(batch["cluster"].to_numpy()).tolist()):
            sizes = np.diff(bounds[start : stop + 1])
            intersections = intersection_sizes(
                hashes[bounds[start] : bounds[stop]], sizes
            )
            is_similar = 100 * intersections >= settings.threshold_percent * (
                sizes[:, None] + sizes - intersections
            )
            roots[start:stop] = ids[
                start
                + local_connected_components(stop - start, *np.nonzero(is_similar))
            ]
        yield pa.record_batch({"left": ids[ids != roots], "right": roots[ids != roots]})
