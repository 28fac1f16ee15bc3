"""Near-duplicate document clustering using MinHash LSH, odd sketches and exact verification on full shingle sets.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. Nodes with a matching band share a bucket. Each node is first compared with one of its bucket leaders, the one
   with the nearest sketch. This takes linear work and connects most of a cluster, regardless of its size.
3. Buckets that still span multiple clusters are searched exhaustively, in tiles of bounded size. Only cross-cluster
   pairs matter, so no tile compares the bucket's largest cluster with itself. Sketches prefilter the nodes that
   need their full shingle sets, and each tile emits only the links that merge clusters.

Bucket sizes are not capped, and a bucket's full list of pairs is never materialized.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_intersect,
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartlake.llm.batches import (
    Texts,
    lengths_to_offsets,
    to_list_column,
    to_matrix,
    run_start_mask,
    release_memory,
    rebatch_by_key,
)
from cartlake.llm.links import with_component_min
from cartlake.llm.minhash import MinHashConfig, band_keys
from cartlake.llm.tables import (
    Workspace,
    document_key,
    materialize_result,
    join_attributes,
)
from cartlake.operators.components import component_roots
from cartlake.operators.joins import join_skewed

# Each node counts as at least this many shingles when sizing blocks, which also bounds the nodes per block.
_MIN_LOAD = 1 << 10
_ROW_BATCH_SIZE = 32


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], config: MinHashConfig
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield small batches of rows together with the shingle sets of their texts."""
    for batch in batches:
        for chunk in Texts.of(batch["text"]).portions():
            shingle_sets = config.shingle_sets(chunk)
            yield batch[: len(shingle_sets)], shingle_sets
            batch = batch[len(shingle_sets) :]
    release_memory()


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute ``n_shingles``, a shingle set digest (``content``), ``bands`` and ``sketch`` for each ``key``."""
    banding = config.banding()

    def signature_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _iter_shingle_batches(batches, config):
            signatures = config.signatures(shingle_sets)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "content": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "bands": to_list_column(band_keys(signatures, *banding)),
                    "sketch": to_list_column(config.odd_sketches(signatures)),
                }
            )

    schema = (
        texts.select("key")
        .schema.toNullable()
        .add("n_shingles", "long")
        .add("content", "binary")
    )
    return texts.mapInArrow(
        signature_batches, f"{schema.toDDL()}, bands array<long>, sketch array<long>"
    )


def _compute_shingle_sets(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _iter_shingle_batches(batches, config):
            column = pa.ListArray.from_arrays(
                lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
                np.concatenate(shingle_sets),
            )
            yield pa.record_batch({"node": batch["node"], "shingles": column})

    return texts.select("node", "text").mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the ``node``, ``band``, ``bucket`` and ``leader`` of every entry in a bucket with at least two nodes."""
    entries = nodes.select("node", posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return join_skewed(entries, buckets.filter(col("size") > 1).drop("size"), "bucket")


def _find_leader_links(
    members: DataFrame,
    candidates: DataFrame,
    shingle_sets: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Return verified links from nodes to their nearest bucket leader."""

    def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
        return join_skewed(
            pairs.join(values.toDF("node", "own"), "node"),
            values.toDF("leader", "other"),
            "leader",
        )

    pairs = (
        members.filter(col("node") != col("leader")).select("node", "leader").distinct()
    )
    differing_bits = zip_with(
        "own", "other", lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    hamming_distance = aggregate(differing_bits, lit(0), lambda acc, bits: acc + bits)
    scored_pairs = join_pair_values(
        pairs, candidates.select("node", "sketch")
    ).withColumn("distance", hamming_distance)
    nearest = scored_pairs.groupBy("node").agg(
        F.min(struct("distance", "leader")).alias("nearest")
    )
    candidate_pairs = nearest.filter(
        col("nearest.distance") <= config.max_distance()
    ).select("node", "nearest.leader")
    overlap = size(array_intersect("own", "other"))
    total_size = size("own").cast("long") + size("other")
    is_similar = (
        overlap.cast("long") * (100 + config.percent) >= total_size * config.percent
    )
    return (
        join_pair_values(candidate_pairs, shingle_sets)
        .filter(is_similar)
        .select("node", "leader")
    )


def _assign_tiles(
    members: DataFrame, candidates: DataFrame, roots: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign the nodes of each bucket that spans multiple clusters to comparison tiles.

    A tile's rows are a block of the nodes outside the bucket's largest cluster (flagged ``outsider``). Its columns
    are a block of all the bucket's nodes.
    """
    nodes = candidates.join(roots, "node", "left").withColumn(
        "group", coalesce("root", "node")
    )
    load = greatest("n_shingles", lit(_MIN_LOAD)).alias("load")
    bucket_clusters = members.join(nodes.select("node", "group", load), "node").groupBy(
        "bucket", "group"
    )
    buckets = bucket_clusters.agg(F.sum("load").alias("load")).groupBy("bucket")
    buckets = buckets.agg(
        F.max(struct("load", "group")).alias("largest"), F.sum("load").alias("load")
    )
    mixed_buckets = buckets.filter(col("load") > col("largest.load")).select(
        "bucket",
        col("largest.group").alias("largest"),
        ceil((col("load") - col("largest.load")) / block_shingles).alias("rows"),
        ceil(col("load") / block_shingles).alias("columns"),
    )

    def build_tiles(
        count_col: str, to_coords: Callable[[Column], tuple[Column, Column]]
    ) -> Column:
        return transform(
            sequence(lit(0), col(count_col) - 1), lambda block: array(*to_coords(block))
        )

    outside_largest = col("group") != col("largest")
    row_block, column_block = (
        pmod(xxhash64("node"), col(count_col)) for count_col in ("rows", "columns")
    )
    column_tiles = build_tiles("rows", lambda block: (block, column_block))
    row_tiles = array_remove(
        build_tiles("columns", lambda block: (row_block, block)),
        array(row_block, column_block),
    )
    assignments = join_skewed(members, mixed_buckets, "bucket").join(
        nodes.select("node", "group", "bands", "sketch"), "node"
    )
    assignments = assignments.withColumn(
        "at",
        explode(
            when(outside_largest, concat(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    return assignments.select(
        xxhash64("bucket", "at").alias("tile"),
        (outside_largest & (col("at")[0] == row_block)).alias("is_row"),
        (col("at")[1] == column_block).alias("is_column"),
        outside_largest.alias("outsider"),
        *("node", "group", "band", "bands", "sketch"),
    )


def _iter_candidate_pairs(
    assignments: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for same-tile, cross-cluster nodes with close sketches, each sorted by distance.

    A pair that matches in several bands is emitted only for the first of them.
    """
    tile, is_row, is_column, outside_largest, node, cluster, band = (
        assignments[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "is_row", "is_column", "outsider", "node", "group", "band")
    )
    bands = to_matrix(assignments["bands"])
    sketches = to_matrix(assignments["sketch"]).view(np.uint64)
    for start, stop in pairwise([*np.flatnonzero(run_start_mask(tile)), len(tile)]):
        all_rows, columns = (
            np.flatnonzero(mask[start:stop]) + start for mask in (is_row, is_column)
        )
        for offset in range(0, len(all_rows), _ROW_BATCH_SIZE):
            rows = all_rows[offset : offset + _ROW_BATCH_SIZE]
            distances = np.bitwise_count(sketches[rows, None] ^ sketches[columns]).sum(
                axis=2
            )
            matches = np.nonzero(distances <= max_distance)
            if len(matches[0]):
                order = np.argsort(distances[matches])
                left = rows[matches[0][order]]
                right = columns[matches[1][order]]
                is_candidate = (cluster[left] != cluster[right]) & (
                    ~outside_largest[right] | (node[left] < node[right])
                )
                left = left[is_candidate]
                right = right[is_candidate]
                is_first_band = (bands[left] == bands[right]).argmax(axis=1) == band[
                    left
                ]
                yield left[is_first_band], right[is_first_band]


def _find_root(parents: dict[int, int], cluster: int) -> int:
    """Find a cluster's union-find root, applying path halving to speed up later lookups."""
    while cluster in parents:
        parents[cluster] = parents.get(parents[cluster], parents[cluster])
        cluster = parents[cluster]
    return cluster


def _find_tile_links(
    assignments: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return enough verified links to merge all clusters that are connected by a similar pair in any tile."""
    max_distance = config.max_distance()

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in _iter_candidate_pairs(batch, max_distance):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            clusters, parents = batch["group"].to_pylist(), {}
            shingles = batch["shingles"].to_numpy(zero_copy_only=False)
            for left_indices, right_indices in _iter_candidate_pairs(
                batch, max_distance
            ):
                for left, right in zip(left_indices.tolist(), right_indices.tolist()):
                    min_root, max_root = sorted(
                        (
                            _find_root(parents, clusters[left]),
                            _find_root(parents, clusters[right]),
                        )
                    )
                    if min_root != max_root and config.similar(
                        shingles[left], shingles[right]
                    ):
                        parents[max_root] = min_root
            links = {"node": parents.keys(), "leader": parents.values()}
            yield pa.record_batch(
                {name: np.fromiter(values, np.int64) for name, values in links.items()}
            )

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition("tile").sortWithinPartitions("tile")

    candidates = partition_by_tile(assignments).mapInArrow(
        filter_candidates, assignments.schema.toNullable()
    )
    return partition_by_tile(candidates.join(shingle_sets, "node")).mapInArrow(
        verify_candidates, "node long, leader long"
    )


def _cluster_documents(
    documents: DataFrame, config: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Return each distinct document ``key`` with its ``n_shingles`` and its cluster's minimum key (``least``)."""
    texts = documents.select(
        document_key().alias("key"), col("text").cast("binary").alias("text")
    )
    with Workspace(documents.sparkSession, "minhash") as workspace:
        signatures = workspace.hold(_compute_signatures(texts, config))
        signature_aggs = (
            any_value(name).alias(name) for name in ("n_shingles", "bands", "sketch")
        )
        nodes = (
            signatures.filter(col("n_shingles") > 0)
            .groupBy("content")
            .agg(F.min("key").alias("key"), *signature_aggs)
        )
        nodes = workspace.hold(nodes.withColumn("node", monotonically_increasing_id()))

        members = workspace.hold(_find_shared_buckets(nodes))
        candidates = workspace.hold(
            nodes.join(members.select("node").distinct(), "node", "left_semi")
        )
        candidate_texts = texts.join(
            candidates.select("key", "node"), "key"
        ).dropDuplicates(["node"])
        shingle_sets = workspace.hold(_compute_shingle_sets(candidate_texts, config))

        roots = component_roots(
            workspace.hold(
                _find_leader_links(members, candidates, shingle_sets, config)
            )
        )
        links = workspace.hold(
            _find_tile_links(
                _assign_tiles(members, candidates, roots, block_shingles),
                shingle_sets,
                config,
            )
        )
        clustered_nodes = with_component_min(
            nodes.select("node", "key", "content"), roots.union(links), "key"
        )

        keys = signatures.select("key", "n_shingles", "content").distinct()
        clustered_keys = keys.join(
            clustered_nodes.select("content", "least"), "content", "left"
        )
        return materialize_result(
            clustered_keys.select(
                "key", "n_shingles", coalesce("least", "key").alias("least")
            ),
            "groups",
        )


def near_duplicate_groups(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Link documents with similar shingle sets and label the resulting connected components.

    Every link is verified on the full shingle sets of the untruncated texts, and the threshold is inclusive. Texts
    that are null or have no words are never linked. Rows with the same id and text get the same result. Rows that
    share only an id are distinct documents. Documents with a null id are linked as usual, but can be kept only if
    every id in their cluster is null. Empty input produces empty output.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        config: The shingling, similarity threshold and candidate search settings.
        block_shingles: Approximate number of shingles on each side of a tile. Does not affect the result.

    Returns:
        All input rows and columns, plus ``n_shingles``, ``component_id`` (the minimum id in the cluster) and
        ``kept`` (true for the document with that id). Existing columns with these names are overwritten.
    """
    joined, attributes_col = join_attributes(
        documents, document_key(), _cluster_documents(documents, config, block_shingles)
    )
    attributes = col(attributes_col)
    new_columns = {
        "n_shingles": attributes.n_shingles,
        "component_id": attributes.least.doc_id,
        "kept": attributes.least == attributes.key,
    }
    return joined.withColumns(new_columns).drop(attributes_col)


def drop_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Keep one unmodified row per ``near_duplicate_groups`` cluster, also dropping exact duplicates of that row."""
    canonical_keys = (
        _cluster_documents(documents, config, block_shingles)
        .filter(col("key") == col("least"))
        .select("key")
    )
    joined, attributes_col = join_attributes(
        documents, document_key(), canonical_keys, "inner", once=True
    )
    return joined.drop(attributes_col)
