"""Near-duplicate detection for embeddings using collision-counting LSH over sorted random projections.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search", 2015. Unit
vectors are sorted along many random projections. In each projection, a vector collides with those in a window centred
on it. Similar vectors collide in most projections and dissimilar ones in few, so cosine similarity is only checked for
pairs that reach a collision threshold, which is derived from the target recall.

A window always contains a fixed fraction of the vectors, so collision counting alone is quadratic in the number of
vectors per label. Large labels are therefore first partitioned into cells (LSH buckets) by the signs of additional
projections, using enough independent hash tables that similar vectors share a cell in at least one. A cell that is
still large, such as a dense cluster, is split into blocks, and each pair of blocks (a tile) is searched separately.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartlake.llm.batches import to_list_column, to_matrix
from cartlake.llm.links import merge_components, with_component_min
from cartlake.llm.tables import Workspace, materialize_result, join_attributes
from cartlake.operators.joins import join_skewed

_QUERY_BATCH_SIZE = 64
_MAX_DEPTH = 48


@dataclass(frozen=True)
class VectorLshConfig:
    """Similarity threshold and LSH parameters for near-duplicate vector search.

    Attributes:
        min_cosine: Minimum cosine similarity for linking two vectors, strictly between 0 and 1.
        miss_rate: False negative rate for a pair exactly at the threshold. Applies per stage (counting, bucketing).
        projections: Number of random projections used for collision counting.
        block_size: Approximate number of vectors per cell, or per side of a tile.
        seed: Random seed for the projections.
    """

    min_cosine: float = 0.93
    miss_rate: float = 1e-5
    projections: int = 64
    block_size: int = 2048
    seed: int = 0

    @property
    def radius(self) -> float:
        """Distance between unit vectors at the threshold; also the standard deviation of their projected difference."""
        return math.sqrt(2 - 2 * self.min_cosine)

    @property
    def reach(self) -> float:
        """Half-width of the collision window."""
        return 1.6 * self.radius

    def min_collisions(self) -> int:
        """Return the highest collision threshold that satisfies ``miss_rate`` for a pair at ``min_cosine``."""
        p = math.erf(self.reach / self.radius / math.sqrt(2))
        n = self.projections
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def ways(self, depth: int) -> int:
        """Return the number of hash tables of ``2 ** depth`` cells needed for a similar pair to share a cell."""
        collision_prob = (1 - math.acos(self.min_cosine) / math.pi) ** depth
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if depth
            else 1
        )

    def depth(self, size: Column) -> Column:
        """Return the number of sign bits that reduces a label's cells to ``block_size``, or 0 if it saves no work."""
        effective_depths = [
            depth if self.ways(depth) < 2**depth else 0
            for depth in range(_MAX_DEPTH + 1)
        ]
        return lit(effective_depths)[
            greatest(ceil(log2(size / self.block_size)), lit(0)).cast("int")
        ]

    def project(self, vectors: np.ndarray, n_dims: int, stream_id: int) -> np.ndarray:
        return vectors @ np.random.default_rng([self.seed, stream_id]).standard_normal(
            (vectors.shape[1], n_dims)
        )


def _normalize_vectors(column: pa.Array) -> np.ndarray:
    vectors = to_matrix(column).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def count_collisions(
    queries: np.ndarray, points: np.ndarray, half_width: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield, per batch of queries, the number of projections in which each point falls within each query's window."""
    rank_dtype = np.min_scalar_type(len(points))
    order = np.argsort(points.T, axis=1)
    ranks = np.argsort(order, axis=1).astype(rank_dtype)
    sorted_projs = np.take_along_axis(points.T, order, axis=1)
    window_starts, window_stops = (
        np.array(
            [
                np.searchsorted(proj, edge, side)
                for proj, edge in zip(sorted_projs, edges)
            ],
            rank_dtype,
        )[:, :, None]
        for edges, side in (
            (queries.T - half_width, "left"),
            (queries.T + half_width, "right"),
        )
    )
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(offset, offset + _QUERY_BATCH_SIZE)
        counts = np.zeros(
            (len(queries[batch]), len(points)), np.min_scalar_type(len(sorted_projs))
        )
        for rank, start, stop in zip(
            ranks, window_starts[:, batch], window_stops[:, batch]
        ):
            # Ranks are unsigned, so a rank before the window wraps around to a large value.
            counts += (rank - start < stop - start).view(np.uint8)
        yield batch, counts


def _search_tile(tile: pa.Table, config: VectorLshConfig) -> pa.Table:
    """Return each linked node with its ``links`` count in this tile and its component representative as ``other``."""
    node, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    table_idx, low, high = (tile[name][0].as_py() for name in ("way", "low", "high"))
    vectors = _normalize_vectors(tile["vector"].combine_chunks())
    cells = to_matrix(tile["cells"].combine_chunks())
    queries = np.flatnonzero(block == low)
    points = np.flatnonzero(block == high)
    projected = config.project(vectors, config.projections, 0)
    min_collisions = config.min_collisions()

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for batch, counts in count_collisions(
        projected[queries], projected[points], config.reach
    ):
        is_candidate = counts >= min_collisions
        if low == high:
            is_candidate &= queries[batch, None] < points
        has_candidate = is_candidate.any(axis=0)
        rows = queries[batch]
        columns = points[has_candidate]
        is_candidate = is_candidate[:, has_candidate]
        for prev_table_idx in range(table_idx):
            is_candidate &= (
                cells[rows, prev_table_idx, None] != cells[columns, prev_table_idx]
            )
        src, dst = np.nonzero(
            is_candidate & (vectors[rows] @ vectors[columns].T >= config.min_cosine)
        )
        src, dst = rows[src], columns[dst]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = merge_components(roots, src, dst)
    return pa.table({"node": node, "links": link_counts, "other": node[roots]}).filter(
        link_counts > 0
    )


def _with_cells(nodes: DataFrame, config: VectorLshConfig) -> DataFrame:
    """Add a ``cells`` array with the node's cell id in each of its label's hash tables."""
    depths = nodes.groupBy("width", "label").agg(
        config.depth(count("*")).alias("depth")
    )
    with_depth = join_skewed(
        nodes.select("width", "label", "node", "copies", "vector"),
        depths,
        ["width", "label"],
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack([batch["width"], batch["depth"]])
            for shape in np.unique(shapes, axis=0):
                rows = batch.filter((shapes == shape).all(axis=1))
                depth = int(shape[1])
                n_tables = config.ways(depth)
                signs = (
                    config.project(
                        _normalize_vectors(rows["vector"]), n_tables * depth, 1
                    )
                    > 0
                )
                cells = signs.reshape(len(rows), n_tables, depth) @ (
                    1 << np.arange(depth)
                )
                yield rows.append_column("cells", to_list_column(cells))

    return with_depth.mapInArrow(
        assign_cells, f"{with_depth.schema.toNullable().toDDL()}, cells array<long>"
    )


def _search_cells(bucketed: DataFrame, config: VectorLshConfig) -> DataFrame:
    cell_keys = ["cell", "way", "width", "label"]
    entries = bucketed.select("*", posexplode("cells").alias("way", "cell"))
    cell_sizes = entries.groupBy(*cell_keys).count().filter(col("count") > 1)
    n_blocks = ceil(col("count") / config.block_size)
    blocked = join_skewed(entries, cell_sizes, cell_keys).withColumn(
        "block", pmod(xxhash64("node"), n_blocks)
    )
    paired = blocked.withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
    tiled = paired.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, config)

    return tiled.groupBy(*cell_keys, "low", "high").applyInArrow(
        search, "node long, links long, other long"
    )


def _content_digest(label: Column, vector: Column) -> Column:
    """Return a 128-bit digest of the label and vector, or null if either is invalid for comparison."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    halves = (
        xxhash64(lit(half), label, vector).alias(half) for half in ("high", "low")
    )
    return when(is_valid, struct(*halves))


def near_duplicate_vectors(
    embeddings: DataFrame,
    config: VectorLshConfig = VectorLshConfig(),
    label: str | None = "label",
) -> DataFrame:
    """Link same-label vectors whose cosine similarity meets the threshold and assign connected component ids.

    Similarity is computed in double precision, and pairs below the threshold are never linked. A vector has no links
    if its label is null, or if it is null, empty, all zeros or contains a null or non-finite element. Vectors of
    different dimensions are never linked. Duplicate rows count as separate vectors and are linked to each other, but
    are searched only once. A row with a null id is marked ``kept`` only if it has no links. Empty input returns an
    empty DataFrame.

    Args:
        embeddings: DataFrame with ``vec_id``, ``embedding`` and the label column.
        config: Similarity threshold and LSH parameters.
        label: Column that must match for two rows to be compared, or None to compare all rows.

    Returns:
        All input rows and columns, plus ``n_links`` (the number of directly linked rows), ``component_id`` (the
        minimum id in the row's component) and ``kept`` (true if that is the row's own id). Existing columns with
        these names are overwritten.
    """
    label_col = col(label) if label else lit(0)
    vector_col = col("embedding")
    key = _content_digest(label_col, vector_col)
    keyed = embeddings.select(
        key.alias("key"), "vec_id", label_col.alias("label"), vector_col.alias("vector")
    )
    content_aggs = (any_value(name).alias(name) for name in ("label", "vector"))
    distinct = keyed.filter(isnotnull("key")).groupBy("key")
    distinct = distinct.agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("copies"), *content_aggs
    )
    with Workspace(embeddings.sparkSession, "vectors") as workspace:
        nodes = workspace.hold(
            distinct.withColumns(
                {"node": monotonically_increasing_id(), "width": F.size("vector")}
            )
        )
        edges = workspace.hold(
            _search_cells(workspace.hold(_with_cells(nodes, config)), config)
        )
        components = with_component_min(
            nodes.drop("vector"), edges.select("node", "other"), "vec_id"
        )
        with_counts = components.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        linked = materialize_result(
            with_counts.filter(n_links > 0).select(
                "key", n_links.alias("n_links"), "least"
            ),
            "links",
        )

    joined, attrs_col = join_attributes(embeddings, key, linked)
    attrs = col(attrs_col)
    output_cols = {
        "n_links": coalesce(attrs.n_links, lit(0)),
        "component_id": coalesce(attrs.least, "vec_id"),
        "kept": attrs.isNull() | coalesce(attrs.least == col("vec_id"), lit(False)),
    }
    return joined.withColumns(output_cols).drop(attrs_col)
