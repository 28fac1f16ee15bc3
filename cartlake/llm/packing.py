"""Bulk-synchronous best-fit bin packing of token pieces into fixed-capacity sequences.

Each pass range-partitions and sorts the pending pieces together with the gaps (free space) of the open sequences,
by descending size. It then simulates a stack-based sweep in that order: each gap is pushed, and each piece pops the
top gap, which is the smallest free one it fits in. When pieces compete for a gap, the first in sort order gets it
and the next takes the gap below. A gap and a piece match exactly when they are adjacent at the same stack height.
Heights are prefix sums, so each partition is swept independently, and matches are found by shuffling on height.
Each gap then shrinks by the length of its assigned pieces, and the next pass begins.

A gap that can fit the longest pending piece several times is pushed that many times. The number of passes
therefore depends on the capacity, not on the number of pieces.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cartlake.llm.tables import Workspace, materialize_result

_ASSIGNED_PIECES_TYPE = "array<struct<piece: long, length: long>>"


def _range_partition_and_sort(df: DataFrame) -> DataFrame:
    """Sort pieces and gaps into sweep order, adding a partition id (``range``) and a ``row`` id sequential in it."""
    sort_keys = [desc("size"), "is_piece", xxhash64("id"), "id"]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.withColumns(
        {"range": spark_partition_id(), "row": monotonically_increasing_id()}
    )


def _collect_size_runs(sorted_df: DataFrame) -> pa.Table:
    """Collect the runs of equal-size pieces or gaps within each partition, in sweep order.

    The run count is at most twice the capacity plus the number of partitions, so it is safe to collect and broadcast.
    """
    runs = sorted_df.groupBy("range", "size", "is_piece").agg(
        F.count("*").alias("rows"), F.min("row").alias("first_row")
    )
    return runs.toArrow().sort_by("first_row")


def _min_sequences_needed(
    sizes: np.ndarray, piece_counts: np.ndarray, gap_counts: np.ndarray, capacity: int
) -> int:
    """Return a lower bound on the new sequences needed, given piece and gap counts in descending size order.

    For every length, the pieces at least that long must fit both by token count and by piece count.
    """
    run_ends = np.flatnonzero(np.diff(sizes, append=0))
    cumulative_counts = np.cumsum(piece_counts)[run_ends]
    excess_tokens = np.cumsum((piece_counts - gap_counts) * sizes)[run_ends]
    gaps_at_least = np.cumsum(
        np.bincount(sizes, gap_counts, capacity + 1).astype(np.int64)[::-1]
    )[::-1]
    lower_bound = 0
    for size, count, excess in zip(sizes[run_ends], cumulative_counts, excess_tokens):
        num_unplaced = count - gaps_at_least[size::size].sum()
        lower_bound = max(
            lower_bound, -(-excess // capacity), -(-num_unplaced // (capacity // size))
        )
    return int(lower_bound)


def _run_packing_pass(
    sorted_df: DataFrame, runs: pa.Table, next_sequence_id: int, capacity: int
) -> tuple[DataFrame, int]:
    """Run one pass. Return the pending pieces and the gaps with their assignments (``taken``), and the new id count."""
    spark = sorted_df.sparkSession
    sizes, is_piece, counts = (
        runs[name].to_numpy() for name in ("size", "is_piece", "rows")
    )
    max_length, min_length = sizes[is_piece][[0, -1]].tolist()
    num_new_sequences = _min_sequences_needed(
        sizes, counts * is_piece, counts * ~is_piece, capacity
    )

    steps = np.where(is_piece, -1, np.maximum(sizes // max_length, 1))
    heights = (
        num_new_sequences * (capacity // max_length)
        + np.cumsum(counts * steps)
        - counts * steps
    )
    runs = runs.append_column("step", pa.array(steps)).append_column(
        "height", pa.array(heights)
    )
    usable_runs = broadcast(spark.createDataFrame(runs.filter(sizes >= min_length)))
    existing = sorted_df.join(usable_runs, ["range", "size", "is_piece"])
    height_before = col("height") + (col("row") - col("first_row")) * col("step")
    step = lit(capacity // max_length)
    new_gaps = spark.range(num_new_sequences).select(
        col("id") + next_sequence_id, lit(capacity), lit(False), step, col("id") * step
    )
    stack_events = existing.select(
        "id", "size", "is_piece", "step", height_before.alias("before")
    ).union(new_gaps)

    push_heights = sequence(col("before") + 1, col("before") + col("step"))
    stack_events = stack_events.withColumn(
        "height",
        explode(when(col("is_piece"), array("before")).otherwise(push_heights)),
    )
    # At each height, gaps and pieces alternate and neither repeats a size, so these window partitions are small.
    height_window = Window.partitionBy("height").orderBy(desc("size"), "is_piece")
    next_piece = lead(
        struct(col("id").alias("piece"), col("size").alias("length"))
    ).over(height_window)
    matched = stack_events.withColumns(
        {
            "took": when(~col("is_piece"), next_piece),
            "gap": lag("id").over(height_window),
        }
    )
    remaining = matched.filter(~col("is_piece") | isnull("gap")).groupBy(
        "id", "is_piece"
    )
    updated = remaining.agg(
        (F.max("size") - coalesce(F.sum("took.length"), lit(0))).alias("size"),
        collect_list("took").alias("taken"),
    )
    return updated.filter(col("size") < capacity), num_new_sequences


def _compute_placements(pending: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return ``sequence_id`` and ``offset`` for each ``id`` with ``size`` below capacity, and the next sequence id."""
    state = pending.withColumns(
        {"is_piece": lit(True), "taken": lit(None).cast(_ASSIGNED_PIECES_TYPE)}
    )
    snapshots, next_sequence_id = [], 0
    with Workspace(pending.sparkSession, "packing") as workspace:
        while True:
            snapshots.append(workspace.hold(_range_partition_and_sort(state)))
            runs = _collect_size_runs(snapshots[-1])
            if not any(runs["is_piece"].to_pylist()):
                break
            state, num_new_sequences = _run_packing_pass(
                snapshots[-1], runs, next_sequence_id, capacity
            )
            next_sequence_id += num_new_sequences

        assignments = reduce(
            DataFrame.union, (df.select("id", inline("taken")) for df in snapshots)
        )
        offset = F.sum("length").over(
            Window.partitionBy("id").orderBy(desc("length"), "piece")
        ) - col("length")
        return (
            materialize_result(
                assignments.select("piece", "id", offset).toDF(
                    "id", "sequence_id", "offset"
                ),
                "places",
            ),
            next_sequence_id,
        )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack pieces into sequences of at most ``capacity`` tokens without splitting any piece.

    The packing passes use only lengths; the other columns are materialized once and joined back. Every row is a
    separate piece, including duplicates. Equal-length pieces are ordered by a hash of their input position, so the
    copies of an upsampled document are spread among all pieces of that length instead of filling one sequence. Pieces
    whose length is null, non-positive or above the capacity are left unassigned. Empty input produces empty output.

    Args:
        pieces: Rows with a ``length``, such as the output of ``tokenize_to_pieces``.
        capacity: Maximum number of tokens per sequence.

    Returns:
        All input rows and columns, plus ``sequence_id`` and the ``offset`` within that sequence. Existing columns
        with these names are overwritten. Sequences are filled contiguously from 0. Sequence ids are not consecutive.
    """
    indexed = pieces.select(
        struct("*").alias("row"), col("length").cast("long").alias("size")
    )
    indexed = materialize_result(
        indexed.withColumn("id", monotonically_increasing_id()), "pieces"
    )
    is_partial = col("size").between(1, capacity - 1)
    placements, next_sequence_id = _compute_placements(
        indexed.filter(is_partial).select("id", "size"), capacity
    )

    is_full = col("size") == capacity
    full_placement = {
        "sequence_id": when(is_full, col("id") + next_sequence_id),
        "offset": when(is_full, lit(0).cast("long")),
    }
    packed = indexed.filter(is_partial).join(placements, "id")
    packed = packed.unionByName(
        indexed.filter(isnull("size") | ~is_partial).withColumns(full_placement)
    )
    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return packed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ids of packed pieces into one row per sequence, ready for training.

    The pieces per sequence are bounded by its capacity, so every group is small. Unassigned pieces and those with
    null token ids are dropped, and other columns are ignored. Empty input produces empty output.

    Args:
        packed: The output of ``tokenize_to_pieces`` after ``pack_pieces``.

    Returns:
        ``sequence_id``, its ``length``, its unpadded ``ids``, and its ordered ``pieces``, each with ``offset``,
        ``doc_id`` and ``start``. The offsets mark where attention masks and position ids should reset.
    """
    valid_pieces = packed.select(
        "sequence_id", "offset", "doc_id", "start", "length", "ids"
    )
    valid_pieces = valid_pieces.dropna(subset=["sequence_id", "ids"])
    parts = sort_array(
        collect_list(struct(struct("offset", "doc_id", "start").alias("piece"), "ids"))
    )
    sequences = valid_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        token_ids.alias("ids"),
        col("parts.piece").alias("pieces"),
    )
