"""Conversation selection from reply trees.

Uses pointer jumping: each self-join doubles the distance from a message to its known ancestor and accumulates
scores along the path. The leaves of each tree are then ranked by their root-to-leaf path score. The jump tables from
all passes, applied from longest to shortest, enumerate the messages on the selected paths. A tree of depth d takes
about log2(d) passes, no row ever stores a full path, and texts are joined in only at the end.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    row_number,
    struct,
    try_divide,
    when,
)

from cartlake.llm.tables import Workspace, materialize_result


def as_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages that each reply to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role and text.
    Each conversation is numbered in a single task, since it must fit in one row once formatted anyway.
    """
    sort_keys = (asc_nulls_last(name) for name in ("turn", "role", "text"))
    message_id = row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    messages = conversations.select(
        col("conv_id").alias("tree_id"), message_id.alias("message_id"), "role", "text"
    )
    parent_id = nullif(col("message_id") - 1, lit(0))
    return messages.withColumns(
        {"parent_id": parent_id, "score": lit(None).cast("double")}
    )


def _build_message_nodes(messages: DataFrame) -> DataFrame:
    """Deduplicate to one row per message, with its ``node``, parent node (``up``), ``score``, ``role`` and ``text``."""
    parent_id = col("parent_id").cast(messages.select("message_id").schema[0].dataType)
    parent_node = when(
        parent_id.isNotNull(), struct("tree_id", parent_id.alias("message_id"))
    )
    finite_score = when(
        F.abs(col("score").cast("double")) < float("inf"), col("score").cast("double")
    )
    versions = messages.filter(isnotnull("message_id")).select(
        struct("tree_id", "message_id").alias("node"),
        struct(
            finite_score.alias("score"), parent_node.alias("up"), "role", "text"
        ).alias("version"),
    )
    return (
        versions.groupBy("node")
        .agg(F.max("version").alias("version"))
        .select("node", "version.*")
    )


def _aggregate_root_paths(
    nodes: DataFrame, workspace: Workspace
) -> tuple[DataFrame, list[DataFrame]]:
    """Aggregate each node's path to its root using pointer jumping.

    Returns each node with its path's ``length``, score sum (``total``) and number of scored messages (``scored``),
    and one jump table per k, mapping each ``node`` to its ancestor ``2 ** k`` levels above (``up``).
    """
    metrics = {
        "length": lit(1).cast("long"),
        "total": coalesce("score", lit(0.0)),
        "scored": isnotnull("score").cast("long"),
    }
    paths = nodes.withColumns(metrics).select("node", "up", *metrics)
    completed, jump_tables, num_pending = [], [], None
    while True:
        completed.append(paths.filter(isnull("up")))
        pending = paths.filter(isnotnull("up"))
        # In a tree, every pass completes at least one path. If none completes, the remaining paths contain cycles.
        prev_num_pending = num_pending
        num_pending = pending.count()
        if num_pending in (0, prev_num_pending):
            return reduce(DataFrame.union, completed), jump_tables
        jump_tables.append(pending.select("node", "up"))
        ancestors = reduce(DataFrame.union, completed, pending).select(
            struct("*").alias("above")
        )
        joined = pending.join(ancestors, col("up") == col("above.node"), "left")
        updated_metrics = (
            (col(name) + coalesce(f"above.{name}", lit(0))).alias(name)
            for name in metrics
        )
        paths = workspace.hold(joined.select("node", "above.up", *updated_metrics))


def select_best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the messages on each tree's highest-scoring root-to-leaf paths.

    A path's score is the mean of its messages' finite scores. Paths with no finite score rank last. Ties go to the
    longer path, then to the lower leaf id. A message whose parent is null or missing from its tree is a root. Null
    is treated as a regular tree id. Messages with a null id or a cycle among their ancestors are excluded. Rows with
    the same message id are deduplicated, keeping the highest score. Roles and texts pass through unchanged, and
    other columns are ignored. Empty input produces empty output.

    Args:
        messages: Rows with ``tree_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``.
        per_tree: Number of paths to select per tree. Each task emits at most this many leaves per tree.

    Returns:
        ``tree_id``, the path's one-based rank (``branch``), its ``branch_score``, and each message's zero-based
        ``turn``, ``message_id``, ``role`` and ``text``.
    """
    nodes = materialize_result(_build_message_nodes(messages), "messages")
    with Workspace(messages.sparkSession, "paths") as workspace:
        paths, jump_tables = _aggregate_root_paths(nodes, workspace)
        leaves = paths.join(
            nodes.select(col("up").alias("node")).distinct(), "node", "left_anti"
        )
        leaves = leaves.withColumns(
            {"branch_score": try_divide("total", "scored"), "tree": col("node.tree_id")}
        )
        rank_window = Window.partitionBy("tree").orderBy(
            desc("branch_score"), desc("length"), "node"
        )
        top_leaves = leaves.withColumn("branch", row_number().over(rank_window)).filter(
            col("branch") <= per_tree
        )

        path_nodes = top_leaves.select(
            "branch", "branch_score", "node", (col("length") - 1).alias("turn")
        )
        for power, jump_table in reversed(list(enumerate(jump_tables))):
            ancestor = struct(
                col("up").alias("node"), (col("turn") - 2**power).alias("turn")
            )
            node_and_ancestor = inline(array(struct("node", "turn"), ancestor))
            path_nodes = (
                path_nodes.join(jump_table, "node", "left")
                .select("branch", "branch_score", node_and_ancestor)
                .filter(col("turn") >= 0)
            )
        path_nodes = materialize_result(path_nodes, "branches")

    turns = path_nodes.join(nodes.select("node", "role", "text"), "node")
    return turns.select(
        "node.tree_id",
        "branch",
        "branch_score",
        "turn",
        "node.message_id",
        "role",
        "text",
    )
