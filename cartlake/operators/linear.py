"""Conjugate gradient solver for sparse linear systems defined on a bipartite graph of nodes and hubs.

For example, products are connected by shared baskets, and states by the sellers that serve them. The
solver is matrix-free: each iteration aggregates values from nodes to hubs and back, so it costs one
row per edge regardless of hub degree. Iterations shuffle only the values, not the edges.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, lit

from cartlake.operators.joins import deduplicate_with_counts
from cartlake.sources.storage import COMPACT_CODEC, Scratch

MAX_PASSES = 200

# Skew threshold: a node or hub with more edges than this is a hot key and is not assigned to a single task.
CROWD = 1 << 16

# The next iteration's minimum absolute solution value is expected to stay above this fraction of the current one.
_FLOOR_SHARE = 0.9

Propagator = Callable[[DataFrame], DataFrame]


@contextmanager
def _open_propagator(
    links: DataFrame, source: str, target: str
) -> Iterator[Propagator]:
    """Yield a function that computes the weighted sum of ``source`` values for each ``target``.

    Edges are partitioned and sorted once and reused across calls. Edges of hot keys keep their input partitioning,
    and their values (at most one per ``CROWD`` edges) are broadcast. Small edge sets use a plain join.
    """

    def sum_by_target(joined: DataFrame) -> DataFrame:
        return joined.groupBy(target).agg(
            F.sum(col("weight") * col("value")).alias("value")
        )

    if links.count() <= CROWD:
        yield lambda values: sum_by_target(links.join(values, source))
        return
    spark = links.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with Scratch(spark, "crowded") as scratch:
        hot_keys = scratch.hold(
            deduplicate_with_counts(links.select(source), "links")
            .filter(col("links") > CROWD)
            .drop("links")
        )
        hot_keys, has_hot_keys = broadcast(hot_keys), not hot_keys.isEmpty()
        regular_links = links.select(source, target, "weight").join(
            hot_keys, source, "left_anti"
        )
        regular_links = (
            regular_links.repartition(num_partitions, source)
            .sortWithinPartitions(source)
            .persist(StorageLevel.DISK_ONLY)
        )

        def propagate(values: DataFrame) -> DataFrame:
            joined = regular_links.hint("merge").join(values, source)
            if has_hot_keys:
                hot_joined = links.join(
                    broadcast(values.join(hot_keys, source, "left_semi")), source
                )
                joined = joined.union(hot_joined.select(joined.columns))
            return sum_by_target(joined)

        try:
            # Materialize the cache first: Spark only knows its partitioning once it has been computed.
            regular_links.count()
            yield propagate
        finally:
            regular_links.unpersist()


def _preconditioned_residual() -> Column:
    """Return the residual with the diagonal preconditioner applied."""
    return col("residual") / col("scale")


def _with_matvec_product(
    state: DataFrame, to_hubs: Propagator, to_nodes: Propagator
) -> DataFrame:
    """Add ``image``, the product of the system matrix and the preconditioned residual."""
    propagated = to_nodes(
        to_hubs(state.select("node", _preconditioned_residual().alias("value")))
    )
    matvec = col("diagonal") * _preconditioned_residual() - col("value")
    return state.join(propagated, "node").withColumn("image", matvec).drop("value")


def _apply_cg_step(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    """Update the search direction using ``beta``, then the solution and residual using step size ``alpha``."""
    direction = _preconditioned_residual() + beta * col("heading")
    direction_matvec = col("image") + beta * col("heading_image")
    return state.withColumns(
        {
            "heading": direction,
            "heading_image": direction_matvec,
            "solution": col("solution") + alpha * direction,
            "residual": col("residual") - alpha * direction_matvec,
        }
    )


def solve_bipartite_system(
    nodes: DataFrame,
    links: DataFrame,
    tolerance: Callable[[float], Column],
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Solve ``(D - L L^T) x = target`` and return the nodes with ``x`` as ``solution``.

    Uses the conjugate gradient variant of Chronopoulos and Gear (1989), which needs one materialization
    and one aggregation per iteration. The matrix must be positive definite.

    Args:
        nodes: Columns ``node``, ``diagonal`` (its entry of D), ``target`` and ``scale``, a positive preconditioner
            approximating the system matrix's diagonal entry. Every node must have at least one edge.
        links: The entries of L, as edges with ``node``, ``hub`` and ``weight``.
        tolerance: Returns the maximum absolute residual per row, given a lower bound on the entries of ``|x|``.
    """
    with _open_propagator(links, "node", "hub") as to_hubs, _open_propagator(
        links, "hub", "node"
    ) as to_nodes:
        return _run_conjugate_gradient(
            nodes,
            lambda state: _with_matvec_product(state, to_hubs, to_nodes),
            tolerance,
            max_passes,
        )


def _run_conjugate_gradient(
    nodes: DataFrame,
    with_matvec: Callable[[DataFrame], DataFrame],
    tolerance: Callable[[float], Column],
    max_passes: int,
) -> DataFrame:
    preconditioned = _preconditioned_residual()
    matvec = col("image")
    residual = col("residual")
    initial_columns = dict.fromkeys(("solution", "heading", "heading_image"), lit(0.0))
    scratch = Scratch(nodes.sparkSession, "gradients", COMPACT_CODEC)
    state = scratch.hold(
        with_matvec(nodes.withColumns({**initial_columns, "residual": col("target")}))
    )

    lower_bound, prev_gamma, alpha = 0.0, None, 1.0
    for _ in range(max_passes):
        gamma, delta, unconverged_count, min_abs_solution = state.agg(
            F.sum(residual * preconditioned),
            F.sum(matvec * preconditioned),
            count_if(F.abs(residual) > tolerance(lower_bound)),
            coalesce(F.min(F.abs("solution")), lit(0.0)),
        ).first()
        if not unconverged_count and min_abs_solution >= lower_bound:
            return state.select(*nodes.columns, "solution")
        lower_bound = _FLOOR_SHARE * min_abs_solution
        if unconverged_count:
            beta = gamma / prev_gamma if prev_gamma else 0.0
            alpha = gamma / (delta - beta * gamma / alpha)
            prev_gamma = gamma
            with scratch:
                scratch = Scratch(nodes.sparkSession, "gradients", COMPACT_CODEC)
                state = scratch.hold(with_matvec(_apply_cg_step(state, beta, alpha)))
    raise ArithmeticError(f"The system was not solved within {max_passes} passes.")
