"""Weighted source mixing with token-level precision.

Each source's target is met with full epochs plus one partial epoch. The partial epoch is planned on the source's
histogram of exact document lengths: most of the budget is allocated proportionally, which preserves the source's
length distribution, and the remainder is solved as a bounded knapsack problem. A seeded hash selects the documents
that fill each length's quota.
"""

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartlake.llm.tables import (
    WORD_PATTERN,
    Workspace,
    document_key,
    materialize_result,
    temp_column_name,
    join_attributes,
)
from cartlake.operators.joins import join_null_safe
from cartlake.operators.sequences import Sequences, position

# Tokens withheld from proportional allocation, enough to give the knapsack solver many ways to reach an exact sum.
_RESERVE = 1 << 15


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling the pattern over the sources in code point order, null last."""
    sources = (
        documents.select("source").distinct().withColumn("unnamed", isnull("source"))
    )
    ranked = Sequences.of(sources, [], ["unnamed", "source"]).scan(rank=position()).rows
    weight = lit([float(weight) for weight in pattern])[
        ((col("rank") - 1) % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return how many items of each length, up to its count, sum closest to the budget. Ties go to the lower sum.

    Uses binary splitting, which divides each count into bundles of 1, 2, 4, ... items. Lengths must be
    positive and are tried in input order. The sum never exceeds the budget by more than ``_RESERVE``.
    """
    limit = budget + min(budget, _RESERVE)
    usable_counts = np.minimum(counts, limit // lengths)
    limit = min(limit, int(usable_counts @ lengths))
    bundles = [
        (index, min(1 << power, count - (1 << power) + 1))
        for index, count in enumerate(usable_counts.tolist())
        for power in range(count.bit_length())
    ]
    reachable = np.zeros(limit + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(limit + 1, np.int32)
    for bundle_id, (index, num_items) in enumerate(bundles):
        if budget <= limit and reachable[budget]:
            break
        bundle_length = num_items * lengths[index]
        new_sums = (
            np.flatnonzero(reachable[:-bundle_length] & ~reachable[bundle_length:])
            + bundle_length
        )
        reachable[new_sums], last_bundle[new_sums] = True, bundle_id

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        index, num_items = bundles[last_bundle[total]]
        selected[index] += num_items
        total -= num_items * lengths[index]
    return selected


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many items of each distinct length to sample, given a budget below their total length.

    From longest to shortest, each length gets its share of the remaining budget, with stochastic rounding. This
    keeps selection probability nearly independent of length, and short items absorb the rounding error of long ones.
    """
    rng = random.Random(seed)
    selected = np.zeros_like(counts)
    remaining_budget = max(budget - _RESERVE, 0)
    available_tokens = int(lengths @ counts)
    order = np.argsort(-lengths).tolist()
    for index in order:
        length = int(lengths[index])
        count = int(counts[index])
        share = int(count * remaining_budget / available_tokens + rng.random())
        available_tokens -= length * count
        min_items = -((available_tokens - remaining_budget) // length)
        selected[index] = num_items = min(
            max(share, min_items), count, remaining_budget // length
        )
        remaining_budget -= num_items * length

    rng.shuffle(order)
    selected[order] += solve_bounded_knapsack(
        lengths[order], (counts - selected)[order], budget - int(lengths @ selected)
    )
    return selected


def _key() -> Column:
    return struct(document_key().alias("document"), "source")


def _with_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its weighted share of the budget, redistributing any excess over its epoch cap."""
    token_cap = (col("source_size") * max_epochs).cast("double")
    tokens_per_weight = 0.0
    while True:
        is_capped = col("weight") * tokens_per_weight >= token_cap
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, token_cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_tokens_per_weight = (
            (budget_share * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources.withColumn(
                "target", least(token_cap, col("weight") * tokens_per_weight)
            )
        tokens_per_weight = next_tokens_per_weight


def _compute_quotas(items: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute the number of full ``epochs`` and the partial epoch's item ``quota`` for each source and length.

    A source with n tokens has fewer than sqrt(2n) distinct lengths, so its histogram fits in a single task.
    """
    histogram = join_null_safe(
        items.groupBy("source", "length").count(), targets, ["source"]
    )
    target_tokens = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    histogram = histogram.withColumns(
        {
            "epochs": call_function("div", target_tokens, source_size),
            "budget": target_tokens % source_size,
        }
    )

    def allocate_quotas(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        counts = table["count"].to_numpy()
        quota = np.zeros_like(counts)
        has_tokens = lengths > 0
        quota[has_tokens] = fit_budget(
            lengths[has_tokens], counts[has_tokens], table["budget"][0].as_py(), seed
        )
        return table.append_column("quota", pa.array(quota))

    return histogram.groupBy("source").applyInArrow(
        allocate_quotas, histogram.schema.toNullable().add("quota", "long")
    )


def _plan_document_copies(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Compute ``size``, ``source_size``, ``target`` and ``copies`` for each document ``key``."""
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    document_sizes = documents.select(
        _key().alias("key"), "source", greatest(size.cast("long"), lit(0)).alias("size")
    )
    sanitized_weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    with Workspace(documents.sparkSession, "mixing") as workspace:
        items = document_sizes.groupBy("key", "source").agg(
            F.max("size").alias("size"), F.sum("size").alias("length")
        )
        items = workspace.hold(items.withColumn("draw", xxhash64("key", lit(seed))))
        source_sizes = items.groupBy("source").agg(F.sum("length").alias("source_size"))
        source_weights = weights.groupBy("source").agg(
            F.max(sanitized_weight).alias("weight")
        )
        sources = workspace.hold(
            join_null_safe(source_sizes, source_weights, ["source"], "left").fillna(
                0.0, "weight"
            )
        )
        quotas = workspace.hold(
            _compute_quotas(
                items, _with_source_targets(sources, budget_share, max_epochs), seed
            )
        )

        ranked = (
            Sequences.of(items, ["source", "length"], ["draw", "key"], workspace)
            .scan(rank=position())
            .rows
        )
        copies = when(
            col("size") > 0, col("epochs") + (col("rank") <= col("quota")).cast("long")
        )
        plan = join_null_safe(ranked, quotas, ["source", "length"])
        columns = [
            "key",
            "size",
            "source_size",
            "target",
            copies.otherwise(0).alias("copies"),
        ]
        return materialize_result(plan.select(columns), "mix")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include so that every source meets its token target.

    A source's token count equals its rounded target whenever its document lengths allow. The mix is deterministic
    for the same rows and seed, regardless of partitioning. Documents of equal length are ordered by the seeded hash.
    Null is treated as a regular source. Documents without tokens, such as null texts, are never sampled, and long
    documents are never truncated. Rows with the same id, text and source are sampled as a unit, and all their tokens
    count toward the target. Empty input produces empty output.

    Args:
        documents: Rows with ``doc_id``, ``text`` and ``source``.
        weights: Rows with ``source`` and ``weight``. The maximum weight per source is used. Sources without a
            positive weight are excluded.
        size: A document's token count. Defaults to the number of words delimited by ASCII whitespace.
        budget_share: The size of the mix as a fraction of the corpus token count.
        max_epochs: Maximum copies per document. A source's shortfall is redistributed to the others by weight.
        seed: Random seed that selects among the mixes that meet the targets.

    Returns:
        All input rows and columns, plus ``size``, ``source_size``, the source's ``target`` and ``copies``.
        Existing columns with these names are overwritten.
    """
    joined, plan_col = join_attributes(
        documents,
        _key(),
        _plan_document_copies(documents, weights, size, budget_share, max_epochs, seed),
    )
    new_columns = {
        name: col(plan_col)[name]
        for name in ("size", "source_size", "target", "copies")
    }
    return joined.withColumns(new_columns).drop(plan_col)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix by emitting each row, unmodified, as many times as ``plan_mix`` specifies."""
    plan = _plan_document_copies(
        documents, weights, size, budget_share, max_epochs, seed
    )
    joined, plan_col = join_attributes(
        documents,
        _key(),
        plan.filter(col("copies") > 0).select("key", "copies"),
        "inner",
    )
    copy_col = temp_column_name(documents, "copy")
    return joined.withColumn(
        copy_col, explode(sequence(lit(1), col(plan_col)["copies"]))
    ).drop(plan_col, copy_col)
