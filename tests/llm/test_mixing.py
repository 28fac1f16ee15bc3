import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from cartlake.llm.mixing import (
    cyclic_weights,
    fit_budget,
    mix_sources,
    solve_bounded_knapsack,
    plan_mix,
)
from tests.llm.corpora import assert_colliding_columns_unchanged, with_colliding_columns
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(0, 7)), min_size=1, max_size=4),
    st.integers(0, 400),
)
def test_knapsack_finds_sum_closest_to_budget(items, budget):
    lengths, counts = np.array(items).T
    feasible_sums = (
        np.array(list(product(*(range(count + 1) for count in counts)))) @ lengths
    )
    selected_counts = solve_bounded_knapsack(lengths, counts, budget)
    assert (selected_counts <= counts).all()
    assert selected_counts @ lengths == min(
        feasible_sums, key=lambda total: (abs(total - budget), total)
    )


@pytest.mark.parametrize("share", [0.001, 0.37, 0.999])
def test_large_budget_is_met_exactly_and_preserves_length_distribution(share):
    lengths = np.arange(50, 20_000)
    counts = 10**11 // lengths
    budget = int(share * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert selected_counts @ lengths == budget and (selected_counts <= counts).all()
    assert selected_counts / counts == pytest.approx(share, rel=0.02)


def test_mix_meets_source_targets_and_is_deterministic(spark):
    rng = random.Random(6)
    sources = ["large"] * 600 + ["medium"] * 170 + ["small"] * 20
    rows = [
        (index, "word " * rng.randint(1, 300), source)
        for index, source in enumerate(sources)
    ]
    docs_df = create_df(spark, rows, DOCUMENTS_SCHEMA)
    weights_df = create_df(
        spark, [("large", 1.0), ("medium", 4.0), ("small", 5.0)], WEIGHTS_SCHEMA
    )
    plan = plan_mix(docs_df, weights_df).collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += len(row.text.split())
        sampled_sizes[row.source] += row.size * row.copies
    # The medium source reaches its cap only after the small source's excess budget is redistributed.
    targets = {"small": 3 * source_sizes["small"], "medium": 3 * source_sizes["medium"]}
    targets["large"] = source_sizes.total() - sum(targets.values())
    assert {row.source: row.source_size for row in plan} == source_sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sampled_sizes == targets

    planned_copies = Counter({row.doc_id: row.copies for row in plan})
    assert (
        Counter(
            row.doc_id
            for row in mix_sources(docs_df.repartition(5), weights_df).collect()
        )
        == planned_copies
    )
    assert (
        Counter(
            row.doc_id for row in mix_sources(docs_df, weights_df, seed=1).collect()
        )
        != planned_copies
    )


def test_equal_length_documents_get_exact_copy_counts_across_partitions(
    spark, like_a_cluster
):
    docs_df = create_df(
        spark, [(index, "same text", "hot") for index in range(900)], DOCUMENTS_SCHEMA
    )
    plan_df = plan_mix(
        docs_df,
        create_df(spark, [("hot", 1.0)], WEIGHTS_SCHEMA),
        size=length("text"),
        budget_share=1.5,
    )
    assert Counter(row.copies for row in plan_df.collect()) == {1: 450, 2: 450}


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = create_df(
        spark,
        [(1, "", source) for source in ("é", None, "a", "B", "", "a")],
        DOCUMENTS_SCHEMA,
    )
    assert dict(cyclic_weights(docs_df, (5, 2, 1)).collect()) == {
        "": 5,
        "B": 2,
        "a": 1,
        "é": 5,
        None: 2,
    }


def test_plan_mix_handles_edge_cases(spark):
    cases = [
        *[((1, "a b", None), 2, 3)] * 2,
        ((1, "a\tb c\n", None), 2, 3),
        ((None, "a", None), 1, 3),
        ((2, None, None), 0, 0),
        ((3, " ", "blank"), 0, 0),
        ((4, "a " * 300_000, "long"), 300_000, 1),
        ((5, "a", "unweighed"), 1, 0),
        ((6, "a", "not a number"), 1, 0),
    ]
    weights = [
        (None, 1.0),
        ("blank", 1.0),
        ("long", 1.0),
        ("long", -1.0),
        ("not a number", math.nan),
        ("absent", 9.0),
    ]
    docs_df = with_colliding_columns(
        create_df(spark, [row for row, _, _ in cases], DOCUMENTS_SCHEMA),
        "size",
        "weight",
        "copies",
    )
    actual = plan_mix(docs_df, create_df(spark, weights, WEIGHTS_SCHEMA)).collect()
    assert Counter((row.doc_id, row.size, row.copies) for row in actual) == Counter(
        (row[0], *expected) for row, *expected in cases
    )
    assert_colliding_columns_unchanged(actual)


def test_empty_input_returns_no_rows(spark):
    docs_df = create_df(spark, [], DOCUMENTS_SCHEMA)
    assert plan_mix(docs_df, cyclic_weights(docs_df, (1,))).collect() == []
