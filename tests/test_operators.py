"""Tests that compare the scalable operators with brute-force reference implementations."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    when,
    xxhash64,
)

from cartlake.operators import linear
from cartlake.operators.components import component_roots
from cartlake.operators.cooccurrence import Baskets
from cartlake.operators.joins import join_null_safe, join_skewed
from cartlake.operators.linear import solve_bipartite_system
from cartlake.operators.sequences import (
    Sequences,
    lead_value,
    max_before,
    position,
    lag_value,
    sum_before,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    create_df,
    rows_of,
    settings,
)


@pytest.fixture
def events(spark):
    """Return events with a skewed key distribution that includes a null key."""
    rng = Random(2)
    keys = ["hot"] * 150 + [None] * 60 + [f"k{rng.randrange(40)}" for _ in range(90)]
    rows = [(key, n, rng.choice([None, 1, 1, 2, -5])) for n, key in enumerate(keys)]
    return create_df(spark, rows, "key string, n int, x int")


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_match_window_functions(events, keys):
    x = col("x")
    window = Window.partitionBy(*keys).orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = events.select(
        "*",
        row_number().over(window),
        coalesce(F.sum(x).over(preceding_window), lit(0)),
        F.max(x).over(preceding_window),
        lag(x).over(window),
        lead(x).over(window),
    )
    sequences = Sequences.of(events, keys, ["n"])
    assert (
        sequences.ranged.filter("key = 'hot'").select("_range").distinct().count() > 2
    )
    scanned = sequences.scan(
        a=position(), b=sum_before(x), c=max_before(x), d=lag_value(x), e=lead_value(x)
    )
    assert_same_rows(scanned.rows, expected_df)


@pytest.mark.usefixtures("like_a_cluster")
def test_change_numbering_spans_ranges_with_no_changes(spark):
    df = create_df(
        spark,
        [("k", n, None if n < 290 else n // 295) for n in range(300)],
        "key string, n int, x int",
    )
    changes = (
        Sequences.of(df, ["key"], ["n"])
        .changes_of("x")
        .scan(number=position(), until=lead_value(col("n")))
    )
    assert_same_rows(
        changes.rows,
        [("k", 0, None, 1, 290), ("k", 290, 0, 2, 295), ("k", 295, 1, 3, None)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [["key", "x"], ["x", "key"]])
def test_skew_join_matches_plain_join(spark, events, keys, how):
    rows = [("hot", 1, "a"), ("hot", 1, "b"), ("HOT", 2, "c"), (None, 1, "d")]
    right_df = create_df(spark, rows, "key string, x int, y string")
    joined_df = join_skewed(events, right_df, keys, how)
    assert_same_rows(
        joined_df, events.join(right_df, keys, how).select(*joined_df.columns)
    )


@pytest.mark.parametrize("key_type", ["string", "bigint"])
def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, key_type):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).cast(key_type).alias("key")
    facts_df = spark.range(60_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )

    def uses_aqe_skew_join(join_fn) -> bool:
        df = (
            join_fn(facts_df, facts_df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("value"), F.max("count"))
        )
        df.toArrow()
        return "skew=true" in df._jdf.queryExecution().executedPlan().toString()

    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, CLUSTER_LIKE_CONF | low_threshold_conf):
        assert uses_aqe_skew_join(join_skewed)
        assert not uses_aqe_skew_join(lambda left, right, on: left.join(right, on))


def test_null_safe_join_distinguishes_null_from_empty_string(spark):
    labels_df = create_df(spark, [(None, 1), ("", 2)], "label string, n int")
    assert_same_rows(
        join_null_safe(labels_df, labels_df.toDF("label", "m"), ["label"]),
        [(None, 1, 1), ("", 2, 2)],
    )


@pytest.mark.parametrize(
    ("baskets", "largest", "tile_size"), [(30, 6, 50), (12, 30, 8), (90, 14, 3)]
)
def test_pair_counts_are_exact_for_any_number_of_large_baskets(
    spark, baskets, largest, tile_size
):
    rng = Random(baskets)
    members = [f"m{n}" for n in range(60)]
    itemsets = [rng.sample(members, rng.randint(1, largest)) for _ in range(baskets)]
    itemsets += [[f"twin{n}" for n in range(20)]] * 2
    support = Counter(
        pair for itemset in itemsets for pair in combinations(sorted(itemset), 2)
    )

    rows = [
        (f"b{n}", member) for n, itemset in enumerate(itemsets) for member in itemset
    ]
    actual = Baskets(create_df(spark, rows, "basket string, member string"), tile_size)
    for min_support in (2, 3):
        assert_same_rows(
            actual.frequent_pairs(min_support),
            [(*pair, n) for pair, n in support.items() if n >= min_support],
        )
    assert_same_rows(
        actual.neighbour_counts(),
        list(Counter(member for pair in support for member in pair).items()),
    )


def test_large_basket_is_counted_without_enumerating_pairs(spark):
    size = 300_000
    large_df = spark.range(size).select(
        lit("giant").alias("basket"), col("id").cast("string").alias("member")
    )
    actual = Baskets(
        large_df.union(
            create_df(
                spark,
                [("b", "1"), ("b", "2"), ("b", "new")],
                "basket string, member string",
            )
        )
    )
    assert rows_of(actual.frequent_pairs(2)) == [("1", "2", 2)]
    assert_same_rows(
        actual.neighbour_counts().groupBy("neighbours").count(),
        [(2, 1), (size, 2), (size - 1, size - 2)],
    )


def test_many_large_baskets_are_counted_without_enumerating_pairs(spark):
    size, ids = 10_000, col("id")
    large_df = (
        spark.range(100 * size)
        .select((ids % 100).cast("string"), ids.cast("string"))
        .toDF("basket", "member")
    )
    actual = Baskets(
        large_df.union(
            create_df(
                spark,
                [("b", "1"), ("b", "101"), ("b", "2")],
                "basket string, member string",
            )
        )
    )
    assert rows_of(actual.frequent_pairs(2)) == [("1", "101", 2)]
    expected = [(size - 1, 100 * size - 3), (size, 2), (size + 1, 1)]
    assert_same_rows(actual.neighbour_counts().groupBy("neighbours").count(), expected)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = [f"n{n:04d}" for n in range(700)]
    Random(3).shuffle(nodes)
    chain = nodes[:400]
    star = nodes[400:650]
    cycle = nodes[650:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    roots_df = component_roots(
        create_df(spark, edges + edges[:50], "one string, other string")
    )
    assert_same_rows(
        roots_df,
        [
            (node, min(comp))
            for comp in (chain, star, cycle)
            for node in comp
            if node != min(comp)
        ],
    )


@pytest.fixture
def system(spark):
    """Return the node and edge DataFrames of a small linear system, and its expected solution keyed by node."""
    rng = np.random.default_rng(4)
    weights = rng.uniform(0.5, 1, (5, 4))
    matrix = np.diag((weights @ weights.T).sum(axis=1) + 1) - weights @ weights.T
    target = rng.normal(size=5)
    nodes = zip("abcde", np.diag(matrix + weights @ weights.T), np.diag(matrix), target)
    edges = [
        ("abcde"[n], str(hub), weight) for (n, hub), weight in np.ndenumerate(weights)
    ]
    return (
        create_df(
            spark,
            list(nodes),
            "node string, diagonal double, scale double, target double",
        ),
        create_df(spark, edges, "node string, hub string, weight double"),
        dict(zip("abcde", np.linalg.solve(matrix, target))),
    )


def test_conjugate_gradient_matches_direct_solution(system):
    nodes_df, edges_df, expected = system
    solution_df = solve_bipartite_system(nodes_df, edges_df, lambda _: lit(1e-9))
    assert dict(rows_of(solution_df.select("node", "solution"))) == pytest.approx(
        expected, abs=1e-8
    )


def test_solver_iterations_do_not_shuffle_edges_of_large_system(
    system, shuffles, monkeypatch
):
    monkeypatch.setattr(linear, "CROWD", 10)
    nodes_df, edges_df, _ = system
    solve_bipartite_system(nodes_df, edges_df, lambda _: lit(1e-9))
    join_shuffles = [
        columns for columns, arguments in shuffles if "ENSURE_REQUIREMENTS" in arguments
    ]
    assert join_shuffles and not any("weight" in columns for columns in join_shuffles)


def test_solver_handles_high_degree_nodes_and_hubs(spark, monkeypatch):
    monkeypatch.setattr(linear, "CROWD", 2)
    weights = np.array([[1.0, 2, 1], [1, 0, 0], [2, 1, 0], [1, 0, 3]])
    diagonal = (weights @ weights.T).sum(axis=1) + 1
    target = np.arange(4.0)
    nodes = list(zip("abcd", diagonal, diagonal, target))
    edges = [
        ("abcd"[n], hub, weight)
        for (n, hub), weight in np.ndenumerate(weights)
        if weight
    ]
    solution_df = solve_bipartite_system(
        create_df(
            spark, nodes, "node string, diagonal double, scale double, target double"
        ),
        create_df(spark, edges, "node string, hub long, weight double"),
        lambda _: lit(1e-9),
    )
    expected = dict(
        zip("abcd", np.linalg.solve(np.diag(diagonal) - weights @ weights.T, target))
    )
    assert dict(rows_of(solution_df.select("node", "solution"))) == pytest.approx(
        expected, abs=1e-8
    )


def test_solver_raises_when_not_converged(system):
    nodes_df, edges_df, _ = system
    with pytest.raises(ArithmeticError):
        solve_bipartite_system(nodes_df, edges_df, lambda _: lit(1e-9), max_passes=1)
