import math

import numpy as np
import pytest

from cartlake.llm.embedding_dedup import (
    VectorLshConfig,
    count_collisions,
    near_duplicate_vectors,
)
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    find_connected_components,
    with_colliding_columns,
)
from tests.support import assert_same_rows, create_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def generate_near_threshold_vectors(count: int) -> np.ndarray:
    """Generate clusters and chains with many pairs just above or below 0.93 cosine similarity, plus duplicates."""
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((count, 32))
    for index in range(count // 3, count):
        base = vectors[rng.integers(index) if index % 3 else 0]
        vectors[index] = base + vectors[index] * np.linalg.norm(base) * rng.choice(
            [0, 0.04, 0.068, 0.072]
        )
    return vectors[rng.permutation(count)]


@pytest.mark.parametrize(
    "block_size", [2048, 60, 16], ids=["one tile", "several tiles", "cells and tiles"]
)
def test_link_counts_and_components_match_brute_force(spark, block_size):
    vectors = generate_near_threshold_vectors(450)
    labels = (np.arange(450) % 5 == 0).astype(int)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(450, dtype=bool)
    )
    component_ids = find_connected_components(
        range(450), np.argwhere(adjacency).tolist()
    )
    expected = [
        (
            index,
            adjacency[index].sum(),
            component_ids[index],
            component_ids[index] == index,
        )
        for index in range(450)
    ]

    df = create_df(
        spark,
        list(zip(range(450), vectors.tolist(), labels.tolist())),
        EMBEDDINGS_SCHEMA,
    ).repartition(3)
    assert_same_rows(
        near_duplicate_vectors(df, VectorLshConfig(block_size=block_size)).select(
            RESULT_COLUMNS
        ),
        expected,
    )


def test_collisions_are_counted_in_windows_around_each_query():
    queries, points = np.random.default_rng(2).standard_normal((2, 256, 10))
    counts = np.vstack([counts for _, counts in count_collisions(queries, points, 0.5)])
    assert (counts == (np.abs(queries[:, None] - points) <= 0.5).sum(axis=2)).all()


def test_collision_threshold_meets_target_recall_and_rejects_orthogonal_vectors():
    vectors = np.array([[1, 0], [0.93, math.sqrt(1 - 0.93**2)], [0, 1]])
    candidate_masks = []
    for seed in range(1000):
        config = VectorLshConfig(miss_rate=0.05, seed=seed)
        projected = config.project(vectors, config.projections, 0)
        candidate_masks.append(
            (np.abs(projected[1:] - projected[0]) <= config.reach).sum(axis=1)
            >= config.min_collisions()
        )
    recall, false_positive_rate = np.mean(candidate_masks, axis=0)
    assert 0.94 <= recall < 1 and false_positive_rate == 0


def test_handles_edge_case_rows(spark):
    cases = [
        ((1, [1.0, 0.0], 0), (5, 1, True)),
        ((2, [1e300, 1e299], 0), (5, 1, False)),
        ((3, [1e-300, 0.0], 0), (5, 1, False)),
        ((4, [1.0, 0.0], 0), (5, 1, False)),
        ((4, [1.0, 0.0], 0), (5, 1, False)),
        ((None, [2.0, 0.1], 0), (5, 1, False)),
        ((None, [0.0, 1.0], 0), (0, None, True)),
        ((5, [1.0, 0.0], 1), (0, 5, True)),
        ((6, [1.0, 0.0, 0.0], 0), (0, 6, True)),
        ((7, [1.0] * 20_000, 0), (1, 7, True)),
        ((8, [1.0] * 19_999 + [0.0], 0), (1, 7, False)),
    ]
    invalid_inputs = [
        (vector, 0)
        for vector in (
            None,
            [],
            [0.0, 0.0],
            [1.0, None],
            [math.nan, 0.0],
            [math.inf, 0.0],
        )
    ]
    for index, (vector, label) in enumerate(
        [*invalid_inputs, ([1.0, 0.0], None)] * 2, 10
    ):
        cases.append(((index, vector, label), (0, index, True)))
    result = near_duplicate_vectors(
        with_colliding_columns(
            create_df(spark, [row for row, _ in cases], EMBEDDINGS_SCHEMA), "kept"
        )
    ).collect()
    assert_same_rows(
        [tuple(row[name] for name in RESULT_COLUMNS) for row in result],
        [(row[0], *expected) for row, expected in cases],
    )
    assert_colliding_columns_unchanged(result)


def test_compares_all_vectors_without_label_column(spark):
    df = create_df(
        spark, [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], None)], EMBEDDINGS_SCHEMA
    )
    assert_same_rows(
        near_duplicate_vectors(df, label=None).select(RESULT_COLUMNS),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(create_df(spark, [], EMBEDDINGS_SCHEMA))
        .select(RESULT_COLUMNS)
        .collect()
        == []
    )
