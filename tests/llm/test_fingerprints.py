from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from cartlake.llm.fingerprints import fingerprint_texts, fingerprint_similarity
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    get_executed_plan,
    generate_text,
    with_colliding_columns,
)
from tests.support import create_df

# Pairs of multisets, each represented as a list of term frequencies.
MULTISET_PAIRS = [
    ([1] * 20, [1] * 10),
    ([1, 1, 1], [4, 4, 4]),
    ([1], [2]),
    ([50, 1, 7, 0], [20, 9, 7, 3]),
    ([100, 1], [90, 1]),
    ([3, 0], [0, 3]),
]


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    trials = 150
    texts = [
        " ".join(
            f"t{trial}x{term}"
            for term, count in enumerate(term_counts)
            for _ in range(count)
        )
        for pair in MULTISET_PAIRS
        for trial in range(trials)
        for term_counts in pair
    ]
    fingerprints = fingerprint_texts(documents(spark, texts), weigh=lambda count: count)
    pairs = fingerprints.groupBy(floor(col("doc_id") / 2).alias("pair"))
    rates = dict(
        pairs.agg(
            fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint"))
        ).collect()
    )
    for index, pair in enumerate(MULTISET_PAIRS):
        left, right = (Counter(dict(enumerate(term_counts))) for term_counts in pair)
        rate = mean(rates[index * trials + trial] for trial in range(trials))
        assert rate == pytest.approx(
            (left & right).total() / (left | right).total(), abs=0.025
        )


def test_handles_edge_case_rows(spark):
    long_text = "again " * 200_000
    rows = [
        (1, "a ab a b"),
        (1, "a ab a b"),
        (None, "B\tA\r\na  AB "),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, long_text),
        (6, long_text + generate_text(7, 5000)),
    ]
    result = fingerprint_texts(
        with_colliding_columns(
            create_df(spark, rows, DOCUMENTS_SCHEMA), "fingerprint", "term", "key_0"
        )
    ).collect()
    fingerprints = dict(result)
    assert len(result) == 7
    assert fingerprints[1] == fingerprints[None]
    assert (
        fingerprints[2]
        == fingerprints[3]
        == fingerprints[4]
        == "-" * len(fingerprints[1])
    )
    assert (
        len({fingerprints[1], fingerprints[2], fingerprints[5], fingerprints[6]}) == 4
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(
        fingerprint_texts(
            create_df(spark, [(1, "a"), (2, "b")], DOCUMENTS_SCHEMA), samples=4
        )
    )
    assert plan.count("Exchange") == 1 and not any(
        name in plan for name in ("Python", "Arrow", "Pandas")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        fingerprint_texts(create_df(spark, [], DOCUMENTS_SCHEMA), samples=4).collect()
        == []
    )
