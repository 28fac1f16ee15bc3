"""Small synthetic corpora and brute-force reference helpers shared across tests."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "key",
    "_key",
    "_FACTS",
    "__facts",
    "node",
    "count",
    "id",
    "row",
    "rank",
    "line",
    "data",
    "a.b",
]


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def generate_text(
    seed: int, word_count: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(generate_words(random.Random(seed), word_count, alphabet))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame, using each text's index as its id."""
    return create_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA).repartition(3)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def assert_colliding_columns_unchanged(rows: list) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"mine"}


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
