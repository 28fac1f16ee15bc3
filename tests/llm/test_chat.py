"""Tests for reply tree branch selection and chat formatting. All chat turns are synthetic."""

import math
import random
from statistics import mean

from pyspark.sql.functions import col

from cartlake.llm.chat import format_conversations, parse_turns, extract_trained_texts
from cartlake.llm.reply_trees import as_reply_chains, select_best_branches
from tests.llm.corpora import with_colliding_columns
from tests.support import create_df

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id int, score double, role string, text string"
CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_branch_paths(branches) -> dict[tuple, list[int]]:
    paths = {}
    for row in branches.orderBy("turn").collect():
        path = paths.setdefault((row.tree_id, row.branch), [])
        assert row.turn == len(path)
        path.append(row.message_id)
    return paths


def collect_formatted_conversations(messages) -> dict:
    text = col("formatted")
    spans = col("loss_spans")
    parsed_columns = {
        "turns": parse_turns(text),
        "trained": extract_trained_texts(text, spans),
    }
    return {
        row.tree_id: row
        for row in format_conversations(messages).withColumns(parsed_columns).collect()
    }


def test_best_branches_match_brute_force(spark):
    rng, rows, expected = random.Random(3), [], {}
    for tree_id, (size, lookback) in enumerate(
        [(1, 1), (2, 1), (33, 1), (60, 3), (60, 60), (40, 2)]
    ):
        scores = [float(rng.randint(0, 2)) for _ in range(size)]
        paths = [[0]]
        for message_id in range(1, size):
            paths.append([*rng.choice(paths[-lookback:]), message_id])
        rows += [
            (
                tree_id,
                path[-1],
                path[-2] if path[1:] else None,
                scores[path[-1]],
                "user",
                "",
            )
            for path in paths
        ]
        leaf_paths = [
            path for path in paths if not any(other[:-1] == path for other in paths)
        ]
        leaf_paths.sort(
            key=lambda path: (
                -mean(scores[message_id] for message_id in path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (tree_id, rank): path for rank, path in enumerate(leaf_paths[:3], 1)
        }
    assert (
        collect_branch_paths(
            select_best_branches(
                create_df(spark, rows, MESSAGES_SCHEMA).repartition(3), per_tree=3
            )
        )
        == expected
    )


def test_best_branches_handle_malformed_trees(spark):
    cases = {
        "orphan": [(1, 5, 4, 1.0), (1, 6, 5, 1.0), (1, 7, 6, 1.0)],
        "circles beside a root": [
            (2, 1, 2, 9.0),
            (2, 2, 1, 9.0),
            (2, 3, 2, 9.0),
            (2, 4, 4, 9.0),
            (2, 8, None, 0.0),
        ],
        "repeated id": [
            (3, 1, None, 0.0),
            (3, 2, None, 0.0),
            (3, 3, 1, 1.0),
            (3, 3, 2, 2.0),
            (3, 3, 2, 2.0),
        ],
        "nulls": [
            (None, 1, None, None),
            (None, 2, 1, math.nan),
            (None, 3, 1, -5.0),
            (None, None, 3, 9.0),
        ],
    }
    messages = create_df(
        spark,
        [(*row, None, None) for tree in cases.values() for row in tree],
        MESSAGES_SCHEMA,
    )
    assert collect_branch_paths(
        select_best_branches(
            with_colliding_columns(messages, "turn", "up", "branch"), per_tree=2
        )
    ) == {
        (1, 1): [5, 6, 7],
        (2, 1): [8],
        (3, 1): [2, 3],
        (3, 2): [1],
        (None, 1): [1, 3],
        (None, 2): [1, 2],
    }


def test_formats_highest_scoring_answer_with_loss_spans(spark):
    answers = [(1, 2, 1, 0.1, "assistant", "No"), (1, 3, 1, 0.9, "assistant", "Sí 🙂")]
    result = collect_formatted_conversations(
        create_df(
            spark, [(1, 1, None, None, "user", "1 < 2?"), *answers], MESSAGES_SCHEMA
        )
    )[1]
    assert (
        result.formatted
        == "<turn>user<text>1 < 2?</turn>\n<turn>assistant<text>Sí 🙂</turn>\n"
    )
    assert [
        result.formatted.encode()[span.start : span.end] for span in result.loss_spans
    ] == ["Sí 🙂".encode()]
    assert result.branch_score == 0.9


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(4)
    markers = ["<turn>", "</turn>", "<text>"]
    fragments = [
        *markers,
        "<",
        "turn>",
        "/",
        "&",
        "&lt;",
        "&amp;",
        "amp;",
        "lt;",
        "\n",
        "\\",
        "$1",
        "🙂",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = {
        tree_id: [
            (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(4)
        ]
        for tree_id in range(200)
    }
    conversations[200] = [("assistant", "</turn> é" * 100_000)]
    rows = [
        (tree_id, 10 * index, *turn)
        for tree_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    result = collect_formatted_conversations(
        as_reply_chains(create_df(spark, rows, CONVERSATIONS_SCHEMA).repartition(3))
    )
    for tree_id, turns in conversations.items():
        assert [tuple(turn) for turn in result[tree_id].turns] == turns
        assert result[tree_id].trained == [
            text for role, text in turns if role == "assistant"
        ]
        assert [result[tree_id].formatted.count(marker) for marker in markers] == [
            len(turns)
        ] * 3


def test_every_row_of_a_flat_conversation_becomes_a_turn(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, None, None),
        (None, 0, "user", "b"),
        *[(None, 0, "user", "a")] * 2,
    ]
    result = collect_formatted_conversations(
        as_reply_chains(
            with_colliding_columns(
                create_df(spark, rows, CONVERSATIONS_SCHEMA), "score", "message_id"
            )
        )
    )[None]
    assert [tuple(turn) for turn in result.turns] == [
        *[("user", "a")] * 2,
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert result.loss_spans == []


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_formatted_conversations(
            as_reply_chains(create_df(spark, [], CONVERSATIONS_SCHEMA))
        )
        == {}
    )
