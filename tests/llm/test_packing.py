import os
import random
from bisect import bisect_left, insort
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartlake.llm.batches import Texts
from cartlake.llm.packing import assemble_sequences, pack_pieces
from cartlake.llm.tokenization import BatchEncoder, tokenize_to_pieces
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_colliding_columns_unchanged,
    generate_text,
    with_colliding_columns,
)
from tests.support import create_df


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def validate_and_count_sequences(pieces: list, capacity: int) -> int:
    """Assert each sequence starts at 0, has no gaps or overlaps and fits ``capacity``; return the sequence count."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = BatchEncoder(Path(tokenizer_file(name)).read_text())
    rng = random.Random(18)
    fragments = [
        *"     \n\t\r\x1c\x85\xa0 　.<'sé語🙂1\0",
        "the",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    for batch_size in (1, 1, 2, 3, 5, 3000):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 14)))
            for _ in range(batch_size)
        ]
        encoded_batches = encoder.encode(Texts.of(pa.array(texts)))
        actual = [
            ids[start:end].tolist()
            for ids, offsets in encoded_batches
            for start, end in pairwise(offsets)
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_pieces_reconstruct_tokenized_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, generate_text(19, 30_000)),
    ]
    rows += [(6, "repeated")] * 2
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -64))])
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    pieces_df = tokenize_to_pieces(
        with_colliding_columns(
            create_df(spark, rows, DOCUMENTS_SCHEMA), "length", "ids"
        ),
        capacity=64,
    )
    assert Counter(map(tuple, pieces_df.collect())) == Counter(expected)


def test_each_piece_is_assigned_to_best_fit_sequence(spark):
    packed = pack_pieces(
        create_df(
            spark, [(length,) for length in (60, 70, 80, 20, 30, 40)], "length long"
        ),
        100,
    ).collect()
    length_groups = {
        frozenset(
            other.length for other in packed if other.sequence_id == row.sequence_id
        )
        for row in packed
    }
    assert length_groups == {frozenset(pair) for pair in ((60, 40), (70, 30), (80, 20))}


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: min(int(rng.lognormvariate(4, 1)) + 1, 256),
        lambda rng: 86,
        lambda rng: rng.choice([1] * 999 + [200]),
    ],
    ids=["varied", "all tied", "tiny"],
)
def test_packing_efficiency_is_close_to_sequential_best_fit(
    spark, like_a_cluster, draw
):
    rng = random.Random(20)
    lengths = [draw(rng) for _ in range(4000)]
    packed = pack_pieces(
        create_df(spark, list(enumerate(lengths)), "number long, length long"), 256
    ).collect()
    assert sorted((row.number, row.length) for row in packed) == list(
        enumerate(lengths)
    )
    assert validate_and_count_sequences(packed, 256) <= 1.01 * sequential_best_fit(
        lengths, 256
    )


def test_adjacent_input_rows_are_distributed_across_sequences(spark):
    copies_df = create_df(
        spark, [(index // 3, 30) for index in range(3000)], "doc_id long, length long"
    )
    packed = pack_pieces(copies_df, 90).collect()
    assert validate_and_count_sequences(packed, 90) == 1000
    assert len({(row.sequence_id, row.doc_id) for row in packed}) > 0.99 * len(packed)


def test_pack_pieces_handles_edge_cases(spark):
    pieces_df = create_df(
        spark, [(length,) for length in (None, 0, -1, 11, 10, 10, 5, 5)], "length int"
    )
    packed = pack_pieces(
        with_colliding_columns(pieces_df, "offset", "size"), 10
    ).collect()
    assert {
        row.length for row in packed if (row.sequence_id, row.offset) == (None, None)
    } == {None, 0, -1, 11}
    assert (
        validate_and_count_sequences(
            [row for row in packed if row.length in (5, 10)], 10
        )
        == 3
        and len(packed) == 8
    )
    assert_colliding_columns_unchanged(packed)


def test_assemble_sequences_concatenates_token_ids_in_offset_order(spark):
    def serialize_ids(*token_ids: int) -> bytes:
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (7, 2, None, 0, 1, serialize_ids(0)),
        (7, 0, 1, 4, 2, serialize_ids(50_000, 0)),
        (9, 0, 1, 0, 4, serialize_ids(255, 1, 2, 3)),
    ]
    rows += [(None, None, 2, 0, 5, serialize_ids(1, 2, 3, 4, 0)), (8, 0, 3, 0, 1, None)]
    packed_df = create_df(
        spark,
        rows,
        "sequence_id long, offset long, doc_id long, start long, length long, ids binary",
    )
    sequences = assemble_sequences(
        with_colliding_columns(packed_df, "parts", "pieces").repartition(3)
    ).collect()
    assert sorted(map(tuple, sequences)) == [
        (7, 3, serialize_ids(50_000, 0, 0), [(0, 1, 4), (2, None, 0)]),
        (9, 4, serialize_ids(255, 1, 2, 3), [(0, 1, 0)]),
    ]


def test_empty_input_returns_no_rows(spark):
    packed_df = pack_pieces(tokenize_to_pieces(create_df(spark, [], DOCUMENTS_SCHEMA)))
    assert packed_df.collect() == assemble_sequences(packed_df).collect() == []
