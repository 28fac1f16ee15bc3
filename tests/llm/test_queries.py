"""Test queries with production settings on the sample tables, against brute-force results or held-out rows."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

from cartlake.llm import queries
from cartlake.llm.tables import read_table
from cartlake.llm.toxicity import grade_toxicity, train_severity_model
from tests.llm import (
    test_line_dedup,
    test_minhash_dedup,
    test_packing,
    test_substring_dedup,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def rows(spark, folder) -> list:
    return read_table(spark, folder, "documents").collect()


def test_dissimilar_embeddings_are_all_retained(spark, folder):
    expected = [
        (row.vec_id, 0, row.vec_id, True)
        for row in read_table(spark, folder, "embeddings").collect()
    ]
    assert_same_rows(queries.embedding_duplicates(spark, folder), expected)


def test_boilerplate_removal_matches_brute_force(spark, folder, rows):
    expected = test_line_dedup.brute_force_line_dedup(
        [(row.doc_id, row.text, row.source) for row in rows], 10
    )
    cleaned_df = queries.documents_without_boilerplate(spark, folder)
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "source", "n_lines_removed"), expected
    )
    assert any(n_lines_removed for *_, n_lines_removed in expected)


def test_source_mix_size_matches_corpus_size(spark, sample):
    plan = queries.source_mix(spark, sample).collect()
    sampled_sizes = Counter()
    for row in plan:
        assert row.taken <= 3 * row.size
        sampled_sizes[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        sum(row.size for row in plan)
    )
    assert all(
        abs(word_count - target) <= 0.001 * target
        for (_, target), word_count in sampled_sizes.items()
    )


def test_language_accuracy_on_held_out_rows(spark, sample):
    predictions = (
        queries.document_languages(spark, sample)
        .join(read_table(spark, sample, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        >= 0.98
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_rows(spark, large_sample):
    docs_df, labels_df = (
        read_table(spark, large_sample, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    model = train_severity_model(
        docs_df, labels_df.filter(~is_held_out), grade="toxic", flag_levels=3
    )
    predictions_df = grade_toxicity(
        docs_df.join(
            labels_df.filter(is_held_out).withColumnRenamed("toxic", "flag"), "doc_id"
        ),
        model,
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("flag").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01


def test_repeated_passages_match_brute_force(spark, folder, rows):
    expected = []
    for row, (spans, retained_bytes) in zip(
        rows,
        test_substring_dedup.brute_force_substring_dedup(
            [row.text for row in rows], 400
        ),
    ):
        n_bytes = len(row.text.encode())
        expected.append(
            (
                row.doc_id,
                n_bytes,
                n_bytes - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


def test_packed_sequences(spark, folder, rows):
    tokenizer = Tokenizer.from_file(test_packing.tokenizer_file())
    token_ids = {
        row.doc_id: np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for row in rows
    }
    pieces = queries.packed_sequences(spark, folder).collect()
    lengths = [piece.length for piece in pieces]
    assert sum(lengths) == sum(map(len, token_ids.values()))
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert (
        test_packing.validate_and_count_sequences(pieces, 2048)
        <= test_packing.sequential_best_fit(lengths, 2048) + 1
    )


def test_near_duplicates_match_brute_force(spark, sample):
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    expected = test_minhash_dedup.brute_force_near_dedup(
        texts, test_minhash_dedup.STRICT_SCHEME
    )
    assert_same_rows(queries.document_duplicates(spark, sample), expected)
