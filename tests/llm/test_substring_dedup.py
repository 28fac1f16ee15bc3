import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.substring_dedup import remove_repeats
from cartlake.llm.suffix_sort import SuffixOrder, difference_cover
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import create_df


def brute_force_substring_dedup(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and retained bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(data[start : start + min_bytes])
        for data in encoded
        for start in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if hash_counts[hash(data[start : start + min_bytes])] > 1:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return results


def assert_matches_brute_force(
    spark, texts: list[str | None], min_bytes: int, **options
) -> None:
    actual = (
        remove_repeats(documents(spark, texts), min_bytes, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (list(map(tuple, row.removed_spans)), row.kept_bytes) for row in actual
    ] == brute_force_substring_dedup(texts, min_bytes)


@pytest.mark.parametrize("order", range(4))
def test_difference_cover_generates_all_residues(order):
    cover, period = difference_cover(order)
    assert len(cover) == 6 * order + 4 and set(
        np.subtract.outer(cover, cover).ravel() % period
    ) == set(range(period))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=4),
            st.integers(1, 90),
        ),
        max_size=6,
    ),
    st.sampled_from([0, 1]),
)
def test_concatenated_buckets_equal_suffix_array(repeats, cover_order):
    data = b"".join(bytes(pattern) * count for pattern, count in repeats)
    buckets = SuffixOrder(np.frombuffer(data, np.uint8), cover_order).sorted_buckets(
        np.arange(len(data)), 40
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_bucket_size_is_bounded_when_suffixes_share_a_prefix():
    buckets = SuffixOrder(np.ones(50_000, np.uint8)).sorted_buckets(
        np.arange(50_000), 1000
    )
    assert max(map(len, buckets)) < 10_000


def test_threshold_length_periodic_and_long_repeats_match_brute_force(spark):
    at_threshold = generate_text(1, 200)[:400]
    below_threshold = generate_text(2, 200)[:399]
    long_text = generate_text(3, 20_000)
    text_to_split = generate_text(4, 200)[:600]
    texts = [
        *(
            f"{delimiter}{at_threshold}{delimiter}{below_threshold}{delimiter}"
            for delimiter in "XY"
        ),
        *(text_to_split, text_to_split[:300], text_to_split[300:]),
        *("a" * 400, "b" * 401, "é" * 9000, "Z" + "xyz" * 2000 + "Z"),
        *(
            long_text,
            long_text[:50_000] + "!" + long_text[50_001:90_000],
            generate_text(5, 100) * 2 + "end",
        ),
    ]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize("block_bytes", [1 << 21, 1500], ids=["roomy", "crowded"])
def test_edited_copies_and_shared_passages_match_brute_force(spark, block_bytes):
    rng = random.Random(14)
    passages = [generate_text(seed, count) for seed, count in enumerate([5, 8, 12, 40])]
    texts = []
    for seed in range(120):
        chars = list(
            " ".join(
                [
                    generate_text(100 + seed, 6, "ab"),
                    rng.choice(passages),
                    generate_text(300 + seed, 6, "abé"),
                ]
            )
        )
        chars[rng.randrange(len(chars))] = "#"
        texts.append("".join(chars))
    assert_matches_brute_force(spark, texts + texts[:5], 60, block_bytes=block_bytes)


def test_remove_repeats_handles_edge_cases(spark, like_a_cluster):
    cases = [
        *[(1, "a repeated row", "")] * 2,
        (1, "under one id", "under one id"),
        (None, "<0123456789é", "<�"),
        (2, "[0123456789è]", "[�]"),
        *[(3, "short", "short")] * 2,
        (4, None, None),
        (5, "", ""),
    ]
    docs_df = with_colliding_columns(
        create_df(spark, cases, f"{DOCUMENTS_SCHEMA}, expected string"),
        "kept_bytes",
        "copies",
    )
    actual = remove_repeats(docs_df, min_bytes=8).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        (doc_id, text) for doc_id, _, text in cases
    )
    assert [row.kept_bytes for row in actual if row.doc_id == 2] == [b"[\xa8]"]
    assert_colliding_columns_unchanged(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []
