import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cartlake.llm.minhash import MinHashConfig, band_keys
from cartlake.llm.minhash_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_colliding_columns_unchanged,
    documents,
    find_connected_components,
    generate_text,
    with_colliding_columns,
    generate_words,
)
from tests.support import assert_same_rows, create_df

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]
STRICT_SCHEME = MinHashConfig(shingle_words=3, percent=85)


def brute_force_near_dedup(
    texts: dict[int, str | None], config: MinHashConfig
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words, shingle_size = (
            text or ""
        ).encode().lower().split(), config.shingle_words
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingles[doc_id] = {
            hash(tuple(words[start : start + shingle_size])) for start in starts
        }

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < config.percent * max(
            len(left), len(right)
        ):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= config.percent * (
            len(left) + len(right) - intersection_size
        )

    component_ids = find_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if meets_jaccard_threshold(shingles[pair[0]], shingles[pair[1]])
        ),
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def test_sketches_estimate_high_similarity_and_accept_pairs_at_threshold():
    shingles = np.random.default_rng(15).integers(1 << 62, size=(400, 200))
    for intersection_size, expected_pass_rate in ((190, 1), (170, 1), (120, 0)):
        set_size = (200 + intersection_size) // 2
        left = STRICT_SCHEME.signatures(list(shingles[:, :set_size]))
        right = STRICT_SCHEME.signatures(list(shingles[:, -set_size:]))
        differing_bits = (
            STRICT_SCHEME.odd_sketches(left) ^ STRICT_SCHEME.odd_sketches(right)
        ).view(np.uint64)
        distances = np.bitwise_count(differing_bits).sum(axis=1)
        estimates = 1 + STRICT_SCHEME.sketch_bits / (
            4 * STRICT_SCHEME.samples
        ) * np.log(1 - 2 * distances / STRICT_SCHEME.sketch_bits)
        similarity = intersection_size / 200
        assert estimates.mean() == pytest.approx(similarity, abs=0.005)
        assert estimates.std() < 1.7 * math.sqrt(
            similarity * (1 - similarity) / STRICT_SCHEME.samples
        )
        has_matching_band = (
            band_keys(left, *STRICT_SCHEME.banding())
            == band_keys(right, *STRICT_SCHEME.banding())
        ).any(axis=1)
        assert (
            np.mean(has_matching_band & (distances <= STRICT_SCHEME.max_distance()))
            == expected_pass_rate
        )


@pytest.mark.parametrize(
    "scheme, block_shingles",
    [(MinHashConfig(), 1 << 19), (STRICT_SCHEME, 1 << 14)],
    ids=["whole buckets", "tiles"],
)
def test_groups_match_brute_force(spark, scheme, block_shingles):
    rng = random.Random(16)
    versions = [generate_words(rng, 120) for _ in range(30)]
    for index in range(370):
        # Half are edits of the same base document; the rest form chains of edits.
        edited = list(versions[0] if index % 2 else rng.choice(versions))
        for word in generate_words(rng, rng.randint(0, 4)):
            edited[rng.randrange(0, 120, 10)] = word
        versions.append(edited)
    texts = [" ".join(version) for version in rng.sample(versions, len(versions))]
    groups_df = near_duplicate_groups(documents(spark, texts), scheme, block_shingles)
    assert_same_rows(
        groups_df.select(RESULT_COLUMNS),
        brute_force_near_dedup(dict(enumerate(texts)), scheme),
    )


@pytest.fixture(scope="module")
def odd_cases(spark):
    words = [f"w{index}" for index in range(22)]
    long_text = " ".join(f"l{index}" for index in range(100_002))
    cases = [
        (9, " ".join(words), 20, 8, False),
        (8, " ".join(words[:-3]), 17, 8, True),
        (7, " ".join(words[4:]), 16, 7, True),
        *[(1, "Two  WORDS\n", 1, 1, True)] * 2,
        (1, "same id", 1, 1, True),
        (None, "two\twords", 1, 1, False),
        (None, "É", 1, None, True),
        (2, "é", 1, 2, True),
        (3, None, 0, 3, True),
        (4, "", 0, 4, True),
        (5, " ", 0, 5, True),
        (10, long_text, 100_000, 10, True),
        (11, f"{long_text} more", 100_001, 10, False),
        (12, f"{long_text} {generate_text(17, 30_000)}", 130_000, 12, True),
    ]
    return cases, with_colliding_columns(
        create_df(spark, [case[:2] for case in cases], DOCUMENTS_SCHEMA),
        "kept",
        "content",
    )


def test_near_duplicate_groups_handles_edge_cases(odd_cases, like_a_cluster):
    cases, docs_df = odd_cases
    actual = near_duplicate_groups(docs_df, STRICT_SCHEME).collect()
    assert Counter(
        tuple(row[name] for name in RESULT_COLUMNS) for row in actual
    ) == Counter((c[0], *c[2:]) for c in cases)
    assert_colliding_columns_unchanged(actual)


def test_drop_near_duplicates_keeps_one_row_per_group(odd_cases):
    cases, docs_df = odd_cases
    deduplicated_df = drop_near_duplicates(docs_df, STRICT_SCHEME)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        list({case[:2] for case in cases if case[-1]}),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_groups(create_df(spark, [], DOCUMENTS_SCHEMA))
        .select(RESULT_COLUMNS)
        .collect()
        == []
    )
