import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.batches import Texts, rolling_hashes, span_hashes, rebatch_by_key
from cartlake.llm.links import merge_components
from tests.llm.corpora import find_connected_components

quick_settings = settings(max_examples=100, deadline=None, database=None)


@quick_settings
@given(
    st.lists(st.none() | st.text("ab é\0", max_size=30), min_size=1), st.integers(1, 40)
)
def test_span_hashes_match_iff_words_are_equal(values, chunk_size):
    hashes = []
    for texts in Texts.of(pa.array(["skipped", *values], pa.string())[1:]).portions(
        chunk_size
    ):
        hashes += span_hashes(texts.data, *texts.runs(texts.data != 0x20)).tolist()
    words = [word for value in values for word in re.findall("[^ ]+", value or "")]
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@quick_settings
@given(st.text("ab", min_size=40, max_size=120), st.integers(8, 40))
def test_rolling_hashes_match_iff_substrings_are_equal(text, window_size):
    hashes = rolling_hashes(
        np.frombuffer(text.encode(), np.uint8), window_size
    ).tolist()
    substrings = [
        text[start : start + window_size]
        for start in range(len(text) - window_size + 1)
    ]
    assert len(hashes) == len(substrings)
    assert len(set(zip(substrings, hashes))) == len(set(substrings)) == len(set(hashes))


def test_rebatch_splits_on_key_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([-4, 1, 1], [], [1], [1, 2, 3], [3])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [-4],
        [1, 1, 1, 1, 2],
        [3, 3],
    ]


@quick_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=2))
def test_incremental_component_merge_matches_brute_force(edges):
    component_ids = np.arange(30)
    for edge_batch in np.array_split(np.array(edges), 2):
        component_ids = merge_components(component_ids, *edge_batch.T)
    assert dict(enumerate(component_ids)) == find_connected_components(range(30), edges)
