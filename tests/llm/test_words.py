"""Tests that words are tokenized and hashed consistently regardless of position."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import build_shingles, split_words
from tillwise.llm.minhash import shingle_sets
from tillwise.llm.tiles import rebatch_by_key
from tillwise.llm.words import hash_words, iter_slices

TEXTS = st.lists(
    st.lists(
        st.sampled_from(
            ["a", "A", "é", "É", " ", "\n", "\x0b", "\x00", "\xa0", "x" * 15]
        )
    ).map("".join)
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert (offsets[1:] - offsets[:-1]).tolist() == [
        len(split_words(text)) for text in texts
    ]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_intersections_match_reference(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    actual = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected = [build_shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_oversized_text_gets_its_own_slice():
    slices = iter_slices(
        pa.array(["ab", "cd", "x" * 50, "", None, "e"]), max_bytes=4, max_rows=2
    )
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=60).map(sorted), st.integers(1, 9)
)
def test_rebatch_splits_key_groups_only_into_chunks_above_threshold(values, batch_size):
    batches = [
        pa.record_batch({"value": values[start : start + batch_size]})
        for start in range(0, len(values), batch_size)
    ]
    chunks = [
        batch["value"].to_pylist()
        for batch in rebatch_by_key(batches, "value", longest=3)
    ]
    assert sum(chunks, []) == values
    assert all(
        chunk.count(value) > 3 or chunk.count(value) == values.count(value)
        for chunk in chunks
        for value in chunk
    )
