"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    brute_force_components,
    make_documents,
    apply_random_edits,
    random_words,
)
from tests.support import NO_BROADCAST, sort_rows, collect_sorted_rows, shuffle_sizes
from tillwise.llm.minhash import MinHash
from tillwise.llm.near_dedup import find_near_duplicates
from tillwise.llm.words import mix64


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a large cluster near the threshold, pairs at and just below it, a long transitive chain and a common passage."""
    rng = random.Random(1)
    base_words, shared_passage, chain_words = (
        random_words(rng, 120),
        random_words(rng, 60),
        random_words(rng, 100),
    )
    texts = [apply_random_edits(rng, base_words, rng.randrange(9)) for _ in range(150)]
    texts += [chain_words := apply_random_edits(rng, chain_words, 2) for _ in range(40)]
    texts += [
        shared_passage + random_words(rng, rng.randrange(5, 60)) for _ in range(60)
    ]
    for _ in range(20):
        words = random_words(rng, 103)
        texts += [words, words[:83], words[21:]]
    rng.shuffle(texts)
    return [(doc_id - 9, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize("width, threshold, tile", [(4, 0.8, 3000), (5, 0.6, 1 << 17)])
def test_groups_match_brute_force(spark, corpus, width, threshold, tile):
    result_df = find_near_duplicates(
        make_documents(spark, corpus), width, threshold, tile_shingles=tile
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_components(corpus, width, threshold)
    )


def test_edge_case_rows(spark):
    long_text = " ".join(map(str, range(300_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (6, "two words more"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, "same id"),
        (9, "same id"),
        (10, long_text),
        (11, f"{long_text} end"),
        (None, "two words"),
        (None, "alone"),
    ]
    *actual, null_id_singleton = collect_sorted_rows(
        find_near_duplicates(make_documents(spark, rows, clashing=True))
    )
    assert actual == [
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)),
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((doc_id, 1, doc_id, True) for doc_id in (6, 7, 8, 9, 9)),
        (10, 299_996, 10, True),
        (11, 299_997, 10, False),
        (None, 1, 4, False),
    ]
    assert null_id_singleton[2] >= 2**62 and null_id_singleton[3]


def test_near_duplicate_and_empty_text_can_share_doc_id(spark):
    text = " ".join(map(str, range(50)))
    result_df = find_near_duplicates(
        make_documents(spark, [(1, text), (2, f"{text} more"), (2, "")])
    )
    assert collect_sorted_rows(result_df) == [
        (1, 46, 1, True),
        (2, 0, 2, True),
        (2, 47, 1, False),
    ]


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_large_near_duplicate_group_avoids_quadratic_shuffle(spark, settings):
    settings(NO_BROADCAST)
    base_text = " ".join(random_words(random.Random(2), 60))
    with shuffle_sizes(spark) as shuffle_row_counts:
        result_df = find_near_duplicates(
            make_documents(
                spark, [(doc_id, f"{base_text} {doc_id}") for doc_id in range(3000)]
            )
        )
    assert collect_sorted_rows(result_df, "component_id") == [(0,)] * 3000
    assert max(shuffle_row_counts) <= 3000 * MinHash().bands


def test_shared_template_does_not_trigger_pairwise_comparison(spark):
    template = " ".join(random_words(random.Random(3), 90))
    rows = [
        (doc_id, template + "".join(f" {doc_id}-{word}" for word in range(15)))
        for doc_id in range(3000)
    ]
    with shuffle_sizes(spark) as shuffle_row_counts:
        result_df = find_near_duplicates(
            make_documents(spark, rows), tile_shingles=3000
        )
    assert result_df.filter("kept").count() == 3000
    assert max(shuffle_row_counts) <= 3000 * MinHash().bands


@pytest.mark.parametrize("similarity, error", [(0.8, 0.035), (0.95, 0.02)])
def test_odd_sketches_estimate_high_similarities(similarity, error):
    minhash = MinHash()
    pair_count = 500
    exclusive_count = round(100 * (1 - similarity))
    union = mix64(np.arange(pair_count * 200, dtype=np.uint64)).reshape(pair_count, 200)
    left_sketches, right_sketches = (
        minhash.odd_sketches(
            minhash.samples(
                subset.ravel(), np.arange(pair_count + 1) * (200 - exclusive_count)
            )
        )
        for subset in (union[:, exclusive_count:], union[:, :-exclusive_count])
    )
    estimates = minhash.similarity(
        np.bitwise_count(left_sketches ^ right_sketches).sum(axis=1)
    )
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.005)
        and estimates.std() < error
    )
    assert (
        estimates.min()
        > minhash.lowest_estimate(similarity, risk=1e-6)
        > similarity - 0.2
    )
